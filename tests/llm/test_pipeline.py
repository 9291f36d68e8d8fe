"""The corpus pipeline, stage by stage. Its addresses are made up for the test."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline
import pandas as pd
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def kept(spark, data_root, tmp_path_factory):
    """Documents after each stage, by its name."""
    folder, found = tmp_path_factory.mktemp("stages"), {}
    docs = found["documents"] = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_root).write.parquet(f"{folder}/{i}")
        docs = found[name] = spark.read.parquet(f"{folder}/{i}")
    return found


def test_stages_keep_the_columns(kept):
    for name in list(kept)[:-1]:
        assert kept[name].dtypes == kept["documents"].dtypes


def test_stages_only_drop_what_they_should(kept):
    n = {name: df.count() for name, df in kept.items()}
    assert n["language"] >= 0.98 * n["documents"] and n["personal data"] == n["near duplicates"] < n["line dedup"] <= n["language"]
    distinct = kept["documents"].select("text").distinct().count()
    assert n["near duplicates"] >= 0.8 * distinct
    assert kept["near duplicates"].where("text LIKE '%@mail%'").count() > 0 == kept["personal data"].where("text LIKE '%@mail%'").count()
    assert kept["packing"].select("doc_id").distinct().count() == n["personal data"]


def test_empty_and_odd_tables(spark, make_docs):
    for rows in ([], [(1, None), (2, ""), (None, "a b c"), (3, "x"), (3, "x")]):
        docs = make_docs(rows)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
        assert docs.count() == (3 if rows else 0)


def test_extra_columns_may_have_any_name(make_docs):
    names = "_found _text _key _removed removed_chunks text_id _id _cuts"
    docs = make_docs([(1, "a b c d"), (2, "e f g h")], names)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(docs.sparkSession, docs, "")
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect()}


def test_languages_are_found_in_small_batches(spark, monkeypatch):
    @F.pandas_udf("lang string, noise double")
    def measured(texts: pd.Series) -> pd.DataFrame:
        if texts.str.len().sum() > 8 << 20:
            raise MemoryError("a large batch")
        return pd.DataFrame({"lang": "en", "noise": [0.0] * len(texts)})

    monkeypatch.setattr(corpus_pipeline.language, "identify", lambda text, model: measured(text))
    docs = spark.range(0, 30, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1 << 18).alias("text"), F.lit("en").alias("lang"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 30
