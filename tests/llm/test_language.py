"""Language identification: accuracy on documents held out from training, mixtures and odd texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattline.llm import language


@pytest.fixture(scope="module")
def model(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    return language.train(docs.where("doc_id % 3 != 1"))


def _found(df, model):
    return df.select("*", language.identify(F.col("text"), model).alias("found")).collect()


def test_held_out_documents(spark, data_root, model):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("doc_id % 3 = 1")
    rows = _found(docs, model)
    assert sum(r["found"]["lang"] == r["lang"] for r in rows) >= 0.97 * len(rows)


def test_mixtures_are_told_apart(documents, model):
    by = {lang: " ".join(r["text"] for r in documents.where(f"lang = '{lang}'").limit(3).collect())[:3000] for lang in ("en", "de")}
    lang, score, _, languages, shares = language.infer(by["de"][:2000] + by["en"][:1000], model)
    assert lang == "de" and set(languages) == {"en", "de"} and 0.55 < shares[languages.index("de")] < 0.78
    assert language.infer(by["en"], model)[3] == ["en"]


def test_odd_texts(make_docs, model):
    rows = [(1, None), (2, ""), (3, "123 !?\n"), (4, "日本語"), (5, "The " * 100_000), (5, "The " * 100_000), (None, "a")]
    found = [(r["doc_id"], r["found"]["lang"], r["found"]["score"]) for r in _found(make_docs(rows, extra="found_lang score"), model)]
    langs = [x[1] for x in found]
    assert langs[:3] == ["und"] * 3 and langs[4] == langs[5] == "en" and all(x in model.languages for x in langs[3:])
    assert all(0 <= x[2] <= 1 for x in found)


def test_no_rows_and_no_labels(make_docs):
    empty = make_docs([])
    assert language.train(empty).languages == [] and _found(empty, language.train(empty)) == []
    assert _found(make_docs([(1, "text")]), language.train(empty))[0]["found"]["lang"] == "und"
