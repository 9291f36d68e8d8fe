"""Small document tables that the corpus tests build."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with the usual columns beside them."""

    def make(rows, extra=""):
        full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        df = spark.createDataFrame(full, SCHEMA)
        for name in extra.split():
            df = df.selectExpr("*", f"'clash' AS `{name}`")
        return df

    return make


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The documents of the smallest scale folder."""
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


@pytest.fixture
def small_batches(spark):
    """Hands Python workers ten rows at a time, so that small tables take many batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 10)
    yield
    spark.conf.set(setting, before)
