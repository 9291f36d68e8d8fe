"""How much Spark hands to a Python worker at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, n_bytes: int = 4 << 20) -> Iterator[None]:
    """Limit batches to about ``n_bytes`` for what runs inside, whatever the length of a row.

    The JVM, the socket and the worker each hold a batch, and often a copy of it.
    """
    before = spark.conf.get(_BYTES)
    spark.conf.set(_BYTES, str(n_bytes))
    try:
        yield
    finally:
        spark.conf.set(_BYTES, before)
