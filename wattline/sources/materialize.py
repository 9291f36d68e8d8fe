"""Derived tables written once per version of their input and then read back.

Batch gold is a table of the lakehouse, not a view: the first job that needs
it for a given input refines it and writes it under the shared checkpoint
folder; later jobs scan that Parquet table, so their filters and column
pruning reach the scan. The version of the input is a digest of its files' metadata (path,
length, modification time), listed by Spark without opening a file.

A written table also cuts the lineage: a lost executor recomputes from the
table, not from the raw topic.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.sources import workspace


def files_fingerprint(df: DataFrame) -> str | None:
    """Digest of the input files' paths, lengths and modification times, or None.

    The listing comes from Spark's binary-file source with the content column
    pruned, so no file is opened; at any scale this costs one listing.
    """
    files = df.inputFiles()
    if not files:
        return None
    meta = df.sparkSession.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    row = meta.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    ).first()
    return hashlib.sha1(f"{row['n']}|{row['h']}".encode()).hexdigest()[:20]


def fingerprint(df: DataFrame, columns: Sequence[str]) -> str:
    """Order-independent digest of the rows' values in ``columns`` (repeats count)."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*columns).cast("decimal(38,0)")).alias("h2"),
    ).first()
    return hashlib.sha1(f"{row['n']}|{row['h1']}|{row['h2']}".encode()).hexdigest()[:20]


def materialized(
    name: str,
    source: DataFrame,
    id_columns: Sequence[str],
    build: Callable[[DataFrame], DataFrame],
    salt: str = "",
) -> DataFrame:
    """``build(source)`` as a Parquet table, written once per input version.

    The version is a digest of the input files' metadata (paths, lengths,
    modification times); an input without files falls back to a digest of
    ``id_columns``. ``salt`` distinguishes versions of the build logic. Each write goes to a
    fresh folder and is published by a marker table, so a reader never sees a
    half-written table.
    """
    spark = source.sparkSession
    version = files_fingerprint(source) or fingerprint(source, id_columns)
    base = workspace.stable_dir(spark, "tables", name, f"{salt}{version}")
    marker = f"{base}/_current"
    try:
        (current,) = spark.read.parquet(marker).select("path").first()
        return spark.read.parquet(current)
    except (AnalysisException, TypeError, ValueError):
        pass
    path = f"{base}/v-{uuid.uuid4().hex[:12]}"
    build(source).write.parquet(path)
    spark.createDataFrame([(path,)], "path string").write.mode("append").parquet(marker)
    return spark.read.parquet(path)
