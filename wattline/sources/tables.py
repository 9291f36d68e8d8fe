"""Readers of the input tables, one Parquet dataset per table in a folder.

Callers pass the folder; nothing here names a fixed location. Reads are lazy,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "energy_messages"
PANEL = "energy_panel"
TRACKED_RUNS = "tracked_runs"
RUN_METRICS = "run_metrics"
PREDICTION_LOG = "prediction_log"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch-read one named table."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer partitions.

    JSON parsing is CPU-bound per record. A large input already scans as many
    more partitions than cores, and is returned unchanged (no shuffle); a small
    file stored as a single row group would otherwise be parsed by one task.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # a remote (Connect) session has no RDD view; leave the plan as is
        return df
    return df.repartition(want) if have < want else df


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic as a table: msg_offset, msg_partition, publish_time, value.

    Spread over the cores when the scan is narrower than the cluster (see
    :func:`spread`), since every consumer parses each message.
    """
    return spread(read_table(spark, tables_dir, MESSAGES))


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source panel, one row per area and year."""
    return read_table(spark, tables_dir, PANEL)


def tracked_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run store: one row per model-training run."""
    return read_table(spark, tables_dir, TRACKED_RUNS)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics logged by runs."""
    return read_table(spark, tables_dir, RUN_METRICS)


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-set predictions written by finished runs."""
    return read_table(spark, tables_dir, PREDICTION_LOG)
