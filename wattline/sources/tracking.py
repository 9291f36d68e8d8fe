"""The run store written by training jobs: append-only Parquet tables.

``tracked_runs`` holds one row per training run and ``run_metrics`` the
metrics each run logged, in the same layout as the run-store tables the
dashboard reads, plus the id of the execution that wrote them. Appends never
rewrite earlier rows, so reruns add runs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources import workspace

RUN_COLUMNS = "run_id string, experiment_name string, run_name string, status string, " \
              "start_time timestamp, end_time timestamp, artifact_uri string, execution_id string"


def store_dir(spark: SparkSession) -> str:
    """The shared run store under the session's checkpoint folder."""
    return workspace.stable_dir(spark, "run_store")


def new_run_id() -> str:
    """A 32-hex-digit run id."""
    return uuid.uuid4().hex


def log_runs(spark: SparkSession, runs: list[tuple], execution_id: str, store: str | None = None) -> None:
    """Append finished runs: (run_id, experiment, run_name, status, start, end, artifact_uri)."""
    store = store or store_dir(spark)
    rows = [(*r, execution_id) for r in runs]
    spark.createDataFrame(rows, RUN_COLUMNS).write.mode("append").parquet(f"{store}/tracked_runs")


def log_metrics(metrics: DataFrame, execution_id: str, store: str) -> None:
    """Append (run_id, metric_key, value) rows with step 0 and the logging time."""
    metrics.select(
        "run_id",
        "metric_key",
        "value",
        F.lit(0).cast("bigint").alias("step"),
        F.current_timestamp().alias("logged_at"),
        F.lit(execution_id).alias("execution_id"),
    ).write.mode("append").parquet(f"{store}/run_metrics")


def read_metrics(spark: SparkSession, store: str, execution_id: str | None = None) -> DataFrame:
    """The metric log, or the rows one execution appended."""
    df = spark.read.parquet(f"{store}/run_metrics")
    return df if execution_id is None else df.where(F.col("execution_id") == execution_id)


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
