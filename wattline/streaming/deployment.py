"""Work on one lasting deployment: take up what is new, refresh the dashboard, load new panel editions.

The layers' checkpoints remember which messages are refined, and the yearly monitor keeps
sums for each partition of gold. A refresh therefore refines and sums up only what has
arrived since the last one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import publish
from wattline.plans.publishing import publish_panel
from wattline.sources import csv_files
from wattline.streaming import medallion, monitors
from wattline.streaming.medallion import Layout


def refresh(spark: SparkSession, source: str, layout: Layout, options: dict | None = None) -> DataFrame:
    """Refine the new messages of ``source``, export gold as CSV, and return each year's rows (``n``) and ``mean``.

    The result is written down, so later refreshes don't change it.
    """
    medallion.run_medallion(spark, source, layout, options=options)
    monitors.run_yearly_mean(spark, layout)
    run = layout.path("refreshes", uuid.uuid4().hex)
    csv_files.write_csv(medallion.read_gold(spark, layout), f"{run}/gold-csv")
    monitors.read_yearly_totals(spark, layout).write.parquet(f"{run}/years")
    return spark.read.parquet(f"{run}/years")


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each year's rows and mean carbon intensity at two refreshes."""
    old = before.select("year", F.col("n").alias("n_before"), F.col("mean").alias("mean_before"))
    new = after.select("year", F.col("n").alias("n_after"), F.col("mean").alias("mean_after"))
    return new.join(old, "year", "left").select(
        "year", F.coalesce("n_before", F.lit(0)).alias("n_before"), "n_after", "mean_before", "mean_after"
    )


def load_edition(spark: SparkSession, path: str, layout: Layout) -> int:
    """Publish a CSV edition of the panel into the deployment's topic, refine it, and return the number of messages.

    Rows that contradict each other about a country and year are all put aside in the
    ``quarantine`` table. Equal rows become equal events, so neither repeated lines nor
    loading the file again adds a row to gold.
    """
    panel = csv_files.read_csv(spark, path, publish.PANEL_SCHEMA)
    text = [f.name for f in panel.schema.fields if f.dataType.simpleString() == "string"]
    panel = publish.zero_fill(panel.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text}))
    sound, contradictory = publish.split_contradictions(panel)
    load = uuid.uuid4().hex
    contradictory.write.parquet(layout.path("quarantine", f"load={load}"))
    n = publish_panel(spark, sound, layout.path("topic"))
    medallion.run_medallion(spark, layout.path("topic"), layout)
    return n
