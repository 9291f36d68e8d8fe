"""Streaming jobs of (spark, tables_dir): run the medallion job over the topic table.

The topic table in ``tables_dir`` is consumed as a file stream. Each run gets
a fresh deployment folder (tables and checkpoints) under the session's
shared checkpoint folder and runs bounded (``availableNow``), so a job ends
once everything published so far is refined.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import dashboard, refine
from wattline.sources import csv_files, tables, topic, workspace
from wattline.streaming import deployment, figures, medallion, monitors
from wattline.streaming.medallion import Layout

# Default split point of the restart scenario.
RESTART_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _deploy(spark: SparkSession, job: str) -> Layout:
    return Layout(workspace.new_run_dir(spark, job))


def _source(tables_dir: str) -> tuple[str, dict]:
    """The topic table as a stream source: its folder, or its file via a name filter.

    In a remote store a pattern that only its name matches finds either.
    """
    path = tables.table_path(tables_dir, tables.MESSAGES)
    if "://" in path:
        folder, name = path.rsplit("/", 1)
        return f"{folder}/{{{name}}}", {}
    if os.path.isdir(path):
        return path, {}
    return os.path.dirname(path), {"pathGlobFilter": os.path.basename(path)}


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every record of the topic into bronze; return bronze."""
    layout = _deploy(spark, "bronze")
    source, options = _source(tables_dir)
    medallion.start_bronze(spark, source, layout, options=options).awaitTermination()
    return medallion.read_bronze(spark, layout)


def silver_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic through bronze into silver; return silver."""
    layout = _deploy(spark, "silver")
    source, options = _source(tables_dir)
    medallion.start_bronze(spark, source, layout, options=options).awaitTermination()
    medallion.start_silver(spark, layout).awaitTermination()
    return medallion.read_silver(spark, layout)


def gold_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic through bronze and silver into gold; return gold."""
    layout = _deploy(spark, "gold")
    source, options = _source(tables_dir)
    medallion.run_medallion(spark, source, layout, options=options)
    return medallion.read_gold(spark, layout)


def medallion_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole streaming job, console view included; return gold once all is processed."""
    layout = _deploy(spark, "medallion")
    source, options = _source(tables_dir)
    medallion.run_medallion(spark, source, layout, options=options, console=True)
    return medallion.read_gold(spark, layout)


def gold_console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print gold micro-batches to the console as the stream advances; return gold."""
    return medallion_stream(spark, tables_dir)


def layer_scan(spark: SparkSession, tables_dir: str, layer: str = "gold") -> DataFrame:
    """Run the streaming job over the topic, then batch-read one committed layer."""
    layout = _deploy(spark, "layers")
    source, options = _source(tables_dir)
    medallion.run_medallion(spark, source, layout, options=options)
    return medallion.read_layer(spark, layout, layer)


def medallion_restart(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = RESTART_CUTOFF) -> DataFrame:
    """Stop the job part way and resume it twice from its checkpoints; return gold.

    Records arrive in a landing folder in two drops split at ``cutoff`` by
    publish time. Run 1 refines the first drop, run 2 resumes after the
    second, run 3 resumes with nothing new. Bronze must then hold every
    record once, and run 3 must add nothing; otherwise this raises.
    """
    layout = _deploy(spark, "restart")
    landing = layout.path("landing")
    records = tables.messages(spark, tables_dir)
    stamp = F.lit(cutoff)
    topic.publish(records.where(F.col("publish_time") < stamp), landing)
    medallion.run_medallion(spark, landing, layout)
    topic.publish(records.where(F.col("publish_time") >= stamp), landing)
    medallion.run_medallion(spark, landing, layout)
    before = monitors.table_counts(spark, layout)
    medallion.run_medallion(spark, landing, layout)
    after = monitors.table_counts(spark, layout)
    n_records = records.count()
    if after != before:
        raise RuntimeError(f"a rerun with no new input changed the tables: {before} -> {after}")
    if after["bronze"] != n_records:
        raise RuntimeError(f"bronze holds {after['bronze']} rows for {n_records} records")
    return medallion.read_gold(spark, layout)


def streaming_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running row counts of the three layers, updated beside the stream."""
    layout = _deploy(spark, "counts")
    source, options = _source(tables_dir)
    start = [partial(monitors.start_layer_count, spark, layout, layer, False) for layer in ("bronze", "silver", "gold")]
    monitors.run_beside(layout, start, lambda: medallion.run_medallion(spark, source, layout, options=options), spark)
    return monitors.read_layer_counts(spark, layout)


def streaming_yearly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly mean carbon intensity, kept current beside the stream."""
    layout = _deploy(spark, "yearly_mean")
    source, options = _source(tables_dir)
    start = [partial(monitors.start_yearly_mean, spark, layout, False)]
    monitors.run_beside(layout, start, lambda: medallion.run_medallion(spark, source, layout, options=options), spark)
    return monitors.read_yearly_mean(spark, layout)


def gold_refresh(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = RESTART_CUTOFF) -> DataFrame:
    """How each year's rows and mean carbon intensity moved when one deployment took up the messages since ``cutoff``."""
    layout = _deploy(spark, "refresh")
    landing, records, stamp = layout.path("landing"), tables.messages(spark, tables_dir), F.lit(cutoff)
    topic.publish(records.where(F.col("publish_time") < stamp), landing)
    before = deployment.refresh(spark, landing, layout)
    topic.publish(records.where(F.col("publish_time") >= stamp), landing)
    after = deployment.refresh(spark, landing, layout)
    return deployment.compare(before, after)


def panel_edition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the panel as a CSV edition, load that file end to end, and return the figures it gives in gold."""
    layout = _deploy(spark, "edition")
    edition = layout.path("edition.csv")
    csv_files.write_csv(tables.panel(spark, tables_dir), edition)
    deployment.load_edition(spark, edition, layout)
    return medallion.read_gold(spark, layout).select("country", "year", *refine.MEASURES, *refine.INDICATORS)


def current_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's and year's newest figures, revisions included, after streaming the topic."""
    layout = _deploy(spark, "figures")
    source, options = _source(tables_dir)
    medallion.start_bronze(spark, source, layout, options=options).awaitTermination()
    figures.start_figures(spark, layout).awaitTermination()
    return figures.read_figures(spark, layout)


def carbon_risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by carbon risk within each year, over the newest figures."""
    return dashboard.carbon_risk_ranking(current_figures(spark, tables_dir))
