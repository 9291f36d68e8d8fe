"""Jobs on the publishing side: panel scans, the zero fill, the envelope, the publisher.

The publisher is a batch Spark job: every panel row becomes one message,
written in parallel to the topic (Kafka) or to a landing folder in the
topic's record layout, which the streaming job can consume.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattline.operators import publish, refine
from wattline.sources import tables, topic, workspace

log = logging.getLogger(__name__)


def panel_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten panel fields the refine job uses, typed, nothing filled or dropped."""
    return publish.panel_fields(tables.panel(spark, tables_dir))


def panel_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel column with missing cells replaced by zero."""
    return publish.zero_fill(tables.panel(spark, tables_dir))


def envelope_wrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zero-filled panel row wrapped in the event envelope as JSON text."""
    return publish.wrap_envelope(publish.zero_fill(tables.panel(spark, tables_dir)))


def publish_panel(spark: SparkSession, panel: DataFrame, target: str, fmt: str = "parquet",
                  options: dict | None = None) -> int:
    """Publish one message per panel row and return how many were written.

    Missing numbers are written as 0 and missing text as the JSON number 0.

    The count is an ``Observation`` on the write itself, so the panel is read
    once and the figure is exactly what the write job saw.
    """
    messages = publish.wrap_envelope(publish.zero_fill(panel, text=False))
    seen = Observation("published")
    records = publish.as_topic_records(messages).observe(seen, F.count(F.lit(1)).alias("n"))
    topic.publish(records, target, fmt, options)
    return int(seen.get["n"])


def publish_panel_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the whole panel to a fresh landing folder; return the messages and the count."""
    target = workspace.new_run_dir(spark, "landing")
    n = publish_panel(spark, tables.panel(spark, tables_dir), target)
    written = topic.read_batch(spark, target)
    return written.select(
        F.col("value").cast("string").alias("message"), F.lit(n).cast("bigint").alias("n_published")
    )


def publish_changes(spark: SparkSession, panel: DataFrame, records: DataFrame, folder: str, target: str) -> tuple[DataFrame, int]:
    """Publish only the panel rows that are new or differ from the newest figures among ``records``.

    Repeated rows count once. Rows that contradict each other about a country and year go
    to ``folder``/quarantine instead. Returns what was published (country, year, status,
    n_changed and message), which is also written to ``folder``, and the number of messages.
    """
    sound, contradictory = publish.split_contradictions(publish.zero_fill(panel))
    contradictory.write.parquet(f"{folder}/quarantine")
    newest = refine.newest_measures(records, publish.PANEL_MEASURES)
    changed = publish.changed_rows(sound.dropDuplicates(["country", "year"]), newest)
    # Filled text is written as the number 0 again, like in every message.
    text = {c: F.nullif(F.col(c), F.lit("0")) for c in ("country", "iso_code")}
    messages = publish.wrap_envelope(changed.withColumns(text), keep=("status", "n_changed"))
    country = F.coalesce("country", F.lit("0")).alias("country")
    # The messages carry the clock, so they are written once and published from there.
    messages.select(country, "year", "status", "n_changed", "message").write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    seen = Observation("published")
    topic.publish(publish.as_topic_records(changes).observe(seen, F.count(F.lit(1)).alias("n")), target)
    return changes, int(seen.get["n"])


def panel_delta_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish what the panel has beyond the topic's newest figures to a fresh landing folder; return those rows."""
    folder = workspace.new_run_dir(spark, "changes")
    panel, records = tables.panel(spark, tables_dir), tables.messages(spark, tables_dir)
    changes, n = publish_changes(spark, panel, records, folder, f"{folder}/landing")
    log.info("published %d messages to %s/landing", n, folder)
    return changes


def published_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages a publish run sends: one per panel row."""
    return tables.panel(spark, tables_dir).agg(F.count(F.lit(1)).cast("bigint").alias("n_messages"))


def publish_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (country, year): panel rows, received records and distinct event keys."""
    kept = refine.drop_missing_keys(refine.flatten_messages(tables.messages(spark, tables_dir)))
    return publish.reconcile(tables.panel(spark, tables_dir), kept)
