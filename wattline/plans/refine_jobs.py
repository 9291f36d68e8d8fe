"""Batch jobs over the message topic: parsing, validation, dedup and gold.

Each job takes the Spark session and the folder holding the input tables and
returns a lazy DataFrame. The streaming job (``wattline.streaming``) runs the
same transformations per micro-batch; these batch forms serve profiling,
backfills and the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.messages import (
    ENVELOPE_LEAVES_SCHEMA,
    ENVELOPE_TEXT_SCHEMA,
    PAYLOAD_FIELDS,
    data_json,
    decode_utf8,
    is_object,
    json_int,
    json_string,
    parse_envelope,
    quote_nan,
    quote_numbers,
    written_text,
)
from wattline.operators import refine
from wattline.sources import tables, workspace
from wattline.sources.materialize import materialized

# Version of the refine logic behind materialized gold tables.
GOLD_LOGIC = "refine-2"


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the whole topic, refined in batch once per version of the topic.

    The table is written under the shared checkpoint folder and scanned by
    every later job over the same topic (see ``wattline.sources.materialize``).
    """
    raw = tables.read_table(spark, tables_dir, tables.MESSAGES)
    return materialized(
        "gold",
        raw,
        ("msg_partition", "msg_offset", "publish_time"),
        lambda m: refine.gold_from_messages(tables.spread(m)),
        salt=GOLD_LOGIC,
    )


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over the whole topic, computed in batch."""
    return refine.silver_from_messages(tables.messages(spark, tables_dir))


def envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's envelope, parsed leniently; data kept as JSON text."""
    msgs = tables.messages(spark, tables_dir)
    text = msgs.select("msg_partition", "msg_offset", decode_utf8("value").alias("raw"))
    parsed = parse_envelope(quote_nan(F.col("raw")), ENVELOPE_TEXT_SCHEMA)
    env = text.select("msg_partition", "msg_offset", F.explode(F.array(parsed)).alias("e"))
    ok = is_object(F.col("e"))
    out = env.select(
        "msg_partition",
        "msg_offset",
        F.when(ok, json_string(F.col("e.timestamp"))).alias("event_timestamp"),
        F.when(ok, json_int(F.col("e.user_id"))).alias("user_id"),
        F.when(ok, json_string(F.col("e.event_type"))).alias("event_type"),
        F.when(ok, json_int(F.col("e.related_id"))).alias("related_id"),
        F.when(ok, data_json(F.col("e.data"))).alias("data_json"),
    )
    return refine.distinct_records(out)


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten payload fields of each distinct record as text, numbers as written."""
    msgs = tables.messages(spark, tables_dir)
    parsed = parse_envelope(quote_numbers(decode_utf8("value")), ENVELOPE_LEAVES_SCHEMA)
    env = msgs.select("msg_partition", "msg_offset", F.explode(F.array(parsed)).alias("e"))
    ok = is_object(F.col("e"))
    cols = [F.when(ok, written_text(F.col("e.data")[f])).alias(f) for f in PAYLOAD_FIELDS]
    return refine.distinct_records(env.select("msg_partition", "msg_offset", *cols))


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payload year text with its lenient integer value."""
    from wattline.functions.messages import lenient_int

    years = payload_fields(spark, tables_dir).select(F.col("year").alias("year_text")).where(F.col("year_text").isNotNull())
    return years.distinct().select("year_text", lenient_int(F.col("year_text")).alias("year"))


def flatten_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed silver fields of every distinct record, nothing dropped."""
    return refine.flatten_messages(tables.messages(spark, tables_dir))


def drop_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose country and year are both present."""
    return refine.drop_missing_keys(flatten_messages(spark, tables_dir))


def fill_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records with seven measures zero-filled."""
    return refine.fill_measures(drop_missing_keys(spark, tables_dir))


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event key: the surviving record and how many distinct records carried the key."""
    return refine.dedup_summary(fill_measures(spark, tables_dir))


def energy_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five indicators of each silver row before the zero fill."""
    enriched = refine.raw_indicators(silver(spark, tables_dir))
    return enriched.select(*refine.EVENT_KEY, "renewable_ratio", "fossil_ratio", "gdp_per_capita",
                           "energy_efficiency_score", "carbon_risk_score")


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the refine job drops, with the reason, written to a quarantine table."""
    parsed = refine.parse_records(tables.messages(spark, tables_dir))
    rejected = refine.rejected_records(parsed)
    path = workspace.new_run_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of bronze (every record), silver and gold (the same rows as silver)."""
    msgs = tables.messages(spark, tables_dir)
    bronze = msgs.agg(F.count(F.lit(1)).alias("n")).select(F.lit("bronze").alias("layer"), "n")
    silver_n = refine.silver_from_messages(msgs).agg(F.count(F.lit(1)).alias("n"))
    # Gold is a projection of silver: the same rows, so the same count.
    both = silver_n.select(F.inline(F.array(
        F.struct(F.lit("silver").alias("layer"), F.col("n")),
        F.struct(F.lit("gold").alias("layer"), F.col("n")),
    )))
    return bronze.unionByName(both).select("layer", F.col("n").cast("bigint").alias("n_rows"))
