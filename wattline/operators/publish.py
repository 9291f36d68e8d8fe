"""Publishing the source panel as event messages, and reconciling the topic.

The publisher fills missing cells with 0 (missing text becomes the JSON number
0, as a zero-filling producer writes it), wraps each panel row in the event
envelope and encodes it as JSON text, all with built-in expressions. The
envelope's user, event type and related id are drawn from a hash of the row's
content, so republishing the same row yields the same message key and the
refine job's dedup catches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.messages import MEASURES, clock_text, json_encode

# The three event types of the envelope.
EVENT_TYPES = ("consumption_update", "production_report", "emissions_log")

# Ten panel fields the refine job reads, as the panel scan returns them.
PANEL_FIELDS = ("country", "year", *MEASURES)

# The panel's measures, all doubles.
PANEL_MEASURES = (
    "population gdp biofuel_electricity carbon_intensity_elec coal_electricity electricity_generation "
    "energy_per_capita energy_per_gdp fossil_electricity fossil_share_elec gas_electricity "
    "greenhouse_gas_emissions hydro_electricity net_elec_imports nuclear_electricity oil_electricity "
    "other_renewable_electricity primary_energy_consumption renewables_electricity renewables_share_elec "
    "solar_electricity wind_electricity"
).split()

# All columns of a panel edition.
PANEL_SCHEMA = "country string, year bigint, iso_code string, " + ", ".join(f"{m} double" for m in PANEL_MEASURES)


def panel_fields(panel: DataFrame) -> DataFrame:
    """The ten fields the refine job uses, typed; nothing filled or dropped."""
    cols = [F.col("country").cast("string").alias("country"), F.col("year").cast("int").alias("year")]
    cols += [F.col(m).cast("double").alias(m) for m in MEASURES]
    return panel.select(*cols)


def zero_fill(panel: DataFrame, text: bool = True) -> DataFrame:
    """Every missing cell becomes zero: 0.0, 0, or the text "0". Idempotent.

    With ``text=False`` text cells are left missing (the publisher writes them
    as the JSON number 0).
    """
    cols = []
    for f in panel.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit("0")) if text else c
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).cast(f.dataType)
        elif isinstance(f.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0)).cast(f.dataType)
        cols.append(c.alias(f.name))
    return panel.select(*cols)


def split_contradictions(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose country and year have one version only, and all others; missing cells must be filled."""
    keys = ["country", "year"]
    rest = F.struct(*[c for c in panel.columns if c not in keys])
    versions = panel.groupBy(*keys).agg(F.min(rest).alias("first"), F.max(rest).alias("last"))
    split = versions.where("first != last").select(*keys)
    return panel.join(split, keys, "left_anti").select(panel.columns), panel.join(split, keys, "left_semi").select(panel.columns)


def changed_rows(panel: DataFrame, newest: DataFrame) -> DataFrame:
    """Panel rows that differ from the topic's ``newest`` figures, or that the topic lacks.

    Both sides hold one row per country and year, with missing cells filled. Adds
    ``status`` ('new' or 'changed') and ``n_changed``, the number of measures that
    differ, which is missing for new rows.
    """
    known = newest.select(
        F.col("country"), F.col("year").cast("bigint").alias("year"), F.struct(*PANEL_MEASURES).alias("_known")
    )
    differing = sum((F.col(m) != F.col("_known")[m]).cast("int") for m in PANEL_MEASURES)
    compared = panel.join(known, ["country", "year"], "left").withColumn("n_changed", differing)
    status = F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("changed"))
    return compared.where("n_changed IS NULL OR n_changed > 0").select(*panel.columns, status.alias("status"), "n_changed")


def _content_hash(names: Sequence[str], salt: int) -> Column:
    return F.xxhash64(F.lit(salt), *names)


def wrap_envelope(panel: DataFrame, clock: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Wrap each panel row in the envelope and encode it as JSON.

    Returns country, year, event_timestamp, user_id (1000-9999), event_type,
    related_id (100-999) and ``message``, the JSON text. Text cells that are
    still missing are written as the JSON number 0. Columns in ``keep`` stay
    out of the message and follow it in the result.
    """
    fields = [f for f in panel.schema.fields if f.name not in keep]
    names = [f.name for f in fields]
    user_id = (F.lit(1000) + F.pmod(_content_hash(names, 1), F.lit(9000))).cast("int")
    kind = F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]), (F.pmod(_content_hash(names, 2), F.lit(3)) + 1).cast("int"))
    related = (F.lit(100) + F.pmod(_content_hash(names, 3), F.lit(900))).cast("int")
    data = F.struct(*names)
    env = panel.select(
        "country",
        "year",
        clock_text(clock).alias("event_timestamp"),
        user_id.alias("user_id"),
        kind.alias("event_type"),
        related.alias("related_id"),
        data.alias("data"),
        *keep,
    )
    message = json_encode(
        F.struct(
            F.col("event_timestamp").alias("timestamp"),
            "user_id",
            "event_type",
            "related_id",
            "data",
        )
    )
    # A missing text cell is written as the number 0, as a zero-filling producer does.
    for f in fields:
        if isinstance(f.dataType, T.StringType):
            message = F.regexp_replace(message, '([{,])"' + f.name + '":null', '$1"' + f.name + '":0')
    return env.select("country", "year", "event_timestamp", "user_id", "event_type", "related_id", message.alias("message"), *keep)


def as_topic_records(messages: DataFrame, publish_time: Column | None = None) -> DataFrame:
    """Messages in the topic's record layout: msg_offset, msg_partition, publish_time, value.

    A folder target has no broker to assign offsets, so the partition is the
    writing task and the offset a per-task sequence that starts from the clock:
    unique per record, and rising from one publication to the next.
    """
    stamp = publish_time if publish_time is not None else F.current_timestamp()
    seq = F.monotonically_increasing_id()
    return messages.select(
        (F.unix_millis(F.current_timestamp()) * F.lit(1 << 22) + seq % F.lit(1 << 33)).alias("msg_offset"),
        F.spark_partition_id().alias("msg_partition"),
        stamp.alias("publish_time"),
        F.encode(F.col("message"), "UTF-8").alias("value"),
    )


def reconcile(panel: DataFrame, kept: DataFrame) -> DataFrame:
    """Per (country, year): panel rows against received records and distinct event keys.

    ``kept`` holds one row per distinct record that has both keys. Both sides
    are aggregated first (map-side partial counts), then full-outer joined on
    the pair, so the join sees one row per pair and side.
    """
    p = (
        panel.select(F.col("country").cast("string").alias("country"), F.col("year").cast("int").alias("year"))
        .where(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.count(F.lit(1)).alias("n_panel_rows"))
    )
    m = kept.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.struct("event_type", "related_id")).alias("n_keys"),
    )
    joined = p.join(m, ["country", "year"], "full")
    return joined.select(
        "country",
        "year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_panel_rows", "n_messages", "n_keys")],
    )
