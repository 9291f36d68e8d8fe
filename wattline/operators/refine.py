"""Refine raw messages into the silver and gold tables.

The steps are plain DataFrame transformations, shared by the batch job and by
each micro-batch of the streaming job:

    parse_records   message bytes -> typed envelope and payload fields
    drop_missing_keys / fill_measures / earliest_per_key -> silver
    enrich_gold     silver -> gold (five indicators, then a zero fill)

Scale notes. Parsing is one ``from_json`` per message, executed map-side.
The only shuffle on the silver path is the dedup aggregate keyed by
(country, year, event_type, related_id); it takes a map-side partial ``min``
of the record struct, so repeated deliveries collapse before the shuffle.
The key includes year, event type and related id, so even an area that holds
a large share of all messages ("World") spreads over many keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.indicators import INDICATORS, indicator_columns, zero_if_missing
from wattline.functions.messages import (
    ENVELOPE_TEXT_SCHEMA,
    FILLED_MEASURES,
    MEASURES,
    PAYLOAD_FIELDS,
    decode_utf8,
    envelope_schema,
    is_object,
    json_int,
    json_string,
    key_int,
    key_text,
    lenient_double,
    parse_envelope,
    payload_text,
)

# A record of the topic is identified by its partition and offset; copies of a
# record share both.
RECORD_ID = ("msg_partition", "msg_offset")

# Arrival order: the earliest record of a key is the one that wins.
ARRIVAL_ORDER = ("publish_time", "msg_partition", "msg_offset")

# The dedup key of silver. Nulls compare equal; text is compared exactly.
EVENT_KEY = ("country", "year", "event_type", "related_id")

# What figures are about. The newest record about it wins: by its own clock,
# compared as text, and then by arrival.
FIGURE_KEY = ("country", "year")
NEWEST_ORDER = ("event_timestamp", *ARRIVAL_ORDER)

ENVELOPE_FIELDS = ("event_timestamp", "user_id", "event_type", "related_id")

FLAT_COLUMNS = (*RECORD_ID, "publish_time", *ENVELOPE_FIELDS, *PAYLOAD_FIELDS)

SILVER_COLUMNS = (*ENVELOPE_FIELDS, *PAYLOAD_FIELDS, "ingestion_time")

GOLD_COLUMNS = (*SILVER_COLUMNS, *INDICATORS)

_INT_COLUMNS = ("user_id", "related_id", "year")


def parse_records(messages: DataFrame, value_col: str = "value", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Decode and parse every message, keeping the record id and arrival time.

    Adds ``raw_message`` (the decoded text) and ``is_object`` (whether the text
    is a JSON object) next to the flat typed fields. No row is dropped.
    ``measures`` names the numbers to read from the payload.
    """
    keep = [c for c in messages.columns if c != value_col]
    decoded = messages.select(*keep, decode_utf8(value_col).alias("raw_message"))
    return parse_text(decoded, measures=measures)


def parse_text(decoded: DataFrame, text_col: str = "raw_message", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse already-decoded message text (bronze rows) into the flat typed fields."""
    keep = [c for c in decoded.columns if c != text_col]
    # The single-element explode is a barrier: filters on parsed fields stay
    # above it, so Catalyst cannot inline (and repeat) the parse inside them.
    parsed = decoded.select("*", F.explode(F.array(parse_envelope(text_col, envelope_schema(measures)))).alias("_env"))
    # Only what failed is parsed again: its envelope stands even if ``data`` is text or a list.
    again = F.when(~is_object(F.col("_env")), parse_envelope(text_col, ENVELOPE_TEXT_SCHEMA))
    parsed = parsed.select("*", F.explode(F.array(again)).alias("_bare"))
    env, bare = F.col("_env"), F.col("_bare")
    whole = is_object(env)
    ok = whole | F.coalesce(is_object(bare), F.lit(False))
    fields: dict[str, Column] = {
        "event_timestamp": json_string(F.when(whole, env["timestamp"]).otherwise(bare["timestamp"])),
        "user_id": json_int(F.when(whole, env["user_id"]).otherwise(bare["user_id"])),
        "event_type": json_string(F.when(whole, env["event_type"]).otherwise(bare["event_type"])),
        "related_id": json_int(F.when(whole, env["related_id"]).otherwise(bare["related_id"])),
        "country": F.when(whole, key_text(env["data"]["country"])),
        "year": F.when(whole, key_int(env["data"]["year"])),
    }
    fields.update({m: F.when(whole, lenient_double(payload_text(env["data"][m]))) for m in measures})
    return parsed.select(
        *keep,
        *[F.when(ok, col).alias(name) for name, col in fields.items()],
        F.col(text_col).alias("raw_message"),
        F.coalesce(ok, F.lit(False)).alias("is_object"),
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset): copies of a record count once."""
    return df.dropDuplicates(list(RECORD_ID))


def flatten_messages(messages: DataFrame) -> DataFrame:
    """The fourteen typed silver fields of each distinct record, nothing dropped."""
    return distinct_records(parse_records(messages).select(*FLAT_COLUMNS))


def drop_missing_keys(flat: DataFrame, keys: Sequence[str] = ("country", "year")) -> DataFrame:
    """Keep rows whose key fields are all present ("0" and 0 are present)."""
    return flat.na.drop(how="any", subset=list(keys))


def fill_measures(df: DataFrame, columns: Sequence[str] = FILLED_MEASURES, value: float = 0.0) -> DataFrame:
    """Set NULL or NaN to ``value`` in the given double columns only."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(value)), F.lit(value)) for c in columns})


def earliest_per_key(
    df: DataFrame, keys: Sequence[str] = EVENT_KEY, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """One row per key: the row that comes first in ``order``.

    An aggregate of ``min(struct(order..., rest...))``: partial mins are taken
    map-side, so only one candidate per key and task is shuffled.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in (*order, *rest)]).select(*df.columns)


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes last in ``order``, missing values first."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    out = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_last"))
    return out.select(*keys, "_last.*").select(*df.columns)


def newest_measures(messages: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``measures`` of each country's and year's newest record, whichever the panel has; missing ones are 0."""
    parsed = parse_records(messages, measures=measures).select(*FIGURE_KEY, *NEWEST_ORDER, *measures)
    newest = newest_per_key(drop_missing_keys(parsed), FIGURE_KEY, NEWEST_ORDER)
    return fill_measures(newest, measures).select(*FIGURE_KEY, *measures)


def admitted_records(messages: DataFrame) -> DataFrame:
    """Records that silver accepts, before the dedup: parsed, keyed and filled."""
    return admit(parse_records(messages))


def admit(parsed: DataFrame) -> DataFrame:
    """Parsed records with both keys present and seven measures zero-filled."""
    return fill_measures(drop_missing_keys(parsed.select(*FLAT_COLUMNS)))


def to_silver(admitted: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Deduplicate admitted records (earliest wins) into silver's 15 columns."""
    survivors = earliest_per_key(admitted)
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return survivors.withColumn("ingestion_time", stamp).select(*SILVER_COLUMNS)


def silver_from_messages(messages: DataFrame) -> DataFrame:
    """Batch silver over a whole message table."""
    return to_silver(admitted_records(messages))


def raw_indicators(silver: DataFrame) -> DataFrame:
    """Silver plus the five indicators, NULL where a divisor is zero."""
    return silver.withColumns(indicator_columns())


def enrich_gold(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Gold: silver plus indicators, then every missing or NaN number set to 0.

    ``keep`` names extra columns of ``silver`` to carry through unchanged.
    """
    enriched = raw_indicators(silver)
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in _INT_COLUMNS}
    fills.update({c: zero_if_missing(F.col(c)) for c in (*MEASURES, *INDICATORS)})
    return enriched.withColumns(fills).select(*GOLD_COLUMNS, *keep)


def gold_from_messages(messages: DataFrame) -> DataFrame:
    """Batch gold over a whole message table."""
    return enrich_gold(silver_from_messages(messages))


def dedup_summary(admitted: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Per key: the surviving record and how many distinct records carried it.

    ``admitted`` must hold one row per distinct record.
    """
    agg = admitted.groupBy(*keys).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("_first"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return agg.select(
        *keys,
        F.col("_first.msg_partition").alias("msg_partition"),
        F.col("_first.msg_offset").alias("msg_offset"),
        "n_records",
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Distinct records silver drops, with the first reason that applies."""
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("country").isNull(), F.lit("missing_country"))
        .when(F.col("year").isNull(), F.lit("missing_year"))
    )
    flagged = parsed.select(*RECORD_ID, "publish_time", reason.alias("reason"), "raw_message")
    return distinct_records(flagged.where(F.col("reason").isNotNull()))
