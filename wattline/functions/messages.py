"""Column expressions that decode and parse event messages.

A message is UTF-8 JSON text: an envelope of four fields plus ``data``, one
row of the source panel. Parsing is lenient: malformed JSON or a mistyped
field gives NULL, never an error, whatever the session's ANSI setting.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The panel fields the refine job reads from ``data``, in silver order.
PAYLOAD_FIELDS = (
    "country",
    "year",
    "population",
    "gdp",
    "energy_per_capita",
    "energy_per_gdp",
    "electricity_generation",
    "renewables_electricity",
    "fossil_electricity",
    "carbon_intensity_elec",
)

# The eight measures among them, all doubles in silver.
MEASURES = PAYLOAD_FIELDS[2:]

# The seven measures zero-filled in silver; energy_per_gdp is left missing.
FILLED_MEASURES = tuple(m for m in MEASURES if m != "energy_per_gdp")

# Payload leaves are typed after parsing, so that numbers in quotes and bare NaN
# tokens are handled by one rule. The keys keep their JSON type: only text and
# numbers count as a country or a year.
_KEYS = PAYLOAD_FIELDS[:2]


def _payload_schema(measures: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.VariantType()) for k in _KEYS] + [T.StructField(m, T.StringType()) for m in measures])


PAYLOAD_SCHEMA = _payload_schema(MEASURES)

# The payload with every leaf as text.
PAYLOAD_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])

# Name of the field that receives the text of a value that is not a JSON object.
CORRUPT = "_corrupt_record"

# The envelope as the refine job reads it. A value that is not a JSON object
# (junk, empty, truncated) fills the corrupt-record field, and so does one whose
# ``data`` is text or a list. Fields keep their JSON type, which tells 12 from "12".
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.VariantType()),
        T.StructField("user_id", T.VariantType()),
        T.StructField("event_type", T.VariantType()),
        T.StructField("related_id", T.VariantType()),
        T.StructField("data", PAYLOAD_SCHEMA),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


def _with_data(kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("data", kind) if f.name == "data" else f for f in ENVELOPE_SCHEMA.fields])


def envelope_schema(measures: Sequence[str]) -> T.StructType:
    """The envelope with other measures of the panel in ``data`` than those of silver."""
    return _with_data(_payload_schema(measures))


# The same envelope with ``data`` kept as JSON text, and with its leaves as text.
ENVELOPE_TEXT_SCHEMA = _with_data(T.StringType())
ENVELOPE_LEAVES_SCHEMA = _with_data(PAYLOAD_TEXT_SCHEMA)

# Put before a token that had no quotes when it is quoted to keep its exact text.
_BARE = "\ufdd0"

# What stands before a bare token: other characters and whole strings, from the last match on.
_SKIPPED = r'\G((?:[^"%s]++|"(?:[^"\\]++|\\.)*+"%s)*+)'

# Spark's JSON reader writes a bare NaN token back out as the quoted text "NaN".
_QUOTED_NAN = '"NaN"'

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "columnNameOfCorruptRecord": CORRUPT}


# Clock text of the envelope's timestamp, as the producer writes it.
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def clock_text(clock: Column | None = None) -> Column:
    """Wall-clock text of the envelope: 'YYYY-MM-DD HH:MM:SS.ffffff' (now, unless given)."""
    stamp = clock if clock is not None else F.current_timestamp()
    return F.date_format(stamp, CLOCK_FORMAT)


def json_encode(record: Column) -> Column:
    """A struct as JSON text, NULL fields written out as null."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def decode_utf8(value: Column | str) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def parse_envelope(text: Column | str, schema: T.StructType = ENVELOPE_SCHEMA) -> Column:
    """Parse message text into the envelope struct.

    Use :func:`is_object` on the result to tell a JSON object from junk.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(text, schema, _JSON_OPTIONS)


def quote_nan(text: Column) -> Column:
    """JSON text with bare NaN tokens quoted and marked, so that they differ from the text "NaN"."""
    marked = F.regexp_replace(text, _SKIPPED % ("N", "|N(?!aN)") + "NaN", f'$1"{_BARE}NaN"')
    return F.when(F.contains(text, F.lit("NaN")), marked).otherwise(text)


def quote_numbers(text: Column) -> Column:
    """JSON text with bare NaN tokens and numbers quoted and marked, which keeps numbers as they are written."""
    return F.regexp_replace(quote_nan(text), _SKIPPED % ("0-9-", "") + r"(-?[0-9][0-9.eE+\-]*+)", f'$1"{_BARE}$2"')


def is_object(envelope: Column) -> Column:
    """Whether the parsed text was a JSON object (false for junk, empty or truncated text)."""
    return envelope.isNotNull() & envelope[CORRUPT].isNull()


def json_int(value: Column) -> Column:
    """An integer field: a JSON integer as int; anything else, such as a number in quotes, NULL."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def json_string(value: Column) -> Column:
    """A text field: the content of a JSON string; anything else, such as a number or a list, NULL."""
    text = F.try_variant_get(value, "$", "string")
    return F.when((F.schema_of_variant(value) == "STRING") & ~F.startswith(text, F.lit(_BARE)), text)


def key_text(value: Column) -> Column:
    """A payload key: the content of a JSON string or the text of a number; anything else, such as true, NULL."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    number = kind.isin("BIGINT", "DOUBLE") | F.startswith(kind, F.lit("DECIMAL"))
    return F.when((kind == "STRING") | (number & (text != "NaN")), text)


def key_int(value: Column) -> Column:
    """The integer part of a number, or of decimal text by :func:`lenient_int`."""
    whole = F.when(F.schema_of_variant(value) == "DOUBLE", F.try_variant_get(value, "$", "decimal(38, 0)"))
    exact = F.try_variant_get(value, "$", "double")
    truncated = F.when(whole.isNotNull(), F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact)).try_cast("int"))
    return F.coalesce(truncated, lenient_int(key_text(value)))


def payload_text(leaf: Column) -> Column:
    """A payload leaf read as text, with a bare NaN token made missing."""
    return F.when(leaf != F.lit(_QUOTED_NAN), leaf)


def written_text(leaf: Column) -> Column:
    """A payload leaf of text that went through :func:`quote_numbers`: numbers as written, a bare NaN missing."""
    return F.when(leaf != F.lit(f"{_BARE}NaN"), F.replace(leaf, F.lit(_BARE), F.lit("")))


def data_json(data_text: Column) -> Column:
    """The envelope's data object as JSON text, with the tokens restored that :func:`quote_nan` has marked."""
    return F.replace(data_text, F.lit(f'"{_BARE}NaN"'), F.lit("NaN"))


def lenient_int(text: Column) -> Column:
    """Integer part of decimal text: "1995", "1995.0" and " 1995.4 " give 1995.

    Anything else ("", "abc", "2e3", "NaN") and values outside the int range
    give NULL. The result does not depend on the ANSI setting.
    """
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$", 1)
    return F.when(digits != F.lit(""), digits).try_cast("int")


def lenient_double(text: Column) -> Column:
    """Decimal or exponent text as a double; junk, "12d", "Infinity", NaN and NULL give NULL."""
    return F.when(F.translate(text, "0123456789+-.eE ", "") == "", text.try_cast("double"))
