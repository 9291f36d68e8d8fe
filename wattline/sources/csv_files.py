"""CSV at the edges: the source panel as delivered, and exports for the dashboard.

Writes quote text that holds commas, quotes or line breaks (quotes are
doubled, as in RFC 4180) and keep leading and trailing spaces, so that text
reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}

_WRITE = {
    **_COMMON,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# An empty cell is missing and "" is empty text, so no text may stand for a missing value.
_READ = {**_COMMON, "nullValue": "\x00", "multiLine": "true", "mode": "PERMISSIVE",
         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV with a header; with no schema, types are inferred (one extra pass)."""
    reader = spark.read.options(**_READ)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header and no index column; ``path`` must not exist."""
    df.write.options(**_WRITE).mode("errorifexists").csv(path)
