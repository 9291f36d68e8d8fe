"""The newest figures of every country and year, kept current as messages arrive.

Silver admits the first record of an event and gold never changes a row, so revised
figures do not reach them. This table takes them up: of all records about a country and
year it holds the newest, whatever order they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattline.operators import refine
from wattline.streaming import medallion
from wattline.streaming.keyed_table import KeyedTable
from wattline.streaming.medallion import Layout

KEYS, NEWEST = refine.FIGURE_KEY, refine.NEWEST_ORDER

COLUMNS = (*KEYS, "event_timestamp", *refine.MEASURES, *refine.INDICATORS)

_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("publish_time", T.TimestampType()),
        *[f for f in medallion.SILVER_SCHEMA.fields if f.name not in ("ingestion_time", "micro_batch")],
    ]
)


def _table(layout: Layout, rows_per_folder: int) -> KeyedTable:
    return KeyedTable(layout.path("figures"), _SCHEMA, KEYS, rows_per_folder)


class FiguresMerge:
    """foreachBatch body: add the records of a bronze micro-batch that are newer than what the table holds."""

    def __init__(self, layout: Layout, rows_per_folder: int):
        self.table = _table(layout, rows_per_folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrived = refine.newest_per_key(refine.admit(refine.parse_text(batch.drop("ingestion_time"))), KEYS, NEWEST)
        arrived = arrived.select(*_SCHEMA.names).persist()
        try:
            held = self.table.earlier(arrived, batch_id)
            # Of equal records the held one wins, so a redelivery adds nothing.
            both = arrived.withColumn("held", F.lit(False)).union(held.withColumn("held", F.lit(True)))
            self.table.add(refine.newest_per_key(both, KEYS, (*NEWEST, "held")).where("NOT held"), batch_id)
        finally:
            arrived.unpersist()


def start_figures(spark: SparkSession, layout: Layout, bounded: bool = True, files_per_batch: int | None = None,
                  rows_per_folder: int = 1_000_000) -> StreamingQuery:
    """Keep the table of newest figures in step with bronze."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else spark.readStream
    bronze = medallion.read_table_stream(reader, layout, layout.bronze, medallion.BRONZE_SCHEMA)
    merge = FiguresMerge(layout, rows_per_folder)
    writer = bronze.writeStream.foreachBatch(merge).option("checkpointLocation", layout.checkpoint("figures"))
    return (writer.trigger(availableNow=True) if bounded else writer).start()


def read_figures(spark: SparkSession, layout: Layout) -> DataFrame:
    """The newest figures with gold's indicators and zero fill, one row per country and year."""
    newest = refine.newest_per_key(_table(layout, 1).rows(spark), KEYS, NEWEST)
    return refine.enrich_gold(newest.withColumn("ingestion_time", F.lit(None).cast("timestamp"))).select(*COLUMNS)
