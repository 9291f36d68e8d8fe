"""The streaming medallion job: topic -> bronze -> silver -> gold, plus a console view.

Each layer is its own streaming query with its own checkpoint, and each layer
reads the layer before it, so the topic is read once and a key is
deduplicated once:

* bronze: every record as text with its ingestion time, appended by the
  file sink (Parquet or Delta; exactly-once through the sink's log). The topic
  coordinates (partition, offset, publish time) are kept next to the text.
* silver: a ``foreachBatch`` insert-only merge. Within a micro-batch the
  earliest record of each key wins (a map-side partial ``min``); keys already
  admitted by an earlier micro-batch are removed with an anti-join. They are
  looked up in a table of admitted keys that is split by their hash, so a
  micro-batch reads about as much however large silver has become;
  the survivors are written to the partition ``micro_batch=<id>`` with
  dynamic partition overwrite, so a replayed batch rewrites its own partition
  and nothing else. The lookup sees only keys of earlier batches.
* gold: a ``foreachBatch`` that rebuilds, from the silver table, the gold
  partition of every silver micro-batch that has new files, with dynamic
  partition overwrite; replays and repeated reads of a silver batch yield
  its gold rows once.
* console: prints each gold micro-batch untruncated, a page of rows at a time.

State lives in the tables and checkpoints, so a restarted job resumes where
it stopped: read positions come from each checkpoint, dedup state from silver.
Bronze is exactly-once through the file sink's log; silver and gold are
idempotent per silver micro-batch, so replays after a failure rewrite the
same rows instead of adding them.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.messages import decode_utf8
from wattline.operators import refine
from wattline.sources import tables as topic_tables
from wattline.sources import topic
from wattline.streaming.keyed_table import KeyedTable

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("raw_message", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
)

BRONZE_COLUMNS = ("raw_message", "ingestion_time")

#: Keys of a micro-batch that are broadcast at most. The driver builds the broadcast and needs several hundred bytes a key.
BROADCAST_KEYS = 50_000

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("related_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        *[T.StructField(m, T.DoubleType()) for m in refine.MEASURES],
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "micro_batch"]
    + [T.StructField(c, T.DoubleType()) for c in refine.INDICATORS]
    + [T.StructField("micro_batch", T.LongType())]
)


@dataclass(frozen=True)
class Layout:
    """Table and checkpoint folders of one deployment of the job.

    ``table_format`` is ``parquet`` (the default) or ``delta``; Delta needs
    its connector on the classpath.
    """

    root: str
    table_format: str = "parquet"

    def path(self, *parts: str) -> str:
        if "://" in self.root:
            return "/".join([self.root.rstrip("/"), *parts])
        return os.path.join(self.root, *parts)

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


def read_table(spark: SparkSession, layout: Layout, path: str, schema: T.StructType) -> DataFrame:
    """Batch-read one layer table in the layout's format."""
    if layout.table_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    return spark.read.format(layout.table_format).load(path)


def read_table_stream(reader, layout: Layout, path: str, schema: T.StructType) -> DataFrame:
    """Stream one layer table's new rows in the layout's format.

    A Delta stream skips commits that rewrite a micro-batch partition: the
    rewrite replays rows that were already streamed.
    """
    if layout.table_format == "parquet":
        return reader.schema(schema).parquet(path)
    return reader.format(layout.table_format).option("skipChangeCommits", "true").load(path)


def overwrite_batches(rows: DataFrame, layout: Layout, path: str, batch_ids: list[int]) -> None:
    """Replace the ``micro_batch`` partitions ``batch_ids`` of a layer table with ``rows``."""
    writer = rows.write.mode("overwrite").partitionBy("micro_batch")
    if layout.table_format == "parquet":
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)
        return
    where = "micro_batch IN (" + ", ".join(str(int(i)) for i in batch_ids) + ")"
    writer.format(layout.table_format).option("replaceWhere", where).save(path)


def to_bronze(records: DataFrame) -> DataFrame:
    """Every record kept: its text (bad UTF-8 replaced) and the ingestion time."""
    return records.select(
        "msg_offset",
        "msg_partition",
        "publish_time",
        decode_utf8("value").alias("raw_message"),
        F.current_timestamp().alias("ingestion_time"),
    )


def _trigger(writer, bounded: bool):
    return writer.trigger(availableNow=True) if bounded else writer


def start_bronze(spark: SparkSession, source: str, layout: Layout, fmt: str = "parquet",
                 options: dict | None = None, bounded: bool = True) -> StreamingQuery:
    """Append the topic, from its earliest record, to the bronze table."""
    stream = to_bronze(topic.read_stream(spark, source, fmt, options))
    writer = (
        stream.writeStream.format(layout.table_format)
        .option("path", layout.bronze)
        .option("checkpointLocation", layout.checkpoint("bronze"))
        .outputMode("append")
    )
    return _trigger(writer, bounded).start()


class SilverMerge:
    """foreachBatch body: insert-only merge of one bronze micro-batch into silver.

    Keys that silver has admitted are also kept in a ``KeyedTable``, which is built from
    silver if it is missing. When the batch holds at most ``broadcast_keys`` distinct
    keys, they are broadcast, and the admitted keys are probed without a shuffle. Larger
    batches are joined by a shuffle, so that no driver holds their keys.
    """

    def __init__(self, layout: Layout, broadcast_keys: int = BROADCAST_KEYS, keys_per_folder: int = 1_000_000):
        self.layout = layout
        self.broadcast_keys = broadcast_keys
        schema = T.StructType([SILVER_SCHEMA[k] for k in refine.EVENT_KEY])
        self.admitted = KeyedTable(layout.path("admitted"), schema, refine.EVENT_KEY, keys_per_folder, self._keys_before)

    def _keys_before(self, batch_id: int) -> DataFrame | None:
        spark = SparkSession.active()
        try:
            silver = read_table(spark, self.layout, self.layout.silver, SILVER_SCHEMA)
        except AnalysisException:  # no silver table yet: nothing admitted
            return None
        return silver.where(F.col("micro_batch") < F.lit(batch_id)).select(*refine.EVENT_KEY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = topic_tables.spread(batch.select("msg_offset", "msg_partition", "publish_time", "raw_message"))
        admitted = refine.admit(refine.parse_text(records))
        candidates = refine.earliest_per_key(admitted).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keys = candidates.select(*refine.EVENT_KEY)
            seen = self.admitted.earlier(keys, batch_id)
            if keys.count() <= self.broadcast_keys:
                probe = F.broadcast(keys)
                seen = seen.join(probe, [seen[k].eqNullSafe(probe[k]) for k in refine.EVENT_KEY], "left_semi")
            cond = [candidates[k].eqNullSafe(seen[k]) for k in refine.EVENT_KEY]
            fresh = candidates.join(seen, cond, "left_anti")
            rows = fresh.withColumn("ingestion_time", F.current_timestamp()).select(
                *refine.SILVER_COLUMNS, F.lit(batch_id).cast("bigint").alias("micro_batch")
            )
            overwrite_batches(rows, self.layout, self.layout.silver, [batch_id])
            self.admitted.add(fresh.select(*refine.EVENT_KEY), batch_id)
        finally:
            candidates.unpersist()


def _layer_reader(spark: SparkSession, files_per_batch: int | None):
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def start_silver(spark: SparkSession, layout: Layout, bounded: bool = True,
                 files_per_batch: int | None = None, broadcast_keys: int = BROADCAST_KEYS) -> StreamingQuery:
    """Parse, validate, fill and deduplicate the bronze stream into silver."""
    stream = read_table_stream(_layer_reader(spark, files_per_batch), layout, layout.bronze, BRONZE_SCHEMA)
    merge = SilverMerge(layout, broadcast_keys)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", layout.checkpoint("silver"))
    return _trigger(writer, bounded).start()


class GoldMerge:
    """foreachBatch body: rebuild the gold partitions of the silver batches that arrived.

    The incoming files only say which silver micro-batches have new rows;
    each of those partitions is re-read from the silver table (partition
    pruning), enriched, and written over the matching gold partition. A silver
    batch that was replayed, or seen twice, therefore yields the same gold
    rows once.
    """

    def __init__(self, layout: Layout):
        self.layout = layout

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One id per silver micro-batch in this trigger: a handful of values.
        ids = [r[0] for r in batch.select("micro_batch").distinct().collect()]
        if not ids:
            return
        silver = read_table(spark, self.layout, self.layout.silver, SILVER_SCHEMA)
        gold = refine.enrich_gold(silver.where(F.col("micro_batch").isin(ids)), keep=("micro_batch",))
        overwrite_batches(gold, self.layout, self.layout.gold, ids)


def start_gold(spark: SparkSession, layout: Layout, bounded: bool = True,
               files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the gold table in step with silver, one silver micro-batch partition at a time."""
    silver = read_table_stream(_layer_reader(spark, files_per_batch), layout, layout.silver, SILVER_SCHEMA)
    writer = silver.select("micro_batch").writeStream.foreachBatch(GoldMerge(layout)).option(
        "checkpointLocation", layout.checkpoint("gold")
    )
    return _trigger(writer, bounded).start()


class ConsoleView:
    """foreachBatch body: print one micro-batch as a table, without cutting cells.

    Cells are written and padded by the executors. The driver fetches ``page`` lines at
    a time and prints them, so it never holds more, however large the micro-batch is.
    All rows are printed, unless ``rows`` asks for a preview.
    """

    def __init__(self, rows: int = 2**31 - 1, page: int = 20_000):
        self.rows, self.page = rows, page

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cells = batch.select(*(self._cell(f).alias(f.name) for f in batch.schema.fields))
        widest = cells.agg(F.count(F.lit(1)), *(F.max(F.char_length(c)) for c in cells.columns)).first()
        n, widths = widest[0], [max(len(c), w or 0, 3) for c, w in zip(cells.columns, widest[1:])]
        shown = cells.limit(self.rows) if n > self.rows else cells
        padded = F.concat_ws("|", F.lit(""), *(F.rpad(c, w, " ") for c, w in zip(cells.columns, widths)), F.lit(""))
        lines = shown.repartition(max(1, math.ceil(min(n, self.rows) / self.page))).select(padded)

        rule = "+".join(["", *("-" * w for w in widths), ""])
        names = "|".join(["", *(c.ljust(w) for c, w in zip(cells.columns, widths)), ""])
        bar = "-" * 43
        print(bar, f"Batch: {batch_id}", bar, rule, names, rule, sep="\n")
        for line in lines.toLocalIterator():
            print(line[0])
        print(rule, *[f"only showing top {self.rows} rows"] * (n > self.rows), sep="\n", end="\n\n", flush=True)

    @staticmethod
    def _cell(field: T.StructField) -> Column:
        text = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.StringType):  # a row stays on its line
            for char, written in (("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
                text = F.replace(text, F.lit(char), F.lit(written))
        return F.coalesce(text, F.lit("NULL"))


def start_console(spark: SparkSession, layout: Layout, bounded: bool = True, rows: int = 2**31 - 1) -> StreamingQuery:
    """Print each gold micro-batch to the driver's console: all its rows, unless ``rows`` asks for a preview."""
    gold = read_table_stream(spark.readStream, layout, layout.gold, GOLD_SCHEMA).select(*refine.GOLD_COLUMNS)
    writer = gold.writeStream.foreachBatch(ConsoleView(rows)).option("checkpointLocation", layout.checkpoint("console"))
    return _trigger(writer, bounded).start()


def run_medallion(spark: SparkSession, source: str, layout: Layout, fmt: str = "parquet",
                  options: dict | None = None, bounded: bool = True, console: bool = False,
                  files_per_batch: int | None = None, broadcast_keys: int = BROADCAST_KEYS) -> list[StreamingQuery]:
    """Keep bronze, silver and gold current from one source.

    ``options`` go to the source (for example ``maxFilesPerTrigger`` or
    ``maxOffsetsPerTrigger``); ``files_per_batch`` caps the files each
    downstream layer takes per micro-batch; ``broadcast_keys`` bounds the
    batch keys silver's dedup probe may broadcast.

    Bounded: process everything available now, layer by layer, and return.
    Unbounded: start all layers on the default trigger and block until any
    query stops; the others are then stopped too, and the failure, if any,
    is raised.
    """
    if bounded:
        ensure_tables(spark, layout)
        done = []
        for start in (
            lambda: start_bronze(spark, source, layout, fmt, options, True),
            lambda: start_silver(spark, layout, True, files_per_batch, broadcast_keys),
            lambda: start_gold(spark, layout, True, files_per_batch),
        ):
            q = start()
            q.awaitTermination()
            done.append(q)
        if console:
            q = start_console(spark, layout, True)
            q.awaitTermination()
            done.append(q)
        return done
    queries = start_medallion(spark, source, layout, fmt, options, console, files_per_batch, broadcast_keys)
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def start_medallion(spark: SparkSession, source: str, layout: Layout, fmt: str = "parquet",
                    options: dict | None = None, console: bool = False, files_per_batch: int | None = None,
                    broadcast_keys: int = BROADCAST_KEYS) -> list[StreamingQuery]:
    """Start every layer on the default trigger and return the running queries (no wait)."""
    ensure_tables(spark, layout)
    queries = [
        start_bronze(spark, source, layout, fmt, options, False),
        start_silver(spark, layout, False, files_per_batch, broadcast_keys),
        start_gold(spark, layout, False, files_per_batch),
    ]
    if console:
        queries.append(start_console(spark, layout, False))
    return queries


def ensure_tables(spark: SparkSession, layout: Layout) -> None:
    """Create empty layer tables so downstream streams can start before data arrives.

    The tables are created as partitioned writes of no rows, which leave a
    folder with no data file in it. A stream over bronze therefore finds the
    file sink's commit log once bronze writes its first batch, and from then
    on reads only committed files, never one the sink is still writing.
    """
    for path, schema, parts in (
        (layout.bronze, BRONZE_SCHEMA, ()),
        (layout.silver, SILVER_SCHEMA, ("micro_batch",)),
        (layout.gold, GOLD_SCHEMA, ("micro_batch",)),
    ):
        try:
            read_table(spark, layout, path, schema).limit(0).collect()
        except AnalysisException:  # the table does not exist yet
            if not parts:
                schema = T.StructType(schema.fields + [T.StructField("_empty_table", T.IntegerType())])
                parts = ("_empty_table",)
            empty = spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts)
            empty.format(layout.table_format).save(path)


def read_bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    """Bronze as committed: raw_message and ingestion_time."""
    return read_table(spark, layout, layout.bronze, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver as committed, in its 15 columns."""
    return read_table(spark, layout, layout.silver, SILVER_SCHEMA).select(*refine.SILVER_COLUMNS)


def read_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    """Gold as committed, in its 20 columns."""
    return read_table(spark, layout, layout.gold, GOLD_SCHEMA).select(*refine.GOLD_COLUMNS)


def read_layer(spark: SparkSession, layout: Layout, layer: str = "gold") -> DataFrame:
    """The latest committed state of one layer."""
    readers = {"bronze": read_bronze, "silver": read_silver, "gold": read_gold}
    return readers[layer](spark, layout)
