"""A table of rows by key that micro-batches look up and add to.

Rows lie in folders by the hash of their key, and a micro-batch reads only the folders
of its own keys. When folders grow past ``rows_per_folder`` on average, the table is
dealt out into more of them. What a micro-batch reads therefore depends on its own size
and not on how much history there is.

Every micro-batch writes partitions of its own and reads only earlier ones, so one that
is replayed after a failure finds and leaves the same rows. Earlier deals stay on disk;
together they take no more room than the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: More folders than this are never made, since a micro-batch names those it reads.
MOST_FOLDERS = 1 << 14


class KeyedTable:
    """Rows of ``schema`` under ``path``, found by ``keys``; missing keys count as equal.

    ``history(batch_id)`` gives the rows of all earlier micro-batches where another table
    holds them too. From these the table is built if it is missing.
    """

    def __init__(self, path: str, schema: T.StructType, keys: tuple[str, ...], rows_per_folder: int = 1_000_000,
                 history: Callable[[int], DataFrame | None] | None = None):
        self.path, self.schema, self.keys = path, schema, keys
        self.rows_per_folder, self.history = rows_per_folder, history

    def earlier(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows of earlier micro-batches in the folders of ``rows``: all with the same keys, and their neighbours."""
        spark = rows.sparkSession
        folders, n = self._state(spark, batch_id)
        if not n:
            return spark.createDataFrame([], self.schema)
        # At most MOST_FOLDERS numbers.
        touched = [r[0] for r in rows.select(self._folder(folders).alias("folder")).distinct().collect()]
        return self._read(spark, folders).where(F.col("folder").isin(touched) & (F.col("batch") < batch_id)).select(*self.schema.names)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch, in place of those that an interrupted run of it left."""
        spark = rows.sparkSession
        folders, n = self._state(spark, batch_id)
        self._write(rows, folders, batch_id)
        self._set_state(spark, batch_id, folders, n + self._count(spark, folders, batch_id))

    def rows(self, spark: SparkSession) -> DataFrame:
        """All rows that complete micro-batches have added."""
        try:
            last = spark.read.parquet(f"{self.path}/state").orderBy(F.desc("batch")).first()
        except AnalysisException:  # no micro-batch yet
            return spark.createDataFrame([], self.schema)
        if not last["n"]:
            return spark.createDataFrame([], self.schema)
        return self._read(spark, last["folders"]).where(F.col("batch") <= last["batch"]).select(*self.schema.names)

    def _folder(self, folders: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(folders)).cast("int")

    def _read(self, spark: SparkSession, folders: int) -> DataFrame:
        parts = [T.StructField("folder", T.IntegerType()), T.StructField("batch", T.LongType())]
        return spark.read.schema(T.StructType(self.schema.fields + parts)).parquet(f"{self.path}/rows-{folders}")

    def _write(self, rows: DataFrame, folders: int, batch_id: int) -> None:
        placed = rows.select(*self.schema.names, self._folder(folders).alias("folder"), F.lit(batch_id).cast("long").alias("batch"))
        writer = placed.repartition("folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("folder", "batch").parquet(f"{self.path}/rows-{folders}")

    def _count(self, spark: SparkSession, folders: int, batch_id: int) -> int:
        try:
            return self._read(spark, folders).where(F.col("batch") == batch_id).count()
        except AnalysisException:  # nothing was ever written
            return 0

    def _set_state(self, spark: SparkSession, batch_id: int, folders: int, n: int) -> None:
        state = spark.createDataFrame([(folders, n)], "folders int, n long").coalesce(1)
        state.write.mode("overwrite").parquet(f"{self.path}/state/batch={batch_id}")

    def _state(self, spark: SparkSession, batch_id: int) -> tuple[int, int]:
        """Number of folders, and of rows from earlier micro-batches, after dealing the rows out anew if it is time."""
        if batch_id == 0:
            return 1, 0
        before = batch_id - 1
        try:
            folders, n = spark.read.schema("folders int, n long").parquet(f"{self.path}/state/batch={before}").first()
            rows = None
        except AnalysisException:
            if self.history is None:
                raise
            rows = self.history(batch_id)
            folders, n = 1, 0 if rows is None else rows.count()
        wanted = folders
        while n > wanted * self.rows_per_folder and wanted < MOST_FOLDERS:
            wanted *= 4
        if n and (wanted != folders or rows is not None):
            rows = self._read(spark, folders).where(F.col("batch") < batch_id) if rows is None else rows
            self._write(rows, wanted, before)
        if wanted != folders or rows is not None:
            self._set_state(spark, before, wanted, n)
        return wanted, n
