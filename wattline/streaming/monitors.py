"""Live monitors over the layer tables: running row counts and the yearly mean.

Each monitor is a stream over a layer's files that fires as the layer
grows. Bronze is written once per file by the file sink, so its count is a
plain streaming count. Silver and gold rewrite a micro-batch partition when a
batch is replayed, so their monitors keep partial aggregates per
``micro_batch`` partition, recomputed from the committed table with
partition pruning and written with dynamic partition overwrite, and derive
the totals from those partials. A rewritten partition replaces its partial
instead of adding to it, so totals never count a row twice and never
decrease.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.streaming import medallion
from wattline.streaming.medallion import Layout

_LAYERS = ("bronze", "silver", "gold")


def _schema(layer: str):
    return {"bronze": medallion.BRONZE_SCHEMA, "silver": medallion.SILVER_SCHEMA, "gold": medallion.GOLD_SCHEMA}[layer]


def _layer_stream(spark: SparkSession, layout: Layout, layer: str) -> DataFrame:
    return medallion.read_table_stream(spark.readStream, layout, getattr(layout, layer), _schema(layer))


def _trigger(writer, bounded: bool):
    return writer.trigger(availableNow=True) if bounded else writer


class _Overwrite:
    """foreachBatch body that replaces a small result table with the batch."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)


class _PartitionPartials:
    """foreachBatch body: refresh per-partition partial aggregates, then the totals.

    ``partial`` maps the committed rows of some micro-batch partitions to
    partial aggregates keyed by ``micro_batch``; ``total`` folds all partials
    into the monitor's result.
    """

    def __init__(self, layout: Layout, layer: str, name: str, partial, total):
        self.layout, self.layer, self.name = layout, layer, name
        self.partial, self.total = partial, total

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One id per layer micro-batch that gained files: a handful of values.
        ids = [r[0] for r in batch.select("micro_batch").distinct().collect()]
        parts = self.layout.path("monitors", self.name, "partials")
        if ids:
            table = medallion.read_table(spark, self.layout, getattr(self.layout, self.layer), _schema(self.layer))
            rows = self.partial(table.where(F.col("micro_batch").isin(ids)))
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("micro_batch")
                .parquet(parts)
            )
        try:
            partials = spark.read.parquet(parts)
        except AnalysisException:  # no partition has rows yet
            return
        self.total(partials).write.mode("overwrite").parquet(self.layout.path("monitors", self.name, "result"))


def _count_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("micro_batch").agg(F.count(F.lit(1)).alias("n"))


def _count_total(layer: str):
    def total(partials: DataFrame) -> DataFrame:
        return partials.agg(F.sum("n").cast("bigint").alias("n_rows")).select(F.lit(layer).alias("layer"), "n_rows")

    return total


def start_layer_count(spark: SparkSession, layout: Layout, layer: str, bounded: bool = True):
    """Running count of one layer's rows."""
    ckpt = layout.checkpoint(f"count_{layer}")
    if layer == "bronze":
        counts = _layer_stream(spark, layout, layer).groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
        out = counts.select(F.lit(layer).alias("layer"), F.col("n_rows").cast("bigint").alias("n_rows"))
        writer = (
            out.writeStream.outputMode("complete")
            .foreachBatch(_Overwrite(layout.path("monitors", f"count_{layer}", "result")))
            .option("checkpointLocation", ckpt)
        )
    else:
        body = _PartitionPartials(layout, layer, f"count_{layer}", _count_partials, _count_total(layer))
        writer = (
            _layer_stream(spark, layout, layer).select("micro_batch").writeStream.foreachBatch(body)
            .option("checkpointLocation", ckpt)
        )
    return _trigger(writer, bounded).start()


def run_layer_counts(spark: SparkSession, layout: Layout, bounded: bool = True) -> DataFrame:
    """Start (and, bounded, finish) the three count monitors; return the counts."""
    queries = [start_layer_count(spark, layout, layer, bounded) for layer in _LAYERS]
    if bounded:
        for q in queries:
            q.awaitTermination()
    return read_layer_counts(spark, layout)


def read_layer_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """The monitors' latest counts, one row per layer; 0 while a layer has had no row."""
    counts = spark.createDataFrame([(layer, 0) for layer in _LAYERS], "layer string, n_rows long")
    for layer in _LAYERS:
        counts = counts.unionByName(_result(spark, layout, f"count_{layer}", "layer string, n_rows long"))
    return counts.groupBy("layer").agg(F.max("n_rows").alias("n_rows"))


def _result(spark: SparkSession, layout: Layout, name: str, schema: str) -> DataFrame:
    """What a monitor has written last, or no rows if its layer never had any."""
    try:
        return spark.read.schema(schema).parquet(layout.path("monitors", name, "result"))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_beside(layout: Layout, start: list[Callable[[], StreamingQuery]], layers: Callable[[], object],
               spark: SparkSession) -> None:
    """Run ``layers`` while monitors follow them, and stop the monitors once they have caught up."""
    medallion.ensure_tables(spark, layout)
    queries = [s() for s in start]
    try:
        layers()
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def _mean_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("micro_batch", "year").agg(
        F.sum("carbon_intensity_elec").alias("s"), F.count(F.lit(1)).alias("n")
    )


def _mean_total(partials: DataFrame) -> DataFrame:
    return partials.groupBy("year").agg((F.sum("s") / F.sum("n")).alias("mean_carbon_intensity"))


def start_yearly_mean(spark: SparkSession, layout: Layout, bounded: bool = True):
    """Mean carbon intensity per year over the gold rows admitted so far."""
    body = _PartitionPartials(layout, "gold", "yearly_mean", _mean_partials, _mean_total)
    writer = (
        _layer_stream(spark, layout, "gold").select("micro_batch").writeStream.foreachBatch(body)
        .option("checkpointLocation", layout.checkpoint("yearly_mean"))
    )
    return _trigger(writer, bounded).start()


def run_yearly_mean(spark: SparkSession, layout: Layout, bounded: bool = True) -> DataFrame:
    """Start (and, bounded, finish) the yearly-mean monitor; return its table."""
    q = start_yearly_mean(spark, layout, bounded)
    if bounded:
        q.awaitTermination()
    return read_yearly_mean(spark, layout)


def read_yearly_mean(spark: SparkSession, layout: Layout) -> DataFrame:
    """The monitor's latest means, one row per year."""
    return _result(spark, layout, "yearly_mean", "year int, mean_carbon_intensity double")


def read_yearly_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows and mean carbon intensity of each year, from what the monitor keeps of each gold partition."""
    try:
        partials = spark.read.parquet(layout.path("monitors", "yearly_mean", "partials"))
    except AnalysisException:  # gold has no rows yet
        return spark.createDataFrame([], "year int, n long, mean double")
    return partials.groupBy("year").agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("mean"))


def table_counts(spark: SparkSession, layout: Layout) -> dict[str, int]:
    """Committed row counts of the three layers (a batch check, one aggregate each)."""
    return {layer: medallion.read_layer(spark, layout, layer).count() for layer in _LAYERS}
