"""Ranks and predecessors computed without funnelling all rows into one task.

``Window.orderBy(...)`` with no partition moves every row to a single task.
Here rows are range-partitioned on the sort key, numbered within each
partition, and shifted by the row count of all earlier partitions. The
partitioned rows are written once: ranges come from a sample, and sampling twice
could move rows between them. Only one row per partition (its count) is ever
gathered, and that table is joined back with a broadcast whose size is the number
of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.sources import workspace


def _numbered_in_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Add ``_part``, the range that a row lies in, and ``_local``, its number there."""
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = workspace.new_run_dir(df.sparkSession, "rank")
    df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    return ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n in the total order given by ``order``.

    ``order`` should be a total order (end it with a unique column); rows that
    tie on every sort column get distinct ranks in an arbitrary order.
    """
    local = _numbered_in_ranges(df, order, partitions)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")


def shared_rank(df: DataFrame, group: str, score: str, unique: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank`` within ``group``: 1 plus the number of its rows with a greater ``score``.

    Equal scores share a rank and the following ranks are skipped. A group or a tie of
    any size is spread over tasks; ``unique`` tells its rows apart.
    """
    placed = global_rank(df, [F.col(group).asc(), F.col(score).desc(), F.col(unique).asc()], "_place", partitions)
    ties = placed.groupBy(group, score).agg(F.min("_place").alias("_tie"))
    starts = placed.groupBy(group).agg(F.min("_place").alias("_start"))
    ranks = ties.join(starts, group).select(group, score, (F.col("_tie") - F.col("_start") + 1).alias("rank"))
    return placed.drop("_place").join(ranks, [group, score])


def with_previous(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], carried: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Add ``previous``: the ``carried`` columns of the row just before, in ``order``, of the same group.

    It is null for a group's first row. Only the last row of each range is taken over
    into the next one, so a group of any size is spread over tasks.
    """
    by = [F.col(c).asc() for c in (*groups, *order)]
    local = _numbered_in_ranges(df, by, partitions)
    row = F.struct(*groups, F.struct(*carried).alias("carried"))
    ends = local.groupBy("_part").agg(F.max_by(row, "_local").alias("_end"))
    ends = ends.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_end"))
    before = F.coalesce(F.lag(row).over(Window.partitionBy("_part").orderBy("_local")), F.col("_end"))
    found = local.join(F.broadcast(ends), "_part").withColumn("_before", before)
    same = F.lit(True)
    for c in groups:
        same &= F.col(f"_before.{c}").eqNullSafe(F.col(c))
    return found.withColumn("previous", F.when(same, F.col("_before.carried"))).drop("_part", "_local", "_end", "_before")
