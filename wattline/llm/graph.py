"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.sources import workspace


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour. Paths halve in
    each round. Each round is written to the shared folder, which cuts the
    lineage, and only two numbers a round reach Spark's driver.
    """
    spark = links.sparkSession
    folder, last = workspace.new_run_dir(spark, "components"), None
    links = links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    links = _written(links, f"{folder}/links")
    for step in range(1_000):
        both = links.union(links.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").selectExpr("b AS a", "low AS b")
        links = _written(larger.where("a != b").distinct(), f"{folder}/{step}-larger")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a").selectExpr("IF(b = low, a, b) AS a", "low AS b")
        links = _written(smaller.where("a != b").distinct(), f"{folder}/{step}-smaller")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return links.selectExpr("a AS node", "b AS component").union(links.selectExpr("b", "b").distinct())


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
