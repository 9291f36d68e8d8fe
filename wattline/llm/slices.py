"""Deal a table into slices of neighbouring keys.

Only the key column is read to find the cut points, of which there are at most
``MAX_SLICES``, so that they fit into an expression whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SLICES = 1 << 14
ROWS_PER_SLICE = 512


def with_follower(df: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Add ``slice`` and ``borrowed``; slices follow each other in descending ``key``.

    Each slice ends with a second copy of the row that starts the next slice
    (``borrowed``); the last slice borrows from the first. Rows without a key
    are in the last slice. Every row occurs exactly once with ``borrowed`` false.
    """
    n = df.count()
    if n == 0:
        return df.select("*", F.lit(0).alias("slice"), F.lit(False).alias("borrowed"))
    cuts = _cuts(df, key, min(MAX_SLICES, -(-n // rows_per_slice)))
    own = df.withColumn("slice", F.when(F.col(key).isNull(), F.lit(len(cuts))).otherwise(_position(F.col(key), cuts)))
    heads = {r["slice"]: r["head"] for r in own.groupBy("slice").agg(F.max(key).alias("head")).collect()}
    order = sorted(heads)
    before = {s: order[i - 1] for i, s in enumerate(order)}
    head = F.get(F.lit([heads.get(s) for s in range(len(cuts) + 1)]).cast("array<long>"), F.col("slice"))
    lender = F.get(F.lit([before.get(s, 0) for s in range(len(cuts) + 1)]).cast("array<int>"), F.col("slice"))
    mine = F.struct(F.col("slice").alias("slice"), F.lit(False).alias("borrowed"))
    lent = F.struct(lender.alias("slice"), F.lit(True).alias("borrowed"))
    copies = F.when(F.col(key).eqNullSafe(head), F.array(mine, lent)).otherwise(F.array(mine))
    return own.withColumn("copy", F.explode(copies)).select(*df.columns, "copy.*")


def _cuts(df: DataFrame, key: str, parts: int) -> list[int]:
    """Distinct keys, descending, at about equal distances in rows."""
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(key, shares, 20 * parts).alias("cuts")).first()["cuts"]
    return sorted(set(found or []), reverse=True)


def _position(key: Column, cuts: list[int]) -> Column:
    """How many of the descending ``cuts`` are above ``key``, by binary search."""
    if not cuts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    table = F.lit(cuts).cast("array<long>")
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) > key, at + step).otherwise(at),
    )
