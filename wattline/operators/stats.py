"""Profiles of the refined data: histograms, kernel densities, correlations.

Each operator is one or two aggregates that Spark computes with map-side
partial aggregation, so only per-task partial results cross the network.
Grouped variants (per run, per country) join the per-group statistics back
on the group key; the statistics side has one row per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bounds(values: DataFrame, value: str, group: Sequence[str]) -> DataFrame:
    """Per group: n, lo, hi (widened by 0.5 each way when equal)."""
    agg = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max")
    )
    same = F.col("_min") == F.col("_max")
    # A global aggregate over no rows still yields one row; it has no edges.
    return agg.where(F.col("_n") > 0).select(
        *group,
        "_n",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )


def bin_index(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin 1..bins; the maximum falls in the last bin."""
    return F.least(F.floor((v - lo) / width) + 1, F.lit(bins)).cast("int")


def histogram(
    df: DataFrame, value: str, bins: int = 30, group: Sequence[str] = (), edges_from: DataFrame | None = None
) -> DataFrame:
    """Equal-width histogram of ``value`` with empty bins kept.

    Edges span the smallest to largest non-null value of each group (or of
    ``edges_from`` when given, shared by every group). Returns the group
    columns, ``bin``, ``bin_lo``, ``bin_hi`` and ``n``; no rows for empty input.
    """
    values = df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if edges_from is None:
        bounds = _bounds(values, "_v", group)
        per_group = bounds
    else:
        shared = _bounds(edges_from.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()), "_v", ())
        row = shared.first()
        if row is None:
            return _empty_histogram(df, group)
        per_group = values.select(*group).distinct().select(
            *group, F.lit(row["_n"]).alias("_n"), F.lit(row["_lo"]).alias("_lo"), F.lit(row["_hi"]).alias("_hi")
        )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    frame = per_group.select(*group, F.col("_lo"), width.alias("_w"))
    if group:
        binned = values.join(frame, list(group))
    else:
        row = frame.first()
        if row is None:
            return _empty_histogram(df, group)
        binned = values.select(F.lit(row["_lo"]).alias("_lo"), F.lit(row["_w"]).alias("_w"), "_v")
    counts = binned.groupBy(*group, bin_index(F.col("_v"), F.col("_lo"), F.col("_w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = frame.select(*group, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, [*group, "bin"], "left")
    return full.select(
        *group,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def _empty_histogram(df: DataFrame, group: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    cols = [f"CAST(NULL AS STRING) AS {g}" for g in group]
    cols += ["CAST(NULL AS INT) AS bin", "CAST(NULL AS DOUBLE) AS bin_lo", "CAST(NULL AS DOUBLE) AS bin_hi",
             "CAST(NULL AS BIGINT) AS n"]
    return spark.range(0).selectExpr(*cols)


def kde_curve(
    df: DataFrame, value: str, hist_bins: int, points: int = 200, group: Sequence[str] = ()
) -> DataFrame:
    """Gaussian kernel density on an even grid, also scaled to histogram counts.

    Bandwidth is Scott's rule, ``stddev_samp * n ** (-1/5)``. The grid runs
    from the minimum to the maximum in ``points`` steps. ``scaled`` is the
    density times ``n`` times the histogram's bin width. Groups with fewer
    than two values or no spread give no rows.

    Every value contributes to every grid point (an exact sum, no binning):
    each row is expanded to ``points`` kernel terms that are summed map-side,
    so the shuffle carries ``points`` partial sums per task and group.
    """
    values = df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    stats = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).select(
        *group,
        "_n",
        "_min",
        "_max",
        (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"),
    )
    if group:
        joined = values.join(stats, list(group))
    else:
        row = stats.first()
        if row is None:
            return df.sparkSession.range(0).selectExpr(
                "CAST(NULL AS INT) AS point", "CAST(NULL AS DOUBLE) AS x",
                "CAST(NULL AS DOUBLE) AS density", "CAST(NULL AS DOUBLE) AS scaled")
        joined = values.select(
            "_v", *[F.lit(row[c]).alias(c) for c in ("_n", "_min", "_max", "_h")]
        )
    step = (F.col("_max") - F.col("_min")) / F.lit(points - 1)
    grid_x = F.col("_min") + (F.col("point") - 1) * step
    z = (grid_x - F.col("_v")) / F.col("_h")
    terms = joined.select(
        *group, "_v", "_min", "_max", "_h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    )
    sums = terms.groupBy(*group, "point").agg(F.sum(F.exp(-(z * z) / 2)).alias("_k"))
    if group:
        curve = sums.join(stats, list(group))
    else:
        curve = sums.select("*", *[F.lit(row[c]).alias(c) for c in ("_n", "_min", "_max", "_h")])
    density = F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    bin_width = (F.col("_max") - F.col("_min")) / F.lit(hist_bins)
    return curve.select(
        *group,
        F.col("point").cast("int").alias("point"),
        grid_x.alias("x"),
        density.alias("density"),
        (density * F.col("_n") * bin_width).alias("scaled"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, pairwise-complete, in one aggregate.

    NULL when fewer than two rows have both values or a deviation is 0;
    never an error. The diagonal is exactly 1 where defined.

    A first, cheap aggregate counts the NULLs of each column. Pairs of
    columns without NULLs use plain covariances and shared deviations; only
    pairs that need it carry the masks that keep each pair's rows complete.
    """
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    nulls = casted.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns]).first()
    clean = {c for c in columns if nulls[c] == 0}
    aggs = {}
    pairs = []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            tag = f"{i}_{j}"
            if a in clean and b in clean:
                aggs.setdefault(f"sd_{i}", F.stddev_samp(a))
                aggs.setdefault(f"sd_{j}", F.stddev_samp(b))
                aggs[f"c_{tag}"] = F.covar_samp(a, b) if a != b else F.var_samp(a)
                pairs.append((a, b, f"c_{tag}", f"sd_{i}", f"sd_{j}"))
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs[f"c_{tag}"] = F.covar_samp(xa, xb)
            aggs[f"sa_{tag}"] = F.stddev_samp(xa)
            aggs[f"sb_{tag}"] = F.stddev_samp(xb)
            pairs.append((a, b, f"c_{tag}", f"sa_{tag}", f"sb_{tag}"))
    one = casted.agg(*[expr.alias(name) for name, expr in aggs.items()])
    entries = []
    for a, b, cov, sa, sb in pairs:
        r = F.try_divide(F.col(cov), F.col(sa) * F.col(sb))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        else:
            # greatest/least skip NULLs, so clamp only a defined r.
            r = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return one.select(F.inline(F.array(*entries)))


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, typed, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def grouped_mean(df: DataFrame, by: str, value: str, name: str) -> DataFrame:
    """Unweighted mean of ``value`` per ``by``."""
    return df.groupBy(by).agg(F.avg(F.col(value)).alias(name))


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values, one row."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(f"n_{column}_approx"))


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketches merged across tasks)."""
    one = df.agg(F.percentile_approx(column, list(probs), accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return one.select(F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))))
