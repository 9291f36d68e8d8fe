"""Edge cases of the profile, dashboard and run-store operators on small hand-built frames."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wattline.operators.ranking import global_rank
from wattline.operators import dashboard, runs, stats


def test_histogram_max_in_last_bin_and_counts_sum(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "v double")
    rows = stats.histogram(df, "v", 5).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 2, 0, 0, 1]
    assert rows[0].bin_lo == 0.0 and rows[-1].bin_hi == 10.0


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = stats.histogram(df, "v", 4).orderBy("bin").collect()
    assert rows[0].bin_lo == 2.5 and rows[-1].bin_hi == 3.5
    assert sum(r.n for r in rows) == 2


def test_histogram_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert stats.histogram(df, "v", 30).count() == 0


def test_grouped_histogram_keeps_empty_bins(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("b", 5.0)], "g string, v double")
    rows = stats.histogram(df, "v", 3, group=("g",)).collect()
    assert len(rows) == 6
    assert {g: sum(r.n for r in rows if r.g == g) for g in "ab"} == {"a": 2, "b": 1}


def test_kde_matches_formula(spark):
    vals = [0.0, 1.0, 1.0, 4.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = stats.kde_curve(df, "v", hist_bins=30, points=5).orderBy("point").collect()
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** (-0.2)
    for r in rows:
        x = 0.0 + (r.point - 1) * 4.0 / 4
        dens = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert r.x == pytest.approx(x) and r.density == pytest.approx(dens, rel=1e-12)
        assert r.scaled == pytest.approx(dens * n * 4.0 / 30, rel=1e-12)


def test_kde_no_spread_gives_no_rows(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert stats.kde_curve(df, "v", 30).count() == 0


def test_correlation_constant_and_symmetry(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(r) == 9
    assert r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None
    assert r[("a", "b")] == r[("b", "a")] and abs(r[("a", "b")]) <= 1


def test_summary_single_row_has_no_stddev(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    (row,) = stats.summary_stats(df, ["v"]).collect()
    assert (row["count"], row["mean"], row["stddev"], row["min"], row["max"]) == (1, 1.0, None, 1.0, 1.0)


def test_quantiles_are_monotone_elements(spark):
    df = spark.range(1000).select((F.col("id") % 97).cast("double").alias("v"))
    rows = stats.approx_quantiles(df, "v", [0.01, 0.5, 0.99]).collect()
    values = [r.value for r in rows]
    assert values == sorted(values) and all(float(v).is_integer() for v in values)


def test_filters(spark):
    df = spark.createDataFrame(
        [("Germany", 1990), (" Germany", 1991), ("Turkey", 2000), ("X", 2005)], "country string, year int")
    assert dashboard.filter_years(df, 1991, 2000).count() == 2
    assert dashboard.filter_years(df, 2001, 2000).count() == 0
    assert dashboard.filter_countries(df, []).count() == 4
    assert {r.country for r in dashboard.filter_countries(df).collect()} == {"Germany", "Turkey"}


def test_country_list_positions(spark):
    names = ["b", "a", "B", " a", "é", "0", "a"]
    df = spark.createDataFrame([(n,) for n in names], "country string")
    rows = dashboard.country_list(df).orderBy("position").collect()
    assert [r.country for r in rows] == sorted(set(names))
    assert [r.position for r in rows] == list(range(1, len(set(names)) + 1))


def test_best_run_ties_and_nan(spark):
    t = "2024-01-01 00:00:0{}"
    tracked = spark.createDataFrame(
        [("r1", "E", "m1", "FINISHED", t.format(1)), ("r2", "E", "m2", "FINISHED", t.format(2)),
         ("r3", "E", "m3", "FINISHED", t.format(0)), ("r4", "F", "m4", "FINISHED", t.format(0)),
         ("r5", "E", "m5", "FAILED", t.format(0))],
        "run_id string, experiment_name string, run_name string, status string, start_time string",
    ).withColumn("start_time", F.to_timestamp("start_time"))
    metrics = spark.createDataFrame(
        [("r1", "R2", 0.5, 0, t.format(5)), ("r2", "R2", 0.5, 0, t.format(5)), ("r3", "R2", float("nan"), 0, t.format(5)),
         ("r4", "R2", float("nan"), 0, t.format(5)), ("r5", "R2", 0.9, 0, t.format(5)),
         ("r2", "R2", 0.7, 1, t.format(5)), ("r1", "R2", 0.1, 0, t.format(4))],
        "run_id string, metric_key string, value double, step bigint, logged_at string",
    ).withColumn("logged_at", F.to_timestamp("logged_at"))
    best = {r.experiment_name: (r.run_id, r.R2) for r in runs.best_runs(tracked, metrics).collect()}
    assert best == {"E": ("r2", 0.7)}
    board = {r.run_id: r.rank for r in runs.model_leaderboard(runs.run_results(tracked, metrics, "E")).collect()}
    assert board == {"r2": 1, "r1": 2, "r3": 3}


def test_regression_metrics_edges(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 1.0, 2.0), ("b", 3.0, None), ("c", 1.0, 0.0), ("c", 3.0, 4.0)],
        "run_id string, label double, prediction double")
    got = {r.run_id: r for r in runs.regression_metrics(df).collect()}
    assert got["a"].n == 2 and got["a"].r2 is None and got["a"].rmse == pytest.approx(math.sqrt(0.5))
    assert got["b"].n == 0 and got["b"].rmse is None and got["b"].r2 is None
    assert got["c"].r2 == pytest.approx(1 - 2 / 2)
    rows = runs.metric_rows(runs.regression_metrics(df)).where("run_id = 'b'").collect()
    assert all(math.isnan(r.value) for r in rows) and len(rows) == 3


def test_grouped_profiles_same_with_and_without_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    df = spark.createDataFrame([("a", float(i % 7)) for i in range(50)] + [("b", 1.0), ("b", 3.0)], "g string, v double")
    hist = sorted(tuple(r) for r in stats.histogram(df, "v", 4, group=("g",)).collect())
    dens = sorted(tuple(r) for r in stats.kde_curve(df, "v", 4, points=5, group=("g",)).collect())
    assert sum(r[-1] for r in hist) == 52 and len(hist) == 8
    assert len(dens) == 10
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert sorted(tuple(r) for r in stats.histogram(df, "v", 4, group=("g",)).collect()) == hist
        assert [r[:3] for r in sorted(tuple(r) for r in stats.kde_curve(df, "v", 4, points=5, group=("g",)).collect())] == [
            r[:3] for r in dens]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_grouped_histogram_sees_values_added_to_the_table(spark, scratch):
    """The run that is added later lies outside the first one's edges."""
    spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double").write.parquet(f"{scratch}/log")
    read = lambda: stats.histogram(spark.read.parquet(f"{scratch}/log"), "v", 4, group=("g",))
    assert sum(r["n"] for r in read().collect()) == 2
    spark.createDataFrame([("a", 9.0), ("b", 5.0)], "g string, v double").write.mode("append").parquet(f"{scratch}/log")
    assert sum(r["n"] for r in read().collect()) == 4


def test_ranks_of_many_rows_have_no_gap(spark):
    df = spark.range(1_000_000).selectExpr("id", "(id * 7919) % 1000 / 10.0D AS r2", "repeat('x', 20) AS name")
    ranked = global_rank(df, [F.col("r2").desc_nulls_last(), F.col("id").asc()])
    row = ranked.agg(F.count_distinct("rank").alias("n"), F.min("rank").alias("low"), F.max("rank").alias("high")).first()
    assert (row["n"], row["low"], row["high"]) == (1_000_000, 1, 1_000_000)


def test_correlation_pairwise_complete_with_nulls(spark):
    rows = [(1.0, 2.0, None), (2.0, 4.5, 1.0), (3.0, 5.5, 2.0), (4.0, None, 2.5), (5.0, 9.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(x.col_a, x.col_b): x.r for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}

    def pearson(x, y):
        pts = [(p, q) for p, q in zip(x, y) if p is not None and q is not None]
        n = len(pts)
        mx, my = sum(p for p, _ in pts) / n, sum(q for _, q in pts) / n
        cov = sum((p - mx) * (q - my) for p, q in pts) / (n - 1)
        sx = math.sqrt(sum((p - mx) ** 2 for p, _ in pts) / (n - 1))
        sy = math.sqrt(sum((q - my) ** 2 for _, q in pts) / (n - 1))
        return cov / (sx * sy)

    cols = {k: [r[i] for r in rows] for i, k in enumerate("abc")}
    for a in "abc":
        for b in "abc":
            want = 1.0 if a == b else pearson(cols[a], cols[b])
            assert got[(a, b)] == pytest.approx(want, rel=1e-12)
