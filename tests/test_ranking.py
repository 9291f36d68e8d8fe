"""Ranks inside groups and predecessors, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wattline.operators import dashboard, ranking
from wattline.plans import run_store
from wattline.sources import tables


@pytest.mark.parametrize("partitions", [1, 7])
def test_shared_ranks_skip_after_ties(spark, partitions):
    rows = [(year, float(i * i % 11), f"c{i}") for year in (2000, 2001) for i in range(40)] + [(2002, 1.0, "only")]
    found = ranking.shared_rank(spark.createDataFrame(rows, "year int, score double, name string"), "year", "score", "name", partitions)
    expected = {(y, n): 1 + sum(other > s for year, other, _ in rows if year == y) for y, s, n in rows}
    assert {(r["year"], r["name"]): r["rank"] for r in found.collect()} == expected and found.count() == len(rows)


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_previous_rows_cross_the_ranges(spark, partitions):
    rows = [("large", i) for i in range(60)] + [(None, 1), (None, 2), ("one", 5)]
    df = spark.createDataFrame(rows, "kind string, at int")
    found = ranking.with_previous(df, ["kind"], ["at"], ["at"], partitions).collect()
    assert {(r["kind"], r["at"]): r["previous"] and r["previous"]["at"] for r in found} == {
        (kind, at): at - 1 if (kind, at - 1) in rows else None for kind, at in rows
    }
    assert ranking.with_previous(df.where("at < 0"), ["kind"], ["at"], ["at"], partitions).collect() == []


def test_a_large_group_is_spread_over_tasks(spark):
    df = spark.range(10_000).selectExpr("'main' AS kind", "id AS at")
    parts = ranking._numbered_in_ranges(df, [F.col("kind").asc(), F.col("at").asc()], 8).groupBy("_part").count().collect()
    assert len(parts) == 8 and max(r["count"] for r in parts) < 3000


def test_metric_drift(spark, sf001):
    logged = {}
    for r in tables.run_metrics(spark, sf001).where("metric_key = 'R2'").collect():
        logged.setdefault(r["run_id"], []).append((r["logged_at"], r["step"], r["value"]))
    r2 = {run: max(values, key=lambda v: v[:2])[2] for run, values in logged.items()}
    models = defaultdict(list)
    for r in tables.tracked_runs(spark, sf001).where("status = 'FINISHED' AND run_name IS NOT NULL").collect():
        models[r["experiment_name"], r["run_name"]].append((r["start_time"], r["run_id"]))
    expected = {}
    for runs in models.values():
        runs.sort()
        for (_, before), (_, run) in zip(runs, runs[1:]):
            a, b = r2.get(before), r2.get(run)
            usable = all(x is not None and not math.isnan(x) for x in (a, b))
            expected[run] = (before, b - a if usable else None)
    found = run_store.metric_drift(spark, sf001).collect()
    assert {r["run_id"]: (r["previous_run_id"], r["change"]) for r in found} == expected and len(found) == len(expected)


def test_carbon_risk_ranking(spark):
    rows = [("A", 2001, 5.0, 1.0, 1.0), ("A", 2002, 3.5, 1.0, 1.0), ("B", 2002, 3.5, 1.0, 1.0), ("C", 2002, 0.0, 1.0, 1.0),
            ("D", 2002, 9.0, 0.0, 1.0), ("E", 2002, 9.0, 1.0, 0.0), ("C", 2000, 1.0, 1.0, 1.0)]
    schema = "country string, year int, carbon_risk_score double, carbon_intensity_elec double, electricity_generation double"
    found = {tuple(r) for r in dashboard.carbon_risk_ranking(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("A", 2001, 5.0, 1, None), ("A", 2002, 3.5, 1, -1.5), ("B", 2002, 3.5, 1, None), ("C", 2002, 0.0, 3, None), ("C", 2000, 1.0, 1, None)
    }
