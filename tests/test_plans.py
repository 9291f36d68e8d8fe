"""Physical plans: no Python evaluation, filters pushed into the scan, one parse per message."""

from __future__ import annotations

import pytest

from wattline.plans import dashboard_jobs, publishing, refine_jobs, run_store

BATCH_JOBS = [
    refine_jobs.flatten_messages, refine_jobs.dedup_events, refine_jobs.energy_indicators, refine_jobs.payload_fields,
    refine_jobs.envelope_parse, refine_jobs.layer_counts, publishing.publish_reconciliation, publishing.envelope_wrap,
    dashboard_jobs.renewable_histogram, dashboard_jobs.renewable_density, dashboard_jobs.feature_correlation,
    dashboard_jobs.summary_stats, dashboard_jobs.country_list, dashboard_jobs.country_renewable_histogram,
    run_store.model_leaderboard, run_store.best_model, run_store.regression_metrics, run_store.residual_density,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_selection_filters_reach_the_scan(spark, sf0001):
    plan = _plan(dashboard_jobs.dashboard_selection(spark, sf0001, lo=1990, hi=2000))
    assert "PushedFilters: [" in plan
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "In(country" in pushed and "year" in pushed


def test_selection_reads_only_needed_columns(spark, sf0001):
    plan = _plan(dashboard_jobs.country_trend(spark, sf0001))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "population" not in schema and "carbon_intensity_elec" in schema


def test_one_json_parse_per_message(spark, sf0001):
    assert _plan(refine_jobs.dedup_events(spark, sf0001)).count("from_json") == 2
