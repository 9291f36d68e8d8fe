"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import oracle
import pytest

from wattline.plans import dashboard_jobs, publishing, reference_sql, refine_jobs, run_store

JOBS = {
    "flatten_messages": refine_jobs.flatten_messages,
    "drop_missing_keys": refine_jobs.drop_missing_keys,
    "fill_measures": refine_jobs.fill_measures,
    "dedup_events": refine_jobs.dedup_events,
    "energy_indicators": refine_jobs.energy_indicators,
    "layer_counts": refine_jobs.layer_counts,
    "lenient_cast": refine_jobs.lenient_cast,
    "yearly_mean_intensity": dashboard_jobs.yearly_mean_intensity,
    "summary_stats": dashboard_jobs.summary_stats,
    "year_bounds": dashboard_jobs.year_bounds,
    "country_list": dashboard_jobs.country_list,
    "renewable_histogram": dashboard_jobs.renewable_histogram,
    "renewable_density": dashboard_jobs.renewable_density,
    "feature_correlation": dashboard_jobs.feature_correlation,
    "country_trend": dashboard_jobs.country_trend,
    "income_vs_efficiency": dashboard_jobs.income_vs_efficiency,
    "selection_count": dashboard_jobs.selection_count,
    "country_renewable_histogram": dashboard_jobs.country_renewable_histogram,
    "publish_reconciliation": publishing.publish_reconciliation,
    "published_count": publishing.published_count,
    "panel_scan": publishing.panel_scan,
    "melt_metrics": run_store.melt_metrics,
    "error_metrics": run_store.error_metrics,
    "model_leaderboard": run_store.model_leaderboard,
    "best_model": run_store.best_model,
    "run_history": run_store.run_history,
    "regression_metrics": run_store.regression_metrics,
    "actual_vs_predicted": run_store.actual_vs_predicted,
    "residuals": run_store.residuals,
    "label_range": run_store.label_range,
    "residual_distribution": run_store.residual_distribution,
    "residual_density": run_store.residual_density,
}


def test_every_reference_has_a_job():
    assert set(reference_sql.by_query()) == set(JOBS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, tables_dir, name):
    df = JOBS[name](spark, tables_dir)
    got = oracle.normalise(tuple(r) for r in df.collect())
    con = oracle.duck(tables_dir)
    res = con.execute(reference_sql.by_query()[name])
    names = [d[0] for d in res.description]
    assert names == df.columns
    want = oracle.normalise(res.fetchall())
    assert len(got) == len(want)
    if not oracle.rows_close(got, want):
        bad = [(g, w) for g, w in zip(got, want) if not oracle.rows_close([g], [w])][:3]
        pytest.fail(f"{name}: first differences {bad}")


def test_rejected_reasons_match_reference(spark, tables_dir):
    got = {(r.msg_partition, r.msg_offset): r.reason for r in refine_jobs.rejected_messages(spark, tables_dir).collect()}
    con = oracle.duck(tables_dir)
    want = {(p, o): reason for p, o, _, reason in con.execute(reference_sql.REJECTED_REASONS).fetchall()}
    assert got == want

