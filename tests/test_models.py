"""Model jobs: least squares against numpy, tree and ensemble laws, splits, save and reload."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.operators import models
from wattline.plans import analysis, refine_jobs


@pytest.fixture(scope="module")
def gold_rows(spark, sf0001):
    return refine_jobs.gold(spark, sf0001).collect()


def _xy(rows):
    x = np.array([[float(r[f]) for f in models.FEATURES] for r in rows])
    y = np.array([float(r[models.LABEL]) for r in rows])
    return x, y


def _key(r):
    return (r["country"], r["year"], r["event_type"], r["related_id"])


def test_linear_fitted_values_match_lstsq(spark, sf0001, gold_rows):
    terms = {r.term: r.coefficient for r in analysis.fit_linear(spark, sf0001).collect()}
    x, y = _xy(gold_rows)
    design = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    ours = np.array([terms["intercept"]] + [terms[f] for f in models.FEATURES])
    fitted_ref = design @ beta
    fitted = design @ ours
    sse_ref = float(((y - fitted_ref) ** 2).sum())
    sse = float(((y - fitted) ** 2).sum())
    assert sse <= sse_ref * (1 + 1e-6) + 1e-9
    assert np.allclose(fitted, fitted_ref, rtol=1e-4, atol=1e-4 * max(1.0, float(np.abs(y).max())))


def test_glm_equals_linear(spark, sf0001):
    lin = {r.term: r.coefficient for r in analysis.fit_linear(spark, sf0001).collect()}
    glm = {r.term: r.coefficient for r in analysis.fit_glm(spark, sf0001).collect()}
    assert set(lin) == set(glm) == {"intercept", *models.FEATURES}
    for t in lin:
        assert math.isclose(lin[t], glm[t], rel_tol=1e-6, abs_tol=1e-9)


def test_score_gold_rows_is_the_linear_formula(spark, sf0001, gold_rows):
    terms = {r.term: r.coefficient for r in analysis.fit_linear(spark, sf0001).collect()}
    preds = {_key(r): r.prediction for r in analysis.score_gold_rows(spark, sf0001).collect()}
    assert len(preds) == len(gold_rows)
    for r in gold_rows:
        want = terms["intercept"] + sum(terms[f] * float(r[f]) for f in models.FEATURES)
        assert math.isclose(preds[_key(r)], want, rel_tol=1e-9, abs_tol=1e-6)


def _training_laws(rows, preds):
    _, y = _xy(rows)
    p = np.array([preds[_key(r)] for r in rows])
    assert float(((y - p) ** 2).mean()) <= float(y.var()) + 1e-9
    return y, p


def test_decision_tree_laws(spark, sf0001, gold_rows):
    preds = {_key(r): r.prediction for r in analysis.fit_decision_tree(spark, sf0001).collect()}
    assert len(preds) == len(gold_rows)
    y, p = _training_laws(gold_rows, preds)
    values = set(p.tolist())
    assert len(values) <= 32
    for v in values:
        assert math.isclose(v, float(y[p == v].mean()), rel_tol=1e-9, abs_tol=1e-6)


def test_random_forest_laws(spark, sf0001, gold_rows):
    preds = {_key(r): r.prediction for r in analysis.fit_random_forest(spark, sf0001).collect()}
    y, p = _training_laws(gold_rows, preds)
    assert p.min() >= y.min() - 1e-9 and p.max() <= y.max() + 1e-9


def test_gbt_laws(spark, sf0001, gold_rows):
    preds = {_key(r): r.prediction for r in analysis.fit_gbt(spark, sf0001).collect()}
    _training_laws(gold_rows, preds)


def test_feature_importances(spark, sf0001):
    rows = analysis.feature_importances(spark, sf0001).collect()
    assert [r.feature for r in rows] == list(models.FEATURES)
    assert all(r.importance >= 0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0, rel_tol=1e-9)


def test_compare_models_laws(spark, sf0001):
    rows = {r.Model: r for r in analysis.compare_models(spark, sf0001).collect()}
    assert list(rows) == list(models.MODEL_ORDER)
    for r in rows.values():
        assert r.RMSE >= r.MAE >= 0 and r.R2 <= 1
    lin, glm = rows["Linear_Regression"], rows["Generalized_Linear_Reg"]
    for m in ("RMSE", "MAE", "R2"):
        assert math.isclose(lin[m], glm[m], rel_tol=1e-6, abs_tol=1e-6)


def test_random_split_is_a_partition(spark, sf0001, gold_rows):
    sides = analysis.train_test_split(spark, sf0001).collect()
    assert len(sides) == len(gold_rows)
    assert {_key(r) for r in sides} == {_key(r) for r in gold_rows}
    n = len(sides)
    share = sum(r.side == "test" for r in sides) / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n) + 1 / n
    again = {(_key(r), r.side) for r in analysis.train_test_split(spark, sf0001).collect()}
    assert again == {(_key(r), r.side) for r in sides}


def _md5_test(r):
    parts = ["42"] + ["" if r[k] is None else str(r[k]) for k in ("country", "year", "event_type", "related_id")]
    h = int(hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()[:8], 16)
    return h % 100 >= 80


def test_keyed_split_rule(spark, gold_rows):
    df = spark.createDataFrame([r.asDict() for r in gold_rows])
    got = {_key(r): r.t for r in df.select("country", "year", "event_type", "related_id",
                                           models.keyed_test_flag().alias("t")).collect()}
    assert got == {_key(r): _md5_test(r) for r in gold_rows}


def test_keyed_split_comparison_counts(spark, sf0001, gold_rows):
    rows = analysis.keyed_split_comparison(spark, sf0001).collect()
    n_test = sum(_md5_test(r) for r in gold_rows)
    assert [r.Model for r in rows] == list(models.MODEL_ORDER)
    for r in rows:
        assert (r.n_train, r.n_test) == (len(gold_rows) - n_test, n_test)


def test_model_save_load(spark, sf0001, gold_rows):
    rows = analysis.model_save_load(spark, sf0001).collect()
    assert [r.Model for r in rows] == list(models.MODEL_ORDER)
    for r in rows:
        assert r.n_scored == len(gold_rows) and r.n_changed == 0


def test_assemble_features(spark, sf0001, gold_rows):
    got = {_key(r): (list(r.features), r.label) for r in analysis.assemble_features(spark, sf0001).collect()}
    assert len(got) == len(gold_rows)
    for r in gold_rows:
        assert got[_key(r)] == ([float(r[f]) for f in models.FEATURES], r[models.LABEL])


def test_no_label_is_dropped(spark, sf0001):
    frame = models.training_frame(refine_jobs.gold(spark, sf0001))
    assert frame.where(F.col("label").isNull()).count() == 0


def test_dashboard_export_reads_back_gold(spark, sf0001):
    back = analysis.dashboard_export(spark, sf0001)
    gold = refine_jobs.gold(spark, sf0001)
    assert back.columns == gold.columns
    cols = [c for c in gold.columns if c != "ingestion_time"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(
        map(tuple, gold.select(*cols).collect()), key=repr)


def test_analysis_job_appends_runs(spark, sf0001):
    from wattline.operators import runs
    from wattline.sources import tracking

    store = tracking.store_dir(spark)
    before = 0
    try:
        before = spark.read.parquet(f"{store}/tracked_runs").count()
    except Exception:  # no store yet
        pass
    results = {r.Model: r for r in analysis.carbon_model_training(spark, sf0001).collect()}
    assert list(results) == list(models.MODEL_ORDER)
    tracked = spark.read.parquet(f"{store}/tracked_runs")
    assert tracked.count() == before + 5
    best = runs.best_runs(tracked, spark.read.parquet(f"{store}/run_metrics")).collect()
    assert len(best) == 1 and best[0].Model in results
