"""Jobs over the run store: results, leaderboards, best runs and prediction diagnostics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import runs
from wattline.sources import tables, tracking


def _results(spark: SparkSession, tables_dir: str, experiment: str) -> DataFrame:
    return runs.run_results(tables.tracked_runs(spark, tables_dir), tables.run_metrics(spark, tables_dir), experiment)


def melt_metrics(spark: SparkSession, tables_dir: str, experiment: str = runs.MAIN_EXPERIMENT) -> DataFrame:
    """One row per finished run of the experiment and metric."""
    return runs.melt_metrics(_results(spark, tables_dir, experiment))


def error_metrics(spark: SparkSession, tables_dir: str, experiment: str = runs.MAIN_EXPERIMENT) -> DataFrame:
    """RMSE and MAE rows of the unpivoted results."""
    return runs.error_metrics(melt_metrics(spark, tables_dir, experiment))


def model_leaderboard(spark: SparkSession, tables_dir: str, experiment: str = runs.MAIN_EXPERIMENT) -> DataFrame:
    """Finished runs of the experiment ranked by test R2."""
    return runs.model_leaderboard(_results(spark, tables_dir, experiment))


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best run of every experiment by test R2."""
    return runs.best_runs(tables.tracked_runs(spark, tables_dir), tables.run_metrics(spark, tables_dir))


def metric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How test R2 moved between consecutive finished runs of each experiment and model."""
    return runs.metric_drift(tables.tracked_runs(spark, tables_dir), tables.run_metrics(spark, tables_dir))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per experiment and model by status, with the latest start and finish."""
    return runs.run_history(tables.tracked_runs(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of every run's logged predictions."""
    return runs.regression_metrics(tables.prediction_log(spark, tables_dir))


def log_run_metrics(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append each run's recomputed RMSE, MAE and R2 to the run-metric store.

    The store is append-only: every execution adds its rows, tagged with its
    own execution id, and the rows of this execution are returned.
    """
    store = store or tracking.store_dir(spark)
    execution = uuid.uuid4().hex
    rows = runs.metric_rows(runs.regression_metrics(tables.prediction_log(spark, tables_dir)))
    tracking.log_metrics(rows, execution, store)
    return tracking.read_metrics(spark, store, execution).select("run_id", "metric_key", "value")


def actual_vs_predicted(spark: SparkSession, tables_dir: str, experiment: str = runs.MAIN_EXPERIMENT) -> DataFrame:
    """Every logged prediction of the experiment's best run."""
    best = best_model(spark, tables_dir)
    return runs.predictions_of_best(tables.prediction_log(spark, tables_dir), best, experiment)


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged prediction with its residual."""
    preds = tables.prediction_log(spark, tables_dir)
    return runs.with_residual(preds).select("run_id", "country", "year", "label", "prediction", "residual")


def label_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest label of each run."""
    return runs.label_range(tables.prediction_log(spark, tables_dir))


def residual_distribution(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """40-bin residual histogram of each run."""
    return runs.residual_histogram(tables.prediction_log(spark, tables_dir), bins)


def residual_density(spark: SparkSession, tables_dir: str, bins: int = 40, points: int = 200) -> DataFrame:
    """Residual kernel density of each run on 200 points."""
    return runs.residual_density(tables.prediction_log(spark, tables_dir), bins, points)
