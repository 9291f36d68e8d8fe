"""Queries over the run store: tracked runs, their logged metrics and predictions.

The store is three tables: ``tracked_runs`` (one row per training run),
``run_metrics`` (metrics a run logged, possibly several times) and
``prediction_log`` (test-set predictions). A run's metric is its latest
logged value: latest ``logged_at``, then highest ``step``.

Per-experiment and per-run reductions are hash aggregates with map-side
partial results, so a dominant experiment does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.ranking import global_rank, with_previous
from wattline.operators.stats import histogram, kde_curve

METRIC_KEYS = ("RMSE", "MAE", "R2")

# The main experiment of the analysis job.
MAIN_EXPERIMENT = "World_Energy_Prediction"


def latest_metrics(run_metrics: DataFrame) -> DataFrame:
    """One row per (run_id, metric_key): the value logged last."""
    last = F.max(F.struct("logged_at", "step", "value")).alias("_last")
    return run_metrics.groupBy("run_id", "metric_key").agg(last).select(
        "run_id", "metric_key", F.col("_last.value").alias("value")
    )


def run_results(tracked_runs: DataFrame, run_metrics: DataFrame, experiment: str = MAIN_EXPERIMENT) -> DataFrame:
    """Finished runs of an experiment with their latest RMSE, MAE and R2 (NULL if never logged)."""
    runs = tracked_runs.where((F.col("status") == "FINISHED") & (F.col("experiment_name") == experiment)).select(
        "run_id", F.col("run_name").alias("Model"), "start_time"
    )
    wide = (
        latest_metrics(run_metrics.where(F.col("metric_key").isin(*METRIC_KEYS)))
        .groupBy("run_id")
        .agg(*[F.max(F.when(F.col("metric_key") == k, F.col("value"))).alias(k) for k in METRIC_KEYS])
    )
    return runs.join(wide, "run_id", "left")


def melt_metrics(results: DataFrame) -> DataFrame:
    """One row per run and metric: run_id, Model, Metric, Score."""
    return results.unpivot(["run_id", "Model"], list(METRIC_KEYS), "Metric", "Score")


def error_metrics(melted: DataFrame) -> DataFrame:
    """The error metrics only (every metric but R2)."""
    return melted.where(F.col("Metric") != "R2")


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def model_leaderboard(results: DataFrame) -> DataFrame:
    """Runs ranked by R2 descending; NaN or NULL last; ties by start_time, then run_id."""
    order = [
        F.when(_valid(F.col("R2")), F.lit(0)).otherwise(F.lit(1)),
        F.when(_valid(F.col("R2")), -F.col("R2")),
        F.col("start_time"),
        F.col("run_id"),
    ]
    ranked = global_rank(results, [o.asc_nulls_last() for o in order])
    return ranked.select("run_id", "Model", "R2", "rank")


def metric_drift(tracked_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Change in R2 from each finished run to the next one of the same experiment and model.

    Runs follow each other by start, then run_id; runs without a model name are left out.
    A run without a usable R2 keeps its place, and ``change`` is NULL there and in the next run.
    """
    r2 = latest_metrics(run_metrics.where(F.col("metric_key") == "R2")).select("run_id", F.col("value").alias("R2"))
    finished = tracked_runs.where((F.col("status") == "FINISHED") & F.col("run_name").isNotNull())
    scored = finished.select("experiment_name", F.col("run_name").alias("Model"), "run_id", "start_time").join(r2, "run_id", "left")
    paired = with_previous(scored, ["experiment_name", "Model"], ["start_time", "run_id"], ["run_id", "R2"]).where("previous IS NOT NULL")
    usable = _valid(F.col("R2")) & _valid(F.col("previous.R2"))
    return paired.select(
        "experiment_name", "Model", "run_id", "start_time", "R2",
        F.col("previous.run_id").alias("previous_run_id"),
        F.col("previous.R2").alias("previous_R2"),
        F.when(usable, F.col("R2") - F.col("previous.R2")).alias("change"),
    )


def best_runs(tracked_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Best finished run of every experiment by latest R2; earliest start wins ties; NaN never wins."""
    r2 = latest_metrics(run_metrics.where(F.col("metric_key") == "R2")).select("run_id", F.col("value").alias("R2"))
    runs = tracked_runs.where(F.col("status") == "FINISHED").select(
        "experiment_name", "run_id", "run_name", "start_time"
    )
    cand = runs.join(r2, "run_id").where(_valid(F.col("R2")))
    best = cand.groupBy("experiment_name").agg(
        F.min(F.struct((-F.col("R2")).alias("k"), "start_time", "run_id", "run_name", "R2")).alias("_b")
    )
    return best.select(
        "experiment_name",
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.run_name").alias("Model"),
        F.col("_b.R2").alias("R2"),
    )


def run_history(tracked_runs: DataFrame) -> DataFrame:
    """Per experiment and model: runs by status and the latest start and finish."""
    status = F.col("status")

    def n_status(s: str) -> Column:
        return F.count(F.when(status == s, F.lit(1))).cast("bigint")

    return tracked_runs.groupBy("experiment_name", F.col("run_name").alias("Model")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        n_status("FINISHED").alias("n_finished"),
        n_status("FAILED").alias("n_failed"),
        n_status("RUNNING").alias("n_running"),
        F.max("start_time").alias("last_start"),
        F.max(F.when(status == "FINISHED", F.col("end_time"))).alias("last_finished_end"),
    )


def with_residual(predictions: DataFrame) -> DataFrame:
    """Adds residual = label - prediction (NULL when the prediction is)."""
    return predictions.withColumn("residual", F.col("label") - F.col("prediction"))


def metric_aggregates(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """n, rmse, mae and r2 over rows with a prediction, as aggregate expressions.

    r2 = 1 - SSE / SST with SST = n * var_pop(label) over the same rows; NULL
    when SST is 0, and all three NULL when n is 0.
    """
    has = F.col(prediction).isNotNull()
    e = F.col(label) - F.col(prediction)
    n = F.count(F.when(has, F.lit(1)))
    sse = F.sum(e * e)
    sst = F.var_pop(F.when(has, F.col(label))) * n
    return [
        n.cast("bigint").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
    ]


def regression_metrics(predictions: DataFrame, by: str = "run_id") -> DataFrame:
    """RMSE, MAE and R2 per run over its non-null predictions, repeats counted."""
    return predictions.groupBy(by).agg(*metric_aggregates())


def metric_rows(metrics: DataFrame) -> DataFrame:
    """Long form for the run-metric store: three rows per run, undefined values as NaN."""
    nan = F.lit(float("nan"))
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("metric_key"), F.coalesce(F.col(c), nan).alias("value"))
            for k, c in (("RMSE", "rmse"), ("MAE", "mae"), ("R2", "r2"))
        ]
    )
    return metrics.select("run_id", F.inline(rows))


def label_range(predictions: DataFrame) -> DataFrame:
    """Smallest and largest actual label per run."""
    return predictions.groupBy("run_id").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))


def residual_histogram(predictions: DataFrame, bins: int = 40) -> DataFrame:
    """Per run: equal-width histogram of its residuals, empty bins kept."""
    res = with_residual(predictions).where(F.col("residual").isNotNull())
    return histogram(res, "residual", bins, group=("run_id",))


def residual_density(predictions: DataFrame, bins: int = 40, points: int = 200) -> DataFrame:
    """Per run: kernel density of its residuals, scaled to its histogram."""
    res = with_residual(predictions).where(F.col("residual").isNotNull())
    return kde_curve(res, "residual", bins, points, group=("run_id",))


def predictions_of_best(predictions: DataFrame, best: DataFrame, experiment: str = MAIN_EXPERIMENT) -> DataFrame:
    """Every logged prediction of the experiment's best run (none without one).

    The best-run table holds one row per experiment, so it is broadcast.
    """
    chosen = best.where(F.col("experiment_name") == experiment).select("run_id")
    return predictions.join(F.broadcast(chosen), "run_id", "left_semi").select("run_id", "label", "prediction")

