"""The analysis job and its parts: features, splits, the five models, diagnostics.

Training reads gold refined from the topic. The training frame is written
once as a table in the run's folder and read back, which both cuts the
lineage (a lost executor recomputes from that table, not from the topic)
and gives every model the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import models, runs, stats
from wattline.operators.refine import EVENT_KEY
from wattline.plans.dashboard_jobs import PROFILE_COLUMNS
from wattline.plans.refine_jobs import GOLD_LOGIC, gold
from wattline.sources import csv_files, tracking, workspace
from wattline.sources.materialize import materialized


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training frame over gold, written once per version of gold and read back."""
    g = gold(spark, tables_dir)
    return materialized("training_frame", g, EVENT_KEY, models.training_frame, salt=GOLD_LOGIC)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold row's key, its five features as an array, and the label."""
    return models.features_as_array(models.training_frame(gold(spark, tables_dir)))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """Each gold row tagged train or test by the seeded 80/20 random split."""
    return models.split_sides(_frame(spark, tables_dir), seed=seed).select(*EVENT_KEY, "side")


def _terms(spark: SparkSession, model) -> DataFrame:
    return spark.createDataFrame(models.coefficients(model), "term string, coefficient double")


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients over every gold row."""
    return _terms(spark, models.fit("Linear_Regression", _frame(spark, tables_dir)))


def fit_glm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian identity-link GLM coefficients over every gold row."""
    return _terms(spark, models.fit("Generalized_Linear_Reg", _frame(spark, tables_dir)))


def _training_predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    frame = _frame(spark, tables_dir)
    model = models.fit(name, frame)
    return models.score(model, frame).select(*EVENT_KEY, "prediction")


def score_gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold row scored by the linear model fitted on all of gold."""
    return _training_predictions(spark, tables_dir, "Linear_Regression")


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training predictions of a depth-5 regression tree."""
    return _training_predictions(spark, tables_dir, "Decision_Tree")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training predictions of a 20-tree random forest."""
    return _training_predictions(spark, tables_dir, "Random_Forest")


def fit_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training predictions of 20 rounds of gradient-boosted trees."""
    return _training_predictions(spark, tables_dir, "Gradient_Boosted_Trees")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the random forest fitted on all of gold."""
    forest = models.fit("Random_Forest", _frame(spark, tables_dir))
    return spark.createDataFrame(models.importances(forest), "feature string, importance double")


def _compare(spark: SparkSession, tables_dir: str):
    frame = _frame(spark, tables_dir)
    train, test = models.random_split(frame)
    return models.compare(train, test), frame


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five regressors on one seeded random split, scored on the test rows."""
    (rows, _), _ = _compare(spark, tables_dir)
    return models.results_frame(spark, rows)


def keyed_split_comparison(spark: SparkSession, tables_dir: str, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """The five regressors on a split fixed by an MD5 of each row's key."""
    frame = _frame(spark, tables_dir)
    flagged = frame.withColumn("_test", models.keyed_test_flag(seed))
    train = flagged.where(~F.col("_test")).drop("_test")
    test = flagged.where(F.col("_test")).drop("_test")
    counts = flagged.agg(
        F.count(F.when(~F.col("_test"), F.lit(1))).alias("n_train"), F.count(F.when(F.col("_test"), F.lit(1))).alias("n_test")
    ).first()
    rows, _ = models.compare(train, test, seed)
    out = models.results_frame(spark, rows)
    return out.select("*", F.lit(counts["n_train"]).cast("bigint").alias("n_train"),
                      F.lit(counts["n_test"]).cast("bigint").alias("n_test"))


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each compared model under its run, load it back in a new session and rescore every gold row.

    Both predictions are computed on the same rows in one pass (the original
    model's output is renamed before the reloaded model scores), so the
    comparison needs no join.
    """
    run_dir = workspace.new_run_dir(spark, "models")
    (rows, fitted), frame = _compare(spark, tables_dir)
    other = spark.newSession()
    out = []
    for i, name in enumerate(models.MODEL_ORDER):
        path = f"{run_dir}/runs/{i:02d}-{name}/model"
        models.save(fitted[name], path)
        reloaded = models.load(path, other)
        first = fitted[name].transform(frame).withColumnRenamed("prediction", "_p1")
        both = reloaded.transform(first)
        diff = both.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(~F.col("_p1").eqNullSafe(F.col("prediction")), F.lit(1))).alias("d"),
        ).first()
        out.append((name, int(diff["n"]), int(diff["d"])))
    return spark.createDataFrame(out, "Model string, n_scored bigint, n_changed bigint")


def missing_intensity_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carbon intensity of every gold row: as observed, or estimated by the best model where it is missing.

    The comparison of the models and the best one itself are saved in the run's folder.
    """
    run_dir = workspace.new_run_dir(spark, "estimates")
    filled, rows, model = models.fill_missing(_frame(spark, tables_dir))
    models.results_frame(spark, rows).write.parquet(f"{run_dir}/model_results")
    if model is not None:
        models.save(model, f"{run_dir}/model")
    return filled


def dashboard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write gold and the model results as CSV for the dashboard; return gold read back."""
    run_dir = workspace.new_run_dir(spark, "dashboard_export")
    g = gold(spark, tables_dir)
    gold_path = f"{run_dir}/gold_dashboard"
    csv_files.write_csv(g, gold_path)
    (rows, _), _ = _compare(spark, tables_dir)
    csv_files.write_csv(models.results_frame(spark, rows), f"{run_dir}/model_results")
    return csv_files.read_csv(spark, gold_path, g.schema)


def carbon_model_training(spark: SparkSession, tables_dir: str, experiment: str = runs.MAIN_EXPERIMENT) -> DataFrame:
    """The analysis job: profile, train and compare, log runs, pick the best, write diagnostics.

    The profile tables, saved models, the best model's test predictions and
    residuals and the random forest's feature importances go to one run
    folder; each model's run and its RMSE, MAE and R2 are appended to the
    shared run store under ``experiment``. Returns the model results.
    """
    from wattline.plans.refine_jobs import layer_counts

    run_dir = workspace.new_run_dir(spark, "analysis")
    g = gold(spark, tables_dir)
    layer_counts(spark, tables_dir).write.parquet(f"{run_dir}/layer_counts")
    stats.summary_stats(g, list(PROFILE_COLUMNS)).write.parquet(f"{run_dir}/summary_stats")
    stats.grouped_mean(g, "year", "carbon_intensity_elec", "mean_carbon_intensity").write.parquet(f"{run_dir}/yearly_mean")
    stats.histogram(g, "renewable_ratio", 30).write.parquet(f"{run_dir}/renewable_histogram")
    stats.kde_curve(g, "renewable_ratio", 30, 200).write.parquet(f"{run_dir}/renewable_density")
    stats.correlation_matrix(g, [*models.FEATURES, models.LABEL]).write.parquet(f"{run_dir}/correlation")

    frame = _frame(spark, tables_dir)
    frame.write.parquet(f"{run_dir}/training_frame")
    train, test = models.random_split(frame)
    test = test.persist()
    started = tracking.now()
    rows, fitted = models.compare(train, test)
    execution = tracking.new_run_id()
    store = tracking.store_dir(spark)
    run_rows, metric_rows = [], []
    for name, rmse, mae, r2 in rows:
        run_id = tracking.new_run_id()
        artifact = f"{run_dir}/runs/{run_id}/model"
        models.save(fitted[name], artifact)
        run_rows.append((run_id, experiment, name, "FINISHED", started, tracking.now(), artifact))
        metric_rows += [(run_id, "RMSE", rmse), (run_id, "MAE", mae), (run_id, "R2", r2)]
    tracking.log_runs(spark, run_rows, execution, store)
    tracking.log_metrics(spark.createDataFrame(metric_rows, "run_id string, metric_key string, value double"),
                         execution, store)
    best_name = models.best(rows)
    if best_name is not None:
        preds = models.score(fitted[best_name], test).select(*EVENT_KEY, "label", "prediction")
        runs.with_residual(preds).write.parquet(f"{run_dir}/best_predictions")
    spark.createDataFrame(models.importances(fitted["Random_Forest"]), "feature string, importance double").write.parquet(
        f"{run_dir}/feature_importances")
    test.unpersist()
    return models.results_frame(spark, rows)

