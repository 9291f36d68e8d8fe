"""Regression models of carbon intensity, trained and scored with Spark MLlib.

Five regressors are compared on one shared split: linear regression, a
decision tree, a random forest, gradient-boosted trees and a Gaussian GLM.
Fits are distributed MLlib jobs; metrics are one aggregate per model over
the scored test rows, which never leave the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.refine import EVENT_KEY
from wattline.operators.runs import metric_aggregates

# Model inputs, unscaled and in this order, and the label.
FEATURES = ("year", "gdp_per_capita", "renewable_ratio", "fossil_ratio", "energy_efficiency_score")
LABEL = "carbon_intensity_elec"

# Model names in the order they are trained; ties go to the earlier one.
MODEL_ORDER = (
    "Linear_Regression",
    "Decision_Tree",
    "Random_Forest",
    "Gradient_Boosted_Trees",
    "Generalized_Linear_Reg",
)

DEFAULT_SEED = 42


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Packs the feature columns, as doubles, into ``features``."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def training_frame(gold: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                   keep: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Key columns, the feature vector and ``label``; zero labels are kept.

    Features are copied to positional names first, since a key column (year)
    is also a feature.
    """
    slots = [f"_f{i}" for i in range(len(features))]
    casted = gold.select(
        *keep,
        *[F.col(f).cast("double").alias(s) for f, s in zip(features, slots)],
        F.col(label).cast("double").alias("label"),
    )
    return assembler(slots).transform(casted).select(*keep, "features", "label")


def features_as_array(frame: DataFrame) -> DataFrame:
    """The vector column as ``array<double>``, for tables and exports."""
    return frame.withColumn("features", vector_to_array("features"))


def random_split(frame: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Seeded Bernoulli split by row (independent of country, year and time)."""
    train, test = frame.randomSplit(list(weights), seed=seed)
    return train, test


def split_sides(frame: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = DEFAULT_SEED) -> DataFrame:
    """Every row tagged 'train' or 'test' by the seeded random split."""
    train, test = random_split(frame, weights, seed)
    return train.withColumn("side", F.lit("train")).unionByName(test.withColumn("side", F.lit("test")))


def keyed_test_flag(seed: int = DEFAULT_SEED, key: Sequence[str] = EVENT_KEY, test_share: int = 20):
    """A split that reproduces anywhere: MD5 of 'seed|key parts', first 8 hex digits, mod 100.

    A row is a test row when that number is >= 100 - test_share. NULL key parts
    are written as empty text.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]
    digest = F.md5(F.encode(F.concat_ws("|", *parts), "UTF-8"))
    bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))
    return bucket >= F.lit(100 - test_share)


def estimators(seed: int = DEFAULT_SEED) -> dict[str, Callable[[], object]]:
    """The five regressors with their settings, by name, in training order."""
    return {
        "Linear_Regression": lambda: LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True),
        "Decision_Tree": lambda: DecisionTreeRegressor(maxDepth=5, maxBins=32, minInstancesPerNode=1, seed=seed),
        "Random_Forest": lambda: RandomForestRegressor(
            numTrees=20, maxDepth=5, maxBins=32, featureSubsetStrategy="auto", bootstrap=True, seed=seed
        ),
        "Gradient_Boosted_Trees": lambda: GBTRegressor(
            maxIter=20, stepSize=0.1, maxDepth=5, maxBins=32, lossType="squared", seed=seed
        ),
        "Generalized_Linear_Reg": lambda: GeneralizedLinearRegression(
            family="gaussian", link="identity", regParam=0.0, fitIntercept=True
        ),
    }


def fit(name: str, train: DataFrame, seed: int = DEFAULT_SEED):
    """Fit one named regressor on a frame with ``features`` and ``label``."""
    return estimators(seed)[name]().fit(train)


def coefficients(model, features: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of a linear model, intercept first."""
    return [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())
    ]


def importances(model, features: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    """(feature, importance) pairs of a tree ensemble; they sum to 1 unless no tree splits."""
    values = model.featureImportances.toArray()
    return [(f, float(values[i])) for i, f in enumerate(features)]


def score(model, frame: DataFrame) -> DataFrame:
    """Adds ``prediction``."""
    return model.transform(frame)


def test_metrics(preds: DataFrame) -> DataFrame:
    """RMSE, MAE and R2 of scored rows, one aggregate."""
    return preds.agg(*metric_aggregates()).select(
        F.col("rmse").alias("RMSE"), F.col("mae").alias("MAE"), F.col("r2").alias("R2"), "n"
    )


def compare(train: DataFrame, test: DataFrame, seed: int = DEFAULT_SEED, names: Sequence[str] = MODEL_ORDER,
            parallel: bool = True):
    """Fit each model on ``train`` and score it on ``test``.

    Returns (results rows in ``names`` order, fitted models by name). The
    train and test frames are persisted once for all fits, then released.
    The fits are independent distributed jobs; with ``parallel`` they are
    submitted from concurrent threads so that their stages share the cluster
    instead of queueing one model behind another.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)

    def one(name: str):
        model = fit(name, train, seed)
        m = test_metrics(score(model, test)).first()
        return (name, m["RMSE"], m["MAE"], m["R2"]), model

    try:
        if parallel and len(names) > 1:
            with ThreadPoolExecutor(max_workers=len(names)) as pool:
                done = list(pool.map(one, names))
        else:
            done = [one(n) for n in names]
    finally:
        train.unpersist()
        test.unpersist()
    return [row for row, _ in done], {row[0]: model for row, model in done}


def best(rows: Sequence[tuple]) -> str | None:
    """Name of the model with the highest R2 among the results: the earlier one wins a tie, NaN never wins."""
    known = [(r2, -i, name) for i, (name, _, _, r2) in enumerate(rows) if r2 is not None and r2 == r2]
    return max(known)[2] if known else None


def fill_missing(frame: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, list[tuple], object | None]:
    """Estimate the label where it is 0, which is how a missing one is stored.

    The models are fitted on some of the rows with a known label and compared on the
    others; only the best one is applied, and only to the rows without a label. Returns
    ``frame`` with ``observed``, ``estimate`` and ``model`` in place of features and label,
    the results of all models, and the best model. If the known rows are too few to
    compare models, estimates and ``model`` are missing.
    """
    known, unknown = frame.where("label != 0"), frame.where("label = 0")
    train, test = random_split(known, seed=seed)
    rows, fitted = ([], {}) if train.isEmpty() or test.isEmpty() else compare(train, test, seed)
    name = best(rows)
    nothing = F.lit(None).cast("double")
    estimated = score(fitted[name], unknown) if name else unknown.withColumn("prediction", nothing)
    keys = [c for c in frame.columns if c not in ("features", "label")]
    both = known.select(*keys, F.col("label").alias("observed"), nothing.alias("estimate")).unionByName(
        estimated.select(*keys, nothing.alias("observed"), F.col("prediction").alias("estimate"))
    )
    return both.withColumn("model", F.lit(name).cast("string")), rows, fitted.get(name)


def results_frame(spark, rows) -> DataFrame:
    """Model results as a DataFrame: Model, RMSE, MAE, R2 (one row per model)."""
    return spark.createDataFrame(rows, "Model string, RMSE double, MAE double, R2 double")


def save(model, path: str) -> None:
    """Save a fitted model as a one-stage pipeline model; ``path`` must not exist."""
    PipelineModel(stages=[model]).write().save(path)


def load(path: str, session=None) -> PipelineModel:
    """Load a model saved by :func:`save`, optionally through another session."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)

