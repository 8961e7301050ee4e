"""The one-tree gradient-boosted forecast: fit, save, load, score and describe.

The model is a ``PipelineModel`` of three stages, so the feature order travels
with the saved folder:

1. a ``SQLTransformer`` spreading the fourteen lag lists of a matrix row into
   scalar columns ``<series>_<j>``;
2. a ``VectorAssembler`` whose input columns are the 105 feature names in
   model order;
3. a ``GBTRegressor`` with one tree of depth at most 3, squared loss and step
   size 0.1, every feature continuous.

With one iteration the boosted model is a single regression tree of weight
1.0, so each prediction is the mean training label of a leaf.  Fitting runs on
Spark's distributed tree learner; scoring is a narrow ``transform``.

Fits and scores here build the feature vector from the lag lists at once, with the
same values in the same order as the first two stages, whose hundred scalar
columns take many times as long.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.plans.features import feature_array
from panelcast.schema import COVARIATE_SERIES, TARGET, WINDOW, feature_names

MODEL_SEED = 42
TREE_DEPTH = 3
STEP_SIZE = 0.1
MAX_BINS = 32


def _spread_statement(window: int = WINDOW) -> str:
    """SQL that adds one scalar double column per covariate lag element."""
    spread = [
        f"CAST(element_at({s}_lags, {j}) AS DOUBLE) AS {s}_{j}"
        for s in COVARIATE_SERIES
        for j in range(1, window + 1)
    ]
    return "SELECT *, " + ", ".join(spread) + " FROM __THIS__"


def gbt_pipeline(trees: int = 1, seed: int = MODEL_SEED, window: int = WINDOW) -> Pipeline:
    """The unfitted pipeline: spread lag lists, assemble 105 features, boost ``trees`` trees."""
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        maxIter=trees,
        maxDepth=TREE_DEPTH,
        maxBins=MAX_BINS,
        stepSize=STEP_SIZE,
        lossType="squared",
        subsamplingRate=1.0,
        seed=seed,
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=_spread_statement(window)),
            VectorAssembler(inputCols=feature_names(window), outputCol="features", handleInvalid="error"),
            gbt,
        ]
    )


def fit_model(train: DataFrame, trees: int = 1, seed: int = MODEL_SEED) -> PipelineModel:
    """Fit the pipeline on the rows of ``train`` (a training-matrix frame, so without missing values)."""
    spread, assemble, boost = gbt_pipeline(trees, seed).getStages()
    return PipelineModel([spread, assemble, boost.fit(with_vectors(train))])


def with_vectors(examples: DataFrame) -> DataFrame:
    """``examples`` with their 105 features as the vector ``features``, in model order, unless they have it already."""
    if "features" in examples.columns:
        return examples
    return examples.withColumn("features", array_to_vector(feature_array()))


def vectors_only(matrix: DataFrame) -> DataFrame:
    """The matrix with the vector ``features`` in place of its feature columns.

    Stored this way it takes less space, and fits and scores read it several times as fast.
    """
    columns = [*[f"{TARGET}_{j}" for j in range(1, WINDOW + 1)], *[f"{s}_lags" for s in COVARIATE_SERIES]]
    return with_vectors(matrix).drop(*columns)


def predicted(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``examples`` with the model's ``prediction``."""
    return booster(model).transform(with_vectors(examples)).select(*examples.columns, "prediction")


def booster(model: PipelineModel) -> GBTRegressionModel:
    """The boosted-trees stage of a fitted pipeline."""
    return model.stages[-1]


def score(model: PipelineModel, examples: DataFrame, keep: tuple[str, ...] = ("device_id", "seq", "record_date")
          ) -> DataFrame:
    """``keep`` columns, ``prediction`` and ``label`` for every row of ``examples``."""
    cols = [c for c in keep if c in examples.columns]
    return predicted(model, examples).select(*cols, "prediction", "label")


def save_model(model: PipelineModel, path: str) -> str:
    """Write ``model`` to the new folder ``path`` and return the path."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """A model saved by :func:`save_model`, loaded without refitting."""
    return PipelineModel.load(path)


def errors(scored: DataFrame | GroupedData, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row, or one for each group: examples, mae and mse of ``prediction`` against ``label``."""
    diff = F.col(prediction) - F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg(F.abs(diff)).alias("mae"),
        F.avg(diff * diff).alias("mse"),
    )


def fit_summary(model: PipelineModel, train: DataFrame) -> DataFrame:
    """One row describing a fit: examples, features, trees, depth, leaves and train_mse."""
    gbt = booster(model)
    tree = gbt.trees[0]
    leaves = (tree.numNodes + 1) // 2
    err = errors(score(model, train, ()))
    return err.select(
        F.col("examples").cast("bigint").alias("examples"),
        F.lit(gbt.numFeatures).cast("int").alias("features"),
        F.lit(gbt.getNumTrees).cast("int").alias("trees"),
        F.lit(tree.depth).cast("int").alias("depth"),
        F.lit(leaves).cast("int").alias("leaves"),
        F.col("mse").alias("train_mse"),
    )


def leaf_report(model: PipelineModel, train: DataFrame) -> DataFrame:
    """One row per leaf reached by the training rows: leaf, examples, prediction.

    Leaf ids are the tree's own leaf indices, so they are fixed for a model.
    With a single tree every row of a leaf has the same prediction.
    """
    gbt = booster(model)
    gbt.setLeafCol("_leaves")
    try:
        scored = gbt.transform(with_vectors(train))
    finally:
        gbt.setLeafCol("")
    leaf = F.get(vector_to_array(F.col("_leaves")), 0)
    return (
        scored.groupBy(leaf.cast("int").alias("leaf"))
        .agg(F.count(F.lit(1)).alias("examples"), F.max("prediction").alias("prediction"))
        .orderBy("leaf")
    )


def feature_importance(model: PipelineModel, window: int = WINDOW) -> list[tuple[int, str, float]]:
    """(position, name, importance) of each feature, from the fitted trees' gains."""
    imp = booster(model).featureImportances.toArray()
    return [(i, n, float(imp[i])) for i, n in enumerate(feature_names(window))]


__all__ = [
    "MODEL_SEED",
    "TARGET",
    "booster",
    "errors",
    "feature_importance",
    "fit_model",
    "fit_summary",
    "gbt_pipeline",
    "leaf_report",
    "load_model",
    "save_model",
    "score",
    "vectors_only",
]
