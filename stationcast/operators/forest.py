"""The random-forest temperature model (MLlib) and its descriptions.

Training runs MLlib's distributed forest: features are binned from a
sample, then each tree level aggregates split statistics across executors
and only the small statistics reach the driver, which grows the trees.
Scoring is a JVM projection with no Python in the loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.scoring import FEATURES

LABEL = "temperature"


def assembler(features: Sequence[str] = FEATURES, handle_invalid: str = "error") -> VectorAssembler:
    """Pack the features, unscaled and in order, into ``features``; null or NaN is an error by default."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid=handle_invalid)


def forest_estimator(num_trees: int = 10, max_depth: int = 5, seed: int = 42) -> RandomForestRegressor:
    """Regression forest with the model's settings (variance impurity, 32 bins, bootstrap, a third of features per split)."""
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        impurity="variance",
        maxBins=32,
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="onethird",
        minInstancesPerNode=1,
    )


def fit_forest(
    train: DataFrame, num_trees: int = 10, max_depth: int = 5, seed: int = 42, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit the forest on training rows, keeping the assembled input cached only during the fit.

    The cache spills to disk when it does not fit in memory, and a lost
    executor's blocks are recomputed from the (deterministic) lineage.
    Rows that come with their ``features`` vector are not cached again, so
    that several fits can share one cache.
    """
    asm = assembler(features)
    shared = "features" in train.columns
    assembled = (train if shared else asm.transform(train)).select("features", LABEL)
    if not shared:
        assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if assembled.limit(1).count() == 0:
            raise ValueError("no training rows to fit the temperature forest")
        rf_model = forest_estimator(num_trees, max_depth, seed).fit(assembled)
    finally:
        if not shared:
            assembled.unpersist()
    return PipelineModel(stages=[asm, rf_model])


def forest_by_version(models: Mapping[dt.datetime, PipelineModel], version: str) -> PipelineModel:
    """One model that answers each row with the forest of the instant in its column ``version``.

    The rows are read once for all forests, and each is scored by its own forest only.
    """
    answers = [f"answer_{i}" for i in range(len(models))]
    forests = [forest_of(model).setPredictionCol(name) for model, name in zip(models.values(), answers)]
    cases = " ".join(f"WHEN TIMESTAMP_NTZ '{instant}' THEN {name}" for instant, name in zip(models, answers))
    chosen = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(answers)}), CASE {version} {cases} END AS prediction FROM __THIS__")
    return PipelineModel(stages=[assembler(), *forests, chosen])


def forest_of(model: PipelineModel) -> RandomForestRegressionModel:
    return model.stages[-1]


def tree_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree: depth (splits on the longest path), nodes and leaves.

    Leaves are counted from the tree's own rendering, where every leaf is
    one ``Predict:`` line, so ``nodes == 2 * leaves - 1`` is a real check.
    The forest already lives on the driver; this reads its ten trees.
    """
    rows = []
    for i, tree in enumerate(forest_of(model).trees):
        leaves = tree.toDebugString.count("Predict:")
        rows.append((i, int(tree.depth), int(tree.numNodes), leaves))
    return spark.createDataFrame(rows, "tree int, depth int, nodes int, leaves int")


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Impurity importance of each feature, in feature order (sums to 1, or all 0)."""
    imp = forest_of(model).featureImportances.toArray()
    rows = [(i, f, float(imp[i])) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "feature_index int, feature string, importance double")


def predict(model: PipelineModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Append the forest's unrounded prediction."""
    out = model.transform(df).drop("features")
    return out if output == "prediction" else out.withColumnRenamed("prediction", output)


def lenient_scoring_model(model: PipelineModel) -> PipelineModel:
    """The same forest, but incomplete rows are kept (as NaN, or in a bin of their own) instead of failing.

    Callers choose another answer for such rows; their forest output is ignored.
    """
    return PipelineModel(stages=[s.copy({s.handleInvalid: "keep"}) if s.hasParam("handleInvalid") else s for s in model.stages])


def with_features_complete(df: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return df.withColumn("features_complete", complete)
