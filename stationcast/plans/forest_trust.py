"""How far the forest's answers can be trusted: ranges around them, and a check on data without a pattern."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.hashing import unit_hash
from stationcast.operators import forest as rf
from stationcast.operators.metrics import approx_quantiles, error_metrics, residual
from stationcast.operators.sampling import DEFAULT_SEED, assign_split, train_test_split
from stationcast.plans.observations import OBSERVATION_KEY, observations
from stationcast.tables import read_table, store_table

#: Share of the training rows that the forest learns from; its errors on the others give the ranges.
LEARNING_SHARE = 0.6
#: A range leaves out a twentieth of the errors at each end.
ENDS = (0.05, 0.95)


def with_ranges(model: PipelineModel, unseen: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``prediction``, ``lower`` and ``upper`` to ``rows``, from the model's errors on rows that it has not seen.

    Errors differ by the hour of the day, so each hour has its own ends.  An
    hour without unseen rows takes the ends of all hours.
    """
    errors = rf.predict(model, unseen).select("hour", residual(F.col("temperature"), F.col("prediction")).alias("error"))
    errors = store_table(errors, "unseen-errors")
    by_hour = approx_quantiles(errors, "error", ENDS, by=("hour",), names=("low", "high"))
    low, high = (F.lit(end).cast("double") for end in approx_quantiles(errors, "error", ENDS, names=("low", "high")).first())
    scored = rf.predict(model, rows).join(F.broadcast(by_hour), "hour", "left")  # at most 24 rows
    return scored.withColumns({
        "lower": F.col("prediction") + F.coalesce("low", low, F.lit(0.0)),
        "upper": F.col("prediction") + F.coalesce("high", high, F.lit(0.0)),
    }).drop("low", "high")


def forest_temperature_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each held-out temperature with its prediction and a range that holds nine of ten true values."""
    sides = assign_split(observations(spark, base_dir), OBSERVATION_KEY)
    learning = unit_hash("range", DEFAULT_SEED, OBSERVATION_KEY) < LEARNING_SHARE
    train = sides.filter("side = 'train'").withColumn("learning", learning)
    model = rf.fit_forest(train.filter("learning"))
    ranges = with_ranges(model, train.filter("NOT learning"), sides.filter("side = 'test'"))
    return ranges.select("file_path", "line_no", "temperature", "prediction", "lower", "upper")


def synthetic_forest_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the forest where temperature is noise: a held-out R squared away from zero would betray a leak."""
    train, holdout = train_test_split(read_table(spark, base_dir, "demo_observations"), ("demo_id",))
    n_train, n_holdout, r2 = train.count(), holdout.count(), None
    if n_train and n_holdout:
        scored = rf.predict(rf.fit_forest(train), holdout)
        errors = scored.withColumn("residual", residual(F.col("temperature"), F.col("prediction")))
        r2 = error_metrics(errors, "temperature", "residual").first()["r2"]
    return spark.createDataFrame([(n_train, n_holdout, r2)], "n_train bigint, n_holdout bigint, r2 double")
