"""Training, describing, checking and serving the random-forest temperature model.

``train_temperature_forest`` splits the observations 80/20 by key hash, fits
the forest on the training side, saves the model and writes the holdout
predictions.  The other jobs reuse the latest model and predictions that
training wrote for the same version of the line table, also in later sessions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.functions.numbers import is_nan_or_null, round_half_even_2
from stationcast.operators import forest as rf
from stationcast.operators.metrics import equal_width_histogram, error_metrics, residual
from stationcast.operators.sampling import assign_split
from stationcast.operators.scoring import FEATURES, linear_baseline, rain_baseline, truncate_toward_zero
from stationcast.plans.observations import OBSERVATION_KEY, observations
from stationcast.plans.requests import dedupe_requests as distinct_requests
from stationcast.tables import committed_folders, fresh_output_path, output_path, table_path, table_signature

HOLDOUT_COLUMNS = ("file_path", "line_no", "station_code", "temperature", *FEATURES, "prediction")


@dataclass(frozen=True)
class ForestRun:
    model_path: str
    holdout_path: str


def _line_version(spark: SparkSession, base_dir: str) -> str:
    return table_signature(spark, table_path(base_dir, "export_lines"))


def train_forest(spark: SparkSession, base_dir: str) -> ForestRun:
    """Split, fit on the training side, save the model and write holdout predictions.

    The holdout is written last, so a run that has it is complete.
    """
    root = fresh_output_path(spark, base_dir, "forest", _line_version(spark, base_dir))
    run = ForestRun(model_path=f"{root}/model", holdout_path=f"{root}/holdout")
    split = assign_split(observations(spark, base_dir), OBSERVATION_KEY).select(*HOLDOUT_COLUMNS[:-1], "side")
    model = rf.fit_forest(split.filter(F.col("side") == "train"))
    model.write().save(run.model_path)
    holdout = split.filter(F.col("side") == "test")
    rf.predict(model, holdout).select(*HOLDOUT_COLUMNS).write.mode("errorifexists").parquet(run.holdout_path)
    return run


def forest_run(spark: SparkSession, base_dir: str) -> ForestRun:
    """The latest run for the present line table of ``base_dir``, training it first if there is none."""
    runs = output_path(spark, base_dir, "forest", _line_version(spark, base_dir))
    if not (holdouts := committed_folders(spark, f"{runs}/run-*/holdout")):
        train_forest(spark, base_dir)
        holdouts = committed_folders(spark, f"{runs}/run-*/holdout")
    root = holdouts[-1].removesuffix("/holdout")
    return ForestRun(model_path=f"{root}/model", holdout_path=holdouts[-1])


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)


def holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(forest_run(spark, base_dir).holdout_path)


def train_temperature_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the 10-tree forest on the 80% side and return actual and predicted holdout temperatures."""
    run = train_forest(spark, base_dir)
    return spark.read.parquet(run.holdout_path).select("file_path", "line_no", "temperature", "prediction")


def forest_tree_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth, node count and leaf count of each tree of the fitted forest."""
    return rf.tree_summary(spark, load_model(spark, forest_run(spark, base_dir).model_path))


def forest_feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of each feature of the fitted forest, in feature order."""
    return rf.feature_importances(spark, load_model(spark, forest_run(spark, base_dir).model_path))


def forest_holdout_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual minus predicted temperature for every held-out hour."""
    h = holdout_predictions(spark, base_dir)
    return h.select(
        "file_path", "line_no", "temperature", "prediction",
        residual(F.col("temperature"), F.col("prediction")).alias("residual"),
    )


def forest_residual_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest holdout residuals in 30 equal-width bins."""
    return equal_width_histogram(spark, forest_holdout_residuals(spark, base_dir), "residual", bins=30)


def forest_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error of the forest beside the fixed linear formula on the same rows."""
    h = holdout_predictions(spark, base_dir)
    scored = h.select(
        "temperature",
        F.inline(
            F.array(
                F.struct(F.lit("forest").alias("scorer"), F.col("prediction").alias("predicted")),
                F.struct(
                    F.lit("linear_baseline").alias("scorer"),
                    linear_baseline(F.col("precipitation"), F.col("pressure"), F.col("humidity")).alias("predicted"),
                ),
            )
        ),
    ).withColumn("residual", residual(F.col("temperature"), F.col("predicted")))
    return error_metrics(scored, "temperature", "residual", by=("scorer",))


def forest_error_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error of the forest per station."""
    h = holdout_predictions(spark, base_dir).withColumn(
        "residual", residual(F.col("temperature"), F.col("prediction"))
    )
    return error_metrics(h, "temperature", "residual", by=("station_code",), with_r2=False)


def forest_error_by_hour_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error of the forest per UTC hour and month: the times the single model serves worst."""
    h = holdout_predictions(spark, base_dir).withColumn(
        "residual", residual(F.col("temperature"), F.col("prediction"))
    )
    return error_metrics(h, "temperature", "residual", by=("hour", "month"), with_r2=False)


def model_roundtrip_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the saved forest in a new session and score the holdout again.

    The holdout table written at training time carries the features and the
    prediction made before saving; the new session reads it, scores it with
    the reloaded model and returns both predictions side by side.
    """
    run = forest_run(spark, base_dir)
    fresh = spark.newSession()
    reloaded = load_model(fresh, run.model_path)
    h = fresh.read.parquet(run.holdout_path).withColumnRenamed("prediction", "saved_prediction")
    return rf.predict(reloaded, h, output="reloaded").select(
        "file_path", "line_no", F.col("saved_prediction").alias("prediction"), "reloaded"
    )


def scored_requests(model: PipelineModel | None, requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score requests with the forest, falling back to the rain formula, else no answer.

    Without a model the linear formula takes the forest's place for requests
    that have what it needs.  ``scorer`` names what gave each answer.

    Hour and month are truncated toward zero; all other values are used as
    given.  Complete requests get the forest's output rounded to two
    decimals; others with a usable precipitation get the rain formula.
    ``keep`` names extra request columns to carry through.
    """
    feats = requests.select(
        "request_id",
        *keep,
        "precipitation",
        "pressure",
        "humidity",
        truncate_toward_zero(F.col("hour")).alias("hour"),
        truncate_toward_zero(F.col("month")).alias("month"),
    )
    if model is None:
        used = [F.col(name) for name in ("precipitation", "pressure", "humidity")]
        complete = ~reduce(or_, map(is_nan_or_null, used))
        scored = feats.withColumns({"prediction": linear_baseline(*used), "features_complete": complete})
    else:
        scored = rf.predict(rf.lenient_scoring_model(model), rf.with_features_complete(feats))
    scorer = (
        F.when(F.col("features_complete"), F.lit("linear_baseline" if model is None else "forest"))
        .when(~is_nan_or_null(F.col("precipitation")), F.lit("rain_baseline"))
        .otherwise(F.lit("none"))
    )
    value = (
        F.when(F.col("features_complete"), F.col("prediction"))
        .when(~is_nan_or_null(F.col("precipitation")), rain_baseline(F.col("precipitation")))
    )
    # Rounding names its input dozens of times, so that input is a column of its own and not a formula.
    answered = scored.select("request_id", *keep, scorer.alias("scorer"), value.alias("prediction"))
    return answered.withColumn("prediction", round_half_even_2(F.col("prediction")))


def score_condition_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every distinct request with the trained forest and write the scored table."""
    model = load_model(spark, forest_run(spark, base_dir).model_path)
    requests = distinct_requests(spark, base_dir)
    path = fresh_output_path(spark, base_dir, "scored_requests")
    scored_requests(model, requests).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def request_scorer_mix_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar day of the request: how many requests the forest, the rain formula or nothing answered.

    ``share`` is the scorer's fraction of that day's distinct requests; a
    rising ``rain_baseline`` or ``none`` share means clients send incomplete
    conditions.
    """
    model = load_model(spark, forest_run(spark, base_dir).model_path)
    requests = distinct_requests(spark, base_dir)
    scored = scored_requests(model, requests, keep=("requested_at",))
    per_scorer = scored.groupBy(F.to_date("requested_at").alias("day"), "scorer").agg(F.count(F.lit(1)).alias("requests"))
    per_day = Window.partitionBy("day")
    return per_scorer.withColumn("share", F.col("requests") / F.sum("requests").over(per_day))


def temperature_diagnostics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three diagnostic charts as one long table.

    ``chart`` is ``actual_vs_predicted`` (one point per holdout hour, x
    actual, y predicted), ``reference_line`` (the two ends of y = x over the
    actual range), ``feature_importance`` (item the feature, y its
    importance) or ``residual_histogram`` (item the bin, x and x_end its
    edges, y its count).
    """
    h = holdout_predictions(spark, base_dir)
    schema = "chart string, item string, x double, x_end double, y double"
    points = h.select(
        F.lit("actual_vs_predicted").alias("chart"),
        F.concat_ws(":", "file_path", F.col("line_no").cast("string")).alias("item"),
        F.col("temperature").alias("x"),
        F.lit(None).cast("double").alias("x_end"),
        F.col("prediction").alias("y"),
    )
    ends = h.agg(F.min("temperature").alias("lo"), F.max("temperature").alias("hi")).select(
        F.inline(
            F.array(
                F.struct(F.lit("min").alias("item"), F.col("lo").alias("x")),
                F.struct(F.lit("max").alias("item"), F.col("hi").alias("x")),
            )
        )
    ).select(
        F.lit("reference_line").alias("chart"), "item", "x", F.lit(None).cast("double").alias("x_end"), F.col("x").alias("y")
    )
    importances = forest_feature_importances(spark, base_dir).select(
        F.lit("feature_importance").alias("chart"),
        F.col("feature").alias("item"),
        F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("x_end"),
        F.col("importance").alias("y"),
    )
    hist = forest_residual_histogram(spark, base_dir).select(
        F.lit("residual_histogram").alias("chart"),
        F.col("bin").cast("string").alias("item"),
        F.col("lower").alias("x"),
        F.col("upper").alias("x_end"),
        F.col("n").cast("double").alias("y"),
    )
    report = points.unionByName(ends).unionByName(importances).unionByName(hist)
    return report.select(*[c.split()[0] for c in schema.split(", ")])
