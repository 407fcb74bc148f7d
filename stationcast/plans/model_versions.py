"""Forests over time: versions kept for the requests of their day, tests on unseen years, and the choice of size."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import batched

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.hashing import unit_hash
from stationcast.functions.times import start_of_month
from stationcast.operators import forest as rf
from stationcast.operators.counted_forests import CountedForests
from stationcast.operators.merge import KEY, file_first_arrival
from stationcast.operators.metrics import error_metrics, residual
from stationcast.operators.sampling import DEFAULT_SEED, split_side
from stationcast.operators.scoring import FEATURES
from stationcast.plans.current import current
from stationcast.plans.forest import load_model, scored_requests
from stationcast.plans.observations import OBSERVATION_KEY, ingest_state, observations
from stationcast.plans.requests import dedupe_requests
from stationcast.tables import committed_folders, fresh_output_path, output_path, read_table, store_table

#: Forests that score in the same pass; the JVM no longer compiles the code for many more.
VERSIONS_AT_ONCE = 12
FOLDS = 3
#: Trees and depths to choose from.
SIZES = tuple((trees, depth) for trees in (10, 20) for depth in (5, 10))


def arrived_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files that hold observations: ``file_path``, ``version`` of their lines, ``first_received``."""
    table, state = ingest_state(spark, base_dir)
    versions = table.slices(state).withColumnRenamed("slice", "file_path")
    arrivals = file_first_arrival(read_table(spark, base_dir, "file_deliveries"))
    used = observations(spark, base_dir).select("file_path").distinct()
    return store_table(versions.join(arrivals, "file_path").join(used, "file_path", "left_semi"), "arrived-files")


def training_rows(spark: SparkSession, base_dir: str, files: DataFrame) -> DataFrame:
    """The training side of all ``files``, assembled for the forest, with the time when each row's file first arrived."""
    rows = observations(spark, base_dir).join(files.select("file_path", "first_received"), "file_path")
    return rf.assembler().transform(rows.filter(split_side(OBSERVATION_KEY) == "train")).select("features", rf.LABEL, "first_received")


def model_as_of(spark: SparkSession, base_dir: str, files: DataFrame, rows: DataFrame, instant: dt.datetime) -> str:
    """The saved forest of the files that first arrived before ``instant``, fitted on their ``rows`` if there is none.

    A forest belongs to its training files and their content, so later files
    never touch it.
    """
    arrived = F.col("first_received") < F.lit(instant).cast("timestamp_ntz")
    before = files.filter(arrived)
    digest = before.agg(F.hex(F.bit_xor(F.xxhash64("file_path", "version")))).first()[0]
    root = output_path(spark, base_dir, "model-versions", f"{instant:%Y-%m-%d}-{digest}")
    if not committed_folders(spark, f"{root}/run-*/files"):
        run = fresh_output_path(spark, base_dir, "model-versions", f"{instant:%Y-%m-%d}-{digest}")
        rf.fit_forest(rows.filter(arrived)).write().save(f"{run}/model")
        before.write.parquet(f"{run}/files")  # written last: a run that has it is complete
    return committed_folders(spark, f"{root}/run-*/files")[0].removesuffix("/files") + "/model"


def serve_requests_by_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each request with the newest forest trained before it was made.

    A version exists for the first of every month that follows one in which a
    file first arrived.  Versions are fitted when the first request needs them
    and kept for later runs.  Requests older than all versions get the linear
    formula's answer, or else the rain formula's.

    All versions are fitted from one cache of the training rows, and one pass
    over the requests answers those of up to ``VERSIONS_AT_ONCE`` versions.
    """
    files = arrived_files(spark, base_dir)
    arrived = files.select(start_of_month(F.col("first_received")).alias("month")).distinct()
    instants = [r[0] for r in arrived.select((F.col("month") + F.expr("INTERVAL 1 MONTH")).alias("m")).orderBy("m").collect()]
    version = F.lit(None).cast("timestamp_ntz")
    for instant in instants:
        known = F.lit(instant).cast("timestamp_ntz")
        version = F.when(F.col("requested_at") >= known, known).otherwise(version)
    asked = dedupe_requests(spark, base_dir).withColumn("model_at", version)
    used = {r.model_at for r in asked.select("model_at").distinct().collect()}
    rows = training_rows(spark, base_dir, files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = {at: load_model(spark, model_as_of(spark, base_dir, files, rows, at)) for at in sorted(used - {None})}
    finally:
        rows.unpersist()
    answers = []
    for group in batched(models.items(), VERSIONS_AT_ONCE):
        ours = asked.filter(F.col("model_at").between(*(F.lit(at).cast("timestamp_ntz") for at in (group[0][0], group[-1][0]))))
        answers.append(scored_requests(rf.forest_by_version(dict(group), "model_at"), ours, keep=("model_at",)))
    if None in used or not models:
        answers.append(scored_requests(None, asked.filter("model_at IS NULL"), keep=("model_at",)))
    path = fresh_output_path(spark, base_dir, "versioned-requests")
    reduce(DataFrame.unionByName, answers).write.parquet(path)
    return spark.read.parquet(path).select("request_id", "model_at", "scorer", "prediction")


def backtest_forest_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forest's error on each year when only earlier years have trained it."""
    rows = current(spark, base_dir).withColumn("year", F.year("obs_time"))
    counts = sorted((r.year, r["count"]) for r in rows.groupBy("year").count().collect())
    schema = "year int, n_train bigint, n bigint, mae double, rmse double, bias double, r2 double"
    tested, n_train = [], 0
    for year, n in counts:
        if n_train:
            model = rf.fit_forest(rows.filter(F.col("year") < year))
            scored = rf.predict(model, rows.filter(F.col("year") == year))
            errors = scored.withColumn("residual", residual(F.col("temperature"), F.col("prediction")))
            row = error_metrics(errors, "temperature", "residual").first()
            tested.append((year, n_train, *row))
        n_train += n
    return spark.createDataFrame(tested, schema)


def tune_forest_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validate four sizes of the forest, and fit and save the best on all rows.

    A row's fold is a hash of its station and hour.  Every size scores each row
    once, by the forest that has not seen its fold; the least error over all
    rows wins, then fewer trees, then less depth.  All forests grow from one
    count of equal rows, and trees that two sizes share are grown once.
    """
    fold = F.floor(unit_hash("fold", DEFAULT_SEED, KEY) * FOLDS).cast("int")
    forests = CountedForests(current(spark, base_dir).withColumn("fold", fold), KEY, FEATURES, "temperature", part="fold")
    results = []
    for trees, depth in SIZES:
        n, total = 0, 0.0
        for left_out, held in forests.sizes.items():
            if len(forests.sizes) > 1:
                n += held
                total += forests.squared_error(forests.fit(trees, depth, left_out), left_out)
        results.append(((total / n) ** 0.5 if n else None, trees, depth, n))
    best = min(results, key=lambda r: (r[0] is None, r[0] or 0.0, *r[1:]))
    if best[0] is not None:
        forests.fit(best[1], best[2]).write().save(fresh_output_path(spark, base_dir, "tuned-forest") + "/model")
    table = [(trees, depth, n, rmse, (trees, depth) == best[1:3]) for rmse, trees, depth, n in results]
    return spark.createDataFrame(table, "trees int, depth int, n bigint, rmse double, chosen boolean")
