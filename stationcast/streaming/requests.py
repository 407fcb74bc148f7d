"""Continuous jobs over the arriving request log.

The log arrives in ``received_at`` order, at least once.  Deduplication is
keyed on ``request_id`` and bounded by an event-time watermark, so the state
kept per query is the requests of the last few days, not all requests ever
seen.  Progress lives in each query's checkpoint folder, so a stopped query
restarted on the same folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stationcast.functions.times import instant_as_wall_time, wall_time_as_instant
from stationcast.operators.requests import normalise_station_code
from stationcast.operators.scoring import served_linear_baseline
from stationcast.plans.forest import scored_requests
from stationcast.streaming.sinks import EpochTable

# Repeats of a request are identical rows, so they share received_at; the
# log is written in that order, so a repeat is never far behind.
REPEAT_HORIZON = "1 day"
# Requests may reach the log this long after they were made and still count.
LATE_HORIZON = "5 days"

# Every batch loads and commits every partition of a query's state, however few
# rows it has, so the few days of requests kept are spread over a few partitions.
STATE_PARTITIONS = 24

COUNTS_SCHEMA = "station_code string, window_start timestamp_ntz, requests bigint"


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool, output_path: str | None = None
) -> StreamingQuery:
    """Start a query with at most ``STATE_PARTITIONS`` partitions of state.

    The checkpoint keeps the number of its first start; the session's own
    setting is as before afterwards.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start(output_path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def distinct_arrivals(log: DataFrame) -> DataFrame:
    """The streaming log with repeats of a ``request_id`` dropped, whichever batch they land in."""
    return (
        log.withColumn("_arrival", wall_time_as_instant(F.col("received_at")))
        .withWatermark("_arrival", REPEAT_HORIZON)
        .dropDuplicatesWithinWatermark(["request_id"])
        .drop("_arrival")
    )


def start_baseline_scoring(
    log: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Serve the rounded linear-formula answer once per request, appending to a Parquet table.

    The file sink commits each batch exactly once through its own log, so
    a restart neither loses nor repeats rows.
    """
    served = distinct_arrivals(log).select(
        "request_id",
        served_linear_baseline(F.col("precipitation"), F.col("pressure"), F.col("humidity")).alias("served"),
    )
    w = served.writeStream.format("parquet").outputMode("append")
    return _start(log.sparkSession, w, checkpoint, available_now, output_path)


def start_forest_scoring(
    log: DataFrame, model: PipelineModel, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score each request once with a fixed saved forest (rain formula as fallback)."""
    scored = scored_requests(model, distinct_arrivals(log))
    w = scored.writeStream.format("parquet").outputMode("append")
    return _start(log.sparkSession, w, checkpoint, available_now, output_path)


def start_request_counts(
    spark: SparkSession, log: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain distinct-request counts per station code and hour window of ``requested_at``.

    Repeats are dropped within the lateness horizon, rows up to five days
    late still count, and each batch's updated windows land in an
    ``EpochTable``; ``read_request_counts`` keeps the latest count per window.
    """
    counted = (
        log.withColumn("_requested", wall_time_as_instant(F.col("requested_at")))
        .withWatermark("_requested", LATE_HORIZON)
        .dropDuplicatesWithinWatermark(["request_id"])
        .select(normalise_station_code(F.col("station_code")).alias("station_code"), "_requested")
        .groupBy("station_code", F.window("_requested", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("station_code", instant_as_wall_time(F.col("w.start")).alias("window_start"), "requests")
    )
    table = EpochTable(spark, table_path)
    w = counted.writeStream.outputMode("update").foreachBatch(table.write_batch)
    return _start(log.sparkSession, w, checkpoint, available_now)


def read_request_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current count per window: the value from the latest batch that updated it."""
    batches = EpochTable(spark, table_path).read(COUNTS_SCHEMA)
    latest = batches.groupBy("station_code", "window_start").agg(
        F.max_by("requests", "epoch").alias("requests")
    )
    return latest.select("station_code", "window_start", "requests")
