"""Jobs over the scoring-request log: deduplication, defaults, baselines, volumes, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.times import seconds_between, start_of_hour
from stationcast.operators import requests as req
from stationcast.operators.joins import join_dimension
from stationcast.operators.metrics import QUANTILE_ACCURACY
from stationcast.operators.scoring import served_linear_baseline, served_rain_baseline
from stationcast.operators.stations import stations_by_code
from stationcast.tables import read_table, stored_once

# Relative standard deviation of the distinct-count sketch; 5 standard
# deviations stay within 5% of the exact count.
DISTINCT_RSD = 0.01


def requests_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "condition_requests")


def dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The at-least-once log collapsed to one row per request.

    Written once per version of the log and read back by every request job,
    so the log is shuffled for deduplication once, not once per report.
    """
    path = stored_once(
        spark, base_dir, "distinct-requests", ("condition_requests",),
        lambda: req.dedupe_requests(requests_log(spark, base_dir)),
    )
    return spark.read.parquet(path)


def fill_request_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's five features completed with the form defaults, hour and month as integers."""
    return req.fill_request_defaults(dedupe_requests(spark, base_dir))


def serve_baseline_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The no-model answer per request: linear formula rounded to two decimals as served."""
    r = dedupe_requests(spark, base_dir)
    served = served_linear_baseline(F.col("precipitation"), F.col("pressure"), F.col("humidity"))
    return r.select("request_id", served.alias("served"))


def rain_baseline_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The after-error answer per request: 25 plus a tenth of precipitation, rounded as served."""
    r = dedupe_requests(spark, base_dir)
    return r.select("request_id", served_rain_baseline(F.col("precipitation")).alias("served"))


def request_counts_by_station_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per normalised station code and calendar day of the request."""
    r = dedupe_requests(spark, base_dir)
    return r.groupBy(
        req.normalise_station_code(F.col("station_code")).alias("station_code"),
        F.to_date("requested_at").alias("day"),
    ).agg(F.count(F.lit(1)).alias("requests"))


def request_counts_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per state of the requested station; unknown or missing codes under state null.

    Requests are first counted per normalised code (a partial aggregation
    that absorbs the dominant station), so the join to the stations table
    sees one row per code instead of one per request.
    """
    per_code = (
        dedupe_requests(spark, base_dir)
        .groupBy(req.normalise_station_code(F.col("station_code")).alias("station_code"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    stations = stations_by_code(read_table(spark, base_dir, "stations")).select("station_code", "state")
    joined = join_dimension(per_code, stations, "station_code", "left")
    matched = F.when(F.col("state").isNotNull(), F.col("station_code"))
    return joined.groupBy("state").agg(
        F.sum("requests").alias("requests"), F.count_distinct(matched).alias("stations_seen")
    )


def request_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, NaN, out-of-range and non-whole feature values among distinct requests."""
    return req.quality_report(dedupe_requests(spark, base_dir))


def approx_distinct_request_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct feature combinations per normalised station code.

    Each request counts once (repeats are identical rows and could not add
    a combination anyway); the sketch reads the stored deduplicated log and
    merges per-task sketches, so the dominant station is combined map-side.
    """
    r = dedupe_requests(spark, base_dir)
    return r.groupBy(req.normalise_station_code(F.col("station_code")).alias("station_code")).agg(
        F.approx_count_distinct(req.condition_tuple(r), DISTINCT_RSD).alias("conditions")
    )


def approx_request_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: exact request count and approximate median and 99th-percentile log delay."""
    r = dedupe_requests(spark, base_dir).withColumn(
        "lag", seconds_between(F.col("received_at"), F.col("requested_at"))
    )
    out = r.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("lag", [0.5, 0.99], QUANTILE_ACCURACY).alias("_q")
    )
    return out.select("channel", "n", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p99_seconds"))


# Reference SQL (DuckDB dialect) for the request jobs.
DISTINCT_REQUESTS_SQL = """
SELECT request_id, requested_at, received_at, station_code, channel, precipitation, pressure, humidity, hour, month
FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM condition_requests) WHERE rn = 1
"""

_NORMALISED_CODE_SQL = "nullif(upper(trim(station_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))), '')"

FILLED_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN precipitation IS NULL OR isnan(precipitation) THEN 0.0 ELSE precipitation END AS precipitation,
       CASE WHEN pressure IS NULL OR isnan(pressure) THEN 1013.0 ELSE pressure END AS pressure,
       CASE WHEN humidity IS NULL OR isnan(humidity) THEN 50.0 ELSE humidity END AS humidity,
       CAST(trunc(CASE WHEN hour IS NULL OR isnan(hour) THEN 12 ELSE hour END) AS INTEGER) AS hour,
       CAST(trunc(CASE WHEN month IS NULL OR isnan(month) THEN 6 ELSE month END) AS INTEGER) AS month
FROM ({DISTINCT_REQUESTS_SQL})
"""

SERVED_LINEAR_BASELINE_SQL = f"""
SELECT request_id,
       CASE WHEN NOT (precipitation IS NULL OR isnan(precipitation) OR pressure IS NULL OR isnan(pressure)
                      OR humidity IS NULL OR isnan(humidity))
            THEN CAST(printf('%.2f', 25.0 + precipitation * 0.1 + (pressure - 1013) * 0.01 + (humidity - 50) * 0.05)
                      AS DOUBLE) END AS served
FROM ({DISTINCT_REQUESTS_SQL})
"""

SERVED_RAIN_BASELINE_SQL = f"""
SELECT request_id,
       CASE WHEN NOT (precipitation IS NULL OR isnan(precipitation))
            THEN CAST(printf('%.2f', 25.0 + precipitation * 0.1) AS DOUBLE) END AS served
FROM ({DISTINCT_REQUESTS_SQL})
"""

REQUEST_COUNTS_BY_STATION_DAY_SQL = f"""
SELECT {_NORMALISED_CODE_SQL} AS station_code, CAST(requested_at AS DATE) AS day, count(*) AS requests
FROM ({DISTINCT_REQUESTS_SQL}) GROUP BY ALL
"""

REQUEST_COUNTS_BY_STATE_SQL = f"""
SELECT s.state, count(*) AS requests, count(DISTINCT CASE WHEN s.state IS NOT NULL THEN s.station_code END) AS stations_seen
FROM (SELECT {_NORMALISED_CODE_SQL} AS code FROM ({DISTINCT_REQUESTS_SQL})) r
LEFT JOIN stations s ON s.station_code = r.code
GROUP BY s.state
"""

REQUEST_QUALITY_REPORT_SQL = f"""
WITH r AS ({DISTINCT_REQUESTS_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, count(*) FILTER (WHERE {f} IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan({f})) AS n_nan,
       count(*) FILTER (WHERE NOT isnan({f}) AND ({f} < {lo} OR {f} > {hi})) AS n_out_of_range,
       {f"count(*) FILTER (WHERE NOT isnan({f}) AND {f} <> floor({f}))" if f in ("hour", "month") else "CAST(NULL AS BIGINT)"} AS n_not_whole
FROM r"""
    for f, (lo, hi) in req.FORM_RANGES.items()
)


def request_counts_by_station_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per normalised station code and hour of the request (batch form of the stream)."""
    r = dedupe_requests(spark, base_dir)
    return r.groupBy(
        req.normalise_station_code(F.col("station_code")).alias("station_code"),
        start_of_hour(F.col("requested_at")).alias("window_start"),
    ).agg(F.count(F.lit(1)).alias("requests"))

REQUEST_COUNTS_BY_STATION_HOUR_SQL = f"""
SELECT {_NORMALISED_CODE_SQL} AS station_code, date_trunc('hour', requested_at) AS window_start, count(*) AS requests
FROM ({DISTINCT_REQUESTS_SQL}) GROUP BY ALL
"""
