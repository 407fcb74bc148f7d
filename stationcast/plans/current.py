"""Jobs over the current-observation table (one row per station and hour).

The current table merges every ingested file, letting later-delivered
corrections replace earlier readings.  It is keyed on station and hour, so
the one shuffle it needs spreads even the dominant station over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stationcast.functions.times import hours_in_month, start_of_month
from stationcast.operators.merge import (
    CURRENT_COLUMNS,
    KEY,
    current_observations,
    file_first_arrival,
    pick_current,
)
from stationcast.operators.metrics import approx_quantiles
from stationcast.plans.observations import INGESTED_OBSERVATIONS_SQL, ingest_state, observations
from stationcast.sources.exports import MEASUREMENTS
from stationcast.sliced_table import SlicedTable
from stationcast.tables import output_path, read_table, table_path, table_signature


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written current-observation table, brought up to date with the line table and the delivery log.

    Each station's month is a slice of its own.  It is merged again only if one
    of its files came, went, changed or got another first arrival.
    """
    deliveries = read_table(spark, base_dir, "file_deliveries")
    ingest, state = ingest_state(spark, base_dir)
    month = F.concat_ws(" ", "station_code", F.year("obs_time"), F.month("obs_time"))
    rows = observations(spark, base_dir).withColumn("slice", month)

    def station_months() -> DataFrame:
        files = ingest.slices(state).withColumnRenamed("slice", "file_path")
        made_of = rows.select("slice", "file_path").distinct().join(files, "file_path")
        ranked = made_of.join(file_first_arrival(deliveries), "file_path", "left")
        digest = F.bit_xor(F.xxhash64("file_path", "version", "first_received"))
        return ranked.groupBy("slice").agg(F.hex(digest).alias("version"))

    def merge(months: DataFrame) -> DataFrame:
        merged = current_observations(rows.join(months, "slice", "left_semi"), deliveries)
        return merged.withColumn("slice", month)

    table = SlicedTable(spark, output_path(spark, base_dir, "current"))
    tag = "-".join(table_signature(spark, table_path(base_dir, t)) for t in ("export_lines", "file_deliveries"))
    return table.read(table.update(tag, station_months, merge)).select(*CURRENT_COLUMNS)


def upsert_current_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all ingested files into the written current-observation table."""
    return current(spark, base_dir)


def current_observation_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which hours of the current table changed at which daily merge, per station and month.

    The table is merged at midnight.  A file counts from the first midnight
    after its first arrival, so an hour can only change at the midnights of
    its own files; their best rows, in order of time, are its whole history.
    """
    arrivals = file_first_arrival(read_table(spark, base_dir, "file_deliveries"))
    ranked = observations(spark, base_dir).join(arrivals, "file_path")
    merged_at = (F.to_date("first_received") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz")
    states = pick_current(ranked.withColumn("merged_at", merged_at), (*KEY, "merged_at"))
    before = W.partitionBy(*KEY).orderBy("merged_at")
    differs = F.lit(False)
    for measurement in MEASUREMENTS:
        differs = differs | (F.col(measurement) != F.lag(measurement).over(before))
    changes = states.select(*KEY, "merged_at", differs.alias("changed")).filter("changed")
    return changes.groupBy("merged_at", "station_code", F.year("obs_time").alias("year"), F.month("obs_time").alias("month")).agg(
        F.count("*").alias("hours"), F.array_sort(F.collect_list("obs_time")).alias("obs_times")
    )


def station_month_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the month's hours present per station and calendar month."""
    cur = current(spark, base_dir)
    per_month = cur.groupBy(
        "station_code", F.year("obs_time").alias("year"), F.month("obs_time").alias("month")
    ).agg(F.count(F.lit(1)).alias("hours"))
    him = hours_in_month(F.col("year"), F.col("month"))
    return per_month.select(
        "station_code",
        "year",
        "month",
        "hours",
        him.alias("hours_in_month"),
        (F.col("hours") / him).alias("coverage"),
    )


def missing_station_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whole hour missing from a station's record in a month it reported.

    One aggregation per station-month collects the hour offsets present (at
    most 744, so no group grows with the data); the missing offsets are the
    month's range minus that set, exploded back into timestamps.
    """
    cur = current(spark, base_dir)
    month_start = start_of_month(F.col("obs_time"))
    offset = (
        (F.dayofmonth("obs_time") - 1) * F.lit(24) + F.hour("obs_time")
    )
    months = cur.groupBy("station_code", month_start.alias("month_start")).agg(
        F.collect_set(offset).alias("present")
    )
    n_hours = hours_in_month(F.year("month_start"), F.month("month_start"))
    missing = F.array_except(F.sequence(F.lit(0), n_hours - 1), F.col("present"))
    return months.select("station_code", "month_start", F.explode(missing).alias("offset")).select(
        "station_code",
        F.timestamp_add("HOUR", F.col("offset"), F.col("month_start")).alias("obs_time"),
    )


def temperature_by_hour_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature profile (n, mean, min, max) by UTC hour and month over all stations."""
    return current(spark, base_dir).groupBy("hour", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def approx_temperature_quantiles_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per station."""
    return approx_quantiles(
        current(spark, base_dir), "temperature", (0.05, 0.5, 0.95), by=("station_code",), names=("p05", "p50", "p95")
    )


# Reference SQL (DuckDB dialect) for the current-observation jobs.
CURRENT_OBSERVATIONS_SQL = f"""
SELECT station_code, obs_time, temperature, precipitation, pressure, humidity, hour, month, file_path, line_no
FROM (
  SELECT o.*, row_number() OVER (
           PARTITION BY o.station_code, o.obs_time
           ORDER BY f.first_received IS NULL, f.first_received DESC, o.file_path DESC, o.line_no) AS rn
  FROM ({INGESTED_OBSERVATIONS_SQL}) o
  LEFT JOIN (SELECT file_path, min(received_at) AS first_received FROM file_deliveries GROUP BY 1) f
    ON f.file_path = o.file_path)
WHERE rn = 1
"""

CURRENT_OBSERVATION_CHANGES_SQL = f"""
WITH first AS (SELECT file_path, min(received_at) AS first_received FROM file_deliveries GROUP BY 1),
merges AS (SELECT DISTINCT date_trunc('day', first_received) + INTERVAL 1 DAY AS merged_at FROM first),
states AS (
  SELECT m.merged_at, o.station_code, o.obs_time,
         arg_max([temperature, precipitation, pressure, humidity], (f.first_received, o.file_path, -o.line_no)) AS readings
  FROM ({INGESTED_OBSERVATIONS_SQL}) o JOIN first f USING (file_path) JOIN merges m ON f.first_received < m.merged_at
  WHERE (o.station_code, o.obs_time) IN (
    SELECT (station_code, obs_time) FROM ({INGESTED_OBSERVATIONS_SQL}) GROUP BY ALL HAVING count(*) > 1)
  GROUP BY ALL),
changes AS (
  SELECT *, lag(readings) OVER (PARTITION BY station_code, obs_time ORDER BY merged_at) AS earlier FROM states)
SELECT merged_at, station_code, CAST(year(obs_time) AS INTEGER) AS year, CAST(month(obs_time) AS INTEGER) AS month,
       count(*) AS hours, list(obs_time ORDER BY obs_time) AS obs_times
FROM changes WHERE readings <> earlier GROUP BY ALL
"""

STATION_MONTH_COVERAGE_SQL = f"""
SELECT station_code, year, month, hours, hours_in_month, hours / hours_in_month AS coverage
FROM (
  SELECT station_code, CAST(year(obs_time) AS INTEGER) AS year, CAST(month(obs_time) AS INTEGER) AS month,
         count(*) AS hours,
         CAST(24 * day(last_day(make_date(year(obs_time), month(obs_time), 1))) AS INTEGER) AS hours_in_month
  FROM ({CURRENT_OBSERVATIONS_SQL}) GROUP BY ALL)
"""

MISSING_STATION_HOURS_SQL = f"""
WITH cur AS ({CURRENT_OBSERVATIONS_SQL}),
months AS (SELECT DISTINCT station_code, date_trunc('month', obs_time) AS m FROM cur),
hours AS (
  SELECT station_code, unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS obs_time
  FROM months)
SELECT h.station_code, h.obs_time FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.station_code = h.station_code AND c.obs_time = h.obs_time)
"""

TEMPERATURE_BY_HOUR_MONTH_SQL = f"""
SELECT hour, month, count(*) AS n, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM ({CURRENT_OBSERVATIONS_SQL}) GROUP BY hour, month
"""
