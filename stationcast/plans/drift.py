"""How well the observations that the forest learns from cover what clients ask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.times import start_of_month
from stationcast.operators.drift import distribution_distances
from stationcast.operators.scoring import FEATURES, truncate_toward_zero
from stationcast.plans.observations import INGESTED_OBSERVATIONS_SQL, observations
from stationcast.plans.requests import dedupe_requests


def _by_feature(columns: dict[str, Column]) -> Column:
    return F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), c.cast("double").alias("value")) for f, c in columns.items())))


def request_training_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of the request and feature, the distance of the requested values from the observed ones.

    ``requests`` counts the month's usable values.  Hour and month count
    without their fractions, as the forest sees them.
    """
    month = start_of_month(F.col("requested_at")).cast("date").alias("group")
    asked = {f: truncate_toward_zero(F.col(f)) if f in ("hour", "month") else F.col(f) for f in FEATURES}
    requests = dedupe_requests(spark, base_dir).select(month, _by_feature(asked))
    observed = observations(spark, base_dir).select(_by_feature({f: F.col(f) for f in FEATURES}))
    months = requests.select("group", "feature").distinct()
    return months.join(distribution_distances(requests, observed), ["group", "feature"], "left").select(
        F.col("group").alias("month_start"), "feature", F.coalesce("n", F.lit(0)).alias("requests"), "distance"
    )


# Reference SQL (DuckDB dialect): both shares at every value of either side.
REQUEST_TRAINING_DRIFT_SQL = f"""
WITH requests AS (
  SELECT request_id, any_value(CAST(date_trunc('month', requested_at) AS DATE)) AS month_start,
         any_value(precipitation) AS precipitation, any_value(pressure) AS pressure, any_value(humidity) AS humidity,
         any_value(trunc(hour)) AS hour, any_value(trunc(month)) AS month
  FROM condition_requests GROUP BY request_id),
asked AS (
  SELECT month_start, unnest(['precipitation', 'pressure', 'humidity', 'hour', 'month']) AS feature,
         unnest([precipitation, pressure, humidity, hour, month]) AS value FROM requests),
observed AS (
  SELECT unnest(['precipitation', 'pressure', 'humidity', 'hour', 'month']) AS feature,
         unnest([precipitation, pressure, humidity, hour, month]) AS value FROM ({INGESTED_OBSERVATIONS_SQL})),
groups AS (SELECT DISTINCT month_start, feature FROM asked),
points AS (
  SELECT month_start, feature, value + 0.0 AS value, 1 AS r, 0 AS o FROM asked WHERE NOT isnan(value)
  UNION ALL
  SELECT month_start, feature, value + 0.0, 0, 1 FROM groups JOIN observed USING (feature)),
shares AS (
  SELECT month_start, feature, sum(r) OVER up_to AS r, sum(o) OVER up_to AS o,
         sum(r) OVER whole AS all_r, sum(o) OVER whole AS all_o
  FROM points
  WINDOW up_to AS (PARTITION BY month_start, feature ORDER BY value RANGE UNBOUNDED PRECEDING),
         whole AS (PARTITION BY month_start, feature))
SELECT month_start, feature, CAST(coalesce(max(all_r), 0) AS BIGINT) AS requests,
       max(CASE WHEN all_r > 0 AND all_o > 0 THEN abs(r / all_r - o / all_o) END) AS distance
FROM groups LEFT JOIN shares USING (month_start, feature) GROUP BY month_start, feature
"""
