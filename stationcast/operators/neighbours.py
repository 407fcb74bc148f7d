"""Readings borrowed from the nearest station that reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def station_points(stations: DataFrame) -> DataFrame:
    """``station_code`` and ``point``, its place on the unit sphere, for codes with exactly one complete row."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    rows = stations.groupBy("station_code").agg(
        F.count("*").alias("n"), F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude")
    )
    return rows.filter("n = 1").select("station_code", point.alias("point")).filter("point[0] + point[2] IS NOT NULL")


def apart(a: Column, b: Column) -> Column:
    """Squared distance through the sphere, which orders points as the great circle does."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def nearest_readings(gaps: DataFrame, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Fill ``gaps`` (``station_code``, ``obs_time``) from the nearest station with a reading for that time.

    Returns the gaps that can be filled, with ``neighbour`` and ``temperature``:
    the neighbour's departure from its mean of the month, on top of the station's
    own mean.  Equally near stations go by code.  An hour's readings, at most
    one a station, are packed into one row before gaps meet them, so a gap is
    never multiplied by the stations.
    """
    points = station_points(stations)
    month = [F.year("obs_time").alias("year"), F.month("obs_time").alias("month")]
    placed = readings.select("station_code", "obs_time", "temperature", *month)
    means = placed.groupBy("station_code", "year", "month").agg(F.avg("temperature").alias("mean"))
    at_month = ["station_code", "year", "month"]
    departures = placed.join(means, at_month).join(points, "station_code")
    offer = F.struct("station_code", "point", (F.col("temperature") - F.col("mean")).alias("departure"))
    hours = departures.groupBy("obs_time").agg(F.collect_list(offer).alias("offers"))
    asked = gaps.select("station_code", "obs_time", *month).join(points, "station_code").join(means, at_month)

    def ranked(other: Column) -> Column:
        return F.struct(apart(F.col("point"), other["point"]).alias("apart"), other["station_code"].alias("neighbour"), other["departure"].alias("departure"))

    others = F.filter("offers", lambda other: other["station_code"] != F.col("station_code"))
    found = asked.join(hours, "obs_time").withColumn("nearest", F.array_min(F.transform(others, ranked))).filter("nearest IS NOT NULL")
    return found.select("station_code", "obs_time", "nearest.neighbour", (F.col("nearest.departure") + F.col("mean")).alias("temperature"))
