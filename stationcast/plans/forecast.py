"""Tomorrow's temperature from today's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.operators import forest as rf
from stationcast.operators.scoring import FEATURES
from stationcast.plans.current import current
from stationcast.tables import store_table

AHEAD = "INTERVAL 24 HOURS"
FORECAST_FEATURES = ("day_before", *FEATURES)


def next_day_pairs(readings: DataFrame) -> DataFrame:
    """Each reading as features for its station 24 hours later, with the temperature read then (null if none).

    Both sides meet by station and hour, so a station with most of the rows is
    spread over its hours.
    """
    later = readings.select("station_code", "obs_time", "temperature")
    before = readings.select(
        "station_code", (F.col("obs_time") + F.expr(AHEAD)).alias("obs_time"), F.col("temperature").alias("day_before"), *FEATURES
    )
    return before.join(later, ["station_code", "obs_time"], "left")


def end_of_share(times: DataFrame, column: str, tenths: int) -> object:
    """The least value at or before which at least so many tenths of the rows lie; None without rows.

    Rows are counted per value first, so the ordered pass has one row for each
    hour of the record, however many stations there are.
    """
    counts = times.groupBy(column).agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.orderBy(column))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("enough", reached * 10 >= total * tenths).filter("enough").agg(F.min(column)).first()[0]


def forecast_next_day_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast every station's temperature a day ahead, tested on the latest fifth of the record.

    The forest learns from forecasts up to a cut in time and never sees a later
    reading.  Later forecasts are returned, those that nothing was read for too.
    """
    pairs = store_table(next_day_pairs(current(spark, base_dir)), "next-day-pairs")
    known = pairs.dropna(subset=["temperature"])
    cut = end_of_share(known, "obs_time", 8)
    columns = ["station_code", "obs_time", "day_before", "temperature"]
    if cut is None:
        return pairs.limit(0).select(*columns, F.lit(0.0).alias("prediction"))
    until = F.lit(cut).cast("timestamp_ntz")
    model = rf.fit_forest(known.filter(F.col("obs_time") <= until), features=FORECAST_FEATURES)
    return rf.predict(model, pairs.filter(F.col("obs_time") > until)).select(*columns, "prediction")
