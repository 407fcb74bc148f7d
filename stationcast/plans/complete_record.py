"""The temperature record without gaps, each value marked with where it comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators import forest as rf
from stationcast.operators.merge import KEY, file_first_arrival, pick_current, with_file_rank
from stationcast.operators.neighbours import nearest_readings
from stationcast.operators.scoring import FEATURES
from stationcast.plans.current import current, missing_station_hours
from stationcast.plans.forest import forest_run, load_model
from stationcast.plans.observations import ingested_lines
from stationcast.tables import read_table, store_table


def lines_without_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per station and hour that has every reading but the temperature, chosen as the current table does."""
    lines = ingested_lines(spark, base_dir).filter("temperature IS NULL").dropna(subset=[*KEY, *FEATURES])
    arrivals = file_first_arrival(read_table(spark, base_dir, "file_deliveries"))
    return pick_current(with_file_rank(lines, arrivals))


def complete_temperature_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hour of every month that a station reported, with a temperature wherever one can be had.

    ``source`` is ``reading`` for what the station measured.  A missing hour
    takes the forest's answer if its other readings exist (``forest``), else the
    value of the nearest station that reported, moved to this station's level
    (``neighbour``), else null (``none``).
    """
    readings = current(spark, base_dir)
    gaps = store_table(missing_station_hours(spark, base_dir), "missing-hours")
    model = load_model(spark, forest_run(spark, base_dir).model_path)
    partial = lines_without_temperature(spark, base_dir).join(gaps, [*KEY], "left_semi").drop("temperature")
    none = F.lit(None).cast("string")
    predicted = store_table(rf.predict(model, partial).select(*KEY, F.col("prediction").alias("temperature")), "predicted-hours")
    open_hours = gaps.join(predicted, [*KEY], "left_anti")
    borrowed = open_hours.join(nearest_readings(open_hours, readings, read_table(spark, base_dir, "stations")), [*KEY], "left")
    source = F.when(F.col("neighbour").isNull(), F.lit("none")).otherwise(F.lit("neighbour"))
    columns = [*KEY, "temperature", "source", "neighbour"]
    return (
        readings.select(*KEY, "temperature", F.lit("reading").alias("source"), none.alias("neighbour"))
        .unionByName(predicted.select("*", F.lit("forest").alias("source"), none.alias("neighbour")))
        .unionByName(borrowed.withColumn("source", source).select(*columns))
    )
