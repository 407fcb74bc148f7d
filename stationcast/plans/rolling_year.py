"""An observation table that holds the latest twelve months of export files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.times import start_of_month
from stationcast.operators.merge import file_first_arrival
from stationcast.plans.observations import ingest_state, observations
from stationcast.sliced_table import SlicedTable
from stationcast.tables import output_path, read_table, store_table, table_path, table_signature

MONTHS = 12


def months_later(month: str, n: int) -> Column:
    return F.col(month) + F.make_ym_interval(F.lit(0), F.lit(n))


def file_stays(files: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """When each delivered file enters and leaves the table: ``enters`` and ``leaves`` are runs at the start of a month.

    A file enters with the first run after its first arrival and after the month
    in its path, and leaves when that month is more than twelve months back.
    Files that arrive later than that never enter.
    """
    covered = F.concat(F.regexp_extract("file_path", r"(\d{4}-\d{2})[^/]*$", 1), F.lit("-01")).try_cast("timestamp_ntz")
    arrived = files.join(file_first_arrival(file_deliveries), "file_path").withColumns(
        {"covered": covered, "arrived": start_of_month(F.col("first_received")).cast("timestamp_ntz")}
    )
    enters = F.greatest(months_later("arrived", 1), months_later("covered", 1))
    stays = arrived.dropna(subset=["covered"]).withColumns({"enters": enters, "leaves": months_later("covered", MONTHS + 1)})
    return stays.filter("enters < leaves").drop("first_received", "covered", "arrived")


def rolling_year_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the twelve-month table up to its latest run, and list which files entered and left at every run.

    A run takes place at the start of each month.  The table's manifest records
    the files that it holds; an update adds the rows of files that entered since
    the last one, each parsed once, and leaves out those of files that left.
    Runs that were missed are made up for in one go.
    """
    ingest, state = ingest_state(spark, base_dir)
    deliveries = read_table(spark, base_dir, "file_deliveries")
    latest = deliveries.select(start_of_month(F.max("received_at")).cast("timestamp_ntz").alias("month"))
    last_run = F.lit(latest.select(months_later("month", 1)).first()[0]).cast("timestamp_ntz")
    files = ingest.slices(state).withColumnRenamed("slice", "file_path")
    stays = store_table(file_stays(files, deliveries).filter(F.col("enters") <= last_run), "file-stays")
    rows = observations(spark, base_dir)

    def held() -> DataFrame:
        return stays.filter(F.col("leaves") > last_run).select(F.col("file_path").alias("slice"), "version")

    def entered(new: DataFrame) -> DataFrame:
        return rows.withColumn("slice", F.col("file_path")).join(new, "slice", "left_semi")

    tag = "-".join(table_signature(spark, table_path(base_dir, t)) for t in ("export_lines", "file_deliveries"))
    SlicedTable(spark, output_path(spark, base_dir, "rolling-year")).update(tag, held, entered)
    counted = stays.join(rows.groupBy("file_path").agg(F.count("*").alias("n")), "file_path", "left")
    changes = F.array(
        F.struct(F.col("enters").alias("run_at"), F.lit("added").alias("change")),
        F.struct(F.col("leaves").alias("run_at"), F.lit("removed").alias("change")),
    )
    log = counted.select("file_path", F.coalesce("n", F.lit(0)).alias("observations"), F.inline(changes))
    return log.filter(F.col("run_at") <= last_run).select("run_at", "file_path", "change", "observations")
