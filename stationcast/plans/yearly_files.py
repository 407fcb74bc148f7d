"""The merged record as text files, one per station and year, in the loggers' own format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stationcast.functions.text import SEPARATOR
from stationcast.plans.current import current
from stationcast.sources.exports import FIRST_DATA_LINE, MEASUREMENTS, PREAMBLE_KEYS, REQUIRED_HEADERS
from stationcast.sources.files import read_export_files, write_export_files
from stationcast.tables import fresh_output_path


def yearly_lines(observations: DataFrame) -> DataFrame:
    """The lines (``file_path``, ``line_no``, ``text``) of one file for each station and year.

    Numbers are written with a decimal comma and as many digits as it takes to
    read them back unchanged.
    """
    year = F.lpad(F.year("obs_time").cast("string"), 4, "0")
    path = F.format_string("exports/%s/%s_%s.csv", "station_code", "station_code", year)
    # A wall time as text does not depend on the session's time zone.
    time = F.col("obs_time").cast("string")
    numbers = [F.translate(F.col(m).cast("string"), ".", ",") for m in MEASUREMENTS]
    record = F.concat_ws(SEPARATOR, F.substring(time, 1, 10), F.substring(time, 12, 5), *numbers)
    rows = observations.select(path.alias("file_path"), "station_code", "obs_time", record.alias("text"))
    place = F.row_number().over(W.partitionBy("file_path").orderBy("obs_time")) + (FIRST_DATA_LINE - 1)

    known = {"CODIGO": F.col("station_code")}
    preamble = [F.concat(F.lit(f"{key}:{SEPARATOR}"), known.get(key, F.lit(""))) for key in PREAMBLE_KEYS.values()]
    head = F.array(*preamble, F.lit(SEPARATOR.join(REQUIRED_HEADERS)))
    heads = rows.select("file_path", "station_code").distinct().select("file_path", F.posexplode(head).alias("line_no", "text"))
    return rows.select("file_path", place.alias("line_no"), "text").unionByName(heads.withColumn("line_no", F.col("line_no") + 1))


def yearly_station_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current observations as yearly station files and return their lines as read back."""
    root = fresh_output_path(spark, base_dir, "yearly-exports")
    write_export_files(yearly_lines(current(spark, base_dir)), root)
    return read_export_files(spark, f"{root}/exports", root)
