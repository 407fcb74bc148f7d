"""The station metadata table, keyed by station code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_ATTRIBUTES = ("station_id", "name", "state", "latitude", "longitude", "altitude_m", "founded", "status")


def stations_by_code(stations: DataFrame) -> DataFrame:
    """One row per ``station_code``: the row with the smallest ``station_id``.

    Codes are what paths, preambles and requests name; if a code were ever
    registered twice, joins on it must still match one row.
    """
    cols = [c for c in STATION_ATTRIBUTES if c in stations.columns]
    best = stations.groupBy("station_code").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("station_id")).alias("s")
    )
    return best.select("station_code", *[F.col(f"s.{c}").alias(c) for c in cols])
