"""Intermediate tables of the corpus operators, kept where all executors see them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.tables import work_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    This cuts the lineage: later steps, and tasks repeated after an executor
    is lost, read the table instead of computing it again.
    """
    path = f"{work_root(df.sparkSession)}/stationcast-tables/{label}-{uuid.uuid4().hex[:16]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """About ``n`` rows chosen by a hash of their key, or all if there are no more; reruns draw the same."""
    total = df.count()
    if total <= n:
        return df
    place = F.pmod(F.xxhash64(F.lit("draw"), key), F.lit(1 << 40))
    return df.filter(place < int(n / total * (1 << 40)))
