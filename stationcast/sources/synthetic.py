"""A generated demonstration table of independent random observations.

Columns follow the observation schema: temperature normal (mean 25, sd 5),
precipitation exponential (mean 2), pressure normal (mean 1013, sd 10),
humidity uniform on [30, 90), hour uniform 0-23 and month uniform 1-12.
Each row's draws are hashes of its id, so the table is the same under any
partitioning and ``n`` can be as large as the cluster allows.  The label is
independent of the features, so the table suits shape and distribution
checks (and demonstrations without station data), never accuracy claims.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.hashing import unit_hash


def _uniform(name: str, seed: int) -> Column:
    return unit_hash(f"synthetic:{name}", seed, ["id"])


def _standard_normal(name: str, seed: int) -> Column:
    """Box-Muller from two independent uniforms; ``1 - u`` keeps the logarithm finite."""
    u1 = F.lit(1.0) - _uniform(f"{name}:1", seed)
    u2 = _uniform(f"{name}:2", seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def synthetic_observations(spark: SparkSession, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` generated observations with the distributions above."""
    ids = spark.range(n)
    return ids.select(
        F.col("id").alias("row_id"),
        (F.lit(25.0) + F.lit(5.0) * _standard_normal("temperature", seed)).alias("temperature"),
        (F.lit(-2.0) * F.log(F.lit(1.0) - _uniform("precipitation", seed))).alias("precipitation"),
        (F.lit(1013.0) + F.lit(10.0) * _standard_normal("pressure", seed)).alias("pressure"),
        (F.lit(30.0) + F.lit(60.0) * _uniform("humidity", seed)).alias("humidity"),
        F.floor(F.lit(24.0) * _uniform("hour", seed)).cast("int").alias("hour"),
        (F.lit(1) + F.floor(F.lit(12.0) * _uniform("month", seed))).cast("int").alias("month"),
    )
