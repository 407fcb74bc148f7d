"""How far the distributions of some groups of values stray from a common one.

The distance of two distributions is the largest gap between their shares of
values up to x, over all x.  It is found from running sums over the distinct
values.  These are cut into ranges first, so no task sorts all values of a
feature: sums run inside each range, and the totals of the ranges below are
added to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stationcast.tables import store_table

RANGES = 256


def distribution_distances(groups: DataFrame, common: DataFrame) -> DataFrame:
    """The ``distance`` of every group's values from the common ones, per feature.

    ``groups`` has ``group``, ``feature`` and ``value``, ``common`` has the last
    two.  Null and NaN values are left out; zeros of both signs are equal.  The
    result has ``group``, ``feature``, ``n`` (the group's values) and
    ``distance``, which is null for a feature without common values.

    Between two values of a group only the common share grows, so the gap is
    widest at one of the group's values or right below it.
    """
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    value = (F.col("value") + 0.0).alias("value")
    counted = groups.filter(usable).groupBy("group", "feature", value).agg(F.count("*").alias("n"))
    counted = store_table(counted, "group-values")
    known = common.filter(usable).groupBy("feature", value).agg(F.count("*").alias("known"))

    asked = counted.select("feature", "value", F.lit(0).cast("long").alias("known"))
    values = known.unionByName(asked).groupBy("feature", "value").agg(F.sum("known").alias("known"))
    values = store_table(values, "known-values")
    quantiles = [i / RANGES for i in range(1, RANGES)]
    edges = values.groupBy("feature").agg(F.percentile_approx("value", quantiles, 10 * RANGES).alias("edges"))
    edges = store_table(edges, "value-ranges")

    def in_ranges(df: DataFrame) -> DataFrame:
        part = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
        return df.join(edges, "feature").withColumn("part", part).drop("edges")

    def running(df: DataFrame, keys: list[str], column: str) -> DataFrame:
        """Add the sum of a column up to each value (``up_to``) and over all of them (``all``)."""
        parts = df.groupBy(*keys, "part").agg(F.sum(column).alias("in_part"))
        below = W.partitionBy(*keys).orderBy("part")
        parts = parts.withColumns({
            "below": F.sum("in_part").over(below) - F.col("in_part"), "all": F.sum("in_part").over(W.partitionBy(*keys))
        }).drop("in_part")
        here = F.sum(column).over(W.partitionBy(*keys, "part").orderBy("value"))
        return df.withColumn("here", here).join(parts, [*keys, "part"]).withColumn("up_to", F.col("here") + F.col("below"))

    shares = running(in_ranges(values), ["feature"], "known").select(
        "feature", "value", F.try_divide("up_to", "all").alias("common"), F.try_divide(F.col("up_to") - F.col("known"), F.col("all")).alias("common_below")
    )
    own = running(in_ranges(counted), ["group", "feature"], "n").select(
        "group", "feature", "value", "n", (F.col("up_to") / F.col("all")).alias("own"), ((F.col("up_to") - F.col("n")) / F.col("all")).alias("own_below")
    )
    gap = F.greatest(F.abs(F.col("own") - F.col("common")), F.abs(F.col("own_below") - F.col("common_below")))
    return own.join(shares, ["feature", "value"]).groupBy("group", "feature").agg(F.sum("n").alias("n"), F.max(gap).alias("distance"))
