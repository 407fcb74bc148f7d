"""Connected components of a link table, for near-duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.tables import stored


def toward_least(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node that is greater than it to the least node in reach of one step."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def among_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that its links reach (``node``, ``component_id``).

    ``links`` has two columns of node numbers, in any order and with repeats.
    Both steps only regroup minima and links, never a node's whole
    neighbourhood, and repeat until every component is a star around its
    smallest node.  The smallest nodes themselves are part of the result.
    """
    first, second = links.columns
    ordered = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    current, mark = stored(ordered.filter("a > b").distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
        current = stored(among_smaller(toward_least(current).distinct()).distinct(), "links")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(roots)
