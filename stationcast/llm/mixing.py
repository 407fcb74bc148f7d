"""Mix the sources of a corpus to target weights by Pareto order sampling.

Every source gets a share of the mix by its weight, at most a fixed multiple
of its own size.  A source that must supply more than it has repeats all its
documents a whole number of times; for the rest each document draws a random
number, and the documents with the smallest ratio of random odds to inclusion
odds are taken until the rest is filled.

Only DataFrame operations are used.  The place where a source's order is cut
is found through sums over ever finer parts of the order, so no task sorts a
whole source, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stationcast.llm.tables import stored
from stationcast.tables import read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Each refinement splits a part of the order into this many.
PARTS = 256

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_COPIES = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """One row per source: ``source_size`` and the ``target`` words that the mix takes from it.

    The sources by code point, null last, take ``weights`` in turn and share
    ``share`` of all words by them.  No target exceeds ``most_copies`` times
    the source; what a full source leaves goes to the others by weight.  The
    table has a row per source, so one task can order it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit(list(map(float, weights))), (number % len(weights) + 1).cast("int"))
    sources = sources.select("*", number.alias("source_no"), weight.alias("weight"))
    sources = sources.withColumn("room", (most_copies * F.col("source_size")).cast("double"))
    # Fill sources in the order in which a common level of words per weight fills them up.
    filling = W.orderBy(F.col("room") / F.col("weight"), "source_no")
    everything = filling.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    taken = F.coalesce(F.sum("room").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - taken) / open_weight
    levels = sources.withColumn("level", level)
    last = F.max(F.when(F.col("level") * F.col("weight") < F.col("room"), F.col("level"))).over(everything)
    target = F.coalesce(F.least("room", F.col("weight") * last), "room")
    return levels.select("source_no", "source", "source_size", target.alias("target"))


def order_cuts(ranked: DataFrame) -> DataFrame:
    """Per source, the last ``(place, key)`` of the order that is still taken (``cut``).

    Two passes over sums by part of the order find the small part in which the
    words run out; only its documents are added up one by one.
    """
    pool = ranked.filter(F.col("rest") > 0).select("source_no", "place", "key", "size", "rest")
    earlier = W.partitionBy("source_no").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    for parts in (PARTS, PARTS * PARTS):
        part = F.floor(F.col("place") * parts)
        sums = pool.groupBy("source_no", part.alias("part")).agg(
            F.sum("size").alias("words"), F.first("rest").alias("rest")
        )
        left = F.col("rest") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
        reached = sums.select("source_no", "part", left.alias("rest")).filter(F.col("rest") > 0)
        ends = reached.groupBy("source_no").agg(F.max(F.struct("part", "rest")).alias("end"))
        ends = stored(ends.select("source_no", "end.part", "end.rest"), "mix-cut")
        pool = pool.drop("rest").join(ends, "source_no").filter(part == F.col("part")).drop("part")
    in_order = W.partitionBy("source_no").orderBy("place", "key").rowsBetween(W.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(in_order), F.lit(0))
    # A document goes in if that brings the source closer to its target.
    last = pool.select("*", (before + F.col("size") / 2 < F.col("rest")).alias("taken")).filter("taken")
    start = ends.select("source_no", (F.col("part") / (PARTS * PARTS)).alias("place"), F.lit(None).alias("key"))
    cuts = last.select("source_no", "place", "key").unionByName(start)
    return cuts.groupBy("source_no").agg(F.max(F.struct("place", "key")).alias("cut"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_copies: int = MOST_COPIES,
    preference: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 42,
) -> DataFrame:
    """One row per document: key, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    ``preference`` (positive) multiplies a document's odds of inclusion.  By
    default it grows with the logarithm of the size, so scraps of text are the
    first to stay out.  Draws hash the key, so reruns agree; rows that repeat a key in
    a source are taken or left together.  A null text has no words, null is a
    source of its own, and an empty table gives an empty result.  Other
    columns are ignored.
    """
    sizes = documents.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        (F.lit(None).cast("double") if preference is None else preference).alias("preference"),
    )
    sizes = sizes.withColumn("preference", F.coalesce("preference", F.log1p("size") + 1))
    sizes = stored(sizes, "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, most_copies), "mix-targets")
    targets = targets.withColumnRenamed("source", "target_source")
    copies = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    chance = F.col("mean_copies") - F.col("whole_copies")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / float(1 << 53)
    odds = chance / (1 - chance) * F.col("preference")
    random_odds = draw / (1 - draw)
    ranked = (
        sizes.join(targets, sizes.source.eqNullSafe(targets.target_source))
        .withColumn("mean_copies", copies)
        .withColumn("whole_copies", F.floor("mean_copies"))
        .withColumn("rest", F.col("target") - F.col("whole_copies") * F.col("source_size"))
        # Random odds over inclusion odds, r, put between 0 and 1 as r / (1 + r).
        .withColumn("place", random_odds / (random_odds + odds))
        .withColumn("place", F.least(F.coalesce("place", F.lit(0.0)), F.lit(1 - 1e-12)))
    )
    cuts = stored(order_cuts(ranked), "mix-cuts")
    sampled = F.coalesce(F.struct("place", "key") <= F.col("cut"), F.lit(False)).cast("long")
    mixed = ranked.join(cuts, "source_no", "left").withColumn("copies", F.col("whole_copies") + sampled)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(F.col("key").alias(key), "size", "source_size", "target", "copies", taken)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
