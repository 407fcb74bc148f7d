"""Near-duplicate vectors through an index of nearest reference points.

Some vectors serve as pivots.  Each vector is described by its nearest pivots,
and near copies have nearly the same ones.  An inverted list holds the vectors
that are posted under a pivot; so many of a vector's nearest pivots are used
that two vectors with ``SHARED`` of them in common always meet.  The vectors of
a list are compared block by block, and each block returns one row per vector,
never its pairs.  Equal vectors are compared once for all copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from stationcast.llm.components import connected_components
from stationcast.llm.tables import stored
from stationcast.llm.vector_search import is_finite
from stationcast.tables import read_table

#: Pivots for each square root of the number of vectors: both the search for pivots and the lists then grow alike.
PIVOTS_PER_ROOT = 4
#: Pivots are less alike than this cosine, so a large family of near copies has one and not a crowd of equally near ones.
PIVOTS_APART = 0.8
#: How many nearest pivots describe a vector, and how many of them two vectors must share to be sure to meet.
NEAREST = 7
SHARED = 3
#: Vectors of a list are compared in blocks of about so many, each pair of blocks in a group of its own.
BLOCK_VECTORS = 2_048
#: Products held at a time.
PRODUCTS = 1 << 20
#: The list of vectors that no pivot has the length of.
NO_PIVOT = -1


def product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def apart(drawn: list[list[float]]) -> list[list[float]]:
    """Those unit vectors that are not close to one before them."""
    kept = {n: (np.empty((len(drawn), n)), []) for n in {len(v) for v in drawn}}
    for v in drawn:
        matrix, found = kept[len(v)]
        if not (matrix[: len(found)] @ v >= PIVOTS_APART).any():
            matrix[len(found)] = v
            found.append(v)
    return [v for _, found in kept.values() for v in found]


def posted_under(vector: Column, pivots: list[list[float]]) -> Column:
    """The pivots whose lists hold a unit vector, in ascending order.

    Of two ascending lists of ``NEAREST`` numbers with ``SHARED`` in common, the
    least common one is followed by ``SHARED - 1`` others in both, so the last
    ones need no posting.
    """
    numbers = {n: np.array([i for i, p in enumerate(pivots) if len(p) == n]) for n in {len(p) for p in pivots}}
    known = {n: np.array([pivots[i] for i in found]).T for n, found in numbers.items()}

    def posted(vectors: pa.Array) -> pa.Array:
        rows, lengths = vectors.to_numpy(zero_copy_only=False), np.array(vectors.value_lengths())
        found = np.full(len(rows), None, object)
        for n in np.unique(lengths):
            places = np.flatnonzero(lengths == n)
            if n not in known:
                found[places] = [[NO_PIVOT]] * len(places)
                continue
            count = min(NEAREST, len(numbers[n]))
            step = max(1, PRODUCTS // len(numbers[n]))
            for start in range(0, len(places), step):
                some = places[start : start + step]
                products = np.stack(rows[some]) @ known[n]
                nearest = np.sort(numbers[n][np.argpartition(-products, count - 1, axis=1)[:, :count]], axis=1)
                found[some] = list(nearest[:, : max(1, count - SHARED + 1)])
        return pa.array(found, pa.list_(pa.int32()))

    return F.arrow_udf(posted, ArrayType(IntegerType()))(vector)


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places ``a`` and ``b``, and all that are joined with them, the same least ``root``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (further := root[root] != root).any():
            root[further] = root[root[further]]


def linked_in_blocks(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks of a list, or within one: ``id``, ``others`` and ``linked``, the least place joined with it.

    A pair that meets in several lists counts in the first of them only.
    """
    rows = rows.sort_values("id", ignore_index=True)
    ids, copies, blocks = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
    units, posted, pivot = np.stack(rows["unit"]), np.stack(rows["posted"]), rows["pivot"].iat[0]
    left, right = np.flatnonzero(blocks == rows["first"].iat[0]), np.flatnonzero(blocks == rows["second"].iat[0])
    within = rows["first"].iat[0] == rows["second"].iat[0]
    root, others, step = np.arange(len(ids)), np.zeros(len(ids), np.int64), max(1, PRODUCTS // max(1, len(right)))
    for start in range(0, len(left), step):
        a, b = np.nonzero(units[left[start : start + step]] @ units[right].T >= least)
        a, b = left[start + a], right[b]
        if within:
            a, b = a[a < b], b[a < b]
        met = np.zeros(len(a), bool)
        for column in posted.T:
            met |= (column[a] < pivot) & (posted[b] == column[a][:, None]).any(axis=1)
        a, b = a[~met], b[~met]
        np.add.at(others, a, copies[b])
        np.add.at(others, b, copies[a])
        merge_roots(root, a, b)
    found = others > 0
    return pd.DataFrame({"id": ids[found], "others": others[found], "linked": ids[root[found]]})


def links_in_lists(vectors: DataFrame, pivots: list[list[float]], least: float) -> DataFrame:
    """Compare the vectors (``id``, ``label``, ``copies``, ``unit``) that are posted together.

    One row per vector and pair of blocks that links it: ``id``, ``others``
    linked there, copies counted, and ``linked``, a vector of the same component.
    """
    described = stored(vectors.withColumn("posted", posted_under(F.col("unit"), pivots)), "posted-vectors")
    lists = ["label", "width", "pivot"]
    posted = described.select("*", F.size("unit").alias("width"), F.explode("posted").alias("pivot"))
    blocks = posted.groupBy(*lists).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")).filter("blocks > 0")
    block = F.pmod(F.xxhash64("id"), "blocks")
    met = posted.join(blocks, lists).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        return linked_in_blocks(rows, least)

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, others long, linked {vectors.schema['id'].dataType.simpleString()}"
    return met.drop("blocks", "other").groupBy(*lists, "first", "second").applyInPandas(linked, schema)


def link_near_vectors(
    vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: key, ``n_links`` (others linked directly), ``component_id`` and ``kept``.

    Vectors of the same label link from a cosine of ``least`` on.  Null and
    zero vectors, vectors with null or non-finite components and rows without a
    label link with nothing.  ``component_id`` is the smallest key that links
    reach, ``kept`` marks that row.  Rows without a key are returned unlinked;
    an empty table gives an empty result.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    wide = F.transform("vector", lambda x: x.cast("double"))
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector"))
    rows = rows.withColumn("wide", F.when(usable, wide)).withColumn("length", F.sqrt(product(F.col("wide"), F.col("wide"))))
    # Two hashes and the label stand for a vector when copies are counted.
    copy_of = F.when(F.col("length") > 0, F.struct("label", F.xxhash64("wide").alias("h"), F.hash("wide").alias("g")))
    rows = rows.withColumn("copy_of", copy_of)
    copies = rows.dropna(subset=["copy_of"]).groupBy("copy_of").agg(
        F.min("key").alias("id"), F.count("*").alias("copies"), F.first("wide").alias("wide"), F.first("length").alias("length")
    )
    unit = F.transform("wide", lambda x: x / F.col("length"))
    distinct = stored(copies.select("copy_of", "id", "copies", F.col("copy_of.label").alias("label"), unit.alias("unit")), "vectors")
    drawn = int(PIVOTS_PER_ROOT * distinct.count() ** 0.5) + 1
    pivots = apart([row.unit for row in distinct.orderBy(F.xxhash64("unit"), "id").limit(drawn).select("unit").collect()])
    links = stored(links_in_lists(distinct.drop("copy_of"), pivots, least), "vector-links")
    others = links.groupBy("id").agg(F.sum("others").alias("others"))
    components = connected_components(links.select("id", "linked")).withColumnRenamed("node", "id")
    classes = (
        distinct.select("copy_of", "id", "copies")
        .join(others, "id", "left")
        .join(components, "id", "left")
        .select(
            "copy_of",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    found = rows.select("key", "copy_of").join(classes, "copy_of", "left")
    component = F.coalesce("component_id", "key")
    return found.select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link the near copies among all embeddings."""
    return link_near_vectors(read_table(spark, base_dir, "embeddings"))
