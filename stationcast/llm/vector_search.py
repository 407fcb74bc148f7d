"""Exact nearest vectors by inner product with one KD-tree per shard of the data.

A bounded sample is cut at medians into cells, so that near vectors share one,
and every cell is dealt to shards of bounded size.  A shard's tree splits at
medians too and keeps the tight bounding box of every node, whose best possible
product with a query is known in advance.  A block of queries goes through a
tree together: nodes are opened best first, each by the queries that can still
improve there, and a leaf is scored for all of them in one matrix product.

Queries start in their own shard.  The k-th score found there goes with them,
and only to shards of cells whose box can beat it.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from stationcast.llm.tables import drawn_rows, stored
from stationcast.tables import read_table

SHARD_ROWS = 10_000
LEAF_ROWS = 512
#: Cells are cut from a sample of so many vectors; all vectors are searched.
SAMPLE_ROWS = 32_768
#: Their boxes travel with the job, at most one megabyte of them for 64 components.
MOST_CELLS = 1_024
#: Products of integers are exact in floating point below this.
EXACT = float(1 << 53)
FOUND_SCHEMA = "query_id long, vec_id long, score long"


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers; false for null."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def best_products(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest product that each query can have with a point of each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


class BoxTree:
    """Median splits of points along their widest dimension, with a bounding box for each node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self.rows, self.children = [np.arange(len(ids))], [()]
        node = 0
        while node < len(self.rows):
            rows = self.rows[node]
            if len(rows) > LEAF_ROWS:
                widest = np.ptp(points[rows], axis=0).argmax()
                ordered = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
                self.children[node] = (len(self.rows), len(self.rows) + 1)
                self.rows += [ordered[: len(rows) // 2], ordered[len(rows) // 2 :]]
                self.children += [(), ()]
            node += 1
        self.low = np.array([points[rows].min(axis=0) for rows in self.rows])
        self.high = np.array([points[rows].max(axis=0) for rows in self.rows])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query number, id and score of the ``k`` best of each query, from its floor up and without itself."""
        bounds, floors = best_products(queries, self.low, self.high), floors.copy()
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.points.dtype))
        nodes = [(-bounds[:, 0].max(), 0)]
        while nodes:
            node = heapq.heappop(nodes)[1]
            asking = np.flatnonzero(bounds[:, node] >= floors)
            if not len(asking):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[asking, child].max(), child))
                continue
            ids = self.ids[self.rows[node]]
            scores = queries[asking] @ self.points[self.rows[node]].T
            others = ids != query_ids[asking, None]
            least = floors[asking]
            if len(ids) > k:  # one of k + 1 may be the query itself
                least = np.maximum(least, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
            row, column = np.nonzero((scores >= least[:, None]) & others)
            new = (asking[row], ids[column], scores[row, column])
            query, vec_id, score = (np.concatenate(both) for both in zip(found, new, strict=True))
            order = np.lexsort((vec_id, -score, query))
            query, vec_id, score = query[order], vec_id[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            found = tuple(x[place < k] for x in (query, vec_id, score))
            last = place == k - 1
            floors[query[last]] = np.maximum(floors[query[last]], score[last])
        return found


def search_shards(points: DataFrame, queries: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Search each group of queries in the group of points with the same keys."""

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        points, queries = (np.stack(side["vector"]).astype(np.int64) for side in (shard, asked))
        if float(np.abs(points).max()) * float(np.abs(queries).max()) * points.shape[1] < EXACT:
            points, queries = points.astype(np.float64), queries.astype(np.float64)
        query_ids, floors = asked["vec_id"].to_numpy(), asked["floor"].fillna(-np.inf).to_numpy()
        query, vec_id, score = BoxTree(shard["vec_id"].to_numpy(), points).search(query_ids, queries, k, floors)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": vec_id, "score": score.astype(np.int64)})

    # Both sides come from one table; new column identities tell them apart.
    queries = queries.toDF(*queries.columns)
    return points.groupBy(keys).cogroup(queries.groupBy(keys)).applyInPandas(search, FOUND_SCHEMA)


class Cells:
    """Median splits of a sample; vectors of another length than most are in cell 0."""

    def __init__(self, sample: list[list[int]], cells: int) -> None:
        lengths = [len(v) for v in sample]
        self.length = max(set(lengths), key=lengths.count, default=0)
        points = np.array([v for v in sample if len(v) == self.length])
        self.depth = max(0, math.ceil(math.log2(cells))) if self.length else 0
        self.dimension, self.cut = np.zeros(1 << self.depth, np.int64), np.zeros(1 << self.depth)
        parts = {1: points}
        for node in range(1, 1 << self.depth):
            part = parts.pop(node)
            if len(part):
                self.dimension[node] = np.ptp(part, axis=0).argmax()
                self.cut[node] = np.median(part[:, self.dimension[node]])
            right = part[:, self.dimension[node]] > self.cut[node]
            parts[2 * node], parts[2 * node + 1] = part[~right], part[right]

    def find(self, vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        usual = np.array([len(v) == self.length for v in rows], bool)
        nodes = np.ones(len(rows), np.int64)
        if usual.any() and self.depth:
            points = np.array([v for v, use in zip(rows, usual, strict=True) if use])
            inside = np.ones(len(points), np.int64)
            for _ in range(self.depth):
                inside = 2 * inside + (points[np.arange(len(points)), self.dimension[inside]] > self.cut[inside])
            nodes[usual] = inside - (1 << self.depth)
        nodes[~usual] = 0
        return pa.array(nodes if self.depth else np.zeros(len(rows), np.int64), pa.int32())


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors; ties go to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector`` (integers).  Rows with a null id
    or vector take no part, and vectors of another length are not compared.
    With fewer than ``k`` others all are returned; an empty table gives an
    empty result.  Rows that repeat an id are found as often as they occur, but
    not by a query with that id.
    """
    rows = vectors.select("vec_id", "vector", is_query.alias("is_query")).dropna(subset=["vec_id", "vector"])
    rows = stored(rows.withColumn("length", F.size("vector")), "search-vectors")
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    sample = [row.vector for row in drawn_rows(rows, "vec_id", SAMPLE_ROWS).select("vector").collect()]
    cells = Cells(sample, min(MOST_CELLS, max(1, math.ceil(counts.rows / SHARD_ROWS))))
    rows = rows.withColumn("cell", F.arrow_udf(cells.find, IntegerType())("vector"))
    usual = F.col("length") == cells.length
    edges = [F.array(*(edge(F.when(usual, F.get("vector", F.lit(i)))) for i in range(cells.length))) for edge in (F.min, F.max)]
    boxes = rows.groupBy("cell").agg(F.count("*").alias("n"), edges[0].alias("low"), edges[1].alias("high")).orderBy("cell").collect()
    # Shards are numbered through all cells; one cell may need several.
    sizes = {box.cell: math.ceil(box.n / SHARD_ROWS) for box in boxes}
    firsts = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist(), strict=False))
    shape = F.create_map(*(F.lit(x) for cell in sizes for x in (cell, f"{firsts[cell]} {sizes[cell]}"))) if sizes else F.create_map(F.lit(0), F.lit("0 1"))
    first, size = (F.split(shape[F.col("cell")], " ")[i].cast("long") for i in range(2))
    place = F.xxhash64("vec_id")
    placed = stored(rows.withColumn("shard", (first + F.pmod(place, size)).cast("int")).drop("cell"), "search-shards")

    blocks = max(1, math.ceil(counts.queries / SHARD_ROWS))
    points = placed.select("vec_id", "vector", "length", "shard")
    queries = placed.filter("is_query").select(
        "vec_id", "vector", "length", F.col("shard").alias("home"), F.pmod(F.xxhash64(place), F.lit(blocks)).alias("block")
    )
    at_home = queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("double"))
    near = stored(search_shards(points, at_home, ["length", "shard"], k), "search-home")
    # A query with k results at home needs nothing below the last of them.
    full = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("least"))
    floors = full.filter(F.col("n") >= k).select("query_id", F.col("least").alias("floor"))

    boxed = [box for box in boxes if None not in box.low]
    low, high = np.array([box.low for box in boxed], float), np.array([box.high for box in boxed], float)
    shards = {cell: range(firsts[cell], firsts[cell] + sizes[cell]) for cell in sizes}

    def worthwhile(vector: pa.Array, floor: pa.Array) -> pa.Array:
        """The shards that may hold something better for each query."""
        found = []
        for query, least in zip(vector.to_pylist(), floor.to_pylist(), strict=True):
            if query and len(query) == cells.length and least is not None:
                best = best_products(np.array([query], float), low, high)[0]
                found.append([s for box, bound in zip(boxed, best, strict=True) if bound >= least for s in shards[box.cell]])
            else:
                found.append([s for numbers in shards.values() for s in numbers])
        return pa.array(found, pa.list_(pa.int32()))

    travelling = (
        queries.join(floors, queries.vec_id == floors.query_id, "left")
        .withColumn("shard", F.explode(F.arrow_udf(worthwhile, ArrayType(IntegerType()))("vector", "floor")))
        .filter(F.col("shard") != F.col("home"))
        .select("vec_id", "vector", "length", "shard", "block", "floor")
    )
    everywhere = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    far = search_shards(everywhere, travelling, ["length", "shard", "block"], k)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.unionByName(far).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding among all others, on components in steps of 1/64."""
    vectors = read_table(spark, base_dir, "embeddings").filter(is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long"))
    return top_products(vectors.select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
