"""Exact vector search over several cells and shards against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm import vector_search
from stationcast.llm.vector_search import top_products


def expected(rows: list[tuple], k: int) -> dict:
    best = {}
    for query_id, query in rows:
        if query_id is not None and query is not None and query_id % 5 == 0:
            scores = [(-int(np.dot(v, query)), i) for i, v in rows if i not in (None, query_id) and v is not None and len(v) == len(query)]
            best.setdefault(query_id, []).extend(sorted(scores)[:k])
    return best


@pytest.mark.parametrize(("scale", "clustered"), [(60, False), (60, True), (1 << 28, True)])
def test_every_product(spark, monkeypatch, scale, clustered):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 70)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    monkeypatch.setattr(vector_search, "MOST_CELLS", 4)  # cells with more than one shard
    random = np.random.default_rng(4)
    # Made-up vectors with few distinct values, so that many scores tie, and with far clusters whose boxes rule out shards.
    points = random.integers(-3, 4, (500, 6)) * (scale // 60)
    if clustered:
        points += random.integers(0, 3, (500, 1)) * np.array([scale, 0, -scale, 0, scale, 0])
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(None, [1] * 6), (1_000, None), (1_005, [1, 2]), (1_010, [3, 4]), (1_012, [5, 5])]
    found = top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 5 == 0, k=7).collect()
    by_query: dict = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(row.query_id, []).append((-row.score, row.vec_id))
    assert by_query == {i: best for i, best in expected(rows, 7).items() if best}


def test_few_vectors_repeated_ids_and_empty_tables(spark):
    rows = [(0, [1, 2]), (1, [1, 1]), (1, [2, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(map(tuple, top_products(vectors, F.col("vec_id") < 2).collect()))
    assert [row for row in found if row[0] == 0] == [(0, 1, 1, 6), (0, 2, 1, 3)]
    assert {row[2] for row in found if row[0] == 1} == {0}
    assert top_products(vectors.limit(0), F.col("vec_id") < 2).collect() == []
