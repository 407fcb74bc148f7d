"""Mixing, toxicity, joins, searches, threads and the whole pipeline against brute force and laws."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationcast.llm import ngram_join, pivot_index
from stationcast.llm.components import connected_components
from stationcast.llm.mixing import document_mix, mix_sources
from stationcast.llm.ngram_join import link_documents
from stationcast.llm.pivot_index import link_near_vectors
from stationcast.llm.quoted_threads import link_quotations, reading_order
from stationcast.llm.toxicity import document_toxicity, score_text, train
from stationcast.llm.vector_search import top_products


@pytest.fixture(scope="module")
def base() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def components_of(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_are_named_by_their_smallest_node(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(20)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component_id for r in found} == components_of(nodes, [x for x in links if x[0] != x[1]])


def test_mix_meets_targets_with_whole_documents(spark, base):
    rows = document_mix(spark, base).join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    sources = rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("most"), F.first("source_size").alias("size"))
    found = sources.collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r.size for r in found))
    assert all(abs(r.taken - r.target) <= r.most / 2 + 1 and r.target <= 2 * r.size for r in found)
    assert rows.filter("taken > 2 * size").count() == 0


def test_mix_shares_by_weight_and_reshares_what_full_sources_leave(spark):
    docs = [(i, s, "w " * 10, 0) for i, s in enumerate(["a"] * 2 + ["b"] * 50 + [None] * 50)]
    docs = spark.createDataFrame([*docs, (None, "b", None, 0), (7, "b", "", 0)], "doc_id long, source string, text string, copies int")
    rows = mix_sources(docs).collect()
    # 1530 words: source a is full at 40, b and null share the rest 2 to 1, where b is full at 1000.
    assert {round(r.target) for r in rows} == {40, 993, 497}
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_inclusion_follows_the_documents_odds(spark):
    """Many alike sources, each cut to half: whoever has four times the odds is in the mix about as much more often."""
    docs = spark.range(8_000).selectExpr("id AS doc_id", "concat('s', id % 400) AS source", "repeat('w ', 10) AS text", "id < 4000 AS liked")
    halves = mix_sources(docs, weights=(1,), share=0.5, preference=F.when(F.col("liked"), 4.0).otherwise(1.0))
    taken = dict(halves.groupBy(F.col("doc_id") < 4_000).agg(F.avg("copies")).collect())
    assert taken[True] + taken[False] == pytest.approx(1, abs=0.02)
    odds = {liked: chance / (1 - chance) for liked, chance in taken.items()}
    assert 3 < odds[True] / odds[False] < 5
    # Without a preference, size decides: scraps stay out more often than long texts.
    uneven = docs.withColumn("text", F.expr("repeat('w ', IF(liked, 200, 2))"))
    taken = dict(mix_sources(uneven, weights=(1,), share=0.5).groupBy(F.col("doc_id") < 4_000).agg(F.avg("copies")).collect())
    assert taken[True] > taken[False] + 0.1


def test_toxicity_finds_held_out_documents_and_the_sentence(spark, base):
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = document_toxicity(spark, base).join(labels, "doc_id").filter("held_out").collect()
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    better = np.mean([(t > c) + 0.5 * (t == c) for t in toxic for c in clean])
    assert better > 0.75 and np.mean([c >= 0.3 for c in clean]) < 0.05


def test_toxicity_combines_sentences_and_survives_one_label():
    #: Made-up texts: "vile" marks the toxic ones.
    texts = [f"fine words here. more talk {i}." for i in range(40)] + [f"fine words. such vile talk. end {i}." for i in range(20)]
    model = train(texts, np.array([0] * 40 + [1] * 20))
    one, begin, end = score_text("All is fine. You vile thing. Bye.", model)
    assert "All is fine. You vile thing. Bye."[begin:end] == "You vile thing."
    accented = "İ İ İ. You vile thing. Bye."
    assert accented[slice(*score_text(accented, model)[1:])] == "You vile thing."
    assert score_text("vile. vile! ok", model)[0] > one > score_text("All fine.", model)[0]
    assert score_text("such vile talk. end", model)[0] > 0.5 > score_text("All fine.", model)[0]
    assert score_text(None, model) == score_text("", model)
    assert 0 <= score_text("x", train(["a", "b"], np.array([0, 0])))[0] <= 1
    assert 0 <= score_text("x", train([], np.array([], int)))[0] <= 1


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_document_links_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for family in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            rows.append((len(rows), " ".join(copy).upper() if family % 2 else "\t".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, " \n"), (len(rows) + 3, "one"), (len(rows) + 4, "ONE ")]
    sets = {i: shingle_set(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = components_of(sets, links)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(6)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert found == {i: (len(sets[i]), wanted[i]) for i in sets}
    assert link_documents(docs.limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for family in range(40):
        centre = rng.normal(size=16)
        rows += [(len(rows) + i, (centre + rng.normal(size=16) * 0.05 * (i % 3)).tolist(), family % 3) for i in range(5)]
    n = len(rows)
    odd = [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] * 16, 1), (n + 4, rows[0][1], None)]
    vectors = spark.createDataFrame([(*r, 0) for r in [*rows, *odd]], "vec_id long, embedding array<double>, label int, id int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(vectors).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = [(a, b) for a, b in combinations(range(n), 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    wanted = components_of(range(n + 5), links)
    counts = {i: sum(i in x for x in links) for i in range(n + 5)}
    assert sum(counts[i] != found[i][0] for i in counts) <= 0.1 * n
    assert sum(wanted[i] != found[i][1] for i in counts) <= 0.1 * n
    assert all(found[i][0] <= counts[i] and found[i][2] == (found[i][1] == i) for i in counts)
    assert link_near_vectors(vectors.limit(0)).count() == 0


def test_crowded_vectors_are_linked_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(6)
    crowd = rng.normal(size=32) + rng.normal(size=(400, 32)) * 0.13
    points = np.concatenate([crowd, rng.normal(size=(200, 32))])
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    # Two vectors of another length, which may have no pivot.
    rows = [*((i, p.tolist(), 1) for i, p in enumerate(points)), (600, [1.0, 2.0], 1), (601, [1.0, 2.1], 1)]
    found = {r.vec_id: r for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    counts = near.sum(axis=1) - 1
    assert all(found[i].n_links <= counts[i] for i in range(600))
    share = sum(found[i].n_links for i in range(600)) / counts.sum()
    assert counts.sum() > 10_000 and share >= 0.9, (counts.sum(), share)
    assert found[601].component_id == 600 and found[600].n_links == 1


def test_one_large_family_over_many_groups_is_linked_whole(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_DOCUMENTS", 16)
    rng = random.Random(8)
    start = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(240):
        # Some copies stray so far that they link with a part of the family only, or with nothing.
        copy = list(rng.choice([start, start, *(t.split() for t in texts[-20:])]))
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
        texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(240), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in link_documents(docs).collect()} == components_of(range(240), links)


def test_top_products_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    points = rng.integers(-3, 4, (400, 6))
    rows = [(i, p.tolist(), i % 20 == 0) for i, p in enumerate(points)]
    vectors = spark.createDataFrame([*rows, (400, None, True), (None, [1] * 6, True)], "vec_id long, vector array<long>, asked boolean")
    found = {}
    for r in top_products(vectors, F.col("asked"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i in range(0, 400, 20):
        scores = sorted(((int(-(points[j] @ points[i])), j) for j in range(400) if j != i))[:7]
        assert found[i] == [(j, -s) for s, j in scores]
    assert top_products(vectors.limit(0), F.col("asked")).count() == 0


def test_pivots_find_nine_of_ten_links_between_near_embeddings(spark):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    points = np.array([r.embedding for r in vectors.orderBy("vec_id").collect()], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    # The table has no near vectors, so each gets a made-up one at a cosine of 0.981.
    away = np.random.default_rng(1).normal(size=points.shape)
    away -= (away * points).sum(axis=1, keepdims=True) * points
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    points = np.concatenate([points, 0.981 * points + np.sqrt(1 - 0.981**2) * away])
    true = int((points @ points.T >= 0.98).sum()) - len(points)
    rows = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    found = link_near_vectors(rows).agg(F.sum("n_links")).first()[0]
    assert true >= len(points) and found >= 0.9 * true, (found, true)


def test_replies_are_ordered_without_their_quotes(spark):
    #: A made-up mail thread.
    rows = [
        (1, 0, "user", "Is it raining?\nI see clouds.", 0),
        (1, 1, "assistant", "> is it  RAINING?\nYes.", 0),
        (1, 2, "user", "Thanks.\n> Yes.\n> > Is it raining?", 0),
        (1, 3, "user", "> I see clouds.\nSo do I.", 0),
        (1, 4, "user", None, 0),
        (2, 0, "user", "> quoted from elsewhere\nHello", 0),
        (2, 0, "user", "> quoted from elsewhere\nHello", 0),
        (None, 1, "user", "lost", 0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    found = [(r.conv_id, r.turn, r.parent, r.depth, r.text) for r in link_quotations(messages).orderBy("conv_id", "position").collect()]
    assert found == [
        (1, 0, None, 0, "Is it raining?\nI see clouds."),
        (1, 1, 0, 1, "Yes."),
        (1, 2, 1, 2, "Thanks."),
        (1, 3, 0, 1, "So do I."),
        (1, 4, None, 0, ""),
        (2, 0, None, 0, "Hello"),
    ]
    assert link_quotations(messages.limit(0)).count() == 0


def test_reading_order_equals_a_walk_through_the_threads(spark):
    rng = random.Random(5)
    parents = {t: None if rng.random() < 0.05 else rng.choice([t - 1, rng.randrange(t)]) if t else None for t in range(700)}
    chain = {t: t - 1 if t else None for t in range(100)}
    wanted = []
    for conversation, tree in enumerate((parents, chain)):
        waiting = [(t, 0) for t in sorted(tree, reverse=True) if tree[t] is None]
        for position in range(len(tree)):
            turn, depth = waiting.pop()
            wanted.append((conversation, turn, position, depth))
            waiting += [(t, depth + 1) for t in sorted(tree, reverse=True) if tree[t] == turn]
    rows = [(c, t, p) for c, tree in enumerate((parents, chain)) for t, p in tree.items()]
    found = reading_order(spark.createDataFrame(rows, "conv_id long, turn int, parent int"))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_repeated_lines_and_empty_messages_keep_their_replies(spark):
    #: A made-up mail thread in which several messages say the same.
    rows = [
        (0, "Is it raining?"),
        (1, "Is it cold?"),
        (2, "Yes.\n> Is it raining?"),
        (3, "Yes.\n> Is it cold?"),
        (4, "A coat then.\n> Yes.\n> > Is it cold?"),
        (5, "An umbrella then.\n> Yes.\n> > Is it raining?"),
        (6, "> An umbrella then.\n> > Yes."),
        (7, "You sent nothing.\n> \n> > An umbrella then."),
        (8, "Which one?\n> Yes."),
        (9, "Hi,\nfirst topic"),
        (10, "Hi,\nsecond topic"),
        (11, "Agreed.\n> Hi,\n> first topic"),
        (700, "Late.\n> > Is it cold?\n> Yes."),
        (701, "Forwarded.\n> > Which one?"),
    ]
    messages = spark.createDataFrame([(1, turn, "user", text) for turn, text in rows], "conv_id long, turn long, role string, text string")
    found = {r.turn: r.parent for r in link_quotations(messages).collect()}
    assert found == {0: None, 1: None, 2: 0, 3: 1, 4: 3, 5: 2, 6: 5, 7: 6, 8: 3, 9: None, 10: None, 11: 9, 700: 3, 701: 8}


def test_pipeline_stages_take_effect_and_keep_the_columns(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(300)
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", None, 0)], docs.schema)
    docs = docs.unionByName(odd).withColumn("copy", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stage(spark, docs, base)
        assert docs.columns == before or name == corpus_pipeline.STAGES[-1][0]
    assert docs.filter("not restored").count() == 0 < docs.count()
