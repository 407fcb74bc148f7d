"""Near-duplicate documents by an exact Jaccard join on word shingles, through groups of similar documents.

Documents with the same set of shingles count as one.  The others get keys,
each made of a few minimum hashes, that similar sets mostly share.  Documents
that share a key are put into groups of bounded size.  A task holds a group as
a matrix of its shingles by its members: how many of a document's shingles occur
in the group at all bounds its overlap with every member, and only groups that
pass are opened and compared member by member with exact counts.

Two documents at the least similarity are compared unless fewer than
``LEAST_KEYS`` of their keys agree, which happens once in two million
pairs; then other members of their group still connect most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.components import connected_components
from stationcast.llm.shingles import scatter, shingle_sets
from stationcast.llm.tables import stored
from stationcast.tables import read_table

#: Documents link when ``100 * intersection >= LEAST_PERCENT * union``.
LEAST_PERCENT = 80
KEYS = 96
HASHES_PER_KEY = 8
LEAST_KEYS = 2
#: About so many members, with so many shingles in all, make up a group.
GROUP_DOCUMENTS = 1_024
GROUP_SHINGLES = 1 << 20
#: Documents compared with a group in one task.
BLOCK_DOCUMENTS = 2_048
#: Shingles whose minimum hashes are taken at once.
CHUNK_SHINGLES = 1 << 15

_random = np.random.default_rng(77)
MASKS = _random.integers(0, 1 << 32, KEYS * HASHES_PER_KEY, np.uint32)
FACTORS = _random.integers(0, 1 << 31, KEYS * HASHES_PER_KEY, np.uint32) * np.uint32(2) + np.uint32(1)
KEY_PLACE = _random.integers(0, 1 << 63, HASHES_PER_KEY, np.uint64) * np.uint64(2) + np.uint64(1)


def similarity_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``KEYS`` keys for each non-empty set, one row per set."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    numbers = np.concatenate(sets).astype(np.uint32)
    least = np.stack([np.minimum.reduceat((numbers ^ m) * f, starts) for m, f in zip(MASKS, FACTORS, strict=True)], axis=1)
    parts = least.reshape(len(sets), KEYS, HASHES_PER_KEY).astype(np.uint64) * KEY_PLACE
    return scatter(parts.sum(axis=2) + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, hash and keys of each document's shingle set."""
    schema = pa.schema(
        [("id", pa.int64()), ("n", pa.int64()), ("copy_of", pa.binary()), ("keys", pa.list_(pa.int64()))]
    )

    def finish(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        keys = iter(similarity_keys(full)) if full else iter(())
        rows = [(len(s), xxhash.xxh3_128_digest(s) if len(s) else None, next(keys) if len(s) else None) for s in sets]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, zip(*rows, strict=True), schema.types[1:])], schema=schema)

    for batch in batches:
        ids, sets, size = [], [], 0
        for key, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1)), strict=True):
            ids.append(key)
            sets.append(shingles)
            size += len(shingles)
            if size >= CHUNK_SHINGLES:
                yield finish(ids, sets)
                ids, sets, size = [], [], 0
        if ids:
            yield finish(ids, sets)


def shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


class GroupMatrix:
    """The shingles of a group's members, each with the members that have it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        shingles, members = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.members = members[order]
        self.union, starts = np.unique(shingles[order], return_index=True)
        self.ends = np.append(starts, len(shingles))

    def linked(self, shingles: np.ndarray) -> np.ndarray:
        """Members similar enough to a set; none are looked at if the union rules all of them out."""
        at = np.minimum(np.searchsorted(self.union, shingles), len(self.union) - 1)
        at = at[self.union[at] == shingles]
        if 100 * len(at) < LEAST_PERCENT * len(shingles):
            return np.zeros(0, int)
        lengths = self.ends[at + 1] - self.ends[at]
        rows = np.repeat(self.ends[at] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(self.members[rows], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= LEAST_PERCENT * (self.sizes + len(shingles) - common))


def links_with_group(group: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the members of a group, and each asked document, with all members they are similar to.

    Members already connected among themselves need one such link only.
    """
    links = []
    if len(group):
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        matrix, ids = GroupMatrix(sets), group["id"].to_numpy()
        part = np.arange(len(ids))
        for i, shingles in enumerate(sets):
            near = np.unique(part[matrix.linked(shingles)])
            links += [(ids[i], ids[p]) for p in near if p != part[i]]
            part[np.isin(part, near)] = near[0]
        for key, shingles in zip(asked["id"], asked["shingles"], strict=True):
            near = matrix.linked(np.frombuffer(shingles, np.uint64))
            links += [(key, ids[p]) for p in np.unique(part[near])]
    return pd.DataFrame(links, columns=["a", "b"])


def grouped_keys(originals: DataFrame) -> DataFrame:
    """The keys that several documents have: ``(id, key, group, weight)``, a row for each document and key.

    A document belongs to one group, that of its most common key.  The more
    common all its keys are, the greater is its weight.
    """
    lists = originals.select("id", F.col("n").alias("shingles"), F.explode("keys").alias("key"))
    common = lists.groupBy("key").agg(F.count("*").alias("n"), F.sum("shingles").alias("total")).filter("n > 1")
    shared = stored(lists.join(common, "key"), "shared-keys")
    homes = shared.groupBy("id").agg(F.max(F.struct("n", "key", "total")).alias("home"), F.sum("n").alias("weight"))
    parts = F.ceil(F.greatest(F.col("home.n") / GROUP_DOCUMENTS, F.col("home.total") / GROUP_SHINGLES))
    group = F.xxhash64("home.key", F.pmod(F.xxhash64("id"), parts))
    return stored(shared.select("id", "key").join(homes.select("id", group.alias("group"), "weight"), "id"), "placed-keys")


def first_visits(placed: DataFrame) -> DataFrame:
    """The most typical document of every key, to be compared with all groups that have the key (``id, group``).

    It has the greatest weight.  Copies that differ from each other by many
    edits differ less from the one in their middle, which so connects them.
    """
    firsts = placed.groupBy("key").agg(F.max(F.struct("weight", "id", "group")).alias("first"))
    present = placed.select("key", "group").distinct()
    visits = present.join(firsts, "key").filter("group != first.group")
    return visits.select("first.id", "group").distinct()


def open_questions(placed: DataFrame, components: DataFrame) -> DataFrame:
    """Documents that share enough keys with a group but are not yet connected with all of it (``id, group``).

    The documents of a small component ask the groups of a larger one.  So a
    large component, whose documents share most keys, is never compared with itself.
    """
    known = placed.select("id").distinct().join(components, F.col("id") == F.col("node"), "left")
    known = known.select("id", F.coalesce("component_id", "id").alias("component_id"))
    sizes = known.groupBy("component_id").agg(F.count("*").alias("size"))
    ranks = known.join(sizes, "component_id").select("id", F.struct("size", "component_id").alias("rank"))
    ranked = stored(placed.join(ranks, "id"), "ranked-keys")
    present = ranked.groupBy("key", "group").agg(F.max("rank").alias("highest"))
    largest = present.groupBy("key").agg(F.max("highest").alias("largest"))
    asking = ranked.join(largest, "key").filter("rank < largest").select("id", "key", "rank", F.col("group").alias("own"))
    meetings = asking.join(present, "key").filter("own != group and rank < highest")
    asked = meetings.groupBy("id", "group").agg(F.count("*").alias("keys")).filter(F.col("keys") >= LEAST_KEYS)
    return asked.select("id", "group")


def group_links(groups: DataFrame, asked: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a, b``) within each group and between it and the documents asked about it.

    A group that many documents ask about is compared with them in blocks.
    """
    members = groups.groupBy("group").agg(F.count("*").alias("members"))
    crowds = members.join(asked.groupBy("group").agg(F.count("*").alias("asked")), "group", "left")
    blocks = F.greatest(F.lit(1), F.ceil(F.coalesce("asked", F.lit(0)) / BLOCK_DOCUMENTS)).cast("long")
    crowds = stored(crowds.filter("members > 1 or asked > 0").select("group", blocks.alias("blocks")), "crowds")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = groups.join(crowds, "group").withColumn("block", every_block)
    members = members.select("id", "group", "block").join(sets, "id")
    queries = asked.join(crowds, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    queries = queries.select("id", "group", "block").join(sets, "id")
    queries = queries.toDF(*queries.columns)
    by = ["group", "block"]
    links = members.groupBy(by).cogroup(queries.groupBy(by)).applyInPandas(links_with_group, "a long, b long")
    return stored(links, "document-links")


def link_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``, the smallest key that links reach.

    Documents link when the Jaccard similarity of their sets of distinct
    5-word shingles is at least 0.8.  Texts without words, and null texts, link
    with nothing.  Rows that repeat a key count as one document with the
    links of all of them; rows without a key are returned with a null
    component.  An empty table gives an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = stored(texts.mapInArrow(profiles, "id long, n long, copy_of binary, keys array<long>"), "profiles")
    copies = found.filter("id is not null and n > 0").groupBy("copy_of").agg(F.min("id").alias("original"))
    copies = stored(copies, "originals")
    originals = found.join(copies.select(F.col("original").alias("id"), "copy_of"), ["id", "copy_of"], "left_semi")
    placed = grouped_keys(originals.dropDuplicates(["id", "copy_of"]))
    groups = stored(placed.select("id", "group").distinct(), "groups")
    sets = texts.join(groups, "id", "left_semi").mapInArrow(shingle_rows, "id long, shingles binary")
    sets = stored(sets.dropDuplicates(["id"]), "shingle-sets")
    # Most documents of a large component are connected by the first links; the second ones complete them.
    links = group_links(groups, stored(first_visits(placed), "visits"), sets)
    asked = stored(open_questions(placed, connected_components(links)), "asked")
    links = links.unionByName(group_links(groups.join(asked, "group", "left_semi"), asked, sets))
    components = connected_components(links)
    # Equal sets belong to the component of the first document with that set.
    classes = copies.join(components, F.col("original") == F.col("node"), "left")
    classes = classes.select("copy_of", F.coalesce("component_id", "original").alias("component_id"))
    joined = found.select("id", "n", "copy_of").join(classes, "copy_of", "left")
    return joined.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return link_documents(read_table(spark, base_dir, "documents"))
