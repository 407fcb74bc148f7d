"""Spelling variants: words one edit apart, found by probing Bloom filters of the vocabulary.

The words of each length fill a Bloom filter of 64-bit blocks.  Every task
generates the edits of its words as hash values only and looks them up in the
filters; just the edits that are found become strings and meet the vocabulary
in an exact join, which removes false positives.  The filters have a largest
size.  A vocabulary beyond it only fills them more, so more edits reach the
join and the result stays the same.

Deletions find all pairs of unequal length, and replacements by a greater
character all of equal length, so no pair is generated twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from stationcast.llm.tables import stored
from stationcast.llm.word_bpe import runs

#: Latin letters of western European languages.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"
WORDS_PER_BLOCK = 2
#: 32 MB in all lengths together.
MAX_BLOCKS = 1 << 22
#: Replacements looked up at once.
PROBES = 1 << 20

FACTOR, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def words_of(text: Column) -> Column:
    """The letter runs of a text with A to Z in lower case; null for null."""
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(plain, F.lit(LETTER_RUN), F.lit(0))


def count_words(words: DataFrame, word: str = "word", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """The vocabulary (``word``, ``n``) of a column of words; null and short words are left out."""
    long_enough = words.select(F.col(word).alias("word")).filter(F.length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(length - 1, 0), FACTOR)]), dtype=np.uint64)[:length]


def code_points(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash and the four bits that it sets there."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * SPREAD
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return ((mixed >> np.uint64(24)) % np.uint64(blocks)).astype(np.int64), bits


def by_length(words: list[str]) -> dict[int, np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


def filter_places(word: Column, blocks: dict[int, int]) -> Column:
    """Block and bits of a word in the filter of its length."""

    def find(column: pa.Array) -> pa.Array:
        words = column.to_pylist()
        block, bits = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint64)
        for length, rows in by_length(words).items():
            codes = code_points([words[i] for i in rows], length)
            block[rows], bits[rows] = places((codes * powers(length)).sum(axis=1, dtype=np.uint64), blocks[length])
        return pa.StructArray.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return F.arrow_udf(find, StructType().add("block", LongType()).add("bits", LongType()))(word)


def vocabulary_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """One Bloom filter for each word length, of at most ``MAX_BLOCKS`` blocks together."""
    sizes = {r.length: r.words for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    share = min(1 / WORDS_PER_BLOCK, MAX_BLOCKS / max(1, sum(sizes.values())))
    blocks = {length: max(1, int(words * share)) for length, words in sizes.items()}
    placed = vocabulary.select(F.length("word").alias("length"), filter_places(F.col("word"), blocks).alias("place"))
    merged = placed.groupBy("length", "place.block").agg(F.bit_or("place.bits").alias("bits")).toArrow()
    length, block, bits = (merged.column(i).to_numpy() for i in range(3))
    filters = {n: np.zeros(count, np.uint64) for n, count in blocks.items()}
    for n, found in filters.items():
        found[block[length == n]] = bits[length == n].view(np.uint64)
    return filters


def holds(found: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if found is None:
        return np.zeros(hashes.shape, bool)
    block, bits = places(hashes, len(found))
    return found[block] & bits == bits


def probable_edits(words: list[str], filters: dict[int, np.ndarray], alphabet: np.ndarray) -> Iterator[tuple[int, str]]:
    """Row and text of the deletions and greater replacements that the filters seem to hold."""
    for length, members in by_length(words).items():
        # A task holds few replacements at once, however long the words are.
        for first, last in runs(np.full(len(members), length * len(alphabet)), PROBES):
            rows = members[first:last]
            codes, power = code_points([words[i] for i in rows], length), powers(length)
            terms = codes * power
            whole = terms.sum(axis=1, dtype=np.uint64)
            # Behind a deleted character every other one moves up by one power.
            moved = np.zeros_like(terms)
            moved[:, :-1] = codes[:, 1:] * power[:-1]
            left = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
            right = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
            found = holds(filters.get(length - 1), left + right)
            found[:, :-1] &= codes[:, 1:] != codes[:, :-1]  # of equal neighbours the last one goes
            for row, i in np.argwhere(found):
                word = words[rows[row]]
                yield int(rows[row]), word[:i] + word[i + 1 :]
            row, i, letter = np.nonzero(alphabet > codes[:, :, None])
            changed = whole[row] + (alphabet[letter] - codes[row, i]) * power[i]
            for at in np.flatnonzero(holds(filters[length], changed)):
                word = words[rows[row[at]]]
                yield int(rows[row[at]]), word[: i[at]] + chr(int(alphabet[letter[at]])) + word[i[at] + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced character apart, in both orders (``word``, ``other``, ``other_n``)."""
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(row.letter) for row in letters if row.letter), np.uint64)
    filters = spark.sparkContext.broadcast(vocabulary_filters(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(probable_edits(batch.column(0).to_pylist(), filters.value, alphabet))
            kept = batch.take(pa.array([row for row, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([text for _, text in found], pa.string())], ["word", "n", "edit"])

    edits = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, edit string")
    exact = vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    pairs = edits.join(exact, "edit")
    both = F.array(
        F.struct("word", F.col("edit").alias("other"), F.col("edit_n").alias("other_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    return pairs.select(F.inline(both))


def group_spellings(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """Which spelling each word of a vocabulary (``word``, ``n``) is a variant of.

    Near words differ by exactly one inserted, deleted or replaced character.
    A word's ``form`` is its most frequent near word (ties: the smallest), if
    it occurs at least ``ratio`` times as often, which must be more than once.
    ``root`` is where the forms of forms end, the word itself if it has none.
    ``n_near`` counts near words, ``form_n`` is the form's frequency.

    The vocabulary has each word once.  Rows without a word or frequency and
    empty words are left out, other columns are ignored, and an empty
    vocabulary gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(vocabulary.select("word", F.col("n").cast("long").alias("n")).filter("length(word) > 0 and n > 0"), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = stored(
        joined.select(
            "word",
            F.when(is_form, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Frequencies grow by the ratio from form to form, which bounds the steps; each round doubles those taken.
    most = formed.agg(F.max("n")).first()[0] or 1
    roots = formed.dropna(subset=["form"]).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1)) if most > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(documents: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants among the words of all texts; null and empty texts have none."""
    return group_spellings(count_words(documents.select(F.explode(words_of(F.col(text))).alias("word"))))
