"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stationcast.llm import spellings
from stationcast.llm.spellings import document_spellings, group_spellings


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= ratio * counts[a]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {a: (form.get(a), root(a), n, len(near[a]), counts.get(form.get(a))) for a, n in counts.items()}


@pytest.mark.parametrize("blocks", [spellings.MAX_BLOCKS, 3])
def test_all_pairs(spark, monkeypatch, blocks):
    """Also with filters so small that they hold nearly everything: only the work grows."""
    monkeypatch.setattr(spellings, "MAX_BLOCKS", blocks)
    draw = random.Random(3)
    # Made-up words over few letters, so that many are near each other, and frequencies with long chains and ties.
    words = {"".join(draw.choices("aabé", k=draw.randint(1, 6))) for _ in range(300)} | {"x" * 3_000, "x" * 2_999, "中文", "中"}
    counts = {word: draw.choice([1, 2, 2, 5, 11, 60, 400, 2_500]) for word in words}
    found = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio=2).collect()
    assert {row.word: tuple(row)[1:] for row in found} == expected(counts, 2)
    assert len(found) == len(counts)


def test_probes_find_every_edit_in_the_filters():
    found = list(spellings.probable_edits(["abca"], {4: np.array([~np.uint64(0)]), 3: np.array([~np.uint64(0)])}, np.array([97, 98, 99], np.uint64)))
    assert sorted(text for _, text in found) == sorted(["bca", "aca", "aba", "abc", "bbca", "cbca", "acca", "abcb", "abcc"])


def test_documents_with_odd_rows(spark):
    rows = [("station " * 30 + "Station STATION", 1), ("sttion " * 5 + "temperature", 2), (None, 3), ("", 4), ("stations " * 4, 5)]
    found = document_spellings(spark.createDataFrame(rows, "text string, n long")).collect()
    assert {tuple(row) for row in found} == {("station", None, "station", 32, 1, None), ("sttion", "station", "station", 5, 1, 32)}
    assert document_spellings(spark.createDataFrame([], "text string")).collect() == []


def test_rows_without_word_or_frequency(spark):
    rows = [("letter", 9), (None, 4), ("", 3), ("lette", None), ("latter", 1)]
    found = group_spellings(spark.createDataFrame(rows, "word string, n int")).collect()
    assert {tuple(row) for row in found} == {("letter", None, "letter", 9, 1, None), ("latter", "letter", "letter", 1, 1, 9)}
    with pytest.raises(ValueError, match="more frequent"):
        group_spellings(spark.createDataFrame(rows, "word string, n int"), ratio=1)
