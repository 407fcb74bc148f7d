"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words per shingle.
WORDS = 5
#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20_240_501)
#: A random number for each byte; A-Z share theirs with a-z.
BYTE_NUMBER = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_NUMBER[65:91] = BYTE_NUMBER[97:123]
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PLACE = _random.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
#: An odd base and its inverse modulo 2 to the 64th.
BASE = 0x9E3779B97F4A7C17
INVERSE = pow(BASE, -1, 1 << 64)


def scatter(x: np.ndarray) -> np.ndarray:
    """Mix the bits of each number so that similar inputs give unrelated outputs."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``WORDS`` words has its whole word sequence as its
    only shingle; one without words, or null, has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield from _chunk_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _chunk_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    inside = ~IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    opens[begins] = inside[begins]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # A word's hash is its part of the running polynomial, moved back to power 0.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_NUMBER[data] * powers(BASE, len(data)))])
    words = scatter((sums[end] - sums[start]) * powers(INVERSE, len(data) + 1)[start])
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    shingles = scatter(sum(padded[i : len(words) + i] * PLACE[i] for i in range(WORDS)))
    bounds = np.searchsorted(start, offsets)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= WORDS:
            yield np.unique(shingles[a : b - WORDS + 1])
        elif b > a:
            yield scatter((words[a:b] * PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
