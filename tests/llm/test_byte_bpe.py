"""Byte-level BPE: cut by the automaton as by the split pattern, and decoded to the same bytes."""

from __future__ import annotations

import base64
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from stationcast.llm.byte_bpe import byte_coder, encode_documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_get_the_ids_of_the_library(ranks_file, library):
    # Made-up texts, dense in quotes, contraction letters, kinds of white space, and signs of one to four bytes.
    signs = list("''''   \n\t\r　\xa0stmdrevlxaé12٣!,.中한\U0001f600́\x00\x85")
    draw = random.Random(5)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(30_000)]
    with open(ranks_file, "rb") as f:
        coded = byte_coder(f.read()).code(pa.array([*texts, None])).to_pylist()
    assert [row["ids"] for row in coded] == [library.encode_ordinary(text) for text in [*texts, ""]]
    assert [row["decoded"] for row in coded] == [text.encode() for text in [*texts, ""]]


def test_odd_documents(spark, ranks_file, library):
    long_word = "ab" * 40_000
    rows = [(1, "It's  so", "x"), (1, "It's  so", "y"), (2, None, None), (3, "", "z"), (None, "we'll", "x"), (4, long_word, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sorted(encode_documents(documents, ranks_file).collect(), key=lambda row: (row.doc_id or 0, len(row.ids)))
    assert [(row.doc_id, bytes(row.decoded).decode()) for row in found] == [
        (None, "we'll"), (1, "It's  so"), (1, "It's  so"), (2, ""), (3, ""), (4, long_word)
    ]
    for row in found:
        assert row.ids == library.encode_ordinary(bytes(row.decoded).decode())
        spans = zip([0, *row.ends[:-1]], row.ends, row.ids, strict=False)
        assert all(bytes(row.decoded)[a:b] == library.decode_single_token_bytes(i) for a, b, i in spans)


def test_empty_table(spark, ranks_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(empty.filter(F.lit(True)), ranks_file).collect() == []
