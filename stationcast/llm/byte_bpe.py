"""Byte-level BPE encoding and decoding with tokens cut by an automaton instead of a regular expression.

Every character has a class.  A small automaton reads the classes and knows
where the split pattern of byte-level vocabularies starts a new slice.  The
transition functions of an automaton compose associatively, so all characters
of a batch of texts are read at once by a prefix scan over a table of their
products.  The distinct slices then go through pair merging, whose results are
remembered.  Encoding keeps where each token ends in the text's bytes, and
decoding writes the tokens back to these places.

The split pattern is the one that byte-level vocabularies of 50,000 tokens are
made with: English contractions, then letters, digits or other signs with at
most one space before them, then white space.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from stationcast.llm.word_bpe import gather, runs, slices
from stationcast.tables import read_table

#: So many merged slices, and bytes in them, are remembered; texts without spaces are single long slices.
REMEMBERED_SLICES = 600_000
REMEMBERED_BYTES = 1 << 25
#: Texts are cut so many bytes at a time, and lists decoded so many ids at a time; longer ones are taken alone.
SLICE_BYTES = 2 << 20
SLICE_IDS = 1 << 18

#: Classes of characters.  Contractions end in one of s, t, m, d or in re, ve, ll.
LETTER, ENDING, R, V, L, E, DIGIT, SPACE, BLANK, QUOTE, OTHER = range(11)
CLASSES = 11
#: What the automaton has just read.
LETTERS, DIGITS, OTHERS, AFTER_SPACE, AFTER_BLANK, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L, CONTRACTION = range(10)
STATES = 10
#: A slice starts at the character just read, or one before it.
HERE, BEFORE = 1, 2

BEGUN = {(QUOTED, R): QUOTED_R, (QUOTED, V): QUOTED_V, (QUOTED, L): QUOTED_L}
ENDED = {(QUOTED, ENDING), (QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)}

CODED = StructType().add("ids", ArrayType(IntegerType())).add("ends", ArrayType(IntegerType())).add("decoded", BinaryType())
CODED_ARROW = pa.struct([("ids", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("decoded", pa.binary())])


def step(state: int, read: int) -> tuple[int, int]:
    """The state after a character of class ``read``, and where this shows slices to start."""
    if (state, read) in BEGUN:
        return BEGUN[state, read], 0
    if (state, read) in ENDED:
        return CONTRACTION, 0
    # "'r" without an "e" was no contraction, so a slice of letters began at the "r".
    undone = BEFORE if state in (QUOTED_R, QUOTED_V, QUOTED_L) else 0
    if read in (SPACE, BLANK):
        white = state in (AFTER_SPACE, AFTER_BLANK)
        return AFTER_SPACE if read == SPACE else AFTER_BLANK, 0 if white else undone | HERE
    kind = LETTERS if read <= E else DIGITS if read == DIGIT else OTHERS
    if state == AFTER_SPACE:
        return kind, BEFORE
    if state == AFTER_BLANK:
        undone = BEFORE
    if state == kind or (undone and state != AFTER_BLANK and kind == LETTERS) or (state == QUOTED and kind == OTHERS):
        return kind, undone
    return QUOTED if read == QUOTE else kind, undone | HERE


class Automaton:
    """Transition functions as numbers, with a table of their products.

    Classes from ``CLASSES`` on are those of a text's first character, which
    the state before does not touch.
    """

    def __init__(self) -> None:
        steps = [[step(state, read) for state in range(STATES)] for read in range(CLASSES)]
        # A text begins like one after a contraction: nothing before it reaches in.
        first = [[steps[read][CONTRACTION]] * STATES for read in range(CLASSES)]
        pending = [BEFORE if state in (QUOTED_R, QUOTED_V, QUOTED_L) else 0 for state in range(STATES)]
        self.starts = np.array(
            [[cut for _, cut in row] for row in steps]
            + [[HERE | late for late in pending] for _ in range(CLASSES)],
            np.uint8,
        )
        functions = [tuple(after for after, _ in row) for row in steps + first]
        numbers = {tuple(range(STATES)): 0}
        for function in functions:
            numbers.setdefault(function, len(numbers))
        found = list(numbers)
        for one in found:  # grows until products give nothing new
            for function in functions:
                both = tuple(function[state] for state in one)
                if both not in numbers:
                    numbers[both] = len(numbers)
                    found.append(both)
        self.function_of = np.array([numbers[function] for function in functions], np.uint16)
        self.size = len(found)
        self.product = np.array([[numbers[tuple(b[s] for s in a)] for b in found] for a in found], np.uint16).ravel()
        self.reached = np.array([function[CONTRACTION] for function in found], np.uint8)

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """The product of all functions up to each place."""
        width = int(len(functions) ** 0.5) + 1
        rows = -(-len(functions) // width)
        padded = np.zeros(rows * width, np.uint16)
        padded[: len(functions)] = functions
        columns = np.ascontiguousarray(padded.reshape(rows, width).T)
        for before, here in zip(columns[:-1], columns[1:], strict=True):
            here[:] = self.times(before, here)
        if rows > 1:
            columns[:, 1:] = self.times(self.scan(columns[-1, :-1]), columns[:, 1:])
        return columns.T.ravel()[: len(functions)]

    def times(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.product.take(first.astype(np.int32) * self.size + second)

    def slice_starts(self, classes: np.ndarray) -> np.ndarray:
        """Whether a slice starts at each character, from the characters' classes."""
        states = self.reached.take(self.scan(self.function_of.take(classes)))
        earlier = np.concatenate([[CONTRACTION], states[:-1]]).astype(np.int32)
        cuts = self.starts.ravel().take(classes.astype(np.int32) * STATES + earlier)
        starts = (cuts & HERE).astype(bool)
        starts[:-1] |= (cuts[1:] & BEFORE).astype(bool)
        if states[-1] in (QUOTED_R, QUOTED_V, QUOTED_L):
            starts[-1] = True
        return starts


def characters_in(pattern: str) -> np.ndarray:
    """Code points that the tokenizer library counts to a class, so that its version of Unicode holds."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    probe = tiktoken.Encoding("probe", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
    return np.frombuffer(bytes(probe.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)


def character_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, number in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", BLANK)):
        classes[characters_in(pattern)] = number
    single = {"s": ENDING, "t": ENDING, "m": ENDING, "d": ENDING, "r": R, "v": V, "l": L, "e": E, " ": SPACE, "'": QUOTE}
    for character, number in single.items():
        classes[ord(character)] = number
    return classes


def bytes_of(texts: pa.Array) -> tuple[pa.Buffer | None, np.ndarray]:
    """The bytes of large strings, end to end, and where in them each text begins and the last ends."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    return data.slice(int(ends[0]), size) if size else None, ends - ends[0]


class ByteCoder:
    def __init__(self, ranks: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        # Each slice is merged as a whole: the pattern matches all that it is given.
        self.merging = tiktoken.Encoding("slices", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_offsets = np.cumsum([0, *map(len, tokens)])
        self.automaton = Automaton()
        self.classes = character_classes()
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def slice_ids(self, text: str) -> bytes:
        ids = self.known.get(text)
        if ids is None:
            ids = self.known[text] = np.array(self.merging.encode_ordinary(text), np.int32).tobytes()
            self.known_bytes += len(ids) + len(text)
        return ids

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All slices of the texts, and how many of them come before the end of each text."""
        data, ends = bytes_of(texts)
        if data is None:
            return pa.array([], pa.large_string()), np.zeros(len(ends), np.int64)
        begins = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        classes = self.classes.take(np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32))
        classes[np.searchsorted(begins, np.unique(ends[:-1][np.diff(ends) > 0]))] += CLASSES
        begins = begins[self.automaton.slice_starts(classes)]
        offsets = np.concatenate([begins, ends[-1:]])
        found = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(offsets), data])
        return found, np.searchsorted(begins, ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without nulls, end to end, and their number up to the end of each text."""
        if len(self.known) > REMEMBERED_SLICES or self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        found, ends_of_texts = self.cut(texts)
        distinct = found.dictionary_encode()
        ids = [self.slice_ids(text) for text in distinct.dictionary.to_pylist()]
        flat, ends = np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *map(len, ids)]) // 4
        flat, ends = gather(flat, ends, distinct.indices.to_numpy(zero_copy_only=False))
        return flat, ends[ends_of_texts]

    def token_ends(self, ids: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Where each token ends in the bytes of its text."""
        total = np.concatenate([[0], np.cumsum(np.diff(self.token_offsets)[ids])])
        return total[1:] - np.repeat(total[lists[:-1]], np.diff(lists))

    def decode(self, ids: np.ndarray, token_ends: np.ndarray, lists: np.ndarray) -> list[bytes]:
        """The bytes of each id list, every token put where it ended in the text."""
        filled = np.diff(lists) > 0
        sizes = np.zeros(len(lists) - 1, np.int64)
        sizes[filled] = token_ends[lists[1:][filled] - 1]
        texts = np.concatenate([[0], np.cumsum(sizes)])
        flat, token_begins = gather(self.token_bytes, self.token_offsets, ids)
        out = np.zeros(texts[-1], np.uint8)
        lengths = np.diff(token_begins)
        begins = np.repeat(texts[:-1], np.diff(lists)) + token_ends - lengths
        out[np.repeat(begins - token_begins[:-1], lengths) + np.arange(len(flat))] = flat
        data = out.tobytes()
        return [data[a:b] for a, b in zip(texts[:-1], texts[1:], strict=True)]

    def code(self, texts: pa.Array) -> pa.Array:
        """Encode texts and decode the ids again: ``ids``, ``ends`` and ``decoded`` of each."""
        parts = []
        for part in slices(texts, SLICE_BYTES):
            ids, lists = self.encode(part)
            ends = self.token_ends(ids, lists)
            decoded = [x for first, last in runs(np.diff(lists), SLICE_IDS) for x in self.decode(
                ids[lists[first] : lists[last]], ends[lists[first] : lists[last]], lists[first : last + 1] - lists[first]
            )]
            offsets = pa.array(lists, pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (ids, ends)]
            parts.append(pa.StructArray.from_arrays([*columns, pa.array(decoded, pa.binary())], ["ids", "ends", "decoded"]))
        return pa.concat_arrays(parts) if parts else pa.array([], CODED_ARROW)


@lru_cache(maxsize=1)
def byte_coder(ranks: bytes) -> ByteCoder:
    return ByteCoder(ranks)


def code_bytes(text: Column, ranks: bytes) -> Column:
    """The token ids of a text, where each token ends in its bytes, and the bytes that the ids decode to.

    ``ranks`` is the content of a rank file, which travels with the job.  Null
    counts as an empty text, which has no tokens.
    """
    return F.arrow_udf(lambda texts: byte_coder(ranks).code(texts), CODED)(text)


def encode_documents(documents: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``ids``, ``ends`` (byte ends of the tokens) and ``decoded``.

    Rows that repeat a key are encoded one by one, null keys stay, other
    columns are left out, and an empty table gives an empty result.
    """
    with open(ranks_file, "rb") as f:
        coded = code_bytes(F.col(text), f.read())
    return documents.select(F.col(key), coded.alias("coded")).select(key, "coded.ids", "coded.ends", "coded.decoded")


def document_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: number of tokens, digest of the ids, digest of the decoded bytes."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_documents(read_table(spark, base_dir, "documents"), ranks_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
