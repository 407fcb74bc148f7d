"""Fast whole-text encoding with a word BPE tokenizer file (lower case, white space dropped).

Such a tokenizer encodes every word by itself, so a batch of texts is split
into words in Arrow and the library encodes each distinct word once.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: What the tokenizer treats as a word of its own besides runs of letters.
MARKS = r"('s|'t|'re|'ve|'m|'ll|'d|\pN|[^\s\pZ\x{85}\pL\pN]+)"
#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Texts are encoded so many bytes at a time; a longer text is encoded alone.
SLICE_BYTES = 8 << 20


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a list column given as values and offsets, in that form again."""
    lengths = np.diff(offsets)[rows]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], lengths)], ends


def runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Split rows into runs whose sizes add up to at most ``most``; a larger row is a run of its own."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield first, last
        first = last


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of at most ``most`` bytes or one text, as large strings without nulls."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for first, last in runs(pc.binary_length(texts).to_numpy(zero_copy_only=False), most):
        yield texts[first:last]


def composed(texts: pa.Array) -> pa.Array:
    """Unicode's composed form (NFC), which text without characters from U+0300 on already has."""
    rare = pc.match_substring_regex(texts, r"[^\x00-\x{2FF}]")
    if not pc.any(rare).as_py():
        return texts
    changed = [unicodedata.normalize("NFC", x) for x in texts.filter(rare).to_pylist()]
    return pc.replace_with_mask(texts, rare, pa.array(changed, texts.type))


class WordEncoder:
    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.byte_characters = byte_characters()
        self.known: dict[str, bytes] = {"": b""}  # splitting leaves empty strings at the ends of a text

    def word_ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            text = word.encode().decode("latin-1").translate(self.byte_characters)
            ids = self.known[word] = array(self.id_type.char, [x.id for x in self.model.tokenize(text)]).tobytes()
        return ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as the library gives them for the whole text; none for null."""
        return [ids for part in slices(texts) for ids in self.encode_slice(part)]

    def encode_slice(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        plain = pc.utf8_lower(pc.replace_substring(composed(chunks.dictionary), "\u0130", "i\u0307"))
        plain = pc.replace_substring_regex(pc.replace_substring_regex(plain, MARKS, r" \1 "), r"[\pZ\x{85}]", " ")
        words_of_chunk = pc.ascii_split_whitespace(plain)
        words = words_of_chunk.flatten().dictionary_encode()
        ids = [self.word_ids(word) for word in words.dictionary.to_pylist()]
        flat = np.frombuffer(b"".join(ids), self.id_type)
        ends = np.cumsum([0, *map(len, ids)]) // self.id_type.itemsize
        # Ids by word, by chunk and by text.
        for lists, index in ((words_of_chunk, words.indices), (split, chunks.indices)):
            flat, ends = gather(flat, ends, index.to_numpy(zero_copy_only=False))
            ends = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        out = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for token in self.added:
            for i in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                whole = self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False)
                out[i] = np.array(whole.ids, self.id_type)
        return out


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)
