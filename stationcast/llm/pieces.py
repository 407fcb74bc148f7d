"""SentencePiece encoding and decoding by a Viterbi pass that words with a common prefix share.

No piece of a model crosses from a letter to a space mark, so each marked word
is encoded by itself.  The distinct marked words of a batch are sorted, which
lays them out as a trie in depth-first order: the pass keeps the forward state
of every position of the current word, and the next word goes on from the end
of their common prefix.

The forward state depends on the kind of model.  A unigram model keeps the
best sum of piece scores.  A BPE model admits a piece only after one that
its merges would leave apart from it; just one path meets that, and it is what
merging the word from its characters gives.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType
from sentencepiece import sentencepiece_model_pb2

from stationcast.llm.word_bpe import gather, runs, slices
from stationcast.tables import read_table

MARK = "\u2581"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2
#: A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: A worker remembers so many encoded words, and as many from before that were in use again since.
REMEMBERED_WORDS = 120_000
#: So many characters in all; texts without spaces are single long words.
REMEMBERED_CHARACTERS = 1 << 21
#: Texts are encoded so many bytes at a time, so that few new words are added at once.
SLICE_BYTES = 2 << 20
#: Id lists are decoded so many ids at a time; a longer list is decoded alone.
#: Each takes up to some 100 bytes while its slice is decoded.
SLICE_IDS = 1 << 18
#: Marked words of a text in which spaces stand together.
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceModel:
    def __init__(self, model_file: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules, kind = model.normalizer_spec, model.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that mark the first word and change no text are supported")
        if kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.by_merges = kind == BPE
        self.text = [p.piece for p in model.pieces]
        self.score = [p.score for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.unknown_score = min(self.score) - UNKNOWN_PENALTY
        self.long_endings: dict[str, set[int]] = {}
        for piece in self.ids:
            self.long_endings.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths: dict[str, tuple[int, ...]] = {}
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_characters = 0
        self.id_bytes = [np.int32(i).tobytes() for i in range(len(model.pieces))]
        plain = [p.piece.replace(MARK, " ").encode() for p in model.pieces]
        for byte, i in self.bytes.items():
            plain[i] = bytes([byte])
        self.piece_bytes = np.frombuffer(b"".join(plain), np.uint8)
        self.piece_ends = np.cumsum([0, *map(len, plain)])

    def merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, the leftmost of equals, until no joint piece exists."""
        parts = list(text)
        while True:
            pairs = [(-self.score[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1]))]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def stay_apart(self, before: int, piece: int) -> bool:
        """Whether merges leave ``piece`` whole and apart from the piece ``before`` it (-1: none)."""
        parts = [self.text[i] for i in (before, piece) if i >= 0]
        return self.merged("".join(parts)) == parts

    def piece_lengths(self, ending: str) -> tuple[int, ...]:
        """Lengths that a piece may have if the text before its end ends in these (up to 3) characters, longest first."""
        lengths = {n for k in range(len(ending)) for n in self.long_endings.get(ending[k:], ()) if k == 0 or n < 3}
        return tuple(sorted(lengths, reverse=True))

    def encode_words(self, words: list[str]) -> None:
        """Remember the ids of marked words, found in one depth-first pass over their trie.

        ``pieces``, ``begins`` and ``scores`` hold, for each position of the
        current word, the last piece of the best path there, where that piece
        begins, and the path's score.  The ids are traced back from the word's
        end, so memory grows with its length only.
        """
        ids, apart, lengths, by_merges = self.ids, self.apart, self.lengths, self.by_merges
        id_bytes, vocabulary = self.id_bytes, len(self.text)
        pieces, begins, scores, last = [-1], [0], [0.0], ""
        for word in sorted(words):
            common = 0
            for a, b in zip(last, word, strict=False):
                if a != b:
                    break
                common += 1
            del pieces[common + 1 :], begins[common + 1 :], scores[common + 1 :]
            for end in range(common + 1, len(word) + 1):
                ending = word[end - 3 if end > 3 else 0 : end]
                if (possible := lengths.get(ending)) is None:
                    possible = lengths[ending] = self.piece_lengths(ending)
                best, begin, score = -1, end - 1, scores[-1] + self.unknown_score
                for length in possible:
                    start = end - length
                    if start < 0 or (piece := ids.get(word[start:end])) is None:
                        continue
                    if by_merges:
                        pair = pieces[start] * vocabulary + piece
                        if (fits := apart.get(pair)) is None:
                            fits = apart[pair] = self.stay_apart(pieces[start], piece)
                        if fits:
                            best, begin, score = piece, start, 0.0
                            break
                    elif scores[start] + self.score[piece] > score:
                        best, begin, score = piece, start, scores[start] + self.score[piece]
                pieces.append(best)
                begins.append(begin)
                scores.append(score)
            path, end = [], len(word)
            while end:
                best, end = pieces[end], begins[end]
                path.append(id_bytes[best] if best >= 0 else self.character_ids(word[end]))
            self.known[word] = b"".join(reversed(path))
            self.known_characters += len(word)
            last = word

    def character_ids(self, character: str) -> bytes:
        """Byte pieces of a character that is no piece."""
        found = [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]
        return b"".join(self.id_bytes[i] for i in found)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; none for null and empty texts."""
        parts = [self.encode_slice(part) for part in slices(texts, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def encode_slice(self, texts: pa.Array) -> pa.Array:
        if len(self.known) > REMEMBERED_WORDS or self.known_characters > REMEMBERED_CHARACTERS:
            self.older, self.known, self.known_characters = self.known, {}, 0
        # Single spaces split a text into words that all carry one mark.
        uneven = pc.match_substring_regex(texts, f"^ |  |{MARK}|^$")
        split = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        chunks = split.flatten().dictionary_encode()
        words = [MARK + chunk for chunk in chunks.dictionary.to_pylist()]
        rest = [(int(i), texts[int(i)].as_py()) for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False))]
        rest = {i: MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for i, text in rest}
        unknown = {w for w in (*words, *(w for x in rest.values() for w in x)) if w not in self.known}
        for word in unknown & self.older.keys():
            self.known[word] = self.older[word]
            self.known_characters += len(word)
        self.encode_words(list(unknown - self.older.keys()))
        ids = [self.known[w] for w in words]
        flat, ends = np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *map(len, ids)]) // 4
        flat, ends = gather(flat, ends, chunks.indices.to_numpy(zero_copy_only=False))
        ends = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        if not rest:
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        out = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for i, found in rest.items():
            out[i] = np.frombuffer(b"".join(self.known[w] for w in found), np.int32)
        ends = np.cumsum([0, *map(len, out)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(out)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each id list, without the space that marks its first word."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        parts = [self.decode_slice(ids[first:last]) for first, last in runs(lengths, SLICE_IDS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def decode_slice(self, ids: pa.Array) -> pa.Array:
        rows = pc.fill_null(ids.flatten(), self.unknown).to_numpy(zero_copy_only=False)
        flat, ends = gather(self.piece_bytes, self.piece_ends, rows)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = ends[np.concatenate([[0], np.cumsum(lengths)])]
        data = flat.tobytes()
        texts = [data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.array([t.removeprefix(" ") for t in texts], pa.string())


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """The piece ids of a text, without start and end ids; an empty list for null and empty texts."""
    return F.arrow_udf(lambda texts: piece_model(model_file).encode(texts), ArrayType(IntegerType()))(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of an id list; empty for null and empty lists.

    It is the encoded text again, except that a space mark in that text comes back as a space.
    """
    return F.arrow_udf(lambda lists: piece_model(model_file).decode(lists), StringType())(ids)


def encode_documents(documents: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """The documents' keys with ``ids``, ``n_ids`` and whether decoding gives the whole text back (``restored``).

    Every row is encoded once and by itself, so rows that repeat a key stay.
    Null and empty texts have no ids and count as restored.  Other columns are
    left out, and an empty table gives an empty result.
    """

    def check(texts: pa.Array) -> pa.Array:
        model = piece_model(model_file)
        ids = model.encode(texts)
        restored = pc.equal(model.decode(ids), pc.fill_null(texts, "").cast(pa.string()))
        return pa.StructArray.from_arrays([ids, restored], ["ids", "restored"])

    checked = F.arrow_udf(check, StructType().add("ids", ArrayType(IntegerType())).add("restored", BooleanType()))
    encoded = documents.select("doc_id", checked(F.col(text)).alias("encoded"))
    return encoded.select("doc_id", "encoded.ids", F.size("encoded.ids").alias("n_ids"), "encoded.restored")


def default_model_file() -> str:
    """The model in the folder of tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and check the way back."""
    return encode_documents(read_table(spark, base_dir, "documents"), default_model_file())
