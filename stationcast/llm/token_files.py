"""Token ids on disk: every document compressed by itself with one shared dictionary.

A token file set is a folder with two Parquet tables, so it can lie in any
store that Spark reaches and a lost task leaves no half-written file:

- ``dictionary``: one row with the zstandard dictionary, trained on the id
  arrays of a bounded sample of documents, its hash and the width of an id;
- ``blocks``: runs of documents in ascending key order.  ``payload`` holds
  their compressed id arrays end to end; ``keys``, ``n_tokens`` and
  ``offsets`` are the index by which one short document is cut out and
  unpacked without its neighbours.  ``shard`` and ``start`` place the block in
  the whole token stream.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from stationcast.llm.tables import drawn_rows
from stationcast.llm.word_bpe import word_encoder
from stationcast.tables import fresh_output_path, read_table

#: Documents whose ids train the dictionary, and its size in bytes.
DICTIONARY_DOCUMENTS = 1_000
DICTIONARY_BYTES = 64 << 10
#: A block ends with the document that fills it.
BLOCK_BYTES = 4 << 20
LEVEL = 3

BLOCK_SCHEMA = (
    "shard int, first_key long, last_key long, start long, dictionary_hash string, "
    "keys array<long>, n_tokens array<long>, offsets array<long>, payload binary"
)


def encode_udf(tokenizer_file: str, end_id: int):
    """Column function from a text to its ids and ``end_id``, as little-endian bytes of the model's id width."""

    def encode(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.id_type).tobytes()
        return pa.array([ids.tobytes() + end for ids in encoder.encode(texts)], pa.binary())

    return F.arrow_udf(encode, BinaryType())


def compress_udf(dictionary: bytes, tokenizer_file: str, end_id: int):
    """Column function from a text to its number of ids and their compressed frame."""
    schema = StructType().add("n_tokens", IntegerType()).add("frame", BinaryType())

    def compress(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_file)
        packer = packer_for(dictionary)
        end = np.array([end_id], encoder.id_type)
        ids = [np.concatenate([x, end]) for x in encoder.encode(texts)]
        counts = pa.array([len(x) for x in ids], pa.int32())
        return pa.StructArray.from_arrays(
            [counts, pa.array([packer.compress(x.tobytes()) for x in ids], pa.binary())], ["n_tokens", "frame"]
        )

    return F.arrow_udf(compress, schema)


def packer_for(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)


def train_dictionary(documents: DataFrame, tokenizer_file: str, end_id: int, key: str, text: str) -> bytes:
    """A dictionary for the id arrays of about ``DICTIONARY_DOCUMENTS`` documents drawn by a hash of the key.

    Empty when the sample is too small to train one.
    """
    drawn = drawn_rows(documents.select(key, text), key, DICTIONARY_DOCUMENTS)
    ids = drawn.select(F.substring(encode_udf(tokenizer_file, end_id)(text), 1, DICTIONARY_BYTES).alias("ids"))
    samples = sorted(bytes(row.ids) for row in ids.collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def shard_of(documents: DataFrame, key: str, shards: int) -> Column:
    """Number the ranges of ``key`` that split the documents into about equal parts; nulls come first."""
    fractions = [i / shards for i in range(1, shards)]
    if not fractions:
        return F.lit(0)
    bounds = documents.agg(F.percentile_approx(key, fractions, 10 * shards).alias("b")).first().b or []
    below = F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound < F.col(key))
    return F.coalesce(F.size(below), F.lit(0)) if bounds else F.lit(0)


def pack_blocks(rows: Iterator[pa.RecordBatch], dictionary_hash: str) -> Iterator[pa.RecordBatch]:
    """Blocks from the documents of one shard, which arrive in key order."""
    names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    types = {"shard": pa.int32(), "dictionary_hash": pa.string(), "payload": pa.binary()}
    arrays = {"keys", "n_tokens", "offsets"}
    schema = pa.schema([(n, pa.list_(pa.int64()) if n in arrays else types.get(n, pa.int64())) for n in names])
    shard, start = None, 0
    keys, counts, frames, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        nonlocal start, size
        known = [k for k in keys if k is not None]
        offsets = np.cumsum([0, *map(len, frames)]).tolist()
        ends = (known[0], known[-1]) if known else (None, None)
        row = (shard, *ends, start, dictionary_hash, list(keys), list(counts), offsets, b"".join(frames))
        start, size = start + sum(counts), 0
        for x in (keys, counts, frames):
            x.clear()
        return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema)

    for batch in rows:
        for row_shard, key, count, frame in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if keys and (row_shard != shard or size >= BLOCK_BYTES):
                yield block()
            if row_shard != shard:
                shard, start = row_shard, 0
            keys.append(key)
            counts.append(count)
            frames.append(frame)
            size += len(frame)
    if keys:
        yield block()


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending key order.

    A null text counts as empty.  Documents without a key come first; repeated
    keys stay, ordered by their ids.  An empty table gives a file set without
    blocks.  Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    dictionary = train_dictionary(documents, tokenizer_file, end_id, "key", "text")
    digest = hashlib.sha256(dictionary).hexdigest()
    width = word_encoder(tokenizer_file).id_type.itemsize
    one = [(digest, width, bytearray(dictionary))]
    spark.createDataFrame(one, "hash string, id_bytes int, dictionary binary").write.parquet(f"{path}/dictionary")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = documents.select(
        shard_of(documents, "key", shards).alias("shard"),
        "key",
        compress_udf(dictionary, tokenizer_file, end_id)("text").alias("ids"),
    )
    ordered = (
        packed.select("shard", "key", "ids.*")
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "key", "n_tokens", "frame")
    )
    blocks = ordered.mapInArrow(lambda rows: pack_blocks(rows, digest), BLOCK_SCHEMA)
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, only: int | None = None) -> DataFrame:
    """Each document's ``key``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``start`` counts the ids of all documents before it.  With ``only``, Spark
    skips the blocks that cannot hold that key, and just its frames are unpacked.
    """
    shared = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, width = bytes(shared.dictionary), shared.id_bytes
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("shard").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)).alias("total")
    )
    # One row for each shard, as many as the writer had partitions.
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    if only is not None:
        blocks = blocks.filter((F.col("first_key") <= only) & (F.col("last_key") >= only))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpacker = zstandard.ZstdDecompressor(dict_data=data)
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != shared.hash:
                    raise ValueError(f"block of shard {block['shard']} was written with another dictionary")
                payload, offsets, counts = memoryview(block["payload"]), block["offsets"], block["n_tokens"]
                begins = np.cumsum([block["start"], *counts])
                chosen = [i for i, k in enumerate(block["keys"]) if only is None or k == only]
                ids = [unpacker.decompress(payload[offsets[i] : offsets[i + 1]]) for i in chosen]
                if width == 2:
                    ids = [np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in ids]
                columns = {
                    "shard": pa.array([block["shard"]] * len(chosen), pa.int32()),
                    "key": pa.array([block["keys"][i] for i in chosen], pa.int64()),
                    "start_in_shard": pa.array(begins[chosen], pa.int64()),
                    "n_tokens": pa.array([counts[i] for i in chosen], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    documents = blocks.mapInArrow(unpack, "shard int, key long, start_in_shard long, n_tokens long, ids binary")
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    return documents.join(F.broadcast(starts), "shard").select("key", start, "n_tokens", "ids")


def document_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and report each document as read back from them."""
    path = fresh_output_path(spark, base_dir, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file, end_id=1)
    found = read_token_files(spark, path)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
