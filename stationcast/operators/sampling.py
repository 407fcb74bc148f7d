"""Reproducible sampling and train/test splitting.

Each row's draw is a hash of its key, the seed and a purpose string, so the
result is the same under any partitioning, row order or added rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.hashing import unit_hash

DEFAULT_SEED = 42
DEFAULT_CAP = 10_000
TRAIN_WEIGHT = 0.8


def cap_rows(df: DataFrame, keys: Sequence[str], n: int = DEFAULT_CAP, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep exactly ``n`` rows chosen uniformly without replacement, or all rows if fewer.

    The ``n`` rows with the smallest key hash are kept (ties broken by the
    key), which is a uniform random subset.  Spark plans this as a top-``n``
    per partition merged in one task, so ``n`` must be a bounded memory
    guard, as it is here.
    """
    draw = unit_hash("cap", seed, keys)
    cols = df.columns
    return df.withColumn("_draw", draw).orderBy("_draw", *keys).limit(n).select(*cols)


def split_side(keys: Sequence[str], train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED):
    """Column ``'train'`` or ``'test'`` from the key hash: train with probability ``train_weight``."""
    return F.when(unit_hash("split", seed, keys) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))


def assign_split(
    df: DataFrame, keys: Sequence[str], train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``side`` to every row; no shuffle, no row moves."""
    return df.withColumn("side", split_side(keys, train_weight, seed))


def train_test_split(
    df: DataFrame, keys: Sequence[str], train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """The training and test sides as two DataFrames; together they are exactly the input."""
    side = split_side(keys, train_weight, seed)
    return df.filter(side == "train"), df.filter(side == "test")
