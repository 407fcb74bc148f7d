"""Joins against per-file or per-station dimension tables.

A dimension side (one row per file, station or key) is broadcast only when
a count proves it small.  Beyond that bound the join shuffles, and because
one key (the dominant station, say) may carry a third of the fact rows, the
shuffle is salted: each fact row draws a salt from a hash of its own
columns and each dimension row is repeated once per salt value, so a hot
key is spread over that many reducers instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows here are narrow (a path or a code plus a few numbers);
# two million of them stay well below a hundred megabytes.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# Reducers a single hot key is spread over when the join must shuffle.
DEFAULT_SALTS = 32

_SALTABLE = ("left", "left_outer", "inner", "left_semi", "leftsemi", "left_anti", "leftanti")


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salts: int = DEFAULT_SALTS,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Shuffle join that spreads every key of ``fact`` over ``salts`` reducers.

    Each fact row matches exactly the copy of its dimension row that has
    the same salt, so the result equals the plain join.  The salt is a hash
    of the fact row (or of its ``salt_by`` columns), hence the same on every
    retry of a task.
    """
    if how not in _SALTABLE:
        raise ValueError(f"salted join supports {', '.join(_SALTABLE)}, not {how}")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_by or fact.columns)]), F.lit(salts)).cast("int")
    salted_fact = fact.withColumn("_salt", salt)
    salted_dim = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_dim, [*on, "_salt"], how).drop("_salt")


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join a large fact table to a dimension: broadcast when proven small, else a salted shuffle."""
    keys = [on] if isinstance(on, str) else list(on)
    n = dimension.limit(max_rows + 1).count()
    if n <= max_rows:
        return fact.join(F.broadcast(dimension), keys, how)
    return salted_join(fact, dimension, keys, how, salts)
