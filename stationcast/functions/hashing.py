"""Reproducible per-row random numbers.

Sampling and splitting must not depend on partitioning or row order, so the
random draw of a row is a hash of its key, a seed and a purpose string.
Different purposes ("cap", "split") give independent draws for the same row.
``xxhash64`` runs in the JVM inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def unit_hash(purpose: str, seed: int, keys: Sequence[Column | str]) -> Column:
    """A uniform double in [0, 1) determined by ``(purpose, seed, keys)``."""
    h = F.xxhash64(F.lit(purpose), F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
