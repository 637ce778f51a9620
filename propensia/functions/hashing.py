"""Seeded, repeatable randomness from row keys.

Every random choice hashes ``(seed, purpose, key)`` with xxhash64, so results
depend only on the seed and the rows, never on partitioning or task order, and
each purpose (split, fold, sampler) draws independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 63


def seeded_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A non-negative 63-bit hash of the keys under a seed and purpose."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:{purpose}"), *cols), 1)


def seeded_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of the seeded hash."""
    return F.shiftrightunsigned(seeded_hash(seed, purpose, *keys), 10).cast("double") / float(2 ** 53)
