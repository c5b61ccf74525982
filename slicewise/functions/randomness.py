"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike ``rand()``, these values do not depend on partitioning or row order, so they are stable across
task retries and table rewrites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName


def random_key(*key_columns: ColumnOrName, seed: int) -> Column:
    """Return a seeded 64-bit hash of the key. Keys that differ only in a trailing bigint never collide."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_columns)


def random_uniform(*key_columns: ColumnOrName, seed: int) -> Column:
    """Sample from the uniform distribution on [0, 1)."""
    return F.shiftrightunsigned(random_key(*key_columns, seed=seed), 11) / float(2**53)


def random_normal(*key_columns: ColumnOrName, seed: int) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(
        -2 * F.log1p(-random_uniform(F.lit("radius"), *key_columns, seed=seed))
    )
    return radius * F.cos(
        2 * math.pi * random_uniform(F.lit("angle"), *key_columns, seed=seed)
    )
