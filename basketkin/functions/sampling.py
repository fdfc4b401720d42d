"""Deterministic sampling. Hashing the key keeps results stable across runs and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key: Column, seed: int | Column = 0) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def bucket(key: Column, num_buckets: int | Column, seed: int = 0) -> Column:
    """Hash the key uniformly into one of `num_buckets` buckets, numbered from 0."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_buckets))
