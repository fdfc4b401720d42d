"""Partition sorted keys by bucket range."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def initial_span(num_buckets: int, fan_out: int) -> int:
    """Return the smallest power of `fan_out` that splits buckets into at most `fan_out` ranges."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    span = 1
    while span * fan_out < num_buckets:
        span *= fan_out
    return span


def range_slices(buckets: np.ndarray, span: int) -> Iterator[tuple[int, slice]]:
    """Yield the first bucket and the input slice of each non-empty range of `span` buckets.

    `buckets` must be sorted in ascending order.
    """
    start = 0
    while start < len(buckets):
        first_bucket = int(buckets[start]) // span * span
        end = int(buckets.searchsorted(buckets.dtype.type(first_bucket + span)))
        yield first_bucket, slice(start, end)
        start = end
