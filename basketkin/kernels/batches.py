"""Regroup a partition's Arrow record batches by size and key."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

TARGET_BATCH_BYTES = 8 << 20


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    batch_bytes: int = TARGET_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to about `batch_bytes`, each with a single value of `keys`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = math.ceil(len(batch) * batch_bytes / max(batch.nbytes, 1))
        for start in range(0, len(batch), max(rows_per_slice, 1)):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= batch_bytes:
                yield from _split_by_key(pa.concat_batches(buffer), keys)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield from _split_by_key(pa.concat_batches(buffer), keys)


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    if not keys:
        yield batch
        return
    indexed_keys = pa.table(batch.select(keys)).append_column(
        "_row", [np.arange(len(batch))]
    )
    groups = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for row_indices in groups["_row_list"]:
        yield batch.take(row_indices.values)
