"""Next-byte counts per context, stored as sorted arrays of `ByteStream.keys`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from basketkin.llm.kernels.context_mixing import (
    LOG_ODDS_STEP,
    HASH_MULTIPLIER,
    HuffmanCode,
    take_unchecked,
    cache_sized_slices,
)
from basketkin.llm.kernels.parcels import range_slices

_PRIOR_COUNT = 0.2


class ContextOdds:
    """Lookup table of the log odds of a 1 bit per context and Huffman node, built from counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, code: HuffmanCode) -> None:
        self._code = code
        node_keys, bits, key_indices = self._decisions(keys)
        counts = counts[key_indices]
        node_keys, totals, ones = sum_by_key(node_keys, counts, counts * bits)
        # Append a sentinel with zero log odds so that every binary search stays in bounds.
        self._cells = np.append(node_keys, ~np.uint64(0))
        self._log_odds = np.append(quantized_log_odds(ones, totals - ones), np.int8(0))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the flattened log odds of the keys' decisions, with zero for unseen ones."""
        node_keys, _, _ = self._decisions(keys)
        indices = self._cells.searchsorted(node_keys)
        return self._log_odds[indices] * (self._cells[indices] == node_keys)

    def _decisions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each decision's node key (key with byte replaced by node), bit and key index."""
        outcome_indices, key_indices, _ = self._code.decisions(keys.astype(np.uint16))
        outcomes = self._code.outcomes[outcome_indices]
        return (keys >> 8 << 8)[key_indices] | outcomes >> 1, outcomes & 1, key_indices


def quantized_log_odds(ones: np.ndarray, zeros: np.ndarray | int) -> np.ndarray:
    """Compute the smoothed log odds of a 1 bit from bit counts, in units of `LOG_ODDS_STEP`."""
    steps = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)) / LOG_ODDS_STEP
    return steps.round().clip(-127, 127).astype(np.int8)


def sum_by_key(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and the per-key sums of each array in `counts`."""
    order = keys.argsort(kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], *(np.add.reduceat(column[order], starts) for column in counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them.

    Values are first deduplicated with a hash table. Only the table entries and the values evicted
    by collisions are sorted, which is faster when most values are duplicates.
    """
    bits = max(len(values) // 3, 1).bit_length()
    table = np.empty(1 << bits, np.uint64)
    is_used = np.zeros(1 << bits, bool)
    slots = np.empty(len(values), np.int32)
    is_evicted = np.empty(len(values), bool)
    for chunk in cache_sized_slices(len(values)):
        slots[chunk] = chunk_slots = (
            values[chunk] * HASH_MULTIPLIER >> 64 - bits
        ).view(np.int64)
        table[chunk_slots], is_used[chunk_slots] = values[chunk], True
    for chunk in cache_sized_slices(len(values)):
        is_evicted[chunk] = take_unchecked(table, slots[chunk]) != values[chunk]
    used_slots = np.flatnonzero(is_used)
    evicted = np.flatnonzero(is_evicted)
    distinct, ranks = np.unique(
        np.append(table[used_slots], values[evicted]), return_inverse=True
    )
    rank_by_slot = np.empty(len(table), np.int32)
    rank_by_slot[used_slots] = ranks[: len(used_slots)]
    inverse = take_unchecked(rank_by_slot, slots)
    inverse[evicted] = ranks[len(used_slots) :]
    return distinct, inverse


def bucket_slices(
    keys: np.ndarray, num_buckets: int, range_size: int
) -> Iterator[tuple[int, slice]]:
    """Partition sorted keys into ranges of `range_size` equal-width hash buckets."""
    return range_slices((keys >> 32) * num_buckets >> 32, range_size)


def pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, first splitting them into byte planes since most are small."""
    used_bits = np.bitwise_or.reduce(values.view(f"u{values.itemsize}"), initial=1)
    width = (int(used_bits).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T[:width].ravel()
    header = bytes([width]) + len(planes).to_bytes(7, "little")
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of `pack` into an array of `dtype`."""
    planes = pa.decompress(packed[8:], int.from_bytes(packed[1:8], "little"), "zstd")
    planes = np.frombuffer(planes, np.uint8).reshape(packed[0], -1)
    size = np.dtype(dtype).itemsize
    if size == 1:
        return planes.view(dtype).ravel()
    values = np.zeros((planes.shape[1], size), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Compress sorted keys, delta-encoding their hashes."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1] >> 16 << 16
    return pack(deltas)


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack_keys`."""
    deltas = unpack(packed, np.uint64)
    return np.cumsum(deltas >> 16) << 16 | deltas & 0xFFFF


def read_keys(table: pa.Table) -> list[np.ndarray]:
    """Unpack the `keys` column into one array per row."""
    return [unpack_keys(packed) for packed in table["keys"].to_pylist()]


def read_counts(pages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and concatenate the keys and counts from pages of a model's `contexts`."""
    keys = read_keys(pages)
    counts = [unpack(page, np.int64) for page in pages["counts"].to_pylist()]
    return np.concatenate([np.uint64([]), *keys]), np.concatenate(
        [np.int64([]), *counts]
    )
