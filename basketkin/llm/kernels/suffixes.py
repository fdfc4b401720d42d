"""Find token runs (n-grams) repeated across pages using a suffix array.

Suffixes that start with the same run form one interval of the array. To allow merging across
shards, each interval is identified by a key: a bucket ID followed by 32 more hash bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketkin.llm.kernels.parcels import range_slices
from basketkin.llm.kernels.text import lengths_to_offsets, owners

# Encoded run keys and their page counts, for one bucket range.
PackedRuns = tuple[bytes, bytes]

_KEY_BITS = 32
# An odd multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling.

    Returns the suffix array and each suffix's rank. Suffixes of equal rank share the same prefix
    and are ordered by position. Tokens must be non-negative.
    """
    ranks, length = tokens.astype(np.int64), 1
    while True:
        step = min(length, depth - length)
        next_ranks = np.append(ranks + 1, np.zeros(step, np.int64))[step:]
        keys = ranks * (ranks.max(initial=0) + 2) + next_ranks
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0) - 1
        if (length := length + step) >= depth:
            return (
                np.sort(ranks * len(ranks) + np.arange(len(ranks))) % len(ranks),
                ranks,
            )


class Shard:
    """The concatenated token streams of distinct pages, indexed by runs of `min_run` tokens.

    Longer repeats consist of such runs, so suffixes only need to be sorted to that depth.
    """

    def __init__(
        self, streams: Sequence[np.ndarray], min_run: int, buckets: int
    ) -> None:
        self._min_run = min_run
        self._bounds = lengths_to_offsets([len(stream) for stream in streams])
        self._tokens = np.concatenate([np.empty(0, np.int64), *streams])
        self._pages = owners(self._bounds)
        self._starts_run = (
            np.arange(len(self._tokens)) + min_run <= self._bounds[self._pages + 1]
        )
        hashes = np.full(len(self._tokens), _HASH_MULTIPLIER)
        for offset in range(min(min_run, len(hashes))):
            hashes[: len(hashes) - offset] += self._tokens[offset:].view(np.uint64)
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 29
        self._keys = (hashes % (buckets << _KEY_BITS)).view(np.int64)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and distinct page count of each suffix array interval, sorted by key."""
        order, ranks = suffix_array(self._tokens, self._min_run)
        order = order[self._starts_run[order]]
        is_new_run = np.diff(ranks[order], prepend=-1) != 0
        is_new_page = is_new_run | (np.diff(self._pages[order], prepend=-1) != 0)
        keys = self._keys[order[is_new_run]]
        page_counts = np.bincount(np.cumsum(is_new_run)[is_new_page] - 1)
        key_order = np.argsort(keys)
        return keys[key_order], page_counts[key_order]

    def sharing(self, keys: np.ndarray, page_counts: np.ndarray) -> list[np.ndarray]:
        """Return, per stream, the highest page count of a listed run covering each token, or 1."""
        run_counts = np.where(
            self._starts_run, _lookup_page_counts(self._keys, keys, page_counts), 1
        )
        max_counts = run_counts.copy()
        for lag in range(1, self._min_run):
            np.maximum(max_counts[lag:], run_counts[:-lag], out=max_counts[lag:])
        return np.split(max_counts, self._bounds[1:])[:-1]


def pack_buckets(
    keys: np.ndarray, page_counts: np.ndarray, span: int = 1
) -> Iterator[tuple[int, bytes, bytes]]:
    """Partition sorted keys into ranges of `span` buckets.

    Yields (first bucket, packed keys, packed page counts) for each non-empty range.
    """
    for first_bucket, part in range_slices(keys >> _KEY_BITS, span):
        yield first_bucket, *_pack(
            keys[part] - (first_bucket << _KEY_BITS), page_counts[part], span
        )


def unpack_buckets(
    buckets: Sequence[int], lists: Sequence[PackedRuns], span: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_buckets`. The keys are not necessarily sorted."""
    keys, page_counts, offsets = _unpack_all(lists, span)
    return (
        np.array(buckets, np.int64)[owners(offsets)] << _KEY_BITS
    ) + keys, page_counts


def read_packed_runs(lists: pa.Table) -> list[PackedRuns]:
    """Read packed runs from the `keys` and `pages` columns."""
    return list(zip(lists["keys"].to_pylist(), lists["pages"].to_pylist()))


def merge_runs(lists: Sequence[PackedRuns]) -> Iterator[PackedRuns | None]:
    """Sum page counts by key across all lists of one bucket.

    For each list, yields its runs that occur on multiple pages, or None if there are none.
    """
    keys, page_counts, offsets = _unpack_all(lists, 1)
    group_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(group_ids, page_counts).astype(np.int64)[group_ids]
    return _pack_repeated_runs(keys, totals, offsets, 1)


def relay_runs(lists: pa.Table, span: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Sum page counts by key for one bucket range and repartition into ranges of `span`."""
    keys, page_counts = read_runs(lists)
    keys, group_ids = np.unique(keys, return_inverse=True)
    return pack_buckets(
        keys, np.bincount(group_ids, page_counts).astype(np.int64), span
    )


def relay_repeats(lists: pa.Table, answers: pa.Table) -> Iterator[PackedRuns | None]:
    """Filter each list aggregated by `relay_runs` to the repeated runs found in `answers`."""
    first_bucket = lists["bucket"][0].as_py()
    span = lists["span"][0].as_py()
    keys, _, offsets = _unpack_all(read_packed_runs(lists), span)
    totals = _lookup_page_counts(
        keys + (first_bucket << _KEY_BITS), *read_runs(answers)
    )
    return _pack_repeated_runs(keys, totals, offsets, span)


def read_runs(lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode full keys and page counts from the `bucket`, `keys` and `pages` columns.

    All rows must have the same `span`.
    """
    span = lists["span"][0].as_py() if len(lists) else 1
    return unpack_buckets(lists["bucket"].to_pylist(), read_packed_runs(lists), span)


def _lookup_page_counts(
    query_keys: np.ndarray, keys: np.ndarray, page_counts: np.ndarray
) -> np.ndarray:
    """Return the page count for each query key, or 1 if it is not in `keys`."""
    return np.append(page_counts, 1)[
        pc.index_in(query_keys, pa.array(keys)).fill_null(len(keys)).to_numpy()
    ]


def _pack_repeated_runs(
    keys: np.ndarray, totals: np.ndarray, offsets: np.ndarray, span: int
) -> Iterator[PackedRuns | None]:
    for part in map(slice, offsets, offsets[1:]):
        is_repeated = totals[part] > 1
        yield (
            _pack(keys[part][is_repeated], totals[part][is_repeated], span)
            if is_repeated.any()
            else None
        )


def _key_layout(num_keys: int, span: int) -> tuple[int, np.dtype]:
    """Return the Elias-Fano low-bit width and the dtype for `num_keys` keys in `span` buckets."""
    key_bits = _KEY_BITS + (span - 1).bit_length()
    return key_bits - num_keys.bit_length(), np.dtype("<u4" if span == 1 else "<u8")


def _pack(keys: np.ndarray, page_counts: np.ndarray, span: int) -> PackedRuns:
    """Elias-Fano encode sorted keys (low bits verbatim, high bits unary) and compress counts."""
    low_bits, dtype = _key_layout(len(keys), span)
    bits = np.unpackbits(keys.astype(dtype).view(np.uint8), bitorder="little").reshape(
        len(keys), -1
    )
    lows = bits[:, :low_bits]
    high_positions = (keys >> low_bits) + np.arange(len(keys))
    highs = np.zeros(high_positions[-1] + 1, np.uint8)
    highs[high_positions] = 1
    return np.packbits(np.append(lows, highs)).tobytes(), zlib.compress(
        _encode_byte_planes(page_counts), 1
    )


def _encode_byte_planes(counts: np.ndarray) -> bytes:
    """Encode counts as byte planes, least significant first, followed by the number of planes."""
    width = np.min_scalar_type(counts.max()).itemsize
    planes = counts.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return planes.tobytes() + bytes([width])


def _unpack(packed_keys: bytes, packed_counts: bytes, span: int) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed_counts), np.uint8)
    page_counts = (
        planes[:-1].reshape(planes[-1], -1).T.copy().view(f"<u{planes[-1]}").ravel()
    )
    num_keys, (low_bits, dtype) = len(page_counts), _key_layout(len(page_counts), span)
    lows, highs = np.split(
        np.unpackbits(np.frombuffer(packed_keys, np.uint8)), [num_keys * low_bits]
    )
    bits = np.zeros((num_keys, 8 * dtype.itemsize), np.uint8)
    bits[:, :low_bits] = lows.reshape(num_keys, low_bits)
    high_values = np.flatnonzero(highs) - np.arange(num_keys)
    keys = high_values << low_bits | np.packbits(bits, bitorder="little").view(
        dtype
    ).astype(np.int64)
    return np.stack([keys, page_counts.astype(np.int64)])


def _unpack_all(lists: Sequence[PackedRuns], span: int) -> tuple[np.ndarray, ...]:
    """Decode all lists into range-relative keys, page counts and per-list offsets."""
    parts = [_unpack(*runs, span) for runs in lists]
    keys, page_counts = np.hstack([np.empty((2, 0), np.int64), *parts])
    return keys, page_counts, lengths_to_offsets([part.shape[1] for part in parts])
