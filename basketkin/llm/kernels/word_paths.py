"""Word predictor contexts, represented as paths in binary tries.

Each root identifies the preceding words, and the bits that encode a word form a path from it. A
node's counts are sums over the paths through it, so one count per path recovers them all exactly.

To limit skew, the trie of a frequent root is split at some depth. Each branch gets its own root,
which can fall in any bucket, and the prefixes leading to the branches form another trie, the head.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketkin.llm.kernels.context_counts import (
    quantized_log_odds,
    pack,
    pack_keys,
    factorize_sorted,
    run_start_mask,
    unpack,
    unpack_keys,
)
from basketkin.llm.kernels.context_mixing import (
    PATH_BITS,
    ByteStream,
    WindowHistory,
    build_context_keys,
    take_unchecked,
)
from basketkin.llm.kernels.text import lengths_to_offsets, texts_to_bytes, concat_ranges

# The lowest byte of a root stores its split depth; this bit flags a head trie.
_HEAD = np.uint64(1 << 8)
_MAX_SPLIT_DEPTH = 32
_PATH_MASK = (1 << PATH_BITS) - 1
# These bits are delta-encoded because they differ little between adjacent paths.
_LEADING_BITS_MASK = 0xFFFF << PATH_BITS - 16


@dataclass(frozen=True)
class Paths:
    """Trie paths, each stored as a root and its first `PATH_BITS` decision bits, zero-padded."""

    roots: np.ndarray
    bits: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Paths]) -> Paths:
        roots = [part.roots for part in parts]
        bits = [part.bits for part in parts]
        return cls(
            np.concatenate([np.uint64([]), *roots]),
            np.concatenate([np.uint64([]), *bits]),
        )

    @classmethod
    def unpack(cls, roots: bytes, sizes: bytes, bits: bytes) -> Paths:
        deltas = unpack(bits, np.uint64)
        deltas[1:] += np.cumsum(deltas[:-1] & _LEADING_BITS_MASK)
        return cls(
            unpack_keys(roots).repeat(unpack(sizes, np.int32)), deltas & _PATH_MASK
        )

    def pack(self) -> tuple[bytes, bytes, bytes]:
        """Compress sorted paths into distinct roots, path counts per root, and path bits."""
        starts = np.flatnonzero(run_start_mask(self.roots))
        sizes = np.diff(starts, append=len(self)).astype(np.int32)
        deltas = self.bits.copy()
        deltas[1:] -= self.bits[:-1] & _LEADING_BITS_MASK
        return pack_keys(self.roots[starts]), pack(sizes), pack(deltas & _PATH_MASK)

    def __len__(self) -> int:
        return len(self.roots)

    def __getitem__(self, index: slice | np.ndarray) -> Paths:
        return Paths(self.roots[index], self.bits[index])

    def distinct(self) -> tuple[Paths, np.ndarray]:
        """Return the sorted distinct paths and each input path's index into them."""
        roots, keys = self._sort_keys()
        keys, inverse = np.unique(keys, return_inverse=True)
        return _keys_to_paths(roots, keys), inverse

    def counted(self, skipped: np.ndarray) -> tuple[Paths, np.ndarray]:
        """Return the sorted distinct paths and their counts, not counting `skipped` occurrences."""
        roots, keys = self._sort_keys()
        distinct_keys, counts = np.unique(keys, return_counts=True)
        np.subtract.at(counts, distinct_keys.searchsorted(keys[skipped]), 1)
        return _keys_to_paths(roots, distinct_keys), counts

    def _sort_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct roots and a sort key per path: its root index, then its bits."""
        roots, root_indices = factorize_sorted(self.roots)
        if len(roots) >> 64 - PATH_BITS:
            raise ValueError(
                "too many word contexts for one task; use fewer word predictors"
            )
        return roots, root_indices.astype(np.uint64) << PATH_BITS | self.bits

    def split(self, depths: np.ndarray) -> Paths:
        """Re-key each path to its branch root at the given depth; 0 leaves the trie unsplit."""
        return Paths(self.roots + _branch_offsets(self.bits, depths), self.bits)

    def unsplit(self) -> Paths:
        """Restore the original roots. Inverse of `split`."""
        return Paths(
            self.roots - _branch_offsets(self.bits, self.roots & 0xFF), self.bits
        )

    def in_head(self) -> np.ndarray:
        """Return a mask of the paths that belong to a head trie."""
        return self.roots & _HEAD > 0

    def branches(self) -> tuple[Paths, np.ndarray, np.ndarray]:
        """Given sorted paths, return the sorted head paths and each branch's start and end."""
        offsets = np.append(np.flatnonzero(run_start_mask(self.roots)), len(self))
        is_branch = self.roots[offsets[:-1]] & 0xFF > 0
        starts = offsets[:-1][is_branch]
        ends = offsets[1:][is_branch]
        suffix_bits = PATH_BITS - (self.roots[starts] & 0xFF)
        first_paths = self[starts].unsplit()
        heads = Paths(
            first_paths.roots | _HEAD, first_paths.bits >> suffix_bits << suffix_bits
        )
        order = np.lexsort((heads.bits, heads.roots))
        return heads[order], starts[order], ends[order]


def _keys_to_paths(roots: np.ndarray, keys: np.ndarray) -> Paths:
    return Paths(
        take_unchecked(roots, (keys >> PATH_BITS).view(np.int64)), keys & _PATH_MASK
    )


def _branch_offsets(bits: np.ndarray, depths: np.ndarray) -> np.ndarray:
    return build_context_keys(bits >> PATH_BITS - depths, depths)


class SplitDepths:
    """Trie split depths, chosen so that each branch is traversed about `limit` times.

    `frequent` lists each `token` whose trie needs splitting and its `count`; the empty token marks
    the start of a text. A predictor with no word context has one trie, traversed by all `tokens`.
    """

    def __init__(self, frequent: pa.Table, tokens: int, limit: float) -> None:
        words = frequent["token"].combine_chunks().cast(pa.string())
        data, offsets = texts_to_bytes(pc.binary_join_element_wise(words, "", " "))
        _, hashes = ByteStream.over(data, offsets, WindowHistory()).word_hashes([])
        hashes[np.diff(offsets) == 1] = 0
        # Append a sentinel with split depth 0 so that binary searches stay in bounds.
        self._words = np.append(np.sort(hashes), ~np.uint64(0))
        counts = np.append(frequent["count"].to_numpy()[hashes.argsort()], 0)
        self._depths = _depths(counts / limit)
        self.overall = _depths(np.array([tokens / limit]))

    def after(self, word_hashes: np.ndarray) -> np.ndarray:
        """Look up the split depth for each preceding word's hash."""
        distinct, inverse = factorize_sorted(word_hashes)
        positions = self._words.searchsorted(distinct)
        return take_unchecked(
            self._depths[positions] * (self._words[positions] == distinct), inverse
        )


def _depths(branch_counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(branch_counts.clip(1, 1 << _MAX_SPLIT_DEPTH))).astype(
        np.uint64
    )


def with_heads(paths: Paths, counts: np.ndarray) -> tuple[Paths, np.ndarray]:
    """Insert head paths and their branch totals into sorted `paths` and `counts`."""
    (heads, starts, ends), cum_counts = paths.branches(), lengths_to_offsets(counts)
    positions = paths.roots.searchsorted(heads.roots)
    paths = Paths(
        np.insert(paths.roots, positions, heads.roots),
        np.insert(paths.bits, positions, heads.bits),
    )
    return paths, np.insert(counts, positions, cum_counts[ends] - cum_counts[starts])


def compute_path_log_odds(
    paths: Paths, counts: np.ndarray, is_requested: np.ndarray
) -> np.ndarray:
    """Return one row per path with the log odds of its own bit at each depth.

    Paths must be distinct and sorted, and only requested rows are fully computed. Adjacent paths
    diverge at a fork, and the paths on each side of it are contiguous. Between forks, all counts
    belong to a single child.
    """
    common_prefix_lengths = (
        PATH_BITS - np.frexp((paths.bits ^ np.roll(paths.bits, 1)).view(np.int64))[1]
    )
    levels = (common_prefix_lengths + 1).astype(np.uint8) * ~run_start_mask(paths.roots)
    trie_starts, *forks = np.split(
        levels.argsort(kind="stable"), np.bincount(levels).cumsum()[:-1]
    )
    # Bottom-up pass: each fork merges the path ranges `start:fork` and `fork:end`.
    starts = np.arange(-1, len(paths))
    ends = np.arange(1, len(paths) + 1)
    for fork in reversed(forks):
        start, end = starts[fork], ends[fork]
        ends[start], starts[end] = end, start

    cum_counts = lengths_to_offsets(counts)
    cum_requested = lengths_to_offsets(is_requested)
    rows = np.empty((len(paths), PATH_BITS), np.int8)
    row_view = rows.view(f"V{PATH_BITS}")
    rows[trie_starts] = quantized_log_odds(
        cum_counts[ends[trie_starts]] - cum_counts[trie_starts], 0
    )[:, None]
    # Top-down pass: propagate the row of the first path under each fork to both children.
    for depth, fork in enumerate(forks):
        start, end = starts[fork], ends[fork]
        needed = np.flatnonzero(cum_requested[end] > cum_requested[start])
        start = start[needed]
        fork = fork[needed]
        end = end[needed]
        zeros = cum_counts[fork] - cum_counts[start]
        ones = cum_counts[end] - cum_counts[fork]
        child_rows = rows.take(start, axis=0)
        log_odds = quantized_log_odds(ones, zeros)
        for child, child_log_odds, count in (start, -log_odds, zeros), (
            fork,
            log_odds,
            ones,
        ):
            child_rows[:, depth], child_rows[:, depth + 1 :] = (
                child_log_odds,
                quantized_log_odds(count, 0)[:, None],
            )
            row_view.put(child, child_rows.view(row_view.dtype))
    return rows


def to_log_odds_of_one(paths: Paths, rows: np.ndarray) -> np.ndarray:
    """Return the log odds of a 1 bit at each depth of the sorted paths.

    `rows` is the output of `compute_path_log_odds` for these paths and their heads.
    """
    heads, starts, ends = paths.branches()
    head_indices = paths.roots.searchsorted(heads.roots) + np.arange(len(heads))
    head_rows = rows[head_indices]
    rows = rows.take(np.delete(np.arange(len(rows)), head_indices), axis=0)
    depths = paths.roots[starts] & 0xFF
    for depth in np.unique(depths):
        mask = depths == depth
        sizes = (ends - starts)[mask]
        rows[concat_ranges(starts[mask], sizes), :depth] = head_rows[
            mask, :depth
        ].repeat(sizes, axis=0)
    path_bytes = (
        (paths.bits << 64 - PATH_BITS).astype(">u8").view(np.uint8).reshape(-1, 8)
    )
    signs = (
        np.unpackbits(path_bytes[:, : PATH_BITS // 8]).view(np.int8).reshape(rows.shape)
    )
    signs += signs
    signs -= 1
    rows *= signs
    return rows
