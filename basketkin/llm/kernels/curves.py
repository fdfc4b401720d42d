"""Hilbert keys of projected vectors, and exact ranking within a block of candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    unflatten_lists,
    owners,
    concat_ranges,
    flatten_lists,
)

_MAX_SHIFT = 0.2


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, right-padding shorter ones with zeros."""
    values, bounds = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(bounds)[:, None]] = values.to_numpy()
    return matrix


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_bits | low_mask * is_set
            axis ^= swap_bits
    keys, parity = np.zeros(len(cells), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ axis >> level & 1
            keys = keys << 1 | parity
    return keys


class ShiftedCurves:
    """Hilbert curves through differently rotated and shifted grids, for points on a sphere."""

    def __init__(self, width: int, curves: int, num_axes: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        num_axes = min(num_axes, width)
        bases = np.linalg.qr(rng.normal(size=(curves, width, num_axes)))[0]
        self._projections = bases * np.sqrt(width)
        self._shifts = rng.uniform(0, _MAX_SHIFT, (curves, num_axes))
        self._bits = min(62 // num_axes, 20)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return Hilbert keys, with one row per point and one column per curve."""
        keys = []
        for projection, shift in zip(self._projections, self._shifts):
            # Projections are roughly normal; this makes them roughly uniform between 0 and 1.
            uniform = 0.5 + np.tanh(0.85 * points @ projection) / 2
            cells = (uniform + shift) / (1 + _MAX_SHIFT) * (1 << self._bits)
            keys.append(hilbert_keys(cells, self._bits))
        return np.stack(keys, axis=1)


class CandidateBlock:
    """Candidates to score against queries: rows of `id`, `vector` and per-curve `positions`."""

    def __init__(self, rows: pa.RecordBatch, width: int) -> None:
        rows, self._width = rows.sort_by("id"), width
        self._ids = rows["id"].to_numpy()
        self._vectors = to_padded_matrix(rows["vector"], width)
        positions = _positions_by_curve(rows)
        self._members = positions.argsort(axis=1).ravel()
        self._positions = np.sort(positions)

    def best(self, queries: pa.RecordBatch, k: int, window: int) -> pa.RecordBatch:
        """Return each query's top `k` other ids within `window` positions of it on any curve.

        A query's windows are merged first, so each vector is `compared` with it at most once.
        """
        ids = queries["id"].to_numpy()
        positions = _positions_by_curve(queries)
        starts = self._search(positions - window)
        ends = self._search(positions + window)
        hit_ids, scores, num_compared = [], [], []
        for i, vector in enumerate(to_padded_matrix(queries["vector"], self._width)):
            in_window = np.zeros(len(self._ids), bool)
            in_window[self._members[concat_ranges(starts[i], ends[i] - starts[i])]] = (
                True
            )
            candidates = np.flatnonzero(in_window & (self._ids != ids[i]))
            # Unlike matmul, this sums every row in the same order, so duplicates score identically.
            products = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), vector
            )
            top = _top_k_indices(products, k)
            hit_ids.append(self._ids[candidates[top]])
            scores.append(products[top])
            num_compared.append(len(candidates))
        bounds = lengths_to_offsets(np.minimum(num_compared, k))
        lists = (
            unflatten_lists(np.concatenate(parts), bounds)
            for parts in (hit_ids, scores)
        )
        return pa.record_batch(
            [ids, *lists, num_compared], ["query_id", "ids", "scores", "compared"]
        )

    def _search(self, positions: np.ndarray) -> np.ndarray:
        """Return the first `_members` index at or after each position, per query and curve."""
        indices = np.stack(
            list(map(np.searchsorted, self._positions, positions)), axis=1
        )
        return indices + len(self._ids) * np.arange(len(positions))


def _positions_by_curve(rows: pa.RecordBatch) -> np.ndarray:
    return rows["positions"].flatten().to_numpy().reshape(len(rows), -1).T.copy()


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, highest first; ties go to the lower index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(~(scores < threshold))
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def merge_hits(hits: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Merge hits into one row per `query_id` with its top `k` `ids` and `scores`, highest first."""
    ids, bounds = flatten_lists(hits["ids"])
    query_ids = hits["query_id"].to_numpy()[owners(bounds)]
    return _build_hit_lists(
        query_ids, ids.to_numpy(), hits["scores"].flatten().to_numpy(), k
    )


def _build_hit_lists(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    top = _top_k_per_query(query_ids, ids, scores, k)
    unique_query_ids, counts = np.unique(query_ids[top], return_counts=True)
    lists = (
        unflatten_lists(values[top], lengths_to_offsets(counts))
        for values in (ids, scores)
    )
    return pa.record_batch(
        [pa.array(unique_query_ids), *lists], ["query_id", "ids", "scores"]
    )


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the ranked indices of each query's top `k` distinct ids; ties go to the lower id."""
    order = np.lexsort((ids, -scores, query_ids))
    is_duplicate = (query_ids[order[1:]] == query_ids[order[:-1]]) & (
        ids[order[1:]] == ids[order[:-1]]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    _, starts, counts = np.unique(
        query_ids[order], return_index=True, return_counts=True
    )
    return order[concat_ranges(starts, np.minimum(counts, k))]
