"""Find words at edit distance 1 within a tile, using padded matrices of their code points.

Two different words are one insertion, deletion or substitution apart if and only if the lengths of
their common prefix and common suffix sum to at least the longer word's length minus one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    texts_to_bytes,
    concat_ranges,
    flatten_lists,
)

_CELLS_PER_BATCH = 1 << 18


class _WordLists:
    """Lists of words stored as code points. Index -1 refers to an empty word."""

    def __init__(self, lists: pa.Array, filler: int) -> None:
        words, self.bounds = flatten_lists(lists)
        self.counts = np.diff(self.bounds)
        self._sizes = np.append(pc.utf8_length(words).to_numpy(), 0)
        self._starts = lengths_to_offsets(self._sizes)
        text = texts_to_bytes(words)[0].tobytes().decode()
        self._points = np.append(
            np.frombuffer(text.encode("utf-32-le"), "<i4"), np.int32(filler)
        )

    def padded(self, word_ids: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Return the words' sizes and their forward and reversed code points padded to `length`."""
        starts = self._starts[word_ids][..., None]
        sizes = self._sizes[word_ids][..., None]
        offsets = np.arange(length)
        indices = (starts + offsets, starts + sizes - 1 - offsets)
        return sizes[..., 0], *(
            self._points[np.where(offsets < sizes, idx, -1)] for idx in indices
        )


def find_single_edit_matches(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the match count and first match in `columns` for each word in the tiles' `rows`.

    The first match is an index into all tiles' flattened columns. A tile counts only pairs whose
    longer word has the tile's `length` and whose first mismatch lies in [`start`, `end`).
    """
    rows = _WordLists(tiles["rows"], filler=-1)
    columns = _WordLists(tiles["columns"], filler=-2)
    lengths, starts, ends = (
        tiles[name].to_numpy() for name in ("length", "start", "end")
    )
    match_counts, first_matches = np.zeros((2, rows.bounds[-1]), np.int64)
    # Group tiles of equal length and similar width to vectorise their comparisons.
    widths = 1 << np.frexp(columns.counts - 1)[1].astype(np.int64)
    order = np.lexsort((widths, lengths))
    split_points = np.flatnonzero(np.diff(lengths[order]) | np.diff(widths[order])) + 1
    for group in np.split(order, split_points):
        length = lengths[group[0]]
        col_offsets = np.arange(widths[group[0]])
        is_valid = col_offsets < columns.counts[group, None]
        padded_cols = columns.padded(
            np.where(is_valid, columns.bounds[group, None] + col_offsets, -1), length
        )
        word_ids = concat_ranges(rows.bounds[group], rows.counts[group])
        local_tile_ids = np.repeat(np.arange(len(group)), rows.counts[group])
        batch_size = _CELLS_PER_BATCH // (len(col_offsets) * int(length)) + 1
        for i in range(0, len(word_ids), batch_size):
            batch_words, batch_tiles = (
                word_ids[i : i + batch_size],
                local_tile_ids[i : i + batch_size],
            )
            tile_ids = group[batch_tiles, None]
            batch_cols = (matrix[batch_tiles] for matrix in padded_cols)
            sizes, forwards, backwards = zip(
                rows.padded(batch_words[:, None], length), batch_cols
            )
            prefix_len = _common_prefix_length(*forwards)
            is_match = (
                prefix_len + _common_prefix_length(*backwards) >= length - 1
            ) & is_valid[batch_tiles]
            is_match &= np.maximum(*sizes) == length
            is_match &= (starts[tile_ids] <= prefix_len) & (prefix_len < ends[tile_ids])
            match_counts[batch_words] = is_match.sum(axis=1)
            first_matches[batch_words] = columns.bounds[
                tile_ids[:, 0]
            ] + is_match.argmax(axis=1)
    return match_counts, first_matches


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix lengths of two arrays along their last axis."""
    *shape, length = right.shape
    differs = np.ones((*shape, length + 1), bool)
    np.not_equal(left, right, out=differs[..., :length])
    return differs.argmax(axis=-1)
