"""Interval join of token spans to sections over a batch of concatenated texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketkin.llm.kernels.text import texts_to_bytes

# How much of a token to count before a boundary, given the fraction of its bytes that precede it.
CROSSING_RULES = {
    "first": lambda fraction: fraction > 0,
    "middle": lambda fraction: fraction > 0.5,
    "last": lambda fraction: fraction >= 1,
    "proportion": lambda fraction: fraction,
}


def byte_positions(
    texts: pa.Array, rows: np.ndarray, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return code point offsets clipped to each row's text, and their byte offsets in the batch."""
    data, text_offsets = texts_to_bytes(texts)
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    text_starts = char_starts.searchsorted(text_offsets)
    char_offsets = char_offsets.clip(0, np.diff(text_starts)[rows])
    return char_offsets, char_starts[text_starts[rows] + char_offsets]


def assign_tokens_to_spans(
    token_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte range's token count under `rule` and its count of partly covered tokens."""
    boundaries = np.stack([starts, ends])
    indices = token_offsets.searchsorted(boundaries, "right") - 1
    token_sizes = token_offsets.take(indices + 1, mode="clip") - token_offsets[indices]
    fractions = (boundaries - token_offsets[indices]) / np.maximum(token_sizes, 1)
    weights = CROSSING_RULES[rule](fractions).astype(np.float64)
    num_partial = (fractions > 0).sum(axis=0) - (
        (fractions[0] > 0) & (indices[0] == indices[1])
    )
    return indices[1] - indices[0] + (weights[1] - weights[0]), np.where(
        starts < ends, num_partial, 0
    )
