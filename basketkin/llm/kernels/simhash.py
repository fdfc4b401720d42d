"""Compute SimHash fingerprints and verify near-duplicate candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from basketkin.kernels.graphs import spanning_forest
from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    texts_to_bytes,
    owners,
    concat_ranges,
    flatten_lists,
    split_words,
)

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_COMPARISONS_PER_BATCH = 1 << 19


def compute_simhashes(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in more than half of its word shingle hashes."""
    words, offsets = split_words(pc.ascii_lower(texts.cast(pa.string())))
    word_bytes, word_starts = texts_to_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    data = word_bytes.tobytes()
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    first_words = concat_ranges(offsets[:-1], shingle_counts)
    text_ids = owners(lengths_to_offsets(shingle_counts))
    starts = word_starts[first_words]
    ends = (
        word_starts[first_words + np.minimum(word_counts, shingle_size)[text_ids]] - 1
    )
    hashes = np.empty(len(starts), "<u8")
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes[batch] = [
            xxh64_intdigest(data[start:end], _HASH_SEED) for start, end in spans
        ]
    # Build a histogram of each hash byte to count eight bits at once.
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = text_ids * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def link_near_duplicates(
    indexed: pa.Array, probes: pa.Array, max_distance: int
) -> np.ndarray:
    """Compare each row's two fingerprint lists and return a spanning forest of the matches.

    Distinct fingerprints match if their Hamming distance is at most `max_distance`. The forest
    preserves the connected components, with fewer edges than there are fingerprints.
    """
    (indexed, indexed_offsets), (probes, probe_offsets) = flatten_lists(
        indexed
    ), flatten_lists(probes)
    indexed = indexed.to_numpy()
    probes = probes.to_numpy()
    rows = owners(probe_offsets)
    starts = indexed_offsets[rows]
    counts = np.diff(indexed_offsets)[rows]
    batch_starts = np.unique(
        lengths_to_offsets(counts)[:-1] // _COMPARISONS_PER_BATCH, return_index=True
    )[1]
    edges = np.empty((2, 0), np.int64)
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        left = np.repeat(probes[batch], counts[batch])
        right = indexed[concat_ranges(starts[batch], counts[batch])]
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        edges = np.hstack([edges, [left[is_match], right[is_match]]])
        edges = edges[:, spanning_forest(*edges)[0]]
    return edges
