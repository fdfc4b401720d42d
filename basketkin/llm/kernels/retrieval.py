"""BM25 retrieval using an inverted index over query items and a top-k document heap per item."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    texts_to_bytes,
    unflatten_lists,
    owners,
    slices_by_size,
    concat_ranges,
    bytes_to_texts,
    split_words,
)

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_STEPS_AT_ONCE = 1 << 18


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalize and tokenize texts, returning a flat term array and each text's offsets."""
    data, offsets = texts_to_bytes(texts)
    return split_words(
        bytes_to_texts(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
    )


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed-point arithmetic, so that sums and ties are exact.

    `k1_tenths` controls term frequency saturation, and `b_percent` controls document length
    normalization.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_freqs: np.ndarray, documents: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        ratios = ((2 * documents + 2) / (2 * freq + 1) for freq in doc_freqs.tolist())
        return np.fromiter(
            (math.floor(1000 * math.log(ratio)) for ratio in ratios), np.int64
        )

    def norms(self, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Return each document's length norm, in percent.

        Uses Python integers because the intermediate product can exceed 64 bits.
        """
        scaled_lengths = (
            self.b_percent * length * documents // terms for length in lengths.tolist()
        )
        return 100 - self.b_percent + np.fromiter(scaled_lengths, np.int64)

    def saturate(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, in millionths of their upper limit."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


class InvertedIndex:
    """Maps each of `terms` to the query items that contain it and its frequency in each."""

    def __init__(self, texts: pa.Array) -> None:
        words, offsets = extract_terms(texts)
        encoded = words.dictionary_encode()
        self.terms = encoded.dictionary
        self.items = len(texts)
        term_item_keys = encoded.indices.to_numpy().astype(
            np.int64
        ) * self.items + owners(offsets)
        postings, self._repeats = np.unique(term_item_keys, return_counts=True)
        term_ids, self._holders = np.divmod(postings, self.items)
        self._sizes = np.bincount(term_ids, minlength=len(self.terms))
        self._starts = lengths_to_offsets(self._sizes)

    def count_terms(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's length in terms, its indexed term IDs, and their frequencies."""
        words, offsets = extract_terms(texts)
        term_ids = pc.index_in(words, self.terms).fill_null(-1).to_numpy()
        keys, counts = np.unique(
            (owners(offsets) << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        key_offsets = (keys >> 32).searchsorted(np.arange(len(offsets)))
        return (
            np.diff(offsets),
            unflatten_lists(keys.astype(np.int32), key_offsets),
            unflatten_lists(counts, key_offsets),
        )

    def scores(
        self, terms: np.ndarray, term_scores: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of documents, each with a document-by-item matrix of summed term scores."""
        sizes = self._sizes[terms]
        for doc_slice in slices_by_size(
            np.diff(lengths_to_offsets(sizes)[offsets]) + self.items, _STEPS_AT_ONCE
        ):
            batch_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
            term_slice = slice(batch_offsets[0], batch_offsets[-1])
            postings = concat_ranges(self._starts[terms[term_slice]], sizes[term_slice])
            flat_indices = (
                np.repeat(owners(batch_offsets) * self.items, sizes[term_slice])
                + self._holders[postings]
            )
            sums = np.zeros((len(batch_offsets) - 1) * self.items, np.int64)
            np.add.at(
                sums,
                flat_indices,
                np.repeat(term_scores[term_slice], sizes[term_slice])
                * self._repeats[postings],
            )
            yield doc_slice, sums.reshape(-1, self.items)


class TopKHeaps:
    """Tracks the top `k` documents per item. Ties are broken by ascending ID, nulls last."""

    def __init__(self, items: int, k: int) -> None:
        self._k = k
        self._floors = np.ones(items, np.int64)
        self._heaps: list[list[tuple[int, bool, int]]] = [[] for _ in range(items)]

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Update the heaps from one score row per document, pushing at most `k` onto each heap."""
        rows, items = np.nonzero(scores >= self._floors)
        order = np.lexsort(
            (pc.rank(doc_ids).to_numpy()[rows], -scores[rows, items], items)
        )
        rows, items = rows[order], items[order]
        is_top_k = np.arange(len(items)) - items.searchsorted(items) < self._k
        rows, items = rows[is_top_k], items[is_top_k]
        candidates = zip(
            items.tolist(), scores[rows, items].tolist(), doc_ids.take(rows).to_pylist()
        )
        for item, score, doc_id in candidates:
            heap = self._heaps[item]
            push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
            push(heap, (score, doc_id is not None, -(doc_id or 0)))
            if len(heap) == self._k:
                self._floors[item] = heap[0][0]

    def entries(self) -> Iterator[tuple[int, int | None, int]]:
        """Yield (item index, document ID, score) for every heap entry."""
        for item, heap in enumerate(self._heaps):
            yield from (
                (item, -neg_id if has_id else None, score)
                for score, has_id, neg_id in heap
            )
