"""A convolutional text classifier over hashed word embeddings (after Kim, 2014).

Each word has three hashes: the whole word, its stem, and its bigram with the previous word. Its
embedding has learned channels, plus one fixed channel per hash holding a target encoding (the
"evidence"). Training uses leave-one-out evidence, so the filters learn how reliable it is.
K-max pooling keeps each filter's top activations to distinguish a one-off word from repeated abuse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh64_intdigest

from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    rebatch_by_size,
    unflatten_lists,
    concat_ranges,
    flatten_lists,
    split_words,
)

_STEM_CHARS = 4
_NUM_HASHES = 3
_TEXTS_PER_BATCH = 500


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 16
    learned_channels: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    peaks: int = 3
    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class HashedTexts:
    """Tokenised texts, whose `words` are row indices into `hashes` (whole word, stem)."""

    hashes: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTexts:
        """Tokenise texts into lowercase alphanumeric words and hash them."""
        tokens, token_bounds = split_words(texts)
        tokens = tokens.dictionary_encode()
        split = pc.split_pattern_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+"
        )
        parts, part_bounds = flatten_lists(split)
        is_word = pc.binary_length(parts).to_numpy() > 0
        words = parts.filter(is_word).dictionary_encode()
        id_lists = unflatten_lists(
            words.indices, lengths_to_offsets(is_word)[part_bounds]
        ).take(tokens.indices)
        vocabulary = words.dictionary.to_pylist()
        hashes = [
            [xxh64_intdigest(word.encode()) for word in vocabulary],
            [xxh64_intdigest(word[:_STEM_CHARS].encode(), 1) for word in vocabulary],
        ]
        word_ids, list_bounds = flatten_lists(id_lists)
        return cls(
            np.array(hashes, np.uint64).T,
            word_ids.to_numpy(),
            list_bounds[token_bounds],
        )

    @classmethod
    def merged(cls, parts: Sequence[HashedTexts]) -> HashedTexts:
        hashes = np.concatenate([part.hashes for part in parts])
        unique_hashes, first_indices = np.unique(hashes[:, 0], return_index=True)
        words = [
            unique_hashes.searchsorted(p.hashes[:, 0]).astype(np.int32)[p.words]
            for p in parts
        ]
        sizes = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(
            hashes[first_indices], np.concatenate(words), lengths_to_offsets(sizes)
        )

    def features(
        self, text_ids: np.ndarray | Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of hashes per word of the selected texts, and each text's word count."""
        starts = self.bounds[text_ids]
        sizes = self.bounds[1:][text_ids] - starts
        hashes = self.hashes.take(self.words[concat_ranges(starts, sizes)], axis=0)
        prev_hashes = np.roll(hashes[:, 0], 1)
        prev_hashes[lengths_to_offsets(sizes)[:-1][sizes > 0]] = 1
        return (
            np.column_stack([hashes, hashes[:, 0] + prev_hashes * np.uint64(3)]),
            sizes,
        )


class ConvNet:
    """Predicts a text's probability of label 1. Untrained, it returns a constant low value."""

    def __init__(self, settings: NetworkSettings) -> None:
        self._settings = settings
        self._span = max(settings.widths)
        self._evident = np.zeros(1, np.uint64)
        self._evidence = np.zeros(1, np.float32)
        self._sieve = np.zeros(1 << 19, bool)
        self._embeddings = np.zeros(
            (settings.buckets, settings.learned_channels), np.float32
        )
        # All filters share one matrix; narrower filters mask out the trailing words.
        channels = _NUM_HASHES + settings.learned_channels
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._reach = np.arange(self._span * channels) // channels < widths[:, None]
        rng = np.random.default_rng(settings.seed)
        self._filters = (rng.normal(0, 0.1, self._reach.shape) * self._reach).astype(
            np.float32
        )
        self._filters[:, :_NUM_HASHES] += 0.3
        self._offsets = np.full(len(widths), 0.01, np.float32)
        self._weights = np.full((settings.peaks, len(widths)), 0.1, np.float32)
        self._bias = np.full(1, -3, np.float32)

    def learnt(self) -> dict[str, np.ndarray]:
        """Return the model state, including every array that `fit` updates."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }

    def restore(self, state: dict[str, np.ndarray]) -> None:
        """Load the state returned by `learnt` on a network with the same settings."""
        vars(self).update(state)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each whole text."""
        features, sizes = HashedTexts.of(texts).features(np.arange(len(texts)))
        evidence = self._evidence[self._places(features)]
        windows, bounds, _ = self._windows(
            self._embed(evidence, self._buckets(features)), sizes
        )
        return self._probabilities(self._pool(windows, bounds)[0])

    def fit(self, sample: pa.Table) -> None:
        """Train on `text` and `label` rows with Adam. Does nothing unless both labels occur."""
        if pc.count_distinct(sample["label"]).as_py() < 2:
            return
        chunks = rebatch_by_size(sample.to_batches(), "text", 4 << 20)
        texts = HashedTexts.merged([HashedTexts.of(chunk["text"]) for chunk in chunks])
        labels = sample["label"].to_numpy().astype(np.int64)
        classes = [
            _drop_near_duplicates(texts, np.flatnonzero(labels == label))
            for label in (0, 1)
        ]
        leave_one_out_evidence = self._weigh_hashes(texts, classes)
        settings = self._settings
        rng = np.random.default_rng(self._settings.seed)
        parameters = [self._filters, self._offsets, self._weights, self._bias]
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, settings.steps + 1):
            batch = np.concatenate(
                [rng.choice(c, settings.batch_texts // 2) for c in classes]
            )
            features, sizes = texts.features(batch)
            word_labels = np.repeat(labels[batch], sizes)[:, None]
            evidence = leave_one_out_evidence[word_labels, self._places(features)]
            gradients = self._learn_batch(
                evidence, self._buckets(features), sizes, labels[batch]
            )
            lr = settings.learning_rate * min(1, 2 * (1 - step / settings.steps))
            for param, gradient, (mean, mean_square) in zip(
                parameters, gradients, moments
            ):
                mean += 0.1 * (gradient + 1e-3 * param - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                param -= lr * mean / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-3)

    def _weigh_hashes(
        self, texts: HashedTexts, classes: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Store each hash's evidence, and return its leave-one-out values for labels 0 and 1."""

        def collect_hashes(text_ids: np.ndarray) -> np.ndarray:
            observed = np.concatenate(
                [_distinct(texts.features([i])[0]) for i in text_ids]
            )
            observed.sort()
            return observed

        def count_occurrences(observed: np.ndarray) -> np.ndarray:
            return (
                observed.searchsorted(hashes, "right") - observed.searchsorted(hashes)
            ).astype("f4")

        observed = collect_hashes(classes[1])
        hashes = _distinct(observed[1:][observed[1:] == observed[:-1]])
        positives = count_occurrences(observed)
        pos_total = len(observed)
        negatives, neg_total = np.zeros_like(positives), 0
        for observed in map(collect_hashes, batched(classes[0], _TEXTS_PER_BATCH)):
            negatives = negatives + count_occurrences(observed)
            neg_total = neg_total + len(observed)
        base_rate = pos_total / max(pos_total + neg_total, 1)
        cases = (
            (negatives, positives),
            (np.maximum(negatives - 1, 0), positives),
            (negatives, positives - 1),
        )
        evidence = np.stack([_evidence(*counts, base_rate) for counts in cases])
        is_informative = evidence.any(axis=0)
        # Index 0 is reserved for all uninformative hashes.
        self._evident = np.append(np.uint64(0), hashes[is_informative])
        self._evidence, *leave_one_out = np.pad(
            evidence[:, is_informative], [(0, 0), (1, 0)]
        )
        self._sieve[self._evident % len(self._sieve)] = True
        return np.stack(leave_one_out)

    def _places(self, features: np.ndarray) -> np.ndarray:
        """Look up each hash's evidence index. A Bloom filter avoids nearly all binary searches."""
        indices = np.zeros(features.shape, int)
        is_candidate = self._sieve[features & len(self._sieve) - 1]
        found = self._evident.searchsorted(features[is_candidate], "right") - 1
        indices[is_candidate] = found * (self._evident[found] == features[is_candidate])
        return indices

    def _learn_batch(
        self,
        evidence: np.ndarray,
        buckets: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
    ) -> list[np.ndarray]:
        """Update the pooled windows' embeddings, and return the other parameters' gradients."""
        windows, bounds, word_indices = self._windows(
            self._embed(evidence, buckets), sizes
        )
        pooled, top_indices = self._pool(windows, bounds)
        errors = (self._probabilities(pooled) - labels) / len(labels)
        pooled_grads = errors[:, None, None] * self._weights * (pooled > 0)
        word_filters = self._filters.reshape(len(self._filters), self._span, -1)[
            ..., _NUM_HASHES:
        ]
        words = word_indices[top_indices[..., None] + np.arange(self._span)]
        word_grads = (pooled_grads[..., None, None] * word_filters)[words >= 0]
        updates = -self._settings.embedding_rate * word_grads[:, None]
        np.add.at(
            self._embeddings, buckets[words[words >= 0]], updates.astype(np.float32)
        )
        return [
            np.einsum("tpf,tpfc->fc", pooled_grads, windows[top_indices]) * self._reach,
            pooled_grads.sum(axis=(0, 1)),
            np.tensordot(errors, pooled, 1),
            errors.sum(keepdims=True),
        ]

    def _pool(
        self, windows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ReLU activations and their window indices, shaped (text, rank, filter)."""
        activations = self._filters @ windows.T
        filters = np.arange(len(self._filters))
        values, indices = [], []
        for _ in range(self._settings.peaks):
            spans = pairwise(bounds.tolist())
            best = np.stack([a + activations[:, a:b].argmax(axis=1) for a, b in spans])
            values.append(activations[filters, best])
            indices.append(best)
            activations[filters, best] = -np.inf
        return np.maximum(np.stack(values, 1) + self._offsets, 0), np.stack(indices, 1)

    def _buckets(self, features: np.ndarray) -> np.ndarray:
        """Return the embedding table indices of each word and its stem."""
        return (features[:, :2] % np.uint64(len(self._embeddings))).astype(np.int32)

    def _embed(self, evidence: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return np.hstack(
            [evidence, sum(self._embeddings.take(ids, axis=0) for ids in buckets.T)]
        )

    def _windows(
        self, embedded: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sliding windows as rows, each text's row bounds, and each row's first word index.

        Padding (word index -1) separates the texts, so even an empty text has a row.
        """
        bounds = lengths_to_offsets(sizes + self._span)
        word_indices = np.full(bounds[-1] + self._span - 1, -1)
        word_indices[concat_ranges(bounds[:-1] + self._span, sizes)] = np.arange(
            len(embedded)
        )
        channels = embedded.shape[1]
        padded = np.vstack([embedded, np.zeros(channels, np.float32)]).take(
            word_indices, axis=0
        )
        windows = sliding_window_view(padded.ravel(), self._span * channels)[::channels]
        return np.ascontiguousarray(windows), bounds, word_indices

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        log_odds = (pooled.astype(np.float64) * self._weights).sum(
            axis=(1, 2)
        ) + self._bias
        return np.exp(-np.logaddexp(0, -log_odds))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes, axis=None)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _evidence(
    negatives: np.ndarray, positives: np.ndarray, base_rate: float, z: float = 2.0
) -> np.ndarray:
    """Score from 0 to 1 how far the positive rate's Wilson lower bound exceeds the base rate."""
    total = negatives + positives
    margin = z * np.sqrt(negatives * positives / np.maximum(total, 1) + z * z / 4)
    lower_bound = (positives + z * z / 2 - margin) / (total + z * z)
    return np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 1e-9)


def _drop_near_duplicates(texts: HashedTexts, text_ids: np.ndarray) -> np.ndarray:
    """Return `text_ids` without near-duplicates, which would inflate their words' evidence."""
    seen, unique_ids = set(), []
    for text_id in text_ids:
        hashes = texts.features([text_id])[0][:, 0]
        shingles = sum(np.roll(hashes, n) * np.uint64(2 * n + 1) for n in range(5))
        signature = _distinct(shingles)[:8].tolist()
        if 2 * len(seen.intersection(signature)) < max(len(signature), 1):
            unique_ids.append(text_id)
        seen.update(signature)
    return np.array(unique_ids)
