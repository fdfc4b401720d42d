"""Kernels for counting and mixing the bit predictors of a context-mixing language model.

Each text is modelled as lowercased, space-separated words followed by a terminator byte. Each byte
is encoded as a path of binary decisions in a Huffman tree conditioned on the previous byte, which
reduces the decisions to predict from eight to about three.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    texts_to_bytes,
    slices_by_size,
    concat_ranges,
)

SPACE, END = b" \n"
# Log odds are quantized to int8 with this step size.
LOG_ODDS_STEP = np.float32(1 / 12)
# Number of decisions from the start of a word that are bit-packed into one integer.
PATH_BITS = 40
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GATES = 4
_REFINER_CELLS = 17
# Chunk sizes (values per array, texts per block) that keep working arrays in the CPU cache.
_CACHE_CHUNK_VALUES = 1 << 15
_CACHE_CHUNK_TEXTS = 256 // _GATES


@dataclass(frozen=True)
class Predictor:
    """Predicts a bit from the last `order` bytes or words, including the current partial word.

    `weights` are the initial mixer weights for positions 0, 1, 2 and 3+ bytes into a word.
    """

    unit: str
    order: int
    weights: tuple[float, float, float, float]


class HuffmanCode:
    """Huffman codes built from the frequencies of all 65,536 `ByteStream.pairs`.

    The decisions for pair `p` are `outcomes[starts[p]:starts[p] + lengths[p]]`, each encoded as
    `2 * node + bit`. `paths[p]` packs their bits into `PATH_BITS` bits, most significant first.
    """

    def __init__(self, frequencies: np.ndarray) -> None:
        rows, tree_indices = np.unique(
            frequencies.reshape(256, 256), axis=0, return_inverse=True
        )
        paths = [path for row in rows.tolist() for path in _huffman_paths(row)]
        lengths = np.array([len(path) for path in paths])
        self.lengths = lengths.reshape(-1, 256)[tree_indices].ravel()
        self.starts = (
            lengths_to_offsets(lengths)[:-1].reshape(-1, 256)[tree_indices].ravel()
        )
        self.outcomes = np.fromiter(chain.from_iterable(paths), np.uint16)
        depths = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
        bits = (self.outcomes & 1).astype(np.uint64) << PATH_BITS - 1 >> depths
        packed_paths = np.add.reduceat(bits, lengths_to_offsets(lengths)[:-1])
        self.paths = packed_paths.reshape(-1, 256)[tree_indices].ravel()

    def decisions(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each decision's indices into `outcomes` and `pairs`, and the per-pair offsets."""
        offsets = lengths_to_offsets(take_unchecked(self.lengths, pairs))
        pair_indices = np.zeros(offsets[-1], np.intp)
        pair_indices[offsets[1:-1]] = 1
        pair_indices = pair_indices.cumsum()
        outcome_indices = take_unchecked(
            take_unchecked(self.starts, pairs) - offsets[:-1], pair_indices
        )
        outcome_indices += np.arange(len(outcome_indices))
        return outcome_indices, pair_indices, offsets


def _huffman_paths(frequencies: Sequence[int]) -> list[list[int]]:
    heap = [(count + 1, byte, [byte]) for byte, count in enumerate(frequencies)]
    heapq.heapify(heap)
    paths: list[list[int]] = [[] for _ in heap]
    # Give the most frequent nodes the lowest IDs so that a byte's counters share cache lines.
    for node in range(len(heap) - 2, -1, -1):
        low = heapq.heappop(heap)
        high = heapq.heappop(heap)
        for bit, (_, _, leaves) in enumerate((low, high)):
            for byte in leaves:
                paths[byte].insert(0, 2 * node + bit)
        heapq.heappush(heap, (low[0] + high[0], low[1], low[2] + high[2]))
    return paths


@dataclass(frozen=True)
class WindowHistory:
    """Context carried over between consecutive windows of a long text.

    Holds the preceding bytes and complete-word hashes, most recent first, plus the hash and length
    of the current partial word.
    """

    data: tuple[int, ...] = ()
    words: tuple[int, ...] = ()
    prefix: int = 0
    depth: int = 0


@dataclass(frozen=True)
class ByteStream:
    """Normalized bytes of a batch of texts, with each byte's word index and offset in that word.

    A stream with a `history` is the continuation of a single text.
    """

    data: np.ndarray
    bounds: np.ndarray
    word_bounds: np.ndarray
    words: np.ndarray
    depths: np.ndarray
    history: WindowHistory = WindowHistory()

    @classmethod
    def of(cls, texts: pa.Array) -> ByteStream:
        return cls.over(*_modelled_bytes(texts), WindowHistory())

    @classmethod
    def over(
        cls, data: np.ndarray, bounds: np.ndarray, history: WindowHistory
    ) -> ByteStream:
        is_word_end = (data == SPACE) | (data == END)
        is_word_end[-1:] = True
        word_bounds = np.append(0, np.flatnonzero(is_word_end) + 1)
        word_indices = np.zeros(len(data), np.int32)
        np.cumsum(
            is_word_end[:-1].astype(np.int32), dtype=np.int32, out=word_indices[1:]
        )
        starts = np.append(-history.depth, word_bounds[1:]).astype(np.uint32)
        depths = np.arange(len(data), dtype=np.uint32) - take_unchecked(
            starts, word_indices
        )
        return cls(data, bounds, word_bounds, word_indices, depths, history)

    def history_after(self, lookback: int) -> WindowHistory:
        """Build the history for the next window, keeping up to `lookback` bytes and words."""
        data = (*self.data[::-1][:lookback].tolist(), *self.history.data)
        words = (
            *self.word_hashes([])[1][::-1][: lookback + 1].tolist(),
            *self.history.words,
        )
        if data[0] == SPACE:
            return WindowHistory(data[:lookback], words[:lookback])
        return WindowHistory(
            data[:lookback], words[1 : lookback + 1], words[0], int(self.depths[-1]) + 1
        )

    def pairs(self) -> np.ndarray:
        """Return `256 * previous + current` per byte, using a space before the start of a text."""
        previous = np.roll(self.data, 1).astype(np.uint16)
        previous[self.bounds[:-1]] = _get_history_value(self.history.data, 0, SPACE)
        return previous << 8 | self.data

    def keys(self, predictors: Sequence[Predictor]) -> np.ndarray:
        """Return a key per predictor and byte: a 48-bit context hash followed by the byte pair."""
        (prefix_hashes, word_hashes), pairs = (
            self.word_hashes(slice(None)),
            self.pairs(),
        )
        keys = np.empty((len(predictors), len(pairs)), np.uint64)
        for row, predictor, salt in zip(keys, predictors, predictor_salts(predictors)):
            if predictor.unit == "word":
                context = prefix_hashes + take_unchecked(
                    self.roots(word_hashes, predictor.order, salt), self.words
                )
            else:
                context = self.after_bytes(predictor.order) + salt
            row[:] = build_context_keys(context, pairs)
        return keys

    def after_bytes(self, order: int) -> np.ndarray:
        """Hash the `order` bytes preceding each byte."""
        context = np.zeros(len(self.data), np.uint64)
        lagged = self.data
        for lag in range(order):
            lagged = np.roll(lagged, 1)
            lagged[self.bounds[:-1]] = _get_history_value(self.history.data, lag, END)
            context += lagged
            context *= HASH_MULTIPLIER
        return context

    def grams(self, order: int) -> np.ndarray:
        """Pack each byte and its `order` (at most 7) predecessors into a little-endian integer."""
        prefix = np.uint8(
            [
                _get_history_value(self.history.data, lag, END)
                for lag in range(6, -1, -1)
            ]
        )
        padded = np.concatenate([prefix, self.data])
        ngrams = np.ndarray(len(self.data), "<u8", padded, strides=1) >> 8 * (7 - order)
        for offset in range(order):
            positions = (self.bounds[1:-1] + offset)[np.diff(self.bounds[1:]) > offset]
            pad_length = order - offset
            padding = int.from_bytes(bytes([END]) * pad_length)
            ngrams[positions] = (
                ngrams[positions] >> 8 * pad_length << 8 * pad_length | padding
            )
        return ngrams

    def word_hashes(
        self, positions: np.ndarray | list | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the word prefix before each position, and of each complete word."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        for chunk in cache_sized_slices(len(self.data)):
            hashes = byte_hashes(self.depths[chunk], self.data[chunk])
            hashes[:1] += sums[chunk.start]
            hashes.cumsum(out=sums[1:][chunk])
        boundary_sums = sums[self.word_bounds]
        boundary_sums[:1] -= np.uint64(self.history.prefix)
        return sums[:-1][positions] - take_unchecked(
            boundary_sums, self.words[positions]
        ), np.diff(boundary_sums)

    def earlier_words(
        self, word_hashes: np.ndarray, lookback: int
    ) -> Iterator[np.ndarray]:
        """Yield the word hashes lagged by 1 to `lookback`, using 0 before the start of a text."""
        first_word_indices = self.word_bounds.searchsorted(self.bounds[:-1])
        for lag in range(lookback):
            word_hashes = np.roll(word_hashes, 1)
            word_hashes[first_word_indices] = _get_history_value(
                self.history.words, lag, 0
            )
            yield word_hashes

    def roots(self, word_hashes: np.ndarray, order: int, salt: np.uint64) -> np.ndarray:
        """Return a word predictor's context hash at the start of each word, in the top 48 bits."""
        context = np.zeros(1, np.uint64)
        for lagged in self.earlier_words(word_hashes, order - 1):
            context = _mix_hash(context + lagged)
        return np.broadcast_to(build_context_keys(context + salt, 0), len(word_hashes))


def predictor_salts(predictors: Sequence[Predictor]) -> np.ndarray:
    """Return a hash salt per predictor to keep the predictors' contexts distinct."""
    return _mix_hash(np.arange(len(predictors), dtype=np.uint64) + HASH_MULTIPLIER)


def build_context_keys(contexts: np.ndarray, pairs: np.ndarray | int) -> np.ndarray:
    """Build keys from a 48-bit hash of each context followed by its 16-bit byte pair."""
    return _mix_hash(contexts) >> 16 << 16 | pairs


def gram_keys(ngrams: np.ndarray, order: int, salt: np.uint64) -> np.ndarray:
    """Build a byte predictor's keys from `ByteStream.grams` of the same order."""
    byte, *previous = (ngrams >> 8 * index & 0xFF for index in range(order, -1, -1))
    context = np.zeros_like(ngrams)
    for lagged in previous:
        context = (context + lagged) * HASH_MULTIPLIER
    return build_context_keys(
        context + salt, np.where(previous[0] == END, SPACE, previous[0]) << 8 | byte
    )


def byte_hashes(depths: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return each byte's contribution to its word's hash, given its offset in the word."""
    return _mix_hash(depths.astype(np.uint64) + 1 << 8 | data)


def windows(
    texts: pa.Array, predictors: Sequence[Predictor], limit: int, block_bytes: int
) -> Iterator[tuple[np.ndarray, ByteStream]]:
    """Yield (text indices, stream) tuples with up to about `limit` bytes per stream.

    Short texts are batched together. A long text is split into consecutive block-aligned streams
    that produce the same keys as the unsplit text.
    """
    window_size = max(limit // 4 // block_bytes, 1) * block_bytes
    sizes = pc.binary_length(texts).to_numpy()
    short_indices = np.flatnonzero(sizes <= window_size)
    lookback = max(PATH_BITS, *(predictor.order for predictor in predictors))
    for batch in slices_by_size(sizes[short_indices] + 1, limit):
        yield short_indices[batch], ByteStream.of(texts.take(short_indices[batch]))
    for text_index in np.flatnonzero(sizes > window_size):
        (data, _), history = (
            _modelled_bytes(texts.slice(text_index, 1)),
            WindowHistory(),
        )
        for start in range(0, len(data), window_size):
            window = data[start : start + window_size]
            stream = ByteStream.over(window, np.array([0, len(window)]), history)
            yield np.array([text_index]), stream
            history = stream.history_after(lookback)


def _modelled_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts.cast(pa.string())))
    data, offsets = texts_to_bytes(pc.binary_join_element_wise(trimmed, "", chr(END)))
    is_whitespace = (data == SPACE) | (data - 0x09 <= 0x0D - 0x09)
    data = np.maximum(data, is_whitespace * np.uint8(SPACE))
    data[offsets[1:] - 1], is_whitespace[offsets[1:] - 1] = END, False
    extra_spaces = np.flatnonzero(is_whitespace[1:] & is_whitespace[:-1])
    return np.delete(data, extra_spaces), offsets - extra_spaces.searchsorted(offsets)


def _get_history_value(history: tuple[int, ...], lag: int, default: int) -> int:
    return history[lag] if lag < len(history) else default


def cache_sized_slices(size: int) -> Iterator[slice]:
    """Split `size` values into slices that fit in the CPU cache."""
    return (
        slice(start, start + _CACHE_CHUNK_VALUES)
        for start in range(0, size, _CACHE_CHUNK_VALUES)
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values.copy()
    for chunk in (
        values[chunk_slice] for chunk_slice in cache_sized_slices(len(values))
    ):
        for _ in range(3):
            chunk ^= chunk >> 31
            chunk *= HASH_MULTIPLIER
    return values


def take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[indices]` at half the usual cost. All indices must be in bounds."""
    if indices.dtype == np.intp or len(indices) <= _CACHE_CHUNK_VALUES:
        return table.take(indices, mode="clip")
    # Work in chunks, or NumPy would copy the entire index array to upcast it.
    result = np.empty(indices.shape, table.dtype)
    for chunk in cache_sized_slices(len(indices)):
        table.take(indices[chunk], mode="clip", out=result[chunk])
    return result


class AdaptationState:
    """Online learning state of the mixers and refiners for a batch of texts."""

    def __init__(self, predictors: Sequence[Predictor], texts: int) -> None:
        self.mixer = _Mixer(predictors, texts)
        self.refiner = _Refiner(texts)


def code_lengths(
    stream: ByteStream,
    code: HuffmanCode,
    predictors: Sequence[Predictor],
    log_odds: np.ndarray,
    update_bytes: int,
    learning_rate: float,
    state: AdaptationState | None = None,
    odds_offsets: Sequence[np.ndarray] | None = None,
) -> np.ndarray:
    """Compute each text's code length in bits from the `log_odds` of the stream's distinct keys.

    Texts are processed together, block by block. Each has its own mixer and refiner, which are
    updated on a block only after predicting it. The block size is fixed at `update_bytes`, so the
    model adapts to a change of language or style as quickly at the end of a long text as at the
    start. Pass the same `state` for all windows of a text.

    `log_odds` must be in ascending key order unless `odds_offsets` gives the start offset for each
    predictor and byte.
    """
    sizes = np.diff(stream.bounds)
    odds_offsets = odds_offsets or decision_offsets(stream.keys(predictors), code)
    state = state or AdaptationState(predictors, len(sizes))
    mixer, refiner = state.mixer, state.refiner
    gates = np.minimum(stream.depths, _GATES - 1).astype(np.uint8)
    pairs = stream.pairs()
    nats = np.zeros(len(sizes))
    rate = learning_rate / update_bytes
    for block_start, active_texts in _blocks(sizes, update_bytes):
        block_bytes = np.minimum(sizes[active_texts] - block_start, update_bytes)
        positions = concat_ranges(
            stream.bounds[active_texts] + block_start, block_bytes
        )
        # Sort by weight set so that the bytes of each set and block are contiguous.
        set_ids = np.repeat(
            np.arange(len(active_texts), dtype=np.uint8) * _GATES, block_bytes
        )
        set_ids += take_unchecked(gates, positions)
        positions = take_unchecked(positions, set_ids.argsort(kind="stable"))
        set_bytes = np.bincount(set_ids)
        nonempty_sets = np.flatnonzero(set_bytes)
        text_indices = active_texts[nonempty_sets // _GATES]
        gate_indices = nonempty_sets % _GATES

        outcome_indices, pair_indices, offsets = code.decisions(
            take_unchecked(pairs, positions).astype(np.intp)
        )
        bits = (take_unchecked(code.outcomes, outcome_indices) & 1).astype(np.float32)
        decision_indices = np.arange(len(pair_indices))
        inputs = []
        for starts in odds_offsets:
            odds_indices = take_unchecked(
                take_unchecked(starts, positions) - offsets[:-1], pair_indices
            )
            odds_indices += decision_indices
            inputs.append(take_unchecked(log_odds, odds_indices) * LOG_ODDS_STEP)
        run_offsets = offsets[lengths_to_offsets(set_bytes[nonempty_sets])]
        block_offsets = offsets[lengths_to_offsets(block_bytes)]
        logits, errors = mixer.step(
            inputs, bits, text_indices * _GATES + gate_indices, run_offsets, rate
        )
        error_logits = refiner.step(logits, errors, active_texts, block_offsets) * (
            1 - 2 * bits
        )
        np.add.at(
            nats,
            text_indices,
            np.add.reduceat(
                np.log1p(np.exp(error_logits)), run_offsets[:-1], dtype=float
            ),
        )
    return nats / np.log(2)


def _blocks(sizes: np.ndarray, block_bytes: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's start offset with cache-sized batches of the active text indices."""
    for block_start in range(0, sizes.max(initial=0), block_bytes):
        active_texts = np.flatnonzero(sizes > block_start)
        for start in range(0, len(active_texts), _CACHE_CHUNK_TEXTS):
            yield block_start, active_texts[start : start + _CACHE_CHUNK_TEXTS]


def decision_offsets(keys: np.ndarray, code: HuffmanCode) -> np.ndarray:
    """Return each key's start offset in the flattened decisions of the sorted distinct keys."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    starts = lengths_to_offsets(
        take_unchecked(code.lengths, distinct.astype(np.uint16))
    )
    return take_unchecked(starts, inverse).reshape(keys.shape)


class _Mixer:
    """Logistic regression on the predictors' log odds, with one weight set per text and gate."""

    def __init__(self, predictors: Sequence[Predictor], texts: int) -> None:
        self._weights = np.tile(
            np.float32([predictor.weights for predictor in predictors]), texts
        )

    def step(
        self,
        inputs: list,
        bits: np.ndarray,
        set_ids: np.ndarray,
        run_offsets: np.ndarray,
        rate: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the mixed log odds and errors, then take a gradient step on each run's weights."""
        weights = self._weights[:, set_ids]
        lengths = np.diff(run_offsets)
        logits = sum(
            np.repeat(row, lengths) * odds for row, odds in zip(weights, inputs)
        )
        logits = logits.clip(-16, 16)
        errors = bits - 1 / (1 + np.exp(-logits))
        gradients = np.stack(
            [np.add.reduceat(errors * odds, run_offsets[:-1]) for odds in inputs]
        )
        self._weights[:, set_ids] = weights + (rate * gradients).clip(-0.1, 0.1)
        return logits, errors


class _Refiner:
    """An adaptive probability map that corrects each log-odds bin by its observed bias per text."""

    def __init__(self, texts: int) -> None:
        centres = np.arange(_REFINER_CELLS) - _REFINER_CELLS // 2
        self._variances = 0.25 / np.cosh(centres / 2) ** 2
        self._errors = np.zeros((texts, _REFINER_CELLS))
        # Start each bin with a prior so that the first few errors cannot cause a large correction.
        self._evidence = np.full((texts, _REFINER_CELLS), 200.0)

    def step(
        self,
        logits: np.ndarray,
        errors: np.ndarray,
        texts: np.ndarray,
        block_offsets: np.ndarray,
    ) -> np.ndarray:
        """Compute the refined log odds for each text's block, then accumulate errors per bin."""
        bins = (
            (logits + _REFINER_CELLS / 2).clip(0, _REFINER_CELLS - 1).astype(np.int16)
        )
        bins += np.repeat(
            np.arange(len(texts), dtype=np.int16) * _REFINER_CELLS,
            np.diff(block_offsets),
        )
        bins = bins.astype(np.intp)
        biases = (
            (self._errors[texts] / self._evidence[texts]).clip(-4, 4).astype(np.float32)
        )
        bin_counts = np.bincount(bins, minlength=biases.size).reshape(biases.shape)
        self._errors[texts] += np.bincount(bins, errors, biases.size).reshape(
            biases.shape
        )
        self._evidence[texts] += bin_counts * self._variances
        return logits + take_unchecked(biases.ravel(), bins)
