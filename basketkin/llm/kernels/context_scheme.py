"""Map a text window to context keys and paths, and map their log odds back to its bytes.

A byte predictor has one key per byte. A word predictor has one path per word, and keys only for
the word's tail: the bytes whose binary decisions extend beyond that path.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from basketkin.llm.kernels.context_counts import factorize_sorted, run_start_mask
from basketkin.llm.kernels.context_mixing import (
    END,
    PATH_BITS,
    SPACE,
    HuffmanCode,
    ByteStream,
    Predictor,
    byte_hashes,
    gram_keys,
    build_context_keys,
    decision_offsets,
    take_unchecked,
    predictor_salts,
)
from basketkin.llm.kernels.context_tallies import ContextCounts
from basketkin.llm.kernels.text import lengths_to_offsets, concat_ranges
from basketkin.llm.kernels.word_paths import (
    Paths,
    SplitDepths,
    to_log_odds_of_one,
    with_heads,
)

_CACHE_CHUNK_WORDS = 1 << 12


class _EncodedWords:
    """Huffman-encoded words: path `bits` per word, bit `offsets` per byte, and `tails` indices.

    The `counts_here` mask ensures that a path spanning windows is counted only where it ends.
    """

    def __init__(self, stream: ByteStream, code: HuffmanCode) -> None:
        self.pairs = stream.pairs()
        num_words = len(stream.word_bounds) - 1
        carryover = np.array(
            [SPACE, *stream.history.data[: stream.history.depth][::-1]]
        )
        carryover = carryover[:-1] << 8 | carryover[1:]
        carryover_bounds = lengths_to_offsets(code.lengths[carryover])
        self.bits, self.offsets = np.empty(num_words, np.uint64), np.empty(
            len(self.pairs), np.uint8
        )
        tails = []
        for first_word in range(0, num_words, _CACHE_CHUNK_WORDS):
            bounds = stream.word_bounds[
                first_word : first_word + _CACHE_CHUNK_WORDS + 1
            ]
            chunk = slice(bounds[0], bounds[-1])
            word_starts = bounds[:-1] - bounds[0]
            pairs = self.pairs[chunk].astype(np.intp)
            lengths = take_unchecked(code.lengths, pairs)
            ends = lengths.cumsum()
            starts = ends[word_starts] - lengths[word_starts]
            starts[0] -= carryover_bounds[-1] * (first_word == 0)
            ends -= take_unchecked(starts, stream.words[chunk] - np.intp(first_word))
            self.offsets[chunk] = offsets = np.minimum(ends - lengths, PATH_BITS).view(
                np.uint64
            )
            bits = take_unchecked(code.paths, pairs) >> offsets
            self.bits[first_word : first_word + _CACHE_CHUNK_WORDS] = np.add.reduceat(
                bits, word_starts
            )
            tails.append(np.flatnonzero(ends > PATH_BITS) + chunk.start)
        self.tails = np.concatenate(tails)
        carryover_offsets = np.minimum(carryover_bounds[:-1], PATH_BITS).view(np.uint64)
        self.bits[0] += (code.paths[carryover] >> carryover_offsets).sum()
        self.counts_here = np.ones(num_words, bool)
        self.counts_here[-1] = stream.data[-1] in (SPACE, END) or ends[-1] >= PATH_BITS
        self.counts_here[0] &= carryover_bounds[-1] < PATH_BITS


class ContextScheme:
    """Counts and locates predictor contexts, with results equivalent to `ByteStream.keys`."""

    def __init__(
        self, code: HuffmanCode, predictors: Sequence[Predictor], splits: SplitDepths
    ) -> None:
        self.code = code
        self._predictors = predictors
        self._splits = splits
        self._gram_order = max(
            (p.order for p in predictors if _has_grams(p)), default=0
        )

    def count(self, stream: ByteStream) -> ContextCounts:
        """Return the sorted, distinct keys and paths that a window needs, with their counts."""
        grams, gram_counts = np.unique(
            stream.grams(self._gram_order), return_counts=True
        )
        encoded = _EncodedWords(stream, self.code)
        keys, paths = self._contexts(stream, encoded, grams)
        weights = [
            (
                np.add.reduceat(
                    gram_counts,
                    np.flatnonzero(run_start_mask(self._shortened(grams, predictor))),
                )
                if _has_grams(predictor)
                else np.ones(len(predictor_keys), np.int64)
            )
            for predictor, predictor_keys in zip(self._predictors, keys)
        ]
        keys, key_ids = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(key_ids, np.concatenate(weights)).astype(np.int64)
        skipped = np.resize(~encoded.counts_here, len(paths))
        return ContextCounts(keys, counts, *with_heads(*paths.counted(skipped)))

    def locate(
        self, stream: ByteStream, key_odds: np.ndarray, path_odds: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Convert the responses for a window's `count` to log odds and slots for `code_lengths`."""
        grams, gram_ids = factorize_sorted(stream.grams(self._gram_order))
        encoded = _EncodedWords(stream, self.code)
        keys, paths = self._contexts(stream, encoded, grams)
        paths, path_ids = paths.distinct()
        log_odds = np.concatenate(
            [key_odds, to_log_odds_of_one(paths, path_odds).ravel()]
        )
        index_dtype = np.int32 if len(log_odds) < 1 << 31 else np.int64
        key_starts = decision_offsets(np.concatenate(keys), self.code).astype(
            index_dtype
        )
        key_starts = np.split(key_starts, np.cumsum([len(part) for part in keys]))
        path_starts = (len(key_odds) + path_ids * PATH_BITS).astype(index_dtype)
        path_starts = iter(path_starts.reshape(-1, len(encoded.bits)))
        slots = []
        for predictor, starts in zip(self._predictors, key_starts):
            if predictor.unit == "word":
                tails = encoded.tails
                byte_slots = take_unchecked(next(path_starts), stream.words)
                byte_slots += encoded.offsets
                # Where a tail overlaps the path, only the path has complete decision counts.
                overlap = PATH_BITS - encoded.offsets[tails]
                log_odds[concat_ranges(starts, overlap)] = log_odds[
                    concat_ranges(byte_slots[tails], overlap)
                ]
                byte_slots[tails], starts = starts, byte_slots
            elif _has_grams(predictor):
                starts = starts[
                    run_start_mask(self._shortened(grams, predictor)).cumsum() - 1
                ]
                starts = take_unchecked(starts, gram_ids)
            slots.append(starts)
        return log_odds, slots

    def spell_out(self, context_counts: ContextCounts) -> ContextCounts:
        """Expand paths into one key per byte, returning equivalent counts without paths."""
        code = self.code
        keys = [context_counts.keys]
        all_counts = [context_counts.counts]
        leaves = np.arange(1 << 16, dtype=np.uint64) >> 8 << PATH_BITS | code.paths
        order = leaves.argsort()
        is_word = ~context_counts.paths.in_head()
        paths, counts = (
            context_counts.paths[is_word].unsplit(),
            context_counts.path_counts[is_word],
        )
        contexts, undecoded = paths.roots, np.uint64(SPACE << PATH_BITS) | paths.bits
        bits_left = np.full(len(paths), PATH_BITS)
        for depth in np.arange(PATH_BITS)[:, None]:
            pairs = order[leaves.searchsorted(undecoded, "right", order) - 1].astype(
                np.uint64
            )
            byte, lengths = pairs & 0xFF, code.lengths[pairs]
            bits_left = bits_left - lengths
            keys.append(build_context_keys(contexts, pairs)[bits_left >= 0])
            all_counts.append(counts[bits_left >= 0])
            contexts = contexts + byte_hashes(depth, byte)
            undecoded = (
                byte << PATH_BITS
                | undecoded << lengths.view(np.uint64) & (1 << PATH_BITS) - 1
            )
            active = (bits_left > 0) & (byte != SPACE) & (byte != END)
            contexts, undecoded, bits_left, counts = (
                x[active] for x in (contexts, undecoded, bits_left, counts)
            )
        expanded = np.concatenate(keys), np.concatenate(all_counts)
        return ContextCounts(*expanded, Paths.joined([]), np.int64([])).merged()

    def _contexts(
        self, stream: ByteStream, encoded: _EncodedWords, grams: np.ndarray
    ) -> tuple[list[np.ndarray], Paths]:
        """Build each predictor's keys (for tails, distinct n-grams or all bytes) and word paths."""
        keys, paths, tails = [], [], encoded.tails
        prefixes, words = stream.word_hashes(tails)
        prev_word_depths = self._splits.after(*stream.earlier_words(words, 1))
        for predictor, salt in zip(self._predictors, predictor_salts(self._predictors)):
            if predictor.unit == "word":
                roots = stream.roots(words, predictor.order, salt)
                keys.append(
                    build_context_keys(
                        roots[stream.words[tails]] + prefixes, encoded.pairs[tails]
                    )
                )
                depths = (
                    prev_word_depths if predictor.order > 1 else self._splits.overall
                )
                paths.append(Paths(roots, encoded.bits).split(depths))
            elif _has_grams(predictor):
                truncated = self._shortened(grams, predictor)
                keys.append(
                    gram_keys(
                        truncated[run_start_mask(truncated)], predictor.order, salt
                    )
                )
            else:
                keys.append(
                    build_context_keys(
                        stream.after_bytes(predictor.order) + salt, encoded.pairs
                    )
                )
        return keys, Paths.joined(paths)

    def _shortened(self, grams: np.ndarray, predictor: Predictor) -> np.ndarray:
        return grams >> 8 * (self._gram_order - predictor.order)


def _has_grams(predictor: Predictor) -> bool:
    """Check if a byte and its context fit in one integer, so only distinct n-grams are hashed."""
    return predictor.unit != "word" and 1 <= predictor.order <= 7
