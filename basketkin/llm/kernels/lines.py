"""Per-line feature extraction for the line classification model."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from basketkin.llm.kernels.text import (
    texts_to_bytes,
    owners,
    flatten_lists,
    split_words,
)

# Each feature is discretized to a level: the number of bin edges at or below its value.
_SHARE_BINS = (0.005, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.8)
_LINE_LENGTH_BINS = (1, 4, 8, 16, 32, 64, 128, 256, 512, 1024)
_WORD_LENGTH_BINS = (2, 3, 4, 5, 6, 7, 8, 10, 14, 20)
_BOOLEAN_BINS = (1,)
# Character classes: uppercase letters, digits, whitespace, prose punctuation, other symbols, and
# the UTF-8 lead bytes of non-ASCII characters.
_CHAR_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:!?'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)
_CHAR_CLASS_BY_BYTE = bytes(
    sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if byte in chars)
    for byte in range(256)
)

NUM_FEATURES = len(_CHAR_CLASSES) + 8
NUM_LEVELS = len(_SHARE_BINS) + 1
WORD_BUCKETS = 1 << 15


@dataclass(frozen=True)
class LineFeatures:
    """Features for all lines in a batch of texts; `chains` holds each text's line offsets.

    Each line has one row in `levels` and its distinct words hashed in `words`, delimited by
    `word_bounds`.
    """

    chains: np.ndarray
    levels: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> tuple[LineFeatures, np.ndarray]:
    """Split texts on line feeds and return each line's features and length in code points.

    An empty text counts as one line.
    """
    lines, line_offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(lines).to_numpy()
    words, offsets = split_words(pc.ascii_lower(lines))
    encoded = words.dictionary_encode()
    line_ids = owners(offsets)
    word_counts = np.diff(offsets)
    word_ids = encoded.indices.to_numpy()
    line_word_keys = line_ids << 32 | word_ids
    distinct_keys = np.sort(line_word_keys)
    distinct_keys = distinct_keys[np.diff(distinct_keys, prepend=-1) > 0]
    distinct_offsets = (distinct_keys >> 32).searchsorted(np.arange(len(offsets)))

    def bucketize_word_share(mask: np.ndarray) -> np.ndarray:
        return _bucketize(
            np.bincount(line_ids[mask], minlength=len(lines)),
            _SHARE_BINS,
            per=word_counts,
        )

    features = [
        *(
            _bucketize(counts, _SHARE_BINS, per=lengths)
            for counts in _count_char_classes(lines)
        ),
        _bucketize(lengths, _LINE_LENGTH_BINS),
        _bucketize(lengths, _WORD_LENGTH_BINS, per=word_counts),
        _bucketize(
            word_counts - np.diff(distinct_offsets), _SHARE_BINS, per=word_counts
        ),
        bucketize_word_share(np.diff(line_word_keys, prepend=-1) == 0),
        bucketize_word_share(_matches(encoded.dictionary, r"^\PL*$")[word_ids]),
        _bucketize(_matches(lines, r"^\s*\p{Lu}"), _BOOLEAN_BINS),
        _bucketize(_matches(lines, r"""[.!?]["')]?\s*$"""), _BOOLEAN_BINS),
        _bucketize(_is_duplicate_line(lines, line_offsets), _BOOLEAN_BINS),
    ]
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    buckets = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64) % WORD_BUCKETS
    hashed_words = buckets.astype(np.int16)[distinct_keys.astype(np.int32)]
    return (
        LineFeatures(
            line_offsets, np.stack(features, axis=1), hashed_words, distinct_offsets
        ),
        lengths,
    )


def _bucketize(
    values: np.ndarray, bin_edges: tuple, per: np.ndarray | int = 1
) -> np.ndarray:
    return np.searchsorted(bin_edges, values / np.maximum(per, 1), "right").astype(
        np.int8
    )


def _count_char_classes(lines: pa.Array) -> np.ndarray:
    data, offsets = texts_to_bytes(lines)
    classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_BY_BYTE), np.uint8)
    width = len(_CHAR_CLASSES) + 1
    counts = np.bincount(
        owners(offsets) * width + classes, minlength=len(lines) * width
    )
    return counts.reshape(-1, width).T[1:]


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _is_duplicate_line(lines: pa.Array, line_offsets: np.ndarray) -> np.ndarray:
    text_line_keys = (
        owners(line_offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(text_line_keys, return_index=True)[1]] = False
    return is_duplicate
