"""Batched byte-level BPE encoding, with exact merging of separately encoded chunks."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    texts_to_bytes,
    unflatten_lists,
    bytes_to_texts,
)

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECES_PER_CALL = 512


class ByteLevelCodec:
    """A byte-level BPE tokenizer built from a `tokenizers` JSON definition.

    Tokens reproduce the text byte for byte, so offsets can be derived from token lengths. Lookup
    tables are built lazily to save memory in a process that only sends the codec to tasks.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_byte_level_config(config)
        self._definition = definition
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # Upper bound on the bytes of context that affect whether the tokenizer splits at a position.
        self._margin = 32 + max(map(len, self._added.values()), default=0)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> pa.Array:
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable, 0x100))
        vocabulary = self._tokenizer.get_vocab()
        bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            bytes_by_id[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for token_id, content in self._added.items():
            bytes_by_id[token_id] = content
        return pa.array(bytes_by_id, pa.large_binary())

    @cached_property
    def _starts_character(self) -> np.ndarray:
        return np.array(
            [
                not b"\x80" <= token[:1] < b"\xc0"
                for token in self._spellings.to_pylist()
            ]
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        return np.diff(texts_to_bytes(self._spellings)[1]).astype(np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets, encoding each distinct word once."""
        data, offsets = texts_to_bytes(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        pieces = bytes_to_texts(data, split_offsets).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        token_offsets = encoded.offsets.to_numpy()[split_offsets.searchsorted(offsets)]
        return encoded.flatten().to_numpy(), token_offsets.astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        return (
            texts_to_bytes(self._spellings.take(valid_ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token IDs of consecutive chunks pairwise into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a growing window around the chunk boundary until both its ends are unchanged.

        A sequence is a valid BPE encoding if and only if every adjacent token pair is. Once the
        window matches the old tokens far enough from the boundary, those outside it remain valid.
        """
        ids = np.concatenate([left, right])
        radius = 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            end = min(len(left) + radius, len(ids))
            while start > 0 and not self._starts_character[ids[start]]:
                start -= 1
            while end < len(ids) and not self._starts_character[ids[end]]:
                end += 1
            old_ids, margin = ids[start:end], self._margin
            new_ids = self.encode(pa.array([self.decode(old_ids)]))[0]
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(ids) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[end:]])
            radius *= 2

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return token IDs per piece. Adjacent pieces that no token can span are encoded together."""
        # Disable tokenizer threads because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = texts_to_bytes(pieces)
        batch_offsets = np.append(offsets[::_PIECES_PER_CALL], len(data))
        split_offsets = np.union1d(
            batch_offsets, offsets[~_word_boundary_mask(data)[offsets]]
        )
        runs = bytes_to_texts(data, split_offsets)
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode(
                [runs[start:end].to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            for start, end in pairwise(split_offsets.searchsorted(batch_offsets))
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), np.int32
        )
        return unflatten_lists(
            ids, lengths_to_offsets(self.token_bytes[ids]).searchsorted(offsets)
        )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the offsets where whitespace follows a visible character, which no token can span."""
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # There are no whitespace characters from U+00C0 to U+07FF.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    return is_boundary


def _validate_byte_level_config(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_plain = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and token["content"].split() == [token["content"]]
        for token in config["added_tokens"]
    )
    if not (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type", "BPE") == "BPE"
        and not (model.get("dropout") or config["normalizer"])
        and added_tokens_are_plain
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that leaves its text unchanged."
        )
