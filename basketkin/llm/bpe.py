"""Distributed BPE encoding by tree concatenation, and BPE decoding.

Long texts are recursively split at the midpoint, regardless of token boundaries, and the leaves are
encoded in parallel. Adjacent pieces are then merged pairwise by re-encoding a growing window around
each boundary until it matches both sides. A short text is a single leaf and needs no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from basketkin.kernels.batches import rebatch_by_key
from basketkin.llm.frames import broadcast, map_texts, with_row_ids, text_or_empty
from basketkin.llm.kernels.bpe import ByteLevelCodec
from basketkin.llm.kernels.text import lengths_to_offsets, unflatten_lists

# Larger chunks have a higher share of repeated words, which are encoded only once.
ENCODING_CHUNK_BYTES = 6 << 20
_OUTPUT_TYPES = {"ids": "array<int>", "packed": "binary", "decoded": "string"}


def load_tokenizer(path: str | None = None) -> ByteLevelCodec:
    """Read a byte-level BPE file, by default `byte_bpe_50k.json` in the folder TOKENIZER_DIR.

    The tokenizer is sent to the executors, so they do not need the file.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return ByteLevelCodec(file.read_text(encoding="utf-8"))


def encode_texts(
    docs: DataFrame,
    codec: ByteLevelCodec,
    forms: Sequence[str] = ("ids",),
    leaf_chars: int = 1 << 15,
) -> DataFrame:
    """Return each row's `doc_id` and tokenized `text`, identical to encoding the text unsplit.

    `forms` selects the output columns: `ids` (an array of token IDs), `packed` (little-endian
    uint32 bytes, as read by trainers) or `decoded` (the decoded text, to verify the round trip).

    Special tokens are not added, but any that appear literally in a text map to their IDs. Empty
    text yields no IDs. `leaf_chars` caps the length of each leaf and affects only performance.
    """
    output_ddl = ", ".join(f"{form} {_OUTPUT_TYPES[form]}" for form in forms)
    broadcast_codec = broadcast(docs, codec)

    def format_outputs(ids: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        sequences = [ids[start:end] for start, end in pairwise(offsets)]
        formatters = {
            "ids": lambda: unflatten_lists(ids, offsets),
            "packed": lambda: [seq.astype("<u4").tobytes() for seq in sequences],
            "decoded": lambda: [
                broadcast_codec.value.decode(seq).encode() for seq in sequences
            ],
        }
        return [formatters[form]() for form in forms]

    def encode_short_texts(texts: pa.Array) -> list[pa.Array]:
        return format_outputs(*broadcast_codec.value.encode(texts))

    def encode_leaves(texts: pa.Array) -> list[pa.Array]:
        return [unflatten_lists(*broadcast_codec.value.encode(texts))]

    def split_into_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                leaves = [batch["text"][row_index].as_py()]
                while len(leaves[-1]) > leaf_chars:
                    halves = (
                        (text[: len(text) // 2], text[len(text) // 2 :])
                        for text in leaves
                    )
                    leaves = [half for pair in halves for half in pair]
                keys = batch.select(["doc_id", "row"]).take([row_index] * len(leaves))
                yield keys.append_column("leaf", np.arange(len(leaves))).append_column(
                    "text", pa.array(leaves, batch["text"].type)
                )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, []):
            trees = (
                [leaf.values.to_numpy() for leaf in tree.values]
                for tree in batch["leaves"]
            )
            ids = [broadcast_codec.value.concatenate(leaves) for leaves in trees]
            columns = format_outputs(
                np.concatenate(ids), lengths_to_offsets([len(seq) for seq in ids])
            )
            yield pa.record_batch([batch["doc_id"], *columns], schema=arrow_schema)

    texts = docs.select("doc_id", text_or_empty())
    is_long = F.octet_length("text") > leaf_chars
    encoded_short = map_texts(
        texts.where(~is_long), encode_short_texts, output_ddl, ENCODING_CHUNK_BYTES
    )
    arrow_schema = to_arrow_schema(encoded_short.schema)
    long_texts = with_row_ids(texts.where(is_long))
    leaf_schema = long_texts.select(
        "doc_id", "row", F.col("row").alias("leaf"), "text"
    ).schema
    leaves = long_texts.mapInArrow(split_into_leaves, leaf_schema).hint(
        "rebalance", "row", "leaf"
    )
    # Each group holds a single text, so it is no larger than its output row.
    trees = (
        map_texts(leaves, encode_leaves, "ids array<int>", ENCODING_CHUNK_BYTES)
        .groupBy("doc_id", "row")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf", "ids")))["ids"].alias("leaves")
        )
    )
    return encoded_short.unionByName(
        trees.mapInArrow(merge_leaves, encoded_short.schema)
    )


def decode_ids(ids: Column | str, codec: ByteLevelCodec) -> Column:
    """Decode an array of token IDs to text, including special tokens.

    A null array gives an empty string, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        rows = (
            row.values.drop_null().to_numpy() if row.is_valid else None
            for row in id_lists
        )
        return pa.array(
            ("" if row is None else codec.decode(row) for row in rows), pa.string()
        )

    return decode(ids)
