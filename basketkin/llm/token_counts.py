"""Count tokens per field or section using token offset mappings.

Encoding sections separately gives incorrect counts because tokens can cross section boundaries.
Instead, each document is encoded once and its token spans are interval-joined to its sections. Both
are in the same row and the spans are sorted, so the join is a binary search with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketkin.llm.bpe import ENCODING_CHUNK_BYTES
from basketkin.llm.frames import broadcast, text_or_empty
from basketkin.llm.kernels.bpe import ByteLevelCodec
from basketkin.llm.kernels.spans import (
    CROSSING_RULES,
    assign_tokens_to_spans,
    byte_positions,
)
from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    rebatch_by_size,
    owners,
    flatten_lists,
)

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "section_no long, name string, start long, end long, n_tokens double, n_crossing long, "
    "doc_tokens long"
)


def count_section_tokens(
    docs: DataFrame, sections: Column, codec: ByteLevelCodec, rule: str = "first"
) -> DataFrame:
    """Return one row per section of each document's `text`, with its token count.

    `sections` is an array of (name, start, end) in code points, end exclusive. Depending on `rule`,
    a token that crosses a boundary is assigned to the section containing its "first", "middle" or
    "last" byte, or is split in "proportion" to its bytes. Under every rule, counts for sections
    that partition a text sum to its `doc_tokens`. `n_crossing` counts the tokens that lie only
    partly inside a section.

    Sections may overlap or leave gaps, and are clipped to the text. Null bounds default to the
    start or end of the text, and a section that ends before it starts is empty. A row without
    sections gets a single unnamed section covering its whole text.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"The rule must be one of {', '.join(CROSSING_RULES)}.")
    fallback = F.array(F.struct(F.lit(None), F.lit(None), F.lit(None))).cast(
        _SECTIONS_TYPE
    )
    rows = docs.select(
        "doc_id", text_or_empty(), sections.cast(_SECTIONS_TYPE).alias("sections")
    )
    provided = F.when(F.size("sections") > 0, F.col("sections"))
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(_COUNTS_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    codec_bc = broadcast(docs, codec)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", ENCODING_CHUNK_BYTES // 2):
            ids, token_bounds = codec_bc.value.encode(chunk["text"])
            spans, section_bounds = flatten_lists(chunk["sections"])
            (names, starts, ends), row_idx = spans.flatten(), owners(section_bounds)
            starts = starts.fill_null(0).to_numpy()
            ends = np.maximum(ends.fill_null(np.iinfo(np.int64).max).to_numpy(), starts)
            char_offsets, byte_offsets = byte_positions(
                chunk["text"], row_idx, np.stack([starts, ends])
            )
            counts = assign_tokens_to_spans(
                lengths_to_offsets(codec_bc.value.token_bytes[ids]), *byte_offsets, rule
            )
            section_idx = np.arange(len(row_idx)) - section_bounds[row_idx]
            columns = [
                chunk["doc_id"].take(row_idx),
                section_idx,
                names,
                *char_offsets,
                *counts,
            ]
            yield pa.record_batch(
                [*columns, np.diff(token_bounds)[row_idx]], schema=arrow_schema
            )

    return rows.withColumn("sections", F.coalesce(provided, fallback)).mapInArrow(
        count_tokens, schema
    )


def outline_sections() -> Column:
    """Split `text` into its `opening` sentence, the rest of the `lead` line, a `body` and a `tail`.

    The tail is the last line of a multiline text. Missing sections are empty.
    """
    text = text_or_empty()
    first_line = F.substring_index(text, "\n", 1)
    length = F.length(text)
    lead_end = F.least(F.length(first_line) + 1, length)
    opening_end = F.least(F.length(F.split(first_line, r"[.!?] ", 2)[0]) + 2, lead_end)
    tail_start = F.greatest(
        length - F.length(F.substring_index(text, "\n", -1)), lead_end
    )
    bounds = [F.lit(0), opening_end, lead_end, tail_start, length]
    return F.array(
        *(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
            for name, start, end in zip(
                ("opening", "lead", "body", "tail"), bounds, bounds[1:]
            )
        )
    )
