from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketkin.llm.kernels.spans import CROSSING_RULES
from basketkin.llm.token_counts import count_section_tokens, outline_sections
from tests.llm.support import EDGE_CASE_DOCS, documents, sort_rows, random_prose
from tests.support import get_physical_plan, rows_of, table

DOCUMENT_FIELDS_SCHEMA = (
    "doc_id long, text string, fields array<struct<label: string, a: long, b: long>>"
)


@pytest.mark.parametrize(
    "rule, expected",
    [
        ("first", (2, 0)),
        ("middle", (1, 1)),
        ("last", (1, 1)),
        ("proportion", (4 / 3, 2 / 3)),
    ],
)
def test_boundary_crossing_token_is_assigned_by_rule(spark, codec, rule, expected):
    docs = table(
        spark, [(1, "hello world", [("a", 0, 7), ("b", 7, 11)])], DOCUMENT_FIELDS_SCHEMA
    )
    actual = rows_of(count_section_tokens(docs, F.col("fields"), codec, rule))
    assert [row[5] for row in actual] == pytest.approx(expected)
    assert [row[6:] for row in actual] == [(1, 2), (1, 2)]


def test_counts_match_tokenizer_character_offsets(spark, codec, tokenizer):
    text = f"😀漢 {random_prose(80)} 😀"
    fields = [("part", start, start + 13) for start in range(0, len(text), 7)]
    docs = table(spark, [(1, text, fields)], DOCUMENT_FIELDS_SCHEMA)
    token_starts = [start for start, _ in tokenizer.encode(text).offsets]
    actual = [
        row[5] for row in rows_of(count_section_tokens(docs, F.col("fields"), codec))
    ]
    assert actual == [
        sum(a <= start < b for start in token_starts) for _, a, b in fields
    ]


def test_invalid_bounds_are_clamped_and_missing_sections_use_defaults(spark, codec):
    fields = [("open", None, None), ("beyond", -5, 99), ("backwards", 8, 2), None]
    docs = table(
        spark,
        [(1, "hello world", fields), (2, "hi", None), (3, None, [])],
        DOCUMENT_FIELDS_SCHEMA,
    )
    assert rows_of(count_section_tokens(docs, F.col("fields"), codec)) == [
        (1, 0, "open", 0, 11, 2, 0, 2),
        (1, 1, "beyond", 0, 11, 2, 0, 2),
        (1, 2, "backwards", 8, 8, 0, 0, 2),
        (1, 3, None, 0, 11, 2, 0, 2),
        (2, 0, None, 0, 2, 1, 0, 1),
        (3, 0, None, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_outline_section_counts_sum_to_document_total(awkward, codec, tokenizer, rule):
    rows = count_section_tokens(awkward, outline_sections(), codec, rule).collect()
    outlines = [rows[start : start + 4] for start in range(0, len(rows), 4)]
    actual = [
        (outline[0].doc_id, round(sum(row.n_tokens for row in outline), 6))
        for outline in outlines
    ]
    expected = [(row[0], len(tokenizer.encode(row[1] or ""))) for row in EDGE_CASE_DOCS]
    assert sort_rows(actual) == sort_rows(expected)


def test_outline_splits_on_sentences_and_lines_without_shuffle(spark, nothing, codec):
    text = "One. Two.\nThree\nFour\nFive"
    counts = count_section_tokens(
        documents(spark, [(1, text)]), outline_sections(), codec
    )
    sections = [text[start:end] for start, end in rows_of(counts, "start", "end")]
    assert sections == ["One. ", "Two.\n", "Three\nFour\n", "Five"]
    assert "Exchange" not in get_physical_plan(counts)
    assert rows_of(count_section_tokens(nothing, outline_sections(), codec)) == []
