from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketkin.llm import spelling
from basketkin.llm.kernels.edits import find_single_edit_matches
from tests.llm import naive
from tests.llm.support import EDGE_CASE_DOCS, documents, with_conflicting_columns
from tests.support import rows_of, table

WORD_COUNT_SCHEMA = "word string, n long"


@st.composite
def tiles(draw) -> dict:
    length = draw(st.integers(1, 5))
    words = st.lists(
        st.text("ab😀", min_size=max(length - 1, 1), max_size=length), min_size=1
    )
    start = draw(st.integers(0, length - 1))
    window = {
        "length": length,
        "start": start,
        "end": draw(st.integers(start + 1, length)),
    }
    return window | {"rows": draw(words), "columns": draw(words)}


@settings(deadline=None, database=None)
@given(st.lists(tiles(), min_size=1))
def test_finds_single_edits_starting_in_tile_window(batch):
    def find_matches(word: str, tile: dict) -> list[str]:
        to_start = slice(tile["start"])
        to_end = slice(tile["end"])
        return [
            candidate
            for candidate in tile["columns"]
            if naive.one_edit_apart(word, candidate)
            and max(len(word), len(candidate)) == tile["length"]
            if word[to_start] == candidate[to_start]
            and word[to_end] != candidate[to_end]
        ]

    expected = [find_matches(word, tile) for tile in batch for word in tile["rows"]]
    candidates = [word for tile in batch for word in tile["columns"]]
    counts, first_indices = find_single_edit_matches(pa.RecordBatch.from_pylist(batch))
    assert counts.tolist() == list(map(len, expected))
    assert [candidates[i] for i in first_indices[counts > 0]] == [
        matches[0] for matches in expected if matches
    ]


@pytest.mark.parametrize("strip_chars", [8192, 12])
def test_groups_match_all_pairs_comparison(spark, strip_chars):
    rng = random.Random(0)
    random_words = (
        "".join(rng.choices("aé😀ｚ", [6, 3, 1, 1], k=1 + n % 11)) for n in range(700)
    )
    counts = {word: rng.choice([1, 2, 10, 20, 100, 1000]) for word in random_words}
    words_df = table(spark, counts.items(), WORD_COUNT_SCHEMA)
    actual = spelling.group_spellings(words_df, strip_chars=strip_chars)
    assert rows_of(actual) == naive.spelling_variants(counts)


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"b" * step + "a" * (12 - step): 2 * 10**step for step in range(12)}
    actual = rows_of(
        spelling.group_spellings(table(spark, counts.items(), WORD_COUNT_SCHEMA))
    )
    assert actual == naive.spelling_variants(counts)
    assert {row[2] for row in actual} == {"b" * 11 + "a"}


def test_skewed_block_is_split_into_bounded_tiles(spark):
    skewed_rows = [(f"{i:04d}-same-ending", 2) for i in range(3000)]
    tiles_df = spelling._build_tiles(
        table(spark, skewed_rows, WORD_COUNT_SCHEMA), strip_chars=8192
    )
    max_rows, max_columns = tiles_df.selectExpr(
        "max(size(rows))", "max(size(columns))"
    ).first()
    assert 400 < max_rows == max_columns < 600


def test_edge_case_words_and_groups_match_reference_implementation(spark, nothing):
    long_word = "ab" * 100_000
    texts = [
        f"{long_word} " * 20,
        f"{long_word[1:]}," * 2,
        "SPELLING×À spelling×À spelling×à-" * 2,
    ]
    rows = [
        *EDGE_CASE_DOCS[:-1],
        (5, EDGE_CASE_DOCS[-1][1][:30_000]),
        *[(None, text) for text in texts],
    ]
    text = " ".join(row[1] or "" for row in rows).encode().lower().decode()
    raw_counts = Counter(re.findall("[a-zÀ-ÿ]+", text))
    counts = {word: n for word, n in raw_counts.items() if len(word) >= 7 and n >= 2}
    words_df = spelling.count_words(
        spelling.extract_words(with_conflicting_columns(documents(spark, rows)), 7)
    )
    invalid_df = table(
        spark,
        [(None, 5), ("", 5), ("uncounted", None), ("unused", 0)],
        WORD_COUNT_SCHEMA,
    )
    input_df = words_df.union(invalid_df).selectExpr(
        "*", "1 AS form", "1 AS root", "1 AS length"
    )
    assert rows_of(spelling.group_spellings(input_df)) == naive.spelling_variants(
        counts
    )
    empty_df = spelling.count_words(spelling.extract_words(nothing))
    assert rows_of(spelling.group_spellings(empty_df)) == []
    with pytest.raises(ValueError):
        spelling.group_spellings(empty_df, ratio=1)
