from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketkin.llm.kernels.retrieval import (
    Bm25,
    TopKHeaps,
    InvertedIndex,
    extract_terms,
)
from basketkin.llm.kernels.text import unflatten_lists, flatten_lists
from basketkin.llm.lexical_search import search_documents
from tests.llm import naive
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import rows_of, table

ITEM_SCHEMA = "item_id long, text string"
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.text() | st.text("aZ09/:@[`{\x7f\x80É \x00"), min_size=1))
def test_extract_terms_matches_reference_regex(texts):
    assert unflatten_lists(*extract_terms(pa.array(texts))).to_pylist() == list(
        map(naive.terms, texts)
    )


@no_deadline
@given(
    st.lists(
        st.tuples(st.none() | st.integers(-3, 9), st.integers(0, 3), st.integers(0, 3))
    ),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_top_k_heaps_match_full_sort(candidates, k, batch_size):
    heaps = TopKHeaps(2, k)
    for start in range(0, len(candidates), batch_size):
        ids, *scores = zip(*candidates[start : start + batch_size])
        heaps.offer(pa.array(ids, pa.int64()), np.array(scores).T)
    top_k = (
        naive.top_k_by_score([(row[0], row[1 + item]) for row in candidates], k)
        for item in (0, 1)
    )
    expected = [
        (item, *entry) for item, entries in enumerate(top_k) for entry in entries
    ]
    assert sort_rows(heaps.entries()) == sort_rows(expected)


def test_scores_are_independent_of_batch_size(monkeypatch):
    index = InvertedIndex(pa.array([random_prose(30, seed) for seed in range(5)]))
    _, terms, counts = index.count_terms(
        pa.array([random_prose(seed, seed) for seed in range(40)])
    )
    (terms, offsets), weights = flatten_lists(terms), counts.flatten().to_numpy()
    ((_, expected),) = index.scores(terms.to_numpy(), weights, offsets)
    monkeypatch.setattr("basketkin.llm.kernels.retrieval._STEPS_AT_ONCE", 50)
    batches = [scores for _, scores in index.scores(terms.to_numpy(), weights, offsets)]
    assert len(batches) > 10 and np.array_equal(np.vstack(batches), expected)


def test_length_norms_are_exact_for_large_corpus():
    assert Bm25().norms(
        np.array([10**8]), documents=10**11, terms=5 * 10**13
    ) == [15_000_025]


def test_edge_case_rankings_match_reference_search(spark):
    rows = [*EDGE_CASE_DOCS, *[(doc_id, "word word") for doc_id in (9, None, 8, 7)]]
    items = [
        (1, "WORD, word; É"),
        (1, "WORD, word; É"),
        (1, random_prose(9, 3)),
        (None, random_prose(5000, 1)),
    ]
    items += [(2, None), (3, " ... "), (4, "unheard"), (5, "😀 é")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    items_df = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    assert rows_of(search_documents(docs_df, items_df, k=4)) == sort_rows(
        naive.search(rows, items, 4)
    )


def test_rankings_match_reference_with_many_blocks_partitions_and_duplicates(spark):
    rows = [
        (doc_id, random_prose(40, max(doc_id, 100)))
        for doc_id in random.Random(0).sample(range(300), 300)
    ]
    items = [(item_id, random_prose(12, 95 + item_id)) for item_id in range(12)]
    docs_df = documents(spark, rows).repartition(7)
    items_df = table(spark, items, ITEM_SCHEMA)
    result_df = search_documents(docs_df, items_df, bm25=Bm25(12, 50), block_bytes=600)
    assert rows_of(result_df) == sort_rows(naive.search(rows, items, 10, 12, 50))


def test_returns_empty_result_without_items_documents_or_terms(spark, nothing):
    one_item_df = table(spark, [(1, "word")], ITEM_SCHEMA)
    no_items_df = table(spark, [], ITEM_SCHEMA)
    no_terms_df = documents(spark, [(1, None), (2, "?")])
    for docs_df, items_df in (
        (nothing, one_item_df),
        (no_terms_df, no_items_df),
        (no_terms_df, one_item_df.replace("word", "!")),
    ):
        result_df = search_documents(docs_df, items_df)
        assert (result_df.columns, rows_of(result_df)) == (
            ["item_id", "rank", "doc_id", "score"],
            [],
        )
    with pytest.raises(ValueError):
        search_documents(no_terms_df, one_item_df, k=0)
