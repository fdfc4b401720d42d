from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from basketkin.llm.kernels.curves import CandidateBlock, hilbert_keys
from basketkin.llm.neighbours import CurveSettings, nearest_neighbours
from tests.llm import naive
from tests.llm.support import with_conflicting_columns
from tests.support import rows_of, table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_reach_target_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 24))
    points = centroids[rng.integers(40, size=3000)] + rng.normal(0, 0.2, (3000, 24))
    points *= rng.uniform(0.9, 1, (3000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    settings = CurveSettings(curves=6, sample_queries=50, block_rows=64)
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
    )
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in rows_of(result.neighbours)
    }
    query_ids = range(0, 3000, 20)
    expected = {
        (q, vec_id): score
        for q in query_ids
        for vec_id, score in naive.top_products(vectors, q, 10)
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-14) for pair in hits
    )
    assert result.recall >= settings.target_recall and result.window < 100
    assert result.comparisons < 0.1 * len(query_ids) * len(vectors)


def test_unclustered_vectors_need_fewer_comparisons_than_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(2000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    query_ids = range(0, 2000, 10)
    few_blocks, many_blocks = (
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, settings
        )
        for settings in (
            CurveSettings(sample_queries=30, block_rows=n) for n in (4096, 25)
        )
    )
    actual = rows_of(few_blocks.neighbours)
    expected = {
        (q, vec_id)
        for q in query_ids
        for vec_id, _ in naive.top_products(vectors, q, 10)
    }
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    assert (
        few_blocks.comparisons
        == many_blocks.comparisons
        < 0.9 * len(query_ids) * len(vectors)
    )
    assert rows_of(many_blocks.neighbours) == actual


def test_deduplicates_candidates_across_query_windows():
    rng, size = np.random.default_rng(2), 60
    vectors = rng.integers(-2, 3, (size, 3)).astype(float)
    positions = np.stack([rng.permutation(size) for _ in range(4)], axis=1)
    batch = pa.record_batch(
        {"id": range(size), "vector": [*vectors], "positions": [*positions]}
    )
    for query_id, hits in enumerate(
        CandidateBlock(batch, 3).best(batch, 5, window=6).to_pylist()
    ):
        offsets = positions - positions[query_id]
        candidates = set(
            np.flatnonzero(((-6 <= offsets) & (offsets < 6)).any(axis=1))
        ) - {query_id}
        assert hits["compared"] == len(candidates)
        assert (
            hits["ids"]
            == sorted(candidates, key=lambda n: (-vectors[n] @ vectors[query_id], n))[
                :5
            ]
        )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, 1]),
        (-4, [-1]),
        (None, [9, 9]),
    ]
    rows += [
        (6, None),
        (7, [0, 0]),
        (8, [None, 1]),
        (9, [np.nan, 1]),
        (10, [np.inf, 1]),
        (11, []),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, 7, 9)"), 20
    ).neighbours
    assert rows_of(result_df) == [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, -4, -1.0)]


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = table(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)], VECTOR_SCHEMA
    )
    settings = CurveSettings(curves=2, block_rows=32)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 280"), 3, settings
    ).neighbours
    assert rows_of(result_df, "rank", "vec_id") == [(1, 0), (2, 1), (3, 2)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_other_vectors(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert rows_of(nearest_neighbours(vectors_df, vectors_df, 5).neighbours) == []
