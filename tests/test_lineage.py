"""Tests that published group IDs and product coordinates stay stable across model updates."""

from __future__ import annotations

import random
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from basketkin import OutputFolder
from basketkin.kernels.matching import max_weight_matching
from basketkin.learning.lineage import republish_hierarchy
from basketkin.learning.placement import load_space, append_new_products, publish_space
from tests.support import snapshot_files, read_parquet_rows, rows_of, table
from tests.test_selling import make_scores_df

HIERARCHY_SCHEMA = "product_id long, top_group int, fine_group int"
SHAPES = array_shapes(min_dims=2, max_dims=2, min_side=0, max_side=5)


@settings(deadline=None, database=None, max_examples=300)
@given(arrays(np.int64, SHAPES, elements=st.integers(0, 9), fill=st.nothing()))
def test_max_weight_matching_equals_brute_force_optimum(weights):
    matched = [pair for pair in enumerate(max_weight_matching(weights)) if pair[1] >= 0]
    assert len({column for _, column in matched}) == len(matched)
    assert all(weights[pair] for pair in matched)
    size = max(weights.shape)
    padded = np.pad(weights, [(0, size - dim) for dim in weights.shape])
    optimum = max(
        sum(padded[pair] for pair in enumerate(perm))
        for perm in permutations(range(size))
    )
    assert sum(weights[pair] for pair in matched) == optimum


def test_republish_preserves_group_ids_and_records_splits_and_merges(spark, tmp_path):
    def publish(fine_groups: dict[int, list[int]]) -> list[tuple]:
        rows = [
            (product, 4, group)
            for group in fine_groups
            for product in fine_groups[group]
        ]
        return rows_of(
            republish_hierarchy(table(spark, rows, HIERARCHY_SCHEMA), tmp_path)
        )

    initial = publish({7: [1, 2, 3, 4, 5], 3: [6, 7], 9: [8, 9], 5: [10]})
    assert [row[3] for row in initial] == [0, 0, 0, 0, 0, 1, 1, 2, 2, 3] + [0] * 10
    # The largest overlap (products 1-3) is reassigned so that four products keep their group IDs.
    lineage = publish({0: [8, 9], 1: [1, 2, 3, 6, 7], 2: [4, 5], 3: [12], 4: [11]})
    assert [row[1:] for row in lineage if row[0] == "fine"] == [
        *[(product, 0, 1, True, True) for product in (1, 2, 3)],
        *[(product, 0, 0, True, False) for product in (4, 5)],
        *[(product, 1, 1, False, True) for product in (6, 7)],
        *[(product, 2, 2, False, False) for product in (8, 9)],
        (10, 3, None, False, False),
        (11, None, 4, False, False),
        (12, None, 5, False, False),
    ]
    assert read_parquet_rows(tmp_path / "splits_and_merges") == [
        ("fine", "merged", 0, 1, 3),
        ("fine", "merged", 1, 1, 2),
        ("fine", "split", 0, 0, 2),
        ("fine", "split", 0, 1, 3),
    ]
    published = [
        (row[1], 0, row[3]) for row in lineage if row[0] == "fine" and row[1] != 10
    ]
    assert read_parquet_rows(tmp_path / "hierarchy") == published


def test_new_products_project_near_their_group_without_changing_existing_coordinates(
    spark, tmp_path
):
    def make_products_df(ids):
        return table(spark, [(product_id,) for product_id in ids], "product_id long")

    # Products with the same ID modulo 3 are similar. Landmark 0 has no score with other landmarks.
    rng = random.Random(0)
    num_landmarks = 24
    distances = 1 - np.eye(28)
    pairs = [
        (a, b, rng.randint(300, 900) if (a - b) % 3 == 0 else rng.randint(-1, 60), -1)
        for a, b in combinations(range(27), 2)
        if a or b >= num_landmarks
    ]
    for a, b, similarity, _ in pairs:
        distances[a, b] = distances[b, a] = 100 / (100 + max(similarity, 0))
    scores = make_scores_df(spark, pairs)
    publish_space(scores, make_products_df(range(num_landmarks)), tmp_path, dims=3)
    initial_files = snapshot_files(
        tmp_path / "coordinates" / "bucket=0"
    ) | snapshot_files(tmp_path / "space")
    assert append_new_products(scores, make_products_df([24]), tmp_path) == 1
    assert append_new_products(scores, make_products_df(range(28)), tmp_path) == 3
    files_after_append = snapshot_files(tmp_path)
    assert append_new_products(scores, make_products_df(range(28)), tmp_path) == 0
    assert snapshot_files(tmp_path) == files_after_append > initial_files

    _, mean, components = map(np.array, zip(*rows_of(load_space(spark, tmp_path).axes)))
    _, is_new, points = zip(*rows_of(OutputFolder(spark, tmp_path).read("coordinates")))
    vectors = distances[:, :num_landmarks]
    points = np.array(points)
    assert list(is_new) == [product >= num_landmarks for product in range(28)]
    np.testing.assert_allclose(mean, vectors[:num_landmarks].mean(axis=0))
    np.testing.assert_allclose(components.T @ components, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(points, (vectors - mean) @ components, atol=1e-9)
    singular_values = np.linalg.svd(vectors[:num_landmarks] - mean, compute_uv=False)[
        :3
    ]
    assert np.linalg.norm(points[:num_landmarks], axis=0) == pytest.approx(
        singular_values
    )
    for product in (24, 25, 26):
        nearest = np.linalg.norm(
            points[:num_landmarks] - points[product], axis=1
        ).argmin()
        assert nearest % 3 == product % 3


def test_space_without_landmarks_projects_products_to_origin(spark, tmp_path):
    scores = make_scores_df(spark, [(1, 2, 300, -1)])
    new_products = spark.range(1, 3).toDF("product_id")
    publish_space(scores, new_products.limit(0), tmp_path, dims=2)
    append_new_products(scores, new_products, tmp_path)
    assert read_parquet_rows(tmp_path / "coordinates") == [
        (1, True, [0, 0]),
        (2, True, [0, 0]),
    ]
