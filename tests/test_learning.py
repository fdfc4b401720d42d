from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from basketkin.learning.categories import infer_categories
from basketkin.learning.completion import fit_similarity
from basketkin.learning.hierarchy import build_hierarchy
from basketkin.learning.space import distance_matrix, principal_coordinates
from tests.support import SCORE_SCHEMA, rows_of, table
from tests.test_selling import make_scores_df

SAMPLE_PAIRS = [(1, 2, 300, -1), (1, 3, 100, -1), (2, 3, 0, -1), (3, 4, -2, -2)]
DISTANCES = np.array([[0, 0.25, 0.5, 1], [0.25, 0, 1, 1], [0.5, 1, 0, 1], [1, 1, 1, 0]])
COORDINATE_SCHEMA = "product_id long, coords array<double>"


@pytest.mark.parametrize("strip_size", [1, 3, 1024])
def test_missing_and_unscored_pairs_have_maximum_distance(spark, strip_size):
    actual = rows_of(
        distance_matrix(make_scores_df(spark, SAMPLE_PAIRS), strip_size=strip_size)
    )
    assert actual == [
        (1, a + 1, b + 1, value) for (a, b), value in np.ndenumerate(DISTANCES)
    ]


def test_principal_coordinates_match_svd_and_are_zero_padded(spark):
    actual = rows_of(principal_coordinates(make_scores_df(spark, SAMPLE_PAIRS)))
    assert [product for product, _ in actual] == [1, 2, 3]
    u, sigma, _ = np.linalg.svd(DISTANCES[:3, :3] - DISTANCES[:3, :3].mean(axis=0))
    points = np.array([coords for _, coords in actual])
    np.testing.assert_allclose(
        np.abs(points[:, :2]), np.abs(u * sigma)[:, :2], atol=1e-9
    )
    assert points.shape == (3, 10) and not points[:, 2:].any()


def test_hierarchy_recovers_nested_clusters(spark):
    noise = np.random.default_rng(0).normal(scale=0.1, size=(180, 2))
    rows = [
        (p, (noise[p] + (1000 * (p // 90), 10 * (p // 30))).tolist())
        for p in range(180)
    ]
    actual = build_hierarchy(
        table(spark, rows, COORDINATE_SCHEMA), {"top": 2, "fine": 6}
    )
    assert rows_of(actual) == [(p, p // 90, p // 30) for p in range(180)]


def test_hierarchy_is_independent_of_partitioning(spark):
    coords = np.random.default_rng(0).random((600, 3)).tolist()
    points = table(spark, enumerate(coords), COORDINATE_SCHEMA).coalesce(1)
    assert rows_of(build_hierarchy(points)) == rows_of(
        build_hierarchy(points.repartition(7))
    )


def test_duplicate_points_are_not_split_to_reach_cluster_count(spark):
    points = table(
        spark, [(1, [0.5]), (2, [7.0]), (3, [0.5 + 1e-13])], COORDINATE_SCHEMA
    )
    assert rows_of(build_hierarchy(points)) == [
        (1, 0, 0, 0),
        (2, 1, 1, 1),
        (3, 0, 0, 0),
    ]


def test_category_inference_has_no_label_leakage(spark):
    def predict(pairs, labels: dict) -> dict:
        catalog = table(spark, labels.items(), "product_id long, category_name string")
        predictions = infer_categories(make_scores_df(spark, pairs), catalog)
        return dict(rows_of(predictions, "product_id", "predicted_category"))

    clique_pairs = [(a, b, 300, -1) for a, b in combinations(range(1, 6), 2)]
    labels = {1: "tea", 2: "tea", 3: "tea", 4: "soap", 5: None, 8: "rice"}
    actual = predict([*clique_pairs, (8, 9, 300, -1)], labels)
    assert actual == {
        1: "tea",
        2: "tea",
        3: "tea",
        4: "tea",
        5: "tea",
        8: "tea",
        9: "rice",
    }
    assert predict([(8, 9, 300, -1)], labels) == {8: None, 9: "rice"}


def test_similarity_model_predicts_held_out_pairs_from_block_structure(spark):
    block = {2**40 + product: product // 15 for product in range(45)}
    pairs = [
        (1, a, b, 400 if block[a] == block[b] else 50, -1)
        for a, b in combinations(block, 2)
    ]
    held_out = pairs[::7]
    model = fit_similarity(
        table(spark, sorted(set(pairs) - set(held_out)), SCORE_SCHEMA)
    )
    errors = model.errors(model.predict(table(spark, held_out, SCORE_SCHEMA)))
    assert errors["error"] < 0.25 * errors["training_mean_error"]

    cold_start_pairs = table(spark, [(1, -1, -2, -1, -1)], SCORE_SCHEMA)
    assert rows_of(model.predict(cold_start_pairs))[0][-1] == pytest.approx(
        np.expm1(model.mean)
    )
    untrained = fit_similarity(cold_start_pairs.limit(0))
    assert rows_of(untrained.predict(cold_start_pairs))[0][-1] == pytest.approx(100)
