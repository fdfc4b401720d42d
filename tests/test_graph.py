from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from basketkin.graph.bundles import find_top_bundles
from basketkin.graph.communities import detect_communities
from basketkin.graph.components import connected_components
from basketkin.graph.flow import complement_centrality
from basketkin.graph.picture import maximum_spanning_forest
from tests import naive
from tests.support import (
    SCORE_SCHEMA,
    with_reversed_pairs,
    rows_of,
    spark_settings,
    table,
)


def random_pairs(model: int, num_products: int, num_edges: int) -> list[tuple]:
    """Generate random complementary pairs with many ties in the similarity and role indexes."""
    rng = random.Random(model)
    edges = rng.sample(list(combinations(range(num_products), 2)), num_edges)
    return [
        (model, a, b, rng.randint(101, 105), rng.randint(101, 140)) for a, b in edges
    ]


@pytest.mark.parametrize("batch_bytes", [64, 1 << 20])
def test_connected_components_handles_chains_and_hubs_at_any_batch_size(
    spark, batch_bytes
):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(200, 260)],
        (500, 501),
        (501, 500),
    ]
    edges_df = table(spark, [*edges, (700, 700)], "x long, y long")
    actual = connected_components(edges_df, ("x", "y"), batch_bytes=batch_bytes)
    assert rows_of(actual) == sorted(naive.forest(edges)[1].items())


@pytest.mark.parametrize("edges_per_task", [1, 10_000])
def test_maximum_spanning_forest_is_independent_of_partitioning(spark, edges_per_task):
    pairs = random_pairs(1, 50, 1100) + random_pairs(2, 50, 30)
    sorted_pairs = sorted(pairs, key=lambda pair: (-pair[3], pair[1], pair[2]))
    forest, _ = naive.forest(
        [((m, a), (m, b), weight) for m, a, b, weight, _ in sorted_pairs]
    )
    actual = maximum_spanning_forest(
        table(spark, pairs, SCORE_SCHEMA), edges_per_task=edges_per_task
    )
    assert rows_of(actual) == sorted(
        (m, a, b, weight) for (m, a), (_, b), weight in forest
    )


@pytest.mark.parametrize("depth", [6, 1024])
def test_top_bundles_match_exhaustive_triangle_search(spark, depth):
    pairs = random_pairs(1, 16, 110) + random_pairs(2, 16, 22) + random_pairs(3, 16, 2)
    indexes = {pair[:3]: pair[3:] for pair in pairs}
    expected = []
    for model in (1, 2, 3):
        triangles = []
        for triple in combinations(range(16), 3):
            edge_scores = [
                indexes.get((model, *edge)) for edge in combinations(triple, 2)
            ]
            if all(edge_scores):
                similarity, role = map(min, zip(*edge_scores))
                triangles.append((-role, -similarity, triple))
        top_k = enumerate(sorted(triangles)[:5], 1)
        expected += [(model, *triple, rank, -r, -s) for rank, (r, s, triple) in top_k]
    actual = find_top_bundles(table(spark, pairs, SCORE_SCHEMA), k=5, depth=depth)
    assert rows_of(actual) == sorted(expected)


def test_single_centrality_iteration_matches_hand_computed_values(spark):
    pairs = [
        (1, 0, 1, 200, 600),
        (1, 0, 2, 200, 200),
        (1, 2, 3, 200, 50),
        (2, 0, 1, 200, 200),
    ]
    actual = complement_centrality(
        table(spark, with_reversed_pairs(pairs), SCORE_SCHEMA), steps=1
    )
    expected = [0.05 + 0.85 * 2 / 3, 0.05 + 0.85 / 4, 0.05 + 0.85 / 12, 0.5, 0.5]
    assert [row[3] for row in rows_of(actual)] == pytest.approx(expected)


def test_recovers_planted_communities_from_complete_graph(spark):
    sizes = {0: 5, 5: 9, 14: 12, 26: 7}
    labels = {
        start + offset: start for start, size in sizes.items() for offset in range(size)
    }
    pairs = [
        (1, a, b, 900 if labels[a] == labels[b] else 101, -1)
        for a, b in combinations(labels, 2)
    ]
    scores = table(
        spark, with_reversed_pairs([*pairs, (1, 0, 99, 100, -1)]), SCORE_SCHEMA
    )
    actual = detect_communities(scores)
    assert rows_of(actual) == [(p, label, sizes[label]) for p, label in labels.items()]


def test_returns_no_communities_for_empty_input(spark):
    assert rows_of(detect_communities(table(spark, [], SCORE_SCHEMA))) == []


def test_communities_are_independent_of_partitioning(spark):
    scores = table(spark, with_reversed_pairs(random_pairs(1, 30, 50)), SCORE_SCHEMA)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_rows = rows_of(
            detect_communities(scores.repartition(5), tolerance=0.02)
        )
    assert (
        rows_of(detect_communities(scores.coalesce(1), tolerance=0.02))
        == repartitioned_rows
    )
