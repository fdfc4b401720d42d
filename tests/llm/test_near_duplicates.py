from __future__ import annotations

import random
from itertools import pairwise

import pytest

from basketkin.llm import near_duplicates as near
from tests import naive as graphs
from tests.llm import naive
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import rows_of, table


def test_fingerprints_edge_case_rows_and_keeps_one_per_group(spark, nothing):
    rows = [
        *EDGE_CASE_DOCS,
        (9, f"{random_prose(20_000, 4)} more"),
        (8, "Two  Words"),
        (7, "two words"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    groups_df = near.group_near_duplicates(docs_df)
    component_ids = [1, 1, 1, 2, 2, 2, None, -(2**63), 9, 9, 7, 7]
    actual = rows_of(groups_df, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (doc_id, simhash % 2**64, group) for doc_id, simhash, group in actual
    ) == sort_rows(
        (row[0], naive.simhash(row[1]), group)
        for row, group in zip(rows, component_ids)
    )
    expected_df = with_conflicting_columns(
        documents(spark, [rows[n] for n in (0, 2, 3, 6, 7, 9, 11)])
    )
    assert rows_of(near.drop_near_duplicates(docs_df, groups_df)) == rows_of(
        expected_df
    )
    assert rows_of(near.group_near_duplicates(nothing)) == []


@pytest.mark.parametrize(
    "corpus, distance, tile", [(10, 4, 2048), (10**10, 4, 8), (10, 1, 3)]
)
def test_connected_components_match_all_pairs_comparison(spark, corpus, distance, tile):
    rng = random.Random(0)
    fingerprints = [0, -1, -(2**63)]
    while len(fingerprints) < 300:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
        )
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    fingerprints_df = table(
        spark, [(simhash,) for simhash in set(fingerprints)], "fingerprint long"
    )
    edges_df = near.link_fingerprints(
        fingerprints_df, near.plan_segments(corpus, distance), distance, tile
    )
    _, actual = graphs.forest(rows_of(edges_df))
    expected = naive.hamming_groups(
        {simhash: simhash for simhash in fingerprints}, distance
    )
    assert {
        simhash: actual.get(simhash, simhash) for simhash in fingerprints
    } == expected


def test_dense_near_duplicate_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [(1 << a | 1 << b,) for a in range(45) for b in range(a)]
    cluster_df = table(spark, fingerprints, "fingerprint long")
    edges = rows_of(
        near.link_fingerprints(cluster_df, near.plan_segments(990, 4), 4, 2048)
    )
    assert len(set(graphs.forest(edges)[1].values())) == 1 and len(edges) < 10 * 990


@pytest.mark.parametrize("corpus", [0, 10**6, 10**11])
@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_segments_fit_fingerprint_and_guarantee_full_recall(corpus, distance):
    segments = near.plan_segments(corpus, distance)
    assert sum(segment.radius + 1 for segment in segments) > distance
    assert (
        segments[-1].start + segments[-1].width
        == sum(segment.width for segment in segments)
        <= 64
    )


def test_search_cost_per_fingerprint_grows_smoothly_with_corpus_size():
    sizes = [int(1.2**power) for power in range(40, 140)]
    costs = [
        near.estimate_search_cost(near.plan_segments(size, 4), size) for size in sizes
    ]
    assert all(
        prev_cost <= cost < 1.2 * prev_cost for prev_cost, cost in pairwise(costs)
    )
    assert near.plan_segments(10**9, 4) == near.plan_segments(10**3, 4)
