"""Property tests for the kernels that run inside Spark tasks. No Spark session is required."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from basketkin.kernels.batches import rebatch_by_key
from basketkin.kernels.graphs import links_from_survivors, spanning_forest
from basketkin.kernels.pieces import cut, pack, unpack
from basketkin.kernels.tiles import DenseTile, SparseTile, PairAggregate
from basketkin.kernels.ward import ward_levels
from tests import naive

no_deadline = settings(deadline=None, database=None)
product_sets = st.lists(st.integers(-5, 30), unique=True, max_size=12)
edge_lists = st.lists(
    st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=60
)
WEIGHTED_TALLIES = [
    PairAggregate("n", "k"),
    PairAggregate("total", "k", "weight"),
    PairAggregate("own", "k", "weights"),
]
NESTED_TALLIES = [PairAggregate("sets", "k"), PairAggregate("owners", "k", "once")]


def count(
    batches: list[pa.RecordBatch], aggregates: list[PairAggregate], blocks: int
) -> dict:
    """Return the aggregates for each pair, asserting that dense and sparse tiles agree."""
    tiles = defaultdict(list)
    for low, high, pieces in (
        piece for batch in batches for piece in cut(batch, blocks)
    ):
        tiles[low, high].append(unpack(pa.scalar(pack(pieces))))
    dense, sparse = {}, {}
    for (low, high), inputs in tiles.items():
        variants = (
            DenseTile(aggregates, low == high),
            SparseTile(aggregates, low == high, inputs),
        )
        for tile, result in zip(variants, (dense, sparse)):
            for pieces in inputs:
                tile.add("k", pieces)
            for a, b, *sums in collect_cells(tile):
                if a > b and aggregates is WEIGHTED_TALLIES:
                    sums[-2:] = sums[-1], sums[-2]
                assert (min(a, b), max(a, b)) not in result
                result[min(a, b), max(a, b)] = sums
    assert dense == sparse
    return dense


def collect_cells(tile) -> list[tuple]:
    return [
        tuple(row.values())
        for cells in tile.cells(0)
        for row in pa.table(cells).to_pylist()
    ]


def check_weighted(itemsets: list[list[int]], blocks: int) -> None:
    weights = [
        [product % 7 + row for product in items] for row, items in enumerate(itemsets)
    ]
    expected = defaultdict(lambda: np.zeros(4, int))
    for row, items in enumerate(itemsets):
        for (a, weight_a), (b, weight_b) in combinations(
            sorted(zip(items, weights[row])), 2
        ):
            expected[a, b] += (1, row, weight_a, weight_b)
    list_type = pa.list_(pa.int64())
    columns = {
        "products": pa.array(itemsets, list_type),
        "weights": pa.array(weights, list_type),
    }
    batch = pa.record_batch(columns | {"weight": np.arange(len(itemsets))})
    actual = count([batch[:2], batch[2:]], WEIGHTED_TALLIES, blocks)
    assert actual == {pair: list(sums) for pair, sums in expected.items()}


def check_nested(owners: list[list[list[int]]], blocks: int) -> None:
    owners_by_pair = defaultdict(list)
    for owner, itemsets in enumerate(owners):
        for pair in (
            pair for items in itemsets for pair in combinations(sorted(items), 2)
        ):
            owners_by_pair[pair].append(owner)
    batch = pa.record_batch(
        {"products": pa.array(owners, pa.list_(pa.list_(pa.int64())))}
    )
    expected = {pair: [len(ids), len(set(ids))] for pair, ids in owners_by_pair.items()}
    assert count([batch], NESTED_TALLIES, blocks) == expected


def random_sets(
    num_sets: int, set_size: int, num_products: int, seed: int = 0
) -> list[list[int]]:
    rng = np.random.default_rng(seed)
    return [
        rng.choice(num_products, set_size, replace=False).tolist()
        for _ in range(num_sets)
    ]


@no_deadline
@given(st.lists(product_sets, max_size=15), st.integers(1, 5))
def test_tile_counts_match_brute_force(itemsets, blocks):
    check_weighted(itemsets, blocks)


def test_tiles_count_dense_input_by_matrix_multiplication():
    check_weighted(random_sets(1500, 12, 20), blocks=1)


@pytest.mark.parametrize("range_size", [2, 200])
def test_sparse_tile_aggregates_only_preindexed_pairs(range_size):
    def to_batch(itemsets: list[list[int]]) -> pa.RecordBatch:
        return next(cut(pa.record_batch({"products": itemsets}), blocks=1))[2]

    histories = random_sets(300, 8, 300)
    assortments = random_sets(150, range_size, 320, seed=1)
    tile = SparseTile(
        [PairAggregate("n", "k"), PairAggregate("stores", "store")],
        True,
        [to_batch(histories)],
    )
    tile.add("store", to_batch(assortments))
    tile.add("k", to_batch(histories))
    stores = Counter(
        pair for items in assortments for pair in combinations(sorted(items), 2)
    )
    expected = {
        pair: stores[pair]
        for items in histories
        for pair in combinations(sorted(items), 2)
    }
    assert {(min(a, b), max(a, b)): n for a, b, _, n in collect_cells(tile)} == expected


def test_tiles_resize_and_process_input_in_chunks():
    check_weighted(random_sets(1500, 10, 400), blocks=1)


@no_deadline
@given(st.lists(st.lists(product_sets, max_size=4), max_size=8), st.integers(1, 4))
def test_tiles_count_distinct_owners(owners, blocks):
    check_nested(owners, blocks)


def test_owner_exceeding_chunk_size_is_counted_once():
    check_nested([random_sets(900, 10, 30, seed) for seed in range(3)], blocks=1)


@no_deadline
@given(st.lists(st.sampled_from(["x", "y", None]), max_size=40), st.integers(1, 300))
def test_rebatch_preserves_rows_and_yields_one_key_per_batch(keys, batch_bytes):
    batch = pa.record_batch(
        {"key": pa.array(keys, pa.string()), "row": np.arange(len(keys))}
    )
    chunks = list(rebatch_by_key([batch[:7], batch[7:]], ["key"], batch_bytes))
    assert all(len(chunk["key"].unique()) == 1 for chunk in chunks)
    assert sorted(row for chunk in chunks for row in chunk["row"].to_pylist()) == [
        *range(len(keys))
    ]


@no_deadline
@given(edge_lists)
def test_boruvka_agrees_with_kruskal(edges):
    edge_mask, nodes, labels = spanning_forest(*np.array(edges).T)
    forest, expected_labels = naive.forest(
        [(*edge, index) for index, edge in enumerate(edges)]
    )
    assert np.flatnonzero(edge_mask).tolist() == [index for _, _, index in forest]
    assert dict(zip(nodes, labels)) == expected_labels


@no_deadline
@given(edge_lists)
def test_selects_edges_whose_source_has_no_selected_incoming_edge(edges):
    src = np.array([a for a, _ in edges])
    dst = src + 1 + [offset for _, offset in edges]
    mask = links_from_survivors(src, dst)
    assert (mask == ~np.isin(src, dst[mask])).all()


def test_ward_selects_minimum_cost_merge():
    points = np.random.default_rng(0).normal(size=(14, 3))

    def sum_of_squares(members: list[int]) -> float:
        return ((points[members] - points[members].mean(axis=0)) ** 2).sum()

    def merge_cost(pair: tuple[list[int], list[int]]) -> float:
        return (
            sum_of_squares(pair[0] + pair[1])
            - sum_of_squares(pair[0])
            - sum_of_squares(pair[1])
        )

    clusters = [[point] for point in range(14)]
    for labels, _, _ in ward_levels(points, np.ones(14), range(13, 0, -1)):
        a, b = min(combinations(clusters, 2), key=merge_cost)
        clusters = [cluster for cluster in clusters if cluster not in (a, b)] + [a + b]
        assert all((labels[cluster] == min(cluster)).all() for cluster in clusters)


def test_kernels_unpickle_without_importing_package(tmp_path):
    payload = cloudpickle.dumps(
        (DenseTile, SparseTile, cut, spanning_forest, ward_levels)
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); exit('basketkin' in sys.modules)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_tile_accesses_counters_in_row_order():
    visited_rows = []

    class SpyTile(DenseTile):
        def _slots_of(self, cells: np.ndarray) -> np.ndarray:
            visited_rows.extend((cells // self._stride).tolist())
            return cells

    tile = SpyTile([PairAggregate("both", "basket")], diagonal=True)
    for _, _, pieces in cut(pa.record_batch({"products": [[1, 2], [3, 1], [2, 1]]}), 1):
        tile.add("basket", pieces)
    assert len(visited_rows) == 12 and visited_rows == sorted(visited_rows)
    assert [cells["both"].to_pylist() for cells in tile.cells(1)] == [[2, 1]]
