from __future__ import annotations

import time
from collections import Counter
from itertools import combinations

import pytest

from basketkin import count_model
from basketkin.operators import counts, evidence
from basketkin.operators.tiling import MAX_TASK_ITEMS, MAX_TILE_SLOTS, Tiling, Workload
from tests import naive
from tests.support import LINE_SCHEMA, max_output_rows, rows_of, table

HAND_LINES = [
    (1, 1, 1, 1, 1),
    (1, 1, 1, 1, 1),
    (1, 2, 1, 1, 1),
    (1, 1, 1, 2, 2),
    (1, 3, 1, 2, 2),
    (2, 1, 2, 3, 1),
    (2, 2, 2, 4, 2),
    (2, 2, 3, 5, 3),
    (2, 3, 3, 5, 3),
    (3, 4, 4, 6, 3),
]


def test_counts_match_hand_computed_values(spark):
    model = count_model(table(spark, HAND_LINES, LINE_SCHEMA))
    assert rows_of(model.totals) == [(4, 6, 3, 3)]
    assert rows_of(model.products) == [
        (1, 2, 3, 2, 2),
        (2, 3, 3, 3, 2),
        (3, 2, 2, 2, 2),
        (4, 1, 1, 1, 1),
    ]
    assert rows_of(model.pairs) == [
        (1, 2, 2, 4, 3, 2, 1, 2, 2),
        (1, 3, 1, 2, 2, 1, 1, 2, 1),
        (2, 3, 2, 3, 2, 2, 1, 2, 2),
    ]


@pytest.mark.parametrize(
    "tiling",
    [None, Tiling(1, 3), Tiling(5), Tiling(3, 2), Tiling(3, sparse=True)],
    ids=str,
)
def test_counts_are_independent_of_tiling(spark, tiling):
    lines = naive.random_lines(seed=1, customers=80, products=40)
    holders = counts.purchase_holders(table(spark, lines, LINE_SCHEMA))
    holders = holders.repartition(5, "customer_id", "store_id", "week_id")
    model = counts.count_holders(holders, min_customers=2, tiling=tiling)
    assert rows_of(model.totals) == [naive.totals(lines)]
    assert rows_of(model.products) == naive.products(lines)
    assert rows_of(model.pairs) == [pair for pair in naive.pairs(lines) if pair[2] >= 2]


@pytest.mark.parametrize("tiling", [None, Tiling(2, 2, 2)], ids=str)
def test_grouped_counts_match_per_model_counts(spark, tiling):
    regions = {
        name: naive.random_lines(seed)
        for seed, name in enumerate(["", "Côte", "north"])
    }
    rows = [(region, *line) for region, lines in regions.items() for line in lines]
    lines = table(spark, rows, f"region string, {LINE_SCHEMA}")
    model = count_model(lines, ["region"], tiling=tiling)
    expected = [
        (name, *pair) for name, group in regions.items() for pair in naive.pairs(group)
    ]
    assert rows_of(model.pairs) == expected
    totals = [(name, *naive.totals(group)) for name, group in regions.items()]
    assert (
        rows_of(model.totals)
        == rows_of(counts.total_counts(lines, ["region"]))
        == totals
    )


def test_supports_string_keys(spark):
    names = ["", " ", "Tea", "tea", "thé", "無糖", "\U0001f375", "a\tb"]
    lines = [
        (str(s), names[p % 8], f"card {c}", b, w)
        for s, p, c, b, w in naive.random_lines(2)
    ]
    schema = "store_id string, product_id string, customer_id string, basket_id int, week_id int"
    model = count_model(table(spark, lines, schema), tiling=Tiling(3))
    assert rows_of(model.pairs) == naive.pairs(lines)


@pytest.mark.parametrize("lines", [[], [(1, 1, 1, 1, 1), (1, 2, 2, 2, 1)]])
def test_returns_no_pairs_without_shared_customers(spark, lines):
    model = count_model(table(spark, lines, LINE_SCHEMA))
    assert rows_of(model.totals) == [naive.totals(lines)]
    assert rows_of(model.pairs) == []


@pytest.mark.parametrize("products", [1, 300, 6_000, 5_000_000])
@pytest.mark.parametrize("items", [0, 10**6, 10**12])
def test_tiling_fit_respects_tile_and_task_limits(products, items):
    tiling = Tiling.fit(Workload(products, items, partners=30 * items), cores=8_000)
    slots = 30 * items if tiling.sparse else products**2
    assert slots / tiling.blocks**2 <= MAX_TILE_SLOTS
    assert items * tiling.blocks / tiling.tasks <= MAX_TASK_ITEMS


@pytest.mark.parametrize("max_meetings", [0, 60, 10**6])
def test_distinct_customer_counts_are_independent_of_split_threshold(
    spark, max_meetings
):
    lines = naive.random_lines(seed=3)
    expected = [
        (a, b, len(baskets), len({customer for customer, _ in baskets}))
        for (a, sets_a), (b, sets_b) in combinations(
            naive.collect_product_sets(lines).items(), 2
        )
        if (baskets := sets_a[1] & sets_b[1])
    ]
    actual = evidence.bought_together(table(spark, lines, LINE_SCHEMA), max_meetings)
    assert rows_of(actual) == expected


@pytest.mark.parametrize("strip", [256, 3])
def test_pair_evidence_reconciles_with_pair_counts(spark, strip):
    rows = naive.random_lines(seed=4)
    lines = table(spark, rows, LINE_SCHEMA)
    sample = naive.pairs(rows)[::7]
    pairs = table(
        spark, [pair[:2] for pair in sample * 2], "product_a long, product_b long"
    )
    customers = evidence.customer_pairs(lines, pairs, strip).groupBy(
        "product_a", "product_b"
    )
    sums = customers.sum("baskets_any", "baskets_a", "baskets_b")
    assert rows_of(sums) == [(*pair[:2], *pair[3:6]) for pair in sample]
    baskets = Counter(
        rows_of(evidence.basket_pairs(lines, pairs, strip), "product_a", "product_b")
    )
    assert baskets == Counter({pair[:2]: pair[6] for pair in sample})


@pytest.mark.parametrize("find", [evidence.basket_pairs, evidence.customer_pairs])
def test_skewed_product_does_not_cause_join_fanout(spark, find):
    lines = [
        (1, product, key, key, 1) for key in range(1, 1001) for product in (0, key)
    ]
    pairs = table(
        spark, [(0, key) for key in range(1, 1001)], "product_a long, product_b long"
    )
    actual = find(table(spark, lines, LINE_SCHEMA), pairs)
    assert 1000 == len(actual.collect()) <= max_output_rows(actual) <= len(lines)


def test_small_basket_does_not_scan_all_pairs_of_skewed_product(spark):
    keys = spark.range(1, 400_001)
    lines = keys.selectExpr(
        "id customer_id", "id basket_id", "explode(array(0, id)) product_id"
    )
    pairs = keys.filter("id % 4 > 0").selectExpr(
        "0 AS product_a", "INT(id) AS product_b"
    )
    start_time = time.monotonic()
    actual = evidence.basket_pairs(lines, pairs)
    summary = actual.selectExpr(
        "count(*)", "count_if(product_b = basket_id AND product_b % 4 > 0)"
    )
    assert (
        rows_of(summary) == [(300_000, 300_000)] and time.monotonic() - start_time < 60
    )


def test_absent_pairs_expected_customer_threshold_is_exclusive(spark):
    # Products 1 and 2 each have 10 of the 20 customers: expected overlap is 5, observed is 0.
    lines = table(spark, [(1, 1 + c // 10, c, c, 1) for c in range(20)], LINE_SCHEMA)
    assert rows_of(evidence.absent_pairs(lines)) == []
    assert rows_of(evidence.absent_pairs(lines, expected_over=4)) == [
        (1, 2, 10, 10, 1, 5.0)
    ]
