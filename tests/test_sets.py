"""Products are aggregated into one set per key, without exploding to a row per key and product."""

from __future__ import annotations

from collections import Counter

import pytest

from basketkin.operators import counts, estimates
from basketkin.operators.sets import collect_product_sets
from tests.support import (
    LINE_SCHEMA,
    max_output_rows,
    get_physical_plan,
    rows_of,
    table,
)


@pytest.mark.parametrize("slab_bytes", [64, 1 << 20])
def test_sets_are_merged_across_chunks_and_partitions(spark, slab_bytes):
    rows = [
        ("x", 1, ["b", "é", "a"]),
        ("x", None, ["b", None]),
        (None, 1, []),
        ("y", 1, None),
    ] * 9
    schema = "scope string, customer_id long, items array<string>"
    sets_df = table(spark, [*rows, ("x", 1, ["Z", "b"])], schema).repartition(3)
    result_df = collect_product_sets(
        sets_df, ["scope", "customer_id"], "items", True, slab_bytes
    )
    assert rows_of(result_df) == [
        (None, 1, [], 9, []),
        ("x", None, ["b"], 9, [9]),
        ("x", 1, ["Z", "a", "b", "é"], 10, [1, 9, 10, 9]),
        ("y", 1, [], 9, []),
    ]
    assert rows_of(collect_product_sets(sets_df.limit(0), ["scope"], "items")) == []


def test_customer_profile_does_not_explode_baskets(spark):
    rows = [(key % 3, key, list(range(key % 7, 20))) for key in range(60)]
    baskets_df = table(
        spark, rows, "customer_id long, basket_id long, products array<long>"
    )
    profiles_df = counts.customer_profile(baskets_df)
    expected = [
        Counter(item for row in rows[key::3] for item in row[2]) for key in range(3)
    ]
    assert sorted(profiles_df.collect()) == [
        (n, 20, sorted(expected[n].items())) for n in range(3)
    ]
    assert profiles_df.dtypes[-1] == (
        "products",
        "array<struct<product_id:bigint,n_baskets:bigint>>",
    )
    assert max_output_rows(profiles_df) <= len(rows)


def test_weekly_product_sets_use_one_shuffle(spark):
    lines_df = table(
        spark, [(1, key % 6, key, key, key % 2) for key in range(40)], LINE_SCHEMA
    )
    weekly_sets_df = counts.product_sets(lines_df, ["week_id"], "week")
    assert get_physical_plan(weekly_sets_df, "simple").count("Exchange") == 1
    assert rows_of(weekly_sets_df) == [(0, [0, 2, 4], "week"), (1, [1, 3, 5], "week")]


def test_customer_aggregation_avoids_hash_aggregate(spark):
    sales = [(5, 1, 1), (5, 1, 1), (3, 1, 1), (5, 1, 2), (None, 1, 3), (None, 2, 1)]
    lines_df = table(spark, [(1, *sale, 1) for sale in sales], LINE_SCHEMA)
    customer_sets_df = counts.purchase_holders(lines_df, kinds=["customer"])
    assert "HashAggregate" not in get_physical_plan(customer_sets_df, "simple")
    actual = rows_of(customer_sets_df, "customer_id", "weight", "products", "weights")
    assert actual == [(1, 3, [3, 5], [1, 2]), (2, 1, [], [])]


def test_workload_estimate_avoids_hash_aggregate_over_purchases(spark, monkeypatch):
    plans = []
    original_materialize = estimates.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df, "simple"))
        return original_materialize(df)

    monkeypatch.setattr(estimates, "materialize", materialize_spy)
    lines_df = table(
        spark, [(1, key % 3, key % 2, key, 1) for key in range(12)], LINE_SCHEMA
    )
    workload_df = estimates.pair_workload(
        lines_df, table(spark, [(0,)], "product_id long"), {}
    )
    assert rows_of(workload_df) == [("product", 3, 6, 3)]
    assert "HashAggregate" not in plans[0]


def test_materialized_visits_are_merged_without_explode(spark):
    rows = [(key % 3, key * key % 11, key % 4, key % 8, key % 5) for key in range(200)]
    lines_df = table(spark, rows, LINE_SCHEMA).selectExpr(
        "*", "store_id % 2 AS model_id"
    )
    sets_df = counts.aggregate_holders(lines_df, counts.BY_MODEL)
    assert "Generate" not in get_physical_plan(sets_df, "simple")
    assert rows_of(sets_df) == rows_of(
        counts.purchase_holders(lines_df, counts.BY_MODEL)
    )
