"""Tests that two models of the same year reuse resolved lines and avoid unnecessary shuffles."""

from __future__ import annotations

import re

import pytest

from basketkin.operators import counts, sensitivity
from basketkin.operators.sets import collect_product_sets_by_kind
from basketkin.plans import inputs
from tests.support import (
    LINE_SCHEMA,
    SALES_SCHEMA,
    SCORE_SCHEMA,
    get_physical_plan,
    rows_of,
    spark_settings,
    table,
)


def test_year_pairs_reuses_materialized_lines(spark, tmp_path, monkeypatch):
    sales = [
        (n % 5 or None, n * n % 13, n // 12 or None, n // 3, n // 2 % 4)
        for n in range(300)
    ]
    table(spark, sales, SALES_SCHEMA).write.parquet(f"{tmp_path}/store_sales.parquet")
    date_dim = spark.range(4).selectExpr("id AS d_date_sk", "id AS d_week_seq")
    date_dim.write.parquet(f"{tmp_path}/date_dim.parquet")
    expected = rows_of(inputs.Retailer(spark, str(tmp_path)).year_pairs())

    monkeypatch.setattr(
        inputs, "gather_baskets", lambda dated_sales: pytest.fail("settled twice")
    )
    retailer = inputs.Retailer(spark, str(tmp_path))
    assert (
        retailer.lines.count()
        and expected
        and rows_of(retailer.year_pairs()) == expected
    )


@pytest.mark.parametrize("slab_bytes", [64, 1 << 20])
def test_product_sets_with_null_keys_are_not_merged_across_kinds(spark, slab_bytes):
    lines = table(
        spark,
        [(1, 7, 0, 0, 2), (None, 5, 0, 0, 2), (1, 6, 0, 0, None)] * 4,
        LINE_SCHEMA,
    )
    keys_by_kind = {"store": ["store_id", "store_id"], "week": ["week_id"]}
    assert rows_of(
        collect_product_sets_by_kind(lines.repartition(2), keys_by_kind, slab_bytes)
    ) == [
        (None, None, "store", [5]),
        (None, None, "week", [6]),
        (None, 2, "week", [5, 7]),
        (1, None, "store", [6, 7]),
    ]


def test_aggregate_holders_does_not_shuffle_by_basket_id(spark):
    lines = table(
        spark, [(n % 3, n % 7, n % 2, n // 8, n % 5) for n in range(40)], LINE_SCHEMA
    )
    actual = counts.aggregate_holders(lines)
    expected = counts.purchase_holders(lines)
    assert not re.search(
        r"hashpartitioning\([^)]*basket_id", get_physical_plan(actual, "simple")
    )
    assert rows_of(actual, *expected.columns) == rows_of(expected)


def test_index_changes_excludes_derived_join_key_from_shuffle_data(spark):
    baseline, variant = (
        table(spark, [(1, 1, 2, 90, role)], SCORE_SCHEMA) for role in (80, 81)
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            sensitivity.index_changes(baseline, variant, "without")
        )
    assert re.findall(r"Exchange\nInput \[(\d+)\]", plan) == ["4", "4"]
