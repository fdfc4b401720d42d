"""Test that joining lines to baskets never buffers all baskets or all of a task's input lines."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from basketkin.operators.relational import (
    MAX_LOOKUP_ROWS,
    with_join_hint,
    shuffle_partitions,
)
from basketkin.plans import counts, steps
from tests.support import get_physical_plan, rows_of

NUM_BASKETS = 600_000


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Write two-line baskets with the customer ID on one line and the store ID on the other."""
    directory = tmp_path_factory.mktemp("warehouse")
    spark.range(2 * NUM_BASKETS).selectExpr(
        "id div 2 AS ss_ticket_number",
        "id % 23 AS ss_item_sk",
        "IF(id % 2 = 0, id div 6 % 1000, NULL) AS ss_customer_sk",
        "IF(id % 2 = 1, id div 2 % 5, NULL) AS ss_store_sk",
        "id div 2 % 3 AS ss_sold_date_sk",
    ).write.parquet(f"{directory}/store_sales.parquet")
    date_dim = spark.range(3).selectExpr("id AS d_date_sk", "id AS d_week_seq")
    date_dim.write.parquet(f"{directory}/date_dim.parquet")
    return str(directory)


def get_basket_join_strategies(df: DataFrame) -> list[str]:
    return re.findall(r"(\w+Join) \[basket_id", get_physical_plan(df, "simple"))


def test_large_basket_lookup_uses_shuffled_hash_join(spark, warehouse):
    assert get_basket_join_strategies(steps.prepare_lines(spark, warehouse)) == [
        "ShuffledHashJoin"
    ]
    assert rows_of(counts.total_counts(spark, warehouse)) == [
        (1, 52, 1000, 400_000, 2, 5)
    ]


def test_join_hint_selects_strategy_by_lookup_size(spark):
    lines, baskets = (spark.range(rows).toDF("basket_id") for rows in (100, 10))
    max_rows = MAX_LOOKUP_ROWS * shuffle_partitions(lines)
    lookups = (
        with_join_hint(baskets, rows)
        for rows in (MAX_LOOKUP_ROWS, max_rows, max_rows + 1)
    )
    actual = [
        get_basket_join_strategies(lines.join(lookup, "basket_id"))
        for lookup in lookups
    ]
    assert actual == [["BroadcastHashJoin"], ["ShuffledHashJoin"], ["SortMergeJoin"]]


def test_fill_basket_store_uses_shuffled_hash_join_for_large_lookup(spark, warehouse):
    filled = steps.fill_basket_store(spark, warehouse)
    assert get_basket_join_strategies(filled) == ["ShuffledHashJoin"]
    grouped = filled.selectExpr("store_id = basket_id % 5 AS is_right").groupBy(
        "is_right"
    )
    assert rows_of(grouped.count()) == [(True, 2 * NUM_BASKETS)]
