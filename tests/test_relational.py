from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketkin.operators.relational import (
    preceding_max,
    rank_rows,
    top_k_per_group,
    with_group_size,
)
from tests.support import rows_of, spark_settings, table


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    values = [None, *range(5)]
    rows = [(rng.choice("aaaaaaaabc"), i, rng.choice(values)) for i in range(400)]
    return table(spark, [*rows, ("alone", 7, 1)], "team string, id long, value long")


@pytest.mark.parametrize("keys", [["team"], []])
def test_ranks_match_row_number_across_partitions(spark, skewed, keys):
    order_by = [F.desc("value"), F.asc("id"), F.asc("team")]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    expected = rows_of(skewed.withColumn("rank", rank))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert rows_of(rank_rows(skewed, keys, order_by)) == expected
    assert rows_of(top_k_per_group(skewed, keys, order_by, 3)) == [
        row for row in expected if row[3] <= 3
    ]


@pytest.mark.parametrize("max_rows", [0, 100, 1000])
def test_preceding_max_finds_previous_value_across_partitions(spark, skewed, max_rows):
    value_expr = F.when(F.col("value") == 3, F.struct("id", "value"))
    window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "previous", F.last(value_expr, ignorenulls=True).over(window)
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = preceding_max(
            skewed, ["team"], ["id"], value_expr, "previous", max_rows
        )
    assert rows_of(actual) == rows_of(expected)


def test_with_group_size_matches_window_count(skewed):
    expected = skewed.withColumn("size", F.count("*").over(Window.partitionBy("team")))
    assert rows_of(with_group_size(skewed, ["team"], "size")) == rows_of(expected)
