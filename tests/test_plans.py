"""Tests for physical plan properties that job performance depends on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from basketkin import materialize
from basketkin.operators import relational, sensitivity
from basketkin.operators.counts import basket_items
from basketkin.operators.prepare import LINE_COLUMNS, resolve_sales, sort_lines
from basketkin.plans import reports, selling, steps
from basketkin.plans.inputs import Retailer
from tests.support import (
    SCORE_SCHEMA,
    get_physical_plan,
    rows_of,
    spark_settings,
    table,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


def test_prepare_lines_scans_only_key_columns(spark, folder):
    scans = re.findall(
        r"ReadSchema: struct<(ss_.*)>",
        get_physical_plan(steps.prepare_lines(spark, folder)),
    )
    assert scans == ["ss_ticket_number:bigint,ss_item_sk:bigint,ss_sold_date_sk:bigint"]


def test_pair_counting_and_scoring_use_one_shuffle(spark, folder):
    plan = get_physical_plan(Retailer(spark, folder).year_pairs(), "simple")
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_top_complements_applies_group_limit_before_shuffle(spark, folder):
    plan = get_physical_plan(selling.top_complements(spark, folder), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        selling.top_substitutes,
        reports.correction_effect,
        reports.rescore_with_other_limits,
        reports.pair_expectations_and_flags,
        reports.category_cohesion,
    ],
)
def test_scoring_codegen_stays_below_huge_method_limit(spark, folder, job):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(job(spark, folder), "codegen")
        )
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


@pytest.fixture
def one_huge_basket(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).select(
        *map(skewed_key.alias, LINE_COLUMNS), "id"
    )


def test_resolve_sales_uses_skew_join_when_broadcast_is_disabled(
    spark, one_huge_basket
):
    dated_sales = one_huge_basket.withColumn("product_id", F.xxhash64("id"))
    with spark_settings(spark, SCALED_DOWN_CONF):
        lines = resolve_sales(dated_sales).lines
        assert len(lines.collect()) == 60_000
        assert "skew=true" in get_physical_plan(lines, "simple")


def test_basket_items_uses_skew_join_without_force_optimize(
    spark, one_huge_basket, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_WINDOW_ROWS", 10_000)
    conf_overrides = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    with spark_settings(spark, SCALED_DOWN_CONF | conf_overrides):
        resolved = resolve_sales(
            one_huge_basket.withColumn("product_id", F.xxhash64("id"))
        )
        baskets = basket_items(resolved.lines)
        assert len(baskets.collect()) == 30_001
        assert "skew=true" in get_physical_plan(baskets, "simple")


def test_sort_lines_spreads_duplicate_keys_across_partitions(spark, one_huge_basket):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = sort_lines(materialize(one_huge_basket)).select(
            F.spark_partition_id()
        )
        assert partition_ids.toPandas().value_counts().max() < 15_000
        assert sort_lines(one_huge_basket, max_partitions=3).rdd.getNumPartitions() == 3


def test_index_changes_uses_single_join_key_and_handles_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda a, b: a + b)
    baseline = table(
        spark, [(1, 1, 6, 90, 80), (1, 2, 5, 70, 60), (1, 3, 4, 50, -1)], SCORE_SCHEMA
    )
    variant = table(spark, [(1, 1, 6, 90, 80), (1, 2, 5, 70, 61)], SCORE_SCHEMA)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes = sensitivity.index_changes(baseline, variant, "without")
        sorts = re.findall(r"Sort \[(.*?)\]", get_physical_plan(changes, "simple"))
        assert [keys.count("ASC") for keys in sorts] == [1, 1]
        assert rows_of(changes) == [(2, 5, 70, 60, 70, 61), (3, 4, 50, -1, None, None)]
