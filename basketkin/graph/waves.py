"""Run sequential algorithms on large graphs in waves: batches that each fit in one task.

Groups are processed in parallel. A typical group fits in one wave; a very large one takes several,
and Spark propagates each wave's updates to the rest of its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.operators.relational import running_total

LINKS_PER_WAVE = 1_000_000


def build_adjacency_lists(
    edges: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate bidirectional weighted edges into sorted `links` and any `agg_exprs` per product."""
    neighbour = F.struct(F.col("product_b").alias("partner"), "weight")
    by_product = edges.groupBy(*by, F.col("product_a").alias("product_id"))
    return by_product.agg(
        F.sort_array(F.collect_list(neighbour)).alias("links"), *agg_exprs
    )


def select_first_wave(
    products: DataFrame, by: Sequence[str], order: Sequence[Column], max_links: int
) -> DataFrame:
    """Select each group's first products until the count of products plus links reaches `max_links`.

    The product that reaches the limit is included. The added `place` column increases with `order`.
    """
    with_size = products.withColumn("_size", F.size("links") + 1)
    with_offset = running_total(with_size, by, order, "_size", "place")
    return with_offset.filter(F.col("place") < max_links).drop("_size")
