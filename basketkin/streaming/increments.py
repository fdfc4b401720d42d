"""Exact distinct counts over a stream, using stored product sets.

Structured Streaming does not support distinct counts. Storing the product set of each basket or
store identifies exactly which products a batch adds, and summing those gives the distinct count.
Sets are bounded by the catalogue size and combined map-side, so hot keys and duplicates are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from basketkin.sources.outputs import StagedUpdate
from basketkin.sources.scratch import materialize


def read_matching_buckets(update: StagedUpdate, table: str, df: DataFrame) -> DataFrame:
    """Read any stored rows in the buckets that `df` maps to. `df` must have the table's columns."""
    return (
        update.folder.read_near(table, df) if update.folder.has(table) else df.limit(0)
    )


def upsert_sets(
    update: StagedUpdate, table: str, incoming: DataFrame, bucket_by: str
) -> DataFrame:
    """Merge incoming `products` sets into the stored ones, keyed by all other columns.

    Returns the changed sets with their previous contents in `before`, which is null for a new set.
    """
    key = [column for column in incoming.columns if column != "products"]
    stored = read_matching_buckets(update, table, incoming).withColumnRenamed(
        "products", "before"
    )
    before = F.coalesce("before", F.array())
    updated_sets = materialize(
        incoming.join(stored, key, "left")
        .withColumn("products", F.array_union(before, "products"))
        .filter(F.size("products") > F.size(before))
    )
    update.upsert(table, updated_sets.drop("before"), key, bucket_by=bucket_by)
    return updated_sets


def upsert_counts(
    update: StagedUpdate,
    table: str,
    deltas: DataFrame,
    key: Sequence[str],
    bucket_by: str | None = None,
) -> None:
    """Merge deltas into a table by key, summing numeric columns and taking the union of arrays."""

    def build_agg_expr(name: str) -> Column:
        if isinstance(deltas.schema[name].dataType, ArrayType):
            return F.sort_array(
                F.array_distinct(F.flatten(F.collect_list(name)))
            ).alias(name)
        return F.zeroifnull(F.sum(name)).alias(name)

    agg_exprs = [build_agg_expr(name) for name in deltas.columns if name not in key]
    if not key:
        stored = read_matching_buckets(update, table, deltas)
        update.replace(table, stored.unionByName(deltas).agg(*agg_exprs))
        return
    deltas = materialize(deltas)
    stored = read_matching_buckets(update, table, deltas).join(
        deltas, list(key), "left_semi"
    )
    merged = stored.unionByName(deltas).groupBy(*key).agg(*agg_exprs)
    update.upsert(table, merged, key, bucket_by=bucket_by)
