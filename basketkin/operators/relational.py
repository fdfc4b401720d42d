"""General DataFrame utilities, including window operations that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketkin.sources.scratch import materialize, materialize_with_metrics

MAX_WINDOW_ROWS = 100_000
# A join's hash table takes about 30 MB for this many narrow rows.
MAX_LOOKUP_ROWS = 500_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def labels_table(spark: SparkSession, name: str, labels: Sequence[str]) -> DataFrame:
    """Create one row per label, so that reports can include labels with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(name)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema.

    It reads no data source, so it can overwrite the table that the schema came from.
    """
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0, numPartitions=1).select(columns)


def join_both_sides(
    pairs: DataFrame,
    products: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join product columns onto both sides of each pair, as `<name>_a` and `<name>_b`.

    `columns` is a sequence of column names, or a mapping from source name to output name.
    """
    columns = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    joined = pairs
    for side in "ab":
        renamed = [
            F.col(source).alias(f"{name}_{side}") for source, name in columns.items()
        ]
        lookup = products.select(
            *by, F.col("product_id").alias(f"product_{side}"), *renamed
        )
        joined = joined.join(lookup, [*by, f"product_{side}"], how)
    added_cols = [f"{name}_{side}" for side in "ab" for name in columns.values()]
    return joined.select(*pairs.columns, *added_cols)


def with_group_size(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add each group's row count. Uses a join, which unlike a window can split a skewed group."""
    group_sizes = materialize(rows.groupBy(*keys).agg(F.count("*").alias(name)))
    return rows.join(group_sizes, list(keys)).select(*rows.columns, name)


def with_join_hint(df: DataFrame, rows: int) -> DataFrame:
    """Hint the strategy for joining `df`, which has one row per key, to a much larger table.

    `rows` is the row count of `df`. Spark plans by compressed size, which is a poor guide for
    narrow rows: it may broadcast millions of keys, or sort millions of the larger table's rows in
    one task. With a shuffle hash join, each task hashes only its partition of the keys and streams
    the other side. With too few partitions, this falls back to a sort-merge join, which can spill.
    """
    if rows <= MAX_LOOKUP_ROWS:
        return df
    fits_in_memory = rows <= MAX_LOOKUP_ROWS * shuffle_partitions(df)
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def enable_skew_join(joined: DataFrame, max_group_size: int | None) -> DataFrame:
    """Let Spark split a skewed join key, if there is one, regardless of the session config.

    By default Spark skips skew optimisation when the next step could reuse the join's partitioning.
    """
    return (
        joined.hint("rebalance") if (max_group_size or 0) > MAX_WINDOW_ROWS else joined
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return each group's top `k` rows with their `rank`. Tasks prune to `k` before the shuffle."""
    if not keys:
        rows = rows.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def rank_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. `order` must have no ties.

    Range partitioning distributes the rows evenly despite skew. Rows are numbered within each
    partition, then offset using a window over only the per-partition counts.
    """
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    indexed = materialize(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = indexed.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_size"), F.max("_position").alias("_last")
    )
    last_rank = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (last_rank - F.col("_last")).alias("_shift")
    )
    rank = (F.col("_position") + F.col("_shift")).alias(name)
    return indexed.join(offsets, [*keys, "_slice"]).select(*rows.columns, rank)


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    size: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of `size` within each group, excluding the current row.

    Group keys must be non-null. Range partitioning distributes the rows evenly despite skew. Rows
    are summed within each partition, then offset using a window over only the per-partition totals.
    """
    ordered = rows.repartitionByRange(*keys, *order)
    partition_keys = [*keys, "_slice"]
    partitioned = materialize(ordered.withColumn("_slice", F.spark_partition_id()))

    def prefix_sum(
        partition_by: Sequence[str], order_by: Sequence[str | Column]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(size).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(size)

    totals = partitioned.groupBy(partition_keys).agg(F.sum(size).alias(size))
    offsets = totals.select(
        *partition_keys, prefix_sum(keys, ["_slice"]).alias("_start")
    )
    total = F.col("_start") + prefix_sum(partition_keys, order)
    return partitioned.join(offsets, partition_keys).select(
        *rows.columns, total.alias(name)
    )


def preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add the maximum `value` over the preceding rows in each group.

    If `value` is a struct that starts with the `order` columns, this acts like `lag`. Groups larger
    than `max_rows` are range-partitioned evenly, and each partition is seeded with the maximum of
    the preceding partitions.
    """
    columns = rows.columns
    rows = materialize(rows.withColumn("_value", value))
    skewed_keys = rows.groupBy(*keys).count().filter(F.col("count") > max_rows)
    skewed_keys, metrics = materialize_with_metrics(
        skewed_keys.select(*keys), groups=F.count("*")
    )

    def prefix_max(
        partition_by: Sequence[str], order_by: Sequence[str | Column]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.max("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not metrics["groups"]:
        return rows.select(*columns, prefix_max(keys, order).alias(name))
    skewed_rows = rows.join(skewed_keys, list(keys), "semi").repartitionByRange(
        *keys, *order
    )
    partitioned = materialize(skewed_rows.withColumn("_slice", F.spark_partition_id()))
    seeds = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.max("_value").alias("_value"))
        .withColumns({"_value": prefix_max(keys, ["_slice"]), "_seed": F.lit(True)})
    )
    return (
        union_all([rows.join(skewed_keys, list(keys), "anti"), partitioned, seeds])
        .withColumn(
            name, prefix_max([*keys, "_slice"], [F.asc_nulls_last("_seed"), *order])
        )
        .filter(F.col("_seed").isNull())
        .select(*columns, name)
    )
