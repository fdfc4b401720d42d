"""Count product co-occurrences across sets without exploding each set into pairs.

A *holder* is a set of products: a basket, a customer's history, a store's assortment or a week's
sales. With X as the holder-by-product matrix, the pair counts are the matrix product X'X. Hashing
the products into blocks partitions X'X into tiles, and a single shuffle sends each tile the holder
slices (*pieces*) it needs. Each task aggregates its pieces and returns one row per pair,
regardless of how many holders contributed to it.

This bounds the work per task, even with skewed data. A customer who bought the whole catalogue is
spread over all tiles, and a hot tile is split into shards whose partial counts Spark then sums.
Each product in a holder is shuffled about once per block, versus once per partner in a self-join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Tuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from basketkin.kernels.batches import rebatch_by_key
from basketkin.kernels.pieces import cut, pack, tile_number, unpack
from basketkin.kernels.tiles import DenseTile, SparseTile, PairAggregate
from basketkin.operators.tiling import Tiling, Workload


def cooccurrence(
    holders: DataFrame,
    aggregates: Sequence[PairAggregate],
    by: Sequence[str] = (),
    min_count: int = 1,
    plan: Tiling | Workload | None = None,
    lacking: str | None = None,
) -> DataFrame:
    """One row per group and pair `product_a < product_b` whose first tally reaches `minimum`.

    `holders` has the `by` columns, `kind`, and `products`: an array without repeats or nulls, or
    an array of such sets. It also has what the tallies add: `weight`, or `weights` in the order
    of `products`. It is read twice unless its tiling or its workload is given as `plan`. If
    `lacking` names a tally, only the pairs for which that one is 0 are returned.
    """
    products = product_workloads(holders, aggregates[0].kind, by)
    tiling = plan or Workload.measure(products, by)
    if isinstance(tiling, Workload):
        tiling = Tiling.fit(
            tiling, holders.sparkSession.sparkContext.defaultParallelism
        )
    pieces = _partition_holders(holders, aggregates, by, tiling)
    product_type = products.schema["product_id"].dataType
    cells = _sum_tiles(pieces, aggregates, by, tiling, min_count, lacking, product_type)
    pairs = _normalize_pair_order(cells, aggregates)
    if tiling.shards == 1:
        return pairs
    count_cols = [column for agg in aggregates for column in agg.columns]
    return (
        pairs.groupBy(*by, "product_a", "product_b")
        .agg(*[F.sum(column).alias(column) for column in count_cols])
        .filter(F.col(count_cols[0]) >= min_count)
        .filter(F.col(lacking) == 0 if lacking else F.lit(True))
    )


def product_workloads(
    holders: DataFrame, primary_kind: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute per-product `Workload` statistics, plus any `extra_aggs` over the `kind` column."""
    if isinstance(holders.schema["products"].dataType.elementType, ArrayType):
        holders = holders.withColumn("products", F.explode("products"))
    n_partners = F.when(F.col("kind") == primary_kind, F.size("products")).otherwise(0)
    return (
        holders.withColumn("partners", n_partners)
        .select(
            *by, "kind", "partners", F.explode_outer("products").alias("product_id")
        )
        .groupBy(*by, "product_id")
        .agg(
            *extra_aggs,
            F.count("*").alias("items"),
            F.sum("partners").alias("partners"),
        )
    )


def _build_schema(
    groups: DataFrame, by: Sequence[str], **columns: DataType | str
) -> StructType:
    schema = StructType()
    for name, data_type in (
        {name: groups.schema[name].dataType for name in by} | columns
    ).items():
        schema.add(name, data_type)
    return schema


def _partition_holders(
    holders: DataFrame,
    aggregates: Sequence[PairAggregate],
    by: Sequence[str],
    tiling: Tiling,
) -> DataFrame:
    """Split holders into serialized per-tile pieces and assign each row a task id."""
    keys = [*by, "kind"]
    blocks = tiling.blocks
    tiles = tiling.tiles
    cols_by_kind = {agg.kind: {"products"} for agg in aggregates}
    for agg in aggregates:
        cols_by_kind[agg.kind] |= {agg.adds} & {"weight", "weights"}

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, keys):
            key_cols = {name: batch[name][:1] for name in keys}
            projected = batch.select(sorted(cols_by_kind[batch["kind"][0].as_py()]))
            for low, high, pieces in cut(projected, blocks, tiles):
                tile_col = {"tile": [tile_number(low, high, blocks)]}
                yield pa.record_batch(key_cols | tile_col | {"pieces": [pack(pieces)]})

    holders = holders.filter(F.col("kind").isin(*cols_by_kind))
    holders = holders.select(*keys, *sorted(set.union(*cols_by_kind.values())))
    if "weights" in holders.columns:
        # Spark takes quadratic time to convert consecutive null arrays to Arrow.
        holders = holders.withColumn("weights", F.coalesce("weights", F.array()))
    schema = _build_schema(holders, keys, tile="long", pieces="binary")
    task = tiling.task_of(F.col("tile"), by)
    return holders.mapInArrow(split_partition, schema).select(
        task.alias("task"), *keys, "pieces"
    )


def _sum_tiles(
    pieces: DataFrame,
    aggregates: Sequence[PairAggregate],
    by: Sequence[str],
    tiling: Tiling,
    min_count: int,
    lacking: str | None,
    product_type: DataType,
) -> DataFrame:
    count_cols = {column: "long" for agg in aggregates for column in agg.columns}
    schema = _build_schema(
        pieces, by, product_a=product_type, product_b=product_type, **count_cols
    )
    # Shards only have partial sums, so filtering must wait until they are merged.
    min_count, lacking = (min_count, lacking) if tiling.shards == 1 else (0, None)
    first_diagonal_task = tiling.first_diagonal_task
    is_sparse = tiling.sparse

    def sum_tile(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        task, *group = key
        is_diagonal = task.as_py() >= first_diagonal_task
        rows = (
            row
            for batch in batches
            for row in zip(batch["kind"].to_pylist(), batch["pieces"])
        )
        if is_sparse:
            rows = list(rows)
            primary_pieces = (
                unpack(packed) for kind, packed in rows if kind == aggregates[0].kind
            )
            tile = SparseTile(aggregates, is_diagonal, primary_pieces)
        else:
            tile = DenseTile(aggregates, is_diagonal)
        for kind, packed in rows:
            tile.add(kind, unpack(packed))
        for cells in tile.cells(min_count):
            n_rows = len(cells["product_a"])
            key_cols = {
                name: pa.repeat(value, n_rows) for name, value in zip(by, group)
            }
            result = pa.record_batch(key_cols | cells)
            yield result.filter(result[lacking].to_numpy() == 0) if lacking else result

    partitioned = pieces.repartitionById(tiling.tasks, "task")
    return partitioned.groupBy("task", *by).applyInArrow(sum_tile, schema)


def _normalize_pair_order(
    cells: DataFrame, aggregates: Sequence[PairAggregate]
) -> DataFrame:
    prefixes = ["product", *[agg.name for agg in aggregates if agg.adds == "weights"]]
    return cells.withColumns(
        {
            f"{name}_{side}": F.expr(
                f"IF(product_a < product_b, {name}_{side}, {name}_{other})"
            )
            for name in prefixes
            for side, other in ("ab", "ba")
        }
    )
