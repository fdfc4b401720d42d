"""Collect the distinct products per key using map-side aggregation and a single shuffle.

Each task aggregates one batch at a time, so it never holds all its keys and products in memory, and
a hot key produces only one row per batch. The partial sets are then sorted by key and merged in a
streaming pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from basketkin.kernels.batches import TARGET_BATCH_BYTES, rebatch_by_key
from basketkin.kernels.sets import union_by_key, union_by_kind, union_sorted_batches


def collect_product_sets(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "product_id",
    weighted: bool = False,
    batch_bytes: int = TARGET_BATCH_BYTES,
) -> DataFrame:
    """Collect each key's distinct products into a `products` array, sorted ascending.

    `column` may hold product IDs or arrays of them. Null products are dropped. If `weighted`, also
    add `weight` (the key's row count) and `weights` (each product's frequency in those rows).
    """
    keys = list(dict.fromkeys(keys))
    df = df.select(*keys, F.col(column).alias("products"))
    field_types = {field.name: field.dataType for field in df.schema}
    dtype = field_types["products"]
    field_types["products"] = ArrayType(
        dtype.elementType if isinstance(dtype, ArrayType) else dtype
    )
    if weighted:
        field_types |= {"weight": LongType(), "weights": ArrayType(LongType())}
    schema = StructType([StructField(*field) for field in field_types.items()])

    def partial_agg(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            union_by_key(batch, keys, weighted)
            for batch in rebatch_by_key(batches, (), batch_bytes)
        )

    return _merge_partial_sets(
        df.mapInArrow(partial_agg, schema), keys, weighted, batch_bytes
    )


def collect_product_sets_by_kind(
    lines: DataFrame,
    keys_by_kind: Mapping[str, Sequence[str]],
    batch_bytes: int = TARGET_BATCH_BYTES,
) -> DataFrame:
    """Collect product sets like `collect_product_sets` for several grouping sets in one pass.

    `kind` identifies each row's grouping set, and keys outside that set are null. Rows are sorted
    by the keys in the order given, which is fastest with the highest-cardinality key first.
    """
    keys = list(
        dict.fromkeys(key for kind_keys in keys_by_kind.values() for key in kind_keys)
    )
    df = lines.select(*keys, F.col("product_id").alias("products"))
    *key_fields, id_field = df.schema
    schema = (
        StructType(key_fields)
        .add("kind", StringType())
        .add("products", ArrayType(id_field.dataType))
    )

    def partial_agg(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, (), batch_bytes):
            yield from union_by_kind(batch, keys_by_kind)

    return _merge_partial_sets(
        df.mapInArrow(partial_agg, schema), [*keys, "kind"], False, batch_bytes
    )


def _merge_partial_sets(
    partial_sets: DataFrame, keys: Sequence[str], weighted: bool, batch_bytes: int
) -> DataFrame:
    def final_agg(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return union_sorted_batches(
            rebatch_by_key(batches, (), batch_bytes), keys, weighted
        )

    sorted_sets = partial_sets.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_sets.mapInArrow(final_agg, partial_sets.schema)
