"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketkin.llm.kernels.text import rebatch_by_size
from basketkin.operators.relational import shuffle_partitions
from basketkin.sources.scratch import materialize

CHUNK_BYTES = 2 << 20


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(name, F.lit("")).alias(name)


def text_hash() -> Column:
    """Hash `text` to distinguish rows that share an ID."""
    return F.xxhash64(text_or_empty())


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether `crc32(str(doc_id)) % folds` equals `fold`. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def bisect(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending `bounds` that are at most `value`, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.from_json(F.lit(str(list(bounds))), "array<long>")
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(pos: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, pos + step) <= value, pos + step
        ).otherwise(pos)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ID column `row`. The result is materialized so IDs are stable across retries."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


class _SelfContainedPickle:
    """Wrapper that unpickles to its wrapped value, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a bounded-size model to the executors of `df`, instead of sending it per task."""
    return df.sparkSession.sparkContext.broadcast(_SelfContainedPickle(value))


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace `text` with the `output_ddl` columns by applying `batch_fn` to chunks of texts."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", chunk_bytes):
            columns = [*chunk.drop_columns("text").columns, *batch_fn(chunk["text"])]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.withColumn("text", text_or_empty()).mapInArrow(map_batches, schema)


def salted_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table with one row per `key`, salting by `row` ID to mitigate skew.

    Lookup rows are replicated only for salts seen with their key, so rare keys add no overhead.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64("row"), 8 * shuffle_partitions(df))
    )
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def join_by_document(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to per-document results on `doc_id` (null-safe) and `text_hash`.

    The two sides are returned as the structs `doc` and `verdict` to avoid column name collisions.
    """
    left = docs.select(F.struct("*").alias("doc"), text_hash().alias("text_hash"))
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("verdict.doc_id"))
    same_text = F.col("text_hash") == F.col("verdict.text_hash")
    return left.join(
        results.select(F.struct("*").alias("verdict")), same_id & same_text, how
    )
