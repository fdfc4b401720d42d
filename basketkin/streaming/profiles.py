"""Each customer's total and per-product basket counts, maintained as keyed streaming state.

Two stateful operators keep the counts exact however far apart a basket's lines arrive. The first
deduplicates baskets and basket-product pairs, with one state key for each. Only new entries reach
the second, which holds one profile per customer. Profile size is bounded by the catalogue size,
even for a house account.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from basketkin.kernels.batches import rebatch_by_key
from basketkin.sources.outputs import OutputFolder
from basketkin.streaming.live import LiveTable
from basketkin.streaming.sinks import revising

PROFILES = LiveTable("profiles", ("customer_id",))


def build_profiles_writer(lines: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer for the live `profiles` table. Each batch writes only changed profiles."""
    return revising(stream_profile_updates(lines), output, PROFILES)


def read_live_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the profiles as of the last completed batch, with the `customer_profile` schema."""
    return PROFILES.read(OutputFolder(spark, output))


def stream_profile_updates(lines: DataFrame) -> DataFrame:
    """Return a stream of the profiles updated by each batch of purchase lines."""
    id_type = lines.schema["product_id"].dataType.simpleString()
    state_schema = StructType.fromDDL(
        f"n_baskets long, ids array<{id_type}>, counts array<long>"
    )
    output_schema = StructType([lines.schema["customer_id"], *state_schema])

    def update_profile(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        total, ids, counts = state.getOption or (0, [], [])
        baskets_per_product = Counter(dict(zip(ids, counts)))
        for pdf in batches:
            columns = (
                pdf[name].tolist() for name in ("is_basket", "product_id", "rows")
            )
            for is_basket, product, increment in zip(*columns):
                if is_basket:
                    total += increment
                else:
                    baskets_per_product[product] += increment
        profile = total, list(baskets_per_product), list(baskets_per_product.values())
        state.update(profile)
        yield pd.DataFrame([(*key, *profile)], columns=output_schema.names)

    increments = _pre_aggregate_counts(
        _deduplicate_entries(lines), ["customer_id", "is_basket", "product_id"]
    )
    profiles = increments.groupBy("customer_id").applyInPandasWithState(
        update_profile,
        output_schema,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    products = F.arrays_zip(
        F.col("ids").alias("product_id"), F.col("counts").alias("n_baskets")
    )
    return profiles.select(
        "customer_id", "n_baskets", F.sort_array(products).alias("products")
    )


def _deduplicate_entries(lines: DataFrame) -> DataFrame:
    """Emit each basket and basket-product pair once, in the first batch that contains it."""
    # Basket-level entries use product 0 because pandas' default integer dtypes cannot hold null.
    placeholder = F.lit(0).cast(lines.schema["product_id"].dataType)
    entries = lines.withColumn("is_basket", F.explode(F.lit([False, True])))
    product = F.when(F.col("is_basket"), placeholder).otherwise(F.col("product_id"))
    key = ["customer_id", "basket_id", "is_basket", "product_id"]
    return (
        _pre_aggregate_counts(entries.withColumn("product_id", product), key)
        .select(key)
        .dropDuplicates()
    )


def _pre_aggregate_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per key map-side, as Spark does not pre-aggregate before keyed state operators."""
    schema = df.select(*key).schema.toNullable().add("rows", "long")

    def count_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, []):
            counts = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*key, "count_all"]).rename_columns(
                schema.names
            ).to_batches()

    return df.select(*key).mapInArrow(count_by_key, schema)
