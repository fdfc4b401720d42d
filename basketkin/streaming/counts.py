"""Exact incremental maintenance of the three count tables from streaming purchase lines.

Counts are not additive over time: one new line can bring a customer's whole history into a pair.
They are additive over baskets and customers, so those are stored as state, and each batch applies
a delta: the new contribution of the affected baskets and customers minus the old one. Weeks and
stores are stored as per-product bitmaps and intersected on read, so only pairs with a common
customer are ever stored.

Each batch looks up only baskets and customers, and writes only deltas to each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketkin.concurrency import for_each_table
from basketkin.operators import presence
from basketkin.operators.cooccurrence import cooccurrence
from basketkin.operators.counts import (
    BASKETS_ANY,
    BASKETS_BOTH,
    BASKETS_EACH,
    CUSTOMERS_BOTH,
    PAIR_KEY,
    CountModel,
    basket_items,
    customer_holders,
    aggregate_profiles,
    holder_totals,
    holders_per_product,
)
from basketkin.operators.relational import union_all
from basketkin.sources.outputs import OutputFolder, StagedUpdate
from basketkin.sources.scratch import materialize
from basketkin.streaming.live import SUM, LiveTable
from basketkin.streaming.sinks import updating

_COUNT_TABLES = (
    LiveTable("totals", (), SUM),
    LiveTable("products", ("product_id",), SUM),
    LiveTable("pairs", PAIR_KEY, SUM),
)
_BASKETS = LiveTable(
    "baskets", ("customer_id", "basket_id"), "flatten(collect_list({}))", looked_up=True
)
_TALLIES = LiveTable("tallies", ("customer_id", "product_id"), SUM, looked_up=True)
_PRESENCE = LiveTable("presence", ("product_id", "word"), "bit_or({})")
TABLES = (*_COUNT_TABLES, _BASKETS, _TALLIES, _PRESENCE)

_PAIR_TALLIES = (CUSTOMERS_BOTH, BASKETS_ANY, BASKETS_EACH, BASKETS_BOTH)
_BEFORE, _NOW = -1, 1


def build_counts_writer(lines: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that maintains the count tables from a stream of purchase lines."""
    return updating(lines, output, add_lines, TABLES)


def read_live_counts(spark: SparkSession, output: str) -> CountModel:
    """Read the counts as of the last completed batch, ready for scoring."""
    folder = OutputFolder(spark, output)
    bitmaps = materialize(presence.pack_bitmaps(_PRESENCE.read(folder)))
    counts = CountModel(*(table.read(folder) for table in _COUNT_TABLES))
    return presence.Presence(folder.read("numbers"), bitmaps).complete(counts)


def add_lines(lines: DataFrame, update: StagedUpdate, batch: int) -> None:
    """Apply a micro-batch's deltas to all tables. The lines may include duplicates."""
    folder = update.folder
    updated_baskets = _get_updated_baskets(folder, basket_items(lines))
    # For `aggregate_profiles`, a null product represents the basket itself.
    entries = F.when(F.isnull("before"), F.concat("gained", F.array(F.lit(None))))
    increments = updated_baskets.select(
        "customer_id", F.explode(entries.otherwise(F.col("gained")))
    )
    increments = (
        increments.groupBy(increments.columns).count().toDF(*_TALLIES.key, "n_baskets")
    )
    batch_presence = materialize(presence.extract_presence(lines))
    stored_positions = folder.read("numbers") if "numbers" in folder.tables else None
    bit_positions = materialize(
        presence.assign_bit_positions(batch_presence, stored_positions)
    )
    deltas = {
        **_compute_count_deltas(
            materialize(_build_signed_changes(folder, updated_baskets, increments))
        ),
        _BASKETS.name: updated_baskets.select(
            *_BASKETS.key, F.col("gained").alias("products")
        ),
        _TALLIES.name: increments,
        _PRESENCE.name: presence.build_bitmap_words(batch_presence, bit_positions),
    }
    tables = {table.name: table for table in TABLES}
    for_each_table(deltas, lambda name, df: tables[name].add(update, df, batch))
    update.replace("numbers", bit_positions)


def _get_updated_baskets(folder: OutputFolder, incoming: DataFrame) -> DataFrame:
    """Return changed baskets with added (`gained`) and prior (`before`, null if new) products."""
    key = list(_BASKETS.key)
    stored = incoming.limit(0)
    if _BASKETS.exists(folder):
        stored = _BASKETS.look_up(folder, incoming.select(key))
    joined = incoming.join(stored.withColumnRenamed("products", "before"), key, "left")
    added = F.coalesce(F.array_except("products", "before"), "products").alias("gained")
    return materialize(
        joined.select(*key, "before", added).filter(F.size("gained") > 0)
    )


def _build_signed_changes(
    folder: OutputFolder, updated_baskets: DataFrame, increments: DataFrame
) -> DataFrame:
    """Return the old (sign -1) and new (sign +1) states of updated baskets and their customers."""
    history = increments.limit(0)
    if _TALLIES.exists(folder):
        history = _TALLIES.look_up(
            folder, updated_baskets.select("customer_id").distinct()
        )
    states = history.withColumn("sign", F.explode(F.lit([_BEFORE, _NOW])))
    profiles = aggregate_profiles(
        union_all([states, increments.withColumn("sign", F.lit(_NOW))]), ["sign"]
    )
    versions = (
        f"stack(2, {_BEFORE}, before, {_NOW}, coalesce(before || gained, gained))"
    )
    baskets = updated_baskets.selectExpr(
        "'basket' AS kind", f"{versions} AS (sign, products)"
    ).dropna()
    return union_all([customer_holders(profiles), baskets])


def _compute_count_deltas(signed_changes: DataFrame) -> dict[str, DataFrame]:
    signed_counts = (
        holder_totals(signed_changes, ["sign"]).drop("total_weeks", "total_stores"),
        holders_per_product(signed_changes, ["sign"]).drop("week_count", "store_count"),
        cooccurrence(signed_changes, _PAIR_TALLIES, ["sign"]),
    )

    def sum_signed(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
        count_cols = [name for name in df.columns if name not in ("sign", *key)]
        return df.groupBy(*key).agg(
            *(F.expr(f"sum(sign * {name}) AS {name}") for name in count_cols)
        )

    return {
        table.name: sum_signed(df, table.key)
        for table, df in zip(_COUNT_TABLES, signed_counts)
    }
