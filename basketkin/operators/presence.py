"""Bitmaps of the weeks and stores in which each product sold.

Weeks and stores get dense bit positions, so 1,649 stores take 26 words regardless of their IDs.
Any pair's shared store count is the popcount of a bitwise AND, computed in the JVM without reading
the sales. Positions never change and words merge by OR, so new lines can be added incrementally.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketkin.functions.bitmaps import (
    bitmap_cardinality,
    intersection_cardinality,
    to_bitmap,
    word_and_bit,
)
from basketkin.operators.counts import CountModel
from basketkin.operators.relational import join_both_sides, union_all
from basketkin.sources.scratch import materialize

# Maps each bitmap name to the key column it encodes.
BITMAPS = {"stores": "store_id", "weeks": "week_id"}


def extract_presence(lines: DataFrame) -> DataFrame:
    """Return the distinct (product, `store_id`) and (product, `week_id`) rows in one pass."""
    grouping_sets = [["product_id", key] for key in BITMAPS.values()]
    return (
        lines.groupingSets(grouping_sets, "product_id", *BITMAPS.values())
        .count()
        .drop("count")
    )


def assign_bit_positions(
    presence: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Assign a 0-based `number` to each store and week in `presence`, keeping `existing` ones."""
    keys = list(BITMAPS.values())
    positions = presence.select(*keys, F.lit(None).cast("int").alias("number"))
    positions = (
        (positions if existing is None else positions.unionByName(existing))
        .groupBy(keys)
        .max("number")
    )
    window = Window.partitionBy(F.isnull(keys[0])).orderBy(
        F.asc_nulls_last("max(number)"), *keys
    )
    return positions.select(*keys, (F.row_number().over(window) - 1).alias("number"))


def build_bitmap_words(presence: DataFrame, positions: DataFrame) -> DataFrame:
    """Build the `stores` and `weeks` words per product and `word` index; null if no bit is set."""
    word, bit = word_and_bit("number")

    def build_bitmasks(name: str, key: str) -> DataFrame:
        indexed = presence.join(positions.select(key, "number"), key)
        return indexed.select("product_id", word.alias("word"), bit.alias(name))

    bitmasks = union_all(build_bitmasks(name, key) for name, key in BITMAPS.items())
    merged_words = (F.bit_or(name).alias(name) for name in BITMAPS)
    return bitmasks.groupBy("product_id", "word").agg(*merged_words)


def pack_bitmaps(words: DataFrame) -> DataFrame:
    """Pack `build_bitmap_words` output into one row of `stores` and `weeks` bitmaps per product."""
    entries = {
        name: F.when(F.isnotnull(name), F.struct("word", name)) for name in BITMAPS
    }
    maps = [
        F.map_from_entries(F.collect_list(entries[name])).alias(name)
        for name in BITMAPS
    ]
    aggregated = words.groupBy("product_id").agg(*maps)
    return aggregated.withColumns({name: to_bitmap(F.col(name)) for name in BITMAPS})


@dataclass(frozen=True)
class Presence:
    """Store and week bit positions (`numbers`) and per-product `bitmaps`. Persist both."""

    numbers: DataFrame
    bitmaps: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> Presence:
        presence = materialize(extract_presence(lines))
        positions = materialize(assign_bit_positions(presence))
        return cls(
            positions,
            materialize(pack_bitmaps(build_bitmap_words(presence, positions))),
        )

    @cached_property
    def totals(self) -> dict[str, int]:
        """The total number of `stores` and `weeks`."""
        counts = (F.count(key).alias(name) for name, key in BITMAPS.items())
        return self.numbers.agg(*counts).first().asDict()

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add `stores_both` and `weeks_both`, which are 0 if either product never sold."""
        shared_counts = [
            intersection_cardinality(f"{name}_a", f"{name}_b", self.totals[name]).alias(
                f"{name}_both"
            )
            for name in BITMAPS
        ]
        joined = join_both_sides(pairs, self.bitmaps, list(BITMAPS), how="left")
        return joined.select(*pairs.columns, *shared_counts)

    def complete(self, model: CountModel) -> CountModel:
        """Add week and store counts to a single model's customer and basket counts."""
        names = ("week", "store")
        totals = {
            f"total_{name}s": F.lit(self.totals[f"{name}s"]).cast("long")
            for name in names
        }
        counts = [
            bitmap_cardinality(f"{name}s").alias(f"{name}_count") for name in names
        ]
        return CountModel(
            model.totals.withColumns(totals),
            model.products.join(
                self.bitmaps.select("product_id", *counts), "product_id"
            ),
            self.with_shared(model.pairs),
        )
