"""Jobs that report counts for the model year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.operators import counts, evidence
from basketkin.operators.presence import Presence
from basketkin.plans.inputs import Retailer
from basketkin.settings import ModelSettings
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import scratch_scope


def total_counts(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the model window and its total customer, basket, week and store counts."""
    retailer = Retailer(spark, data_dir, settings)
    return counts.total_counts(retailer.purchase_lines).select(
        F.lit(retailer.window.start).cast("bigint").alias("start_week"),
        F.lit(retailer.window.end).cast("bigint").alias("end_week"),
        *counts.TOTAL_COUNTS,
    )


def catalog_product_counts(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Count customers, baskets, weeks and stores per product; unsold catalog products get zeros."""
    retailer = Retailer(spark, data_dir, settings)
    return counts.add_unsold_products(
        counts.product_counts(retailer.purchases), retailer.catalog()
    )


def customer_profiles(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return one row per customer with total and per-product basket counts for the year."""
    lines = Retailer(spark, data_dir, settings).purchase_lines
    return counts.customer_profile(counts.basket_items(lines))


def product_presence(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """List the weeks and stores in which each product sold, for both availability corrections."""
    return counts.product_presence(Retailer(spark, data_dir, settings).purchases)


def shared_presence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Write each product's presence bitmaps and count the stores and weeks each pair shares.

    The `numbers` and `bitmaps` tables support this lookup for any two products; only pairs with
    a shared customer are returned.
    """
    retailer = Retailer(spark, data_dir, settings)
    folder = OutputFolder(spark, retailer.output(output))
    lines = retailer.purchases
    with scratch_scope():
        presence = Presence.of(lines)
        folder.write({"numbers": presence.numbers, "bitmaps": presence.bitmaps})
    stored_presence = Presence(folder.read("numbers"), folder.read("bitmaps"))
    return stored_presence.with_shared(
        counts.pair_counts(lines, [counts.CUSTOMERS_BOTH])
    )


def basket_pair_counts(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Count the baskets containing each product pair, and their distinct customers."""
    return evidence.bought_together(Retailer(spark, data_dir, settings).purchase_lines)


def absent_expected_pairs(
    spark: SparkSession,
    data_dir: str,
    expected_over: int = 5,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Find unscored pairs with no shared customers but an expected count above `expected_over`."""
    return evidence.absent_pairs(
        Retailer(spark, data_dir, settings).purchases, expected_over
    )
