"""Assortment planning jobs: product switching, delisting and range gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketkin.graph.assortment import select_assortment
from basketkin.operators import ranging, switching
from basketkin.operators.counts import BY_MODEL
from basketkin.operators.launches import classify_launch_buyers
from basketkin.operators.scoring import INDEXES, mirror_pairs
from basketkin.plans.inputs import Retailer
from basketkin.settings import Cutoffs, ModelSettings
from basketkin.sources.scratch import materialize


def switching_shares(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Estimate the share of a product's demand that would transfer to each of its substitutes."""
    return switching.switching_shares(
        Retailer(spark, data_dir).stored_scores(), BY_MODEL, cutoffs
    )


def delisting_demand_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the direct demand transfer from each delisted product to retained products."""
    retailer = Retailer(spark, data_dir)
    products = retailer.stored_counts().products
    shares = switching_shares(spark, data_dir)
    return switching.direct_transfer(products, shares, retailer.delisted(), BY_MODEL)


def cascading_demand_transfer(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Iteratively redistribute delisted demand, including through other delisted substitutes."""
    retailer = Retailer(spark, data_dir)
    products = retailer.stored_counts().products
    shares = switching_shares(spark, data_dir)
    return switching.cascading_transfer(
        products, shares, retailer.delisted(), BY_MODEL, steps
    )


def brand_switching_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand transfer by source and destination brand."""
    retailer = Retailer(spark, data_dir)
    products = retailer.stored_counts().products
    shares = switching_shares(spark, data_dir)
    return switching.brand_switching(products, shares, retailer.catalog(), BY_MODEL)


def observed_switching(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Join observed product switches within each section to their similarity and role indexes."""
    retailer = Retailer(spark, data_dir, settings)
    switches = materialize(
        switching.observed_switches(retailer.purchases, retailer.catalog())
    )
    join_keys = ["from_product", "to_product"]
    scores = mirror_pairs(retailer.year_pairs(), measures=INDEXES).toDF(
        *join_keys, *INDEXES
    )
    return switches.join(scores, join_keys)


def store_range_gaps(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the `k` most popular products each store neither sells nor has a substitute for."""
    retailer = Retailer(spark, data_dir, settings)
    lines = retailer.lines
    products = retailer.related_counts.products
    return ranging.range_gaps(
        lines, products, retailer.related_scores(), k, settings.cutoffs
    )


def core_range_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a core range per model that has a more popular substitute for each dropped product."""
    retailer = Retailer(spark, data_dir)
    return ranging.core_range(
        retailer.stored_counts().products, retailer.stored_scores()
    )


def choose_range_by_demand(
    spark: SparkSession, data_dir: str, keep: float = 0.5, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Select the fraction `keep` of each range's products that retains the most demand."""
    products = Retailer(spark, data_dir).stored_counts().products
    return select_assortment(products, switching_shares(spark, data_dir, cutoffs), keep)


def launch_buyer_sources(
    spark: SparkSession,
    data_dir: str,
    margin_weeks: int = 8,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Classify each new product's buyers as new, switched from substitutes or shared with them."""
    retailer = Retailer(spark, data_dir, settings)
    lines = retailer.lines
    scores = retailer.related_scores()
    return classify_launch_buyers(
        lines, retailer.window, scores, margin_weeks, settings.cutoffs
    )
