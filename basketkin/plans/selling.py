"""Recommendation jobs for cross-selling and product substitution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.operators import recommend
from basketkin.operators.counts import BY_MODEL
from basketkin.plans.inputs import Retailer
from basketkin.settings import Cutoffs, ModelSettings
from basketkin.sources.scratch import materialize


def top_complements(
    spark: SparkSession, data_dir: str, k: int = 10, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return the top `k` complements to cross-sell for each product in each stored model."""
    scores = Retailer(spark, data_dir).stored_scores()
    return recommend.top_complements(scores, k, BY_MODEL, cutoffs)


def top_substitutes(
    spark: SparkSession, data_dir: str, k: int = 5, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return the top `k` substitutes per product and stored model, excluding delisted substitutes."""
    retailer = Retailer(spark, data_dir)
    scores = retailer.stored_scores()
    return recommend.top_substitutes(scores, k, retailer.delisted(), BY_MODEL, cutoffs)


def customer_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Recommend complements of each customer's purchases, excluding products already bought."""
    retailer = Retailer(spark, data_dir, settings)
    lines = retailer.purchases
    scores = retailer.related_scores()
    complements = materialize(
        recommend.top_complements(scores, cutoffs=settings.cutoffs)
    )
    return recommend.recommend_products(lines, complements, k)


def cross_sell_hit_rate(
    spark: SparkSession,
    data_dir: str,
    depth: int = 10,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute the cross-sell hit rate at each k on holdout baskets from after the model year."""
    retailer = Retailer(spark, data_dir, settings)
    complements = recommend.top_complements(
        retailer.related_scores(), depth, cutoffs=settings.cutoffs
    )
    holdout_lines = retailer.settled.lines.filter(
        F.col("week_id") > F.lit(retailer.window.end)
    )
    return recommend.list_hit_rates(holdout_lines, complements, depth)


def stock_out_replacements(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """For each stock-out, return the best substitute the store sells and has in stock at the time."""
    retailer = Retailer(spark, data_dir, settings)
    stock_outs = retailer.table("stock_outs")
    lines = retailer.purchases
    scores = retailer.related_scores()
    return recommend.outage_replacements(stock_outs, lines, scores, settings.cutoffs)
