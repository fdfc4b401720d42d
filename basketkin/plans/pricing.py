"""Pricing and promotion analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketkin.functions.relations import is_substitute, switching_weight
from basketkin.graph.slots import assign_slots
from basketkin.operators import prices
from basketkin.operators.prepare import filter_week_window
from basketkin.operators.promotions import (
    price_cut_effects,
    price_cut_revenue,
    role_excluding_linked_weeks,
)
from basketkin.plans.inputs import Retailer
from basketkin.settings import Cutoffs, ModelSettings
from basketkin.sources.scratch import materialize


def _partner_baskets(retailer: Retailer, relation: str) -> DataFrame:
    lines = retailer.lines
    scores = retailer.related_scores()
    cutoffs = retailer.settings.cutoffs
    promotions = retailer.table("promotions")
    return price_cut_effects(
        lines, retailer.window, scores, promotions, cutoffs, relation
    )


def _year_sales(retailer: Retailer, *extra_cols: str) -> DataFrame:
    return filter_week_window(retailer.dated_sales(extra_cols), retailer.window)


def _weekly_demand(retailer: Retailer) -> DataFrame:
    price_col = retailer.settings.columns.price
    return prices.weekly_demand(_year_sales(retailer, price_col), price_col)


def _weekly_revenue(retailer: Retailer) -> DataFrame:
    revenue_cols = retailer.settings.columns.quantity, retailer.settings.columns.price
    return prices.weekly_revenue(_year_sales(retailer, *revenue_cols), *revenue_cols)


def promotion_cannibalisation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compare the basket counts of a product's substitutes before and during each price cut."""
    return _partner_baskets(Retailer(spark, data_dir, settings), "substitute")


def promotion_halo(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compare the basket counts of a product's complements before and during each price cut."""
    return _partner_baskets(Retailer(spark, data_dir, settings), "complement")


def promotion_net_revenue(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute each price cut's net revenue change, including substitutes and complements."""
    retailer = Retailer(spark, data_dir, settings)
    scores = materialize(retailer.related_scores())
    promotions = retailer.table("promotions")
    revenue = _weekly_revenue(retailer)
    return price_cut_revenue(
        revenue, retailer.window, scores, promotions, settings.cutoffs
    )


def role_outside_link_promotions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Recompute the role index of link-save pairs, excluding their promotion weeks.

    This distinguishes true complements from pairs bought together only because of the promotion.
    """
    retailer = Retailer(spark, data_dir, settings)
    lines = retailer.lines
    pairs = retailer.year_pairs()
    promotions = retailer.table("promotions")
    return role_excluding_linked_weeks(
        lines, retailer.window, pairs, promotions, settings.limits
    )


def own_price_elasticity(
    spark: SparkSession,
    data_dir: str,
    min_weeks: int = 10,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Estimate each product's own-price elasticity from weekly basket counts."""
    return prices.own_elasticities(
        _weekly_demand(Retailer(spark, data_dir, settings)), min_weeks
    )


def cross_price_elasticity(
    spark: SparkSession,
    data_dir: str,
    min_weeks: int = 10,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Estimate each substitute pair's cross-price elasticity from weekly basket counts."""
    retailer = Retailer(spark, data_dir, settings)
    scores = retailer.related_scores()
    return prices.cross_elasticities(
        _weekly_demand(retailer), scores, min_weeks, settings.cutoffs
    )


def price_rise_impact(
    spark: SparkSession,
    data_dir: str,
    rise: float = 0.01,
    min_weeks: int = 10,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Estimate the revenue impact of raising each product's price, including substitution."""
    retailer = Retailer(spark, data_dir, settings)
    scores = retailer.related_scores()
    weekly_demand = _weekly_demand(retailer)
    own_elasticities = prices.own_elasticities(weekly_demand, min_weeks)
    cross_elasticities = prices.cross_elasticities(
        weekly_demand, scores, min_weeks, settings.cutoffs
    )
    return prices.price_rise_effects(
        own_elasticities, cross_elasticities, _weekly_revenue(retailer), rise
    )


def plan_promotion_slots(
    spark: SparkSession, data_dir: str, slots: int = 4, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Assign products to promotion slots, separating strong substitutes where possible."""
    scores = Retailer(spark, data_dir).stored_scores().filter(is_substitute(cutoffs))
    return assign_slots(scores.withColumn("weight", switching_weight(cutoffs)), slots)
