"""Price elasticities and revenue effects. `sales` are dated lines, including anonymous ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.functions.relations import is_substitute
from basketkin.operators.counts import PAIR_KEY
from basketkin.settings import Cutoffs
from basketkin.sources.scratch import materialize

NEGLIGIBLE_SLOPE = 1e-6
NEGLIGIBLE_CENTS = 1e-4


def weekly_demand(sales: DataFrame, price_col: str) -> DataFrame:
    """Compute `price` and `demand` (distinct baskets) per product and week.

    The price is the minimum paid, which captures a promotion even if it did not run all week. Free
    items are excluded from the price.
    """
    return materialize(
        sales.groupBy("product_id", "week_id").agg(
            F.min(F.when(F.col(price_col) > 0, F.col(price_col))).alias("price"),
            F.count_distinct("basket_id").alias("demand"),
        )
    )


def weekly_revenue(sales: DataFrame, quantity_col: str, price_col: str) -> DataFrame:
    """Compute exact `revenue_cents` per product and week, after deduplicating identical rows."""
    cents = F.zeroifnull(
        F.round(F.sum(F.col(quantity_col) * F.col(price_col)) * 100).cast("bigint")
    )
    by_week = sales.distinct().groupBy("product_id", "week_id")
    return materialize(by_week.agg(cents.alias("revenue_cents")))


def own_elasticities(weekly: DataFrame, min_weeks: int = 10) -> DataFrame:
    """Fit the slope of ln(demand) on ln(price) for each product in `weekly_demand` output."""
    return _fit_slopes(weekly.dropna(), ["product_id"], min_weeks)


def cross_elasticities(
    weekly: DataFrame,
    scores: DataFrame,
    min_weeks: int = 10,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Fit the slope of ln(`product_b` demand) on ln(`product_a` price) for each substitute pair."""
    prices = weekly.select(
        F.col("product_id").alias("product_a"), "week_id", "price"
    ).dropna()
    demands = weekly.select(F.col("product_id").alias("product_b"), "week_id", "demand")
    substitutes = materialize(scores.filter(is_substitute(cutoffs)).select(*PAIR_KEY))
    weekly_pairs = substitutes.join(prices, "product_a").join(
        demands, ["product_b", "week_id"]
    )
    return _fit_slopes(weekly_pairs, PAIR_KEY, min_weeks)


def price_rise_effects(
    own: DataFrame, cross: DataFrame, revenue: DataFrame, price_rise: float = 0.01
) -> DataFrame:
    """Estimate the first-order revenue effect of a `price_rise` on each product and substitutes."""
    totals = revenue.groupBy("product_id").agg(
        F.sum("revenue_cents").alias("revenue_cents")
    )
    scaled_revenue = price_rise * F.col("revenue_cents")
    elasticity = F.col("elasticity")
    substitute_effects = (
        cross.join(totals.withColumnRenamed("product_id", "product_b"), "product_b")
        .groupBy(F.col("product_a").alias("product_id"))
        .agg(
            F.count("*").alias("n_substitutes"),
            F.sum(scaled_revenue * elasticity).alias("switched"),
        )
    )
    joined = (
        own.join(totals, "product_id")
        .join(substitute_effects, "product_id", "left")
        .fillna(0)
    )
    changes = {
        "own": scaled_revenue * (1 + elasticity),
        "substitute": F.col("switched"),
    }
    changes["net"] = changes["own"] + changes["substitute"]
    return joined.select(
        "product_id",
        "elasticity",
        "revenue_cents",
        "n_substitutes",
        *[
            _zero_if_negligible(v, NEGLIGIBLE_CENTS).alias(f"{n}_change_cents")
            for n, v in changes.items()
        ],
    )


def _fit_slopes(weekly: DataFrame, key: Sequence[str], min_weeks: int) -> DataFrame:
    """Fit a least-squares slope for each key with at least `min_weeks` and a varying price."""
    return (
        weekly.groupBy(*key)
        .agg(
            F.count("*").alias("n_weeks"),
            (F.min("price") < F.max("price")).alias("price_moved"),
            F.regr_slope(F.ln("demand"), F.ln("price")).alias("slope"),
        )
        .filter(F.col("price_moved") & (F.col("n_weeks") >= min_weeks))
        .select(
            *key,
            "n_weeks",
            _zero_if_negligible(F.col("slope"), NEGLIGIBLE_SLOPE).alias("elasticity"),
        )
    )


def _zero_if_negligible(value: Column, tolerance: float) -> Column:
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
