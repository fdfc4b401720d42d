"""Measure the effect of promotions on related products and on pair scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.functions.relations import is_complement, is_substitute
from basketkin.functions.weeks import in_window
from basketkin.kernels.tiles import PairAggregate
from basketkin.operators.cooccurrence import cooccurrence
from basketkin.operators.counts import (
    HOLDER_KEYS,
    PAIR_KEY,
    basket_items,
    count_holders,
    customer_holders,
    customer_profile,
    product_sets,
    purchase_holders,
)
from basketkin.operators.relational import union_all
from basketkin.operators.scoring import score_pairs
from basketkin.settings import Cutoffs, Limits, WeekWindow
from basketkin.sources.scratch import materialize

PRICE_CUT = "price_cut"
LINK_SAVE = "link_save"
_PRICE_CUT_KEY = ("product_id", "start_week", "end_week")
_RELATIONS = {"substitute": is_substitute, "complement": is_complement}


def _baskets_by_weeks(lines: DataFrame, key: str) -> DataFrame:
    """Count `baskets` by key and by the exact set of `weeks` their lines fall in.

    A basket can span weeks, so weekly counts are not additive over a period. These counts are.
    """
    group_keys = dict.fromkeys([key, *HOLDER_KEYS["basket"]])
    baskets = lines.groupBy(*group_keys).agg(
        F.sort_array(F.collect_set("week_id")).alias("weeks")
    )
    return baskets.groupBy(key, "weeks").agg(F.count("*").alias("baskets"))


def _count_baskets_in_weeks(week_predicate: Callable[[Column], Column]) -> Column:
    return F.sum(
        F.when(F.exists("weeks", week_predicate), F.col("baskets")).otherwise(0)
    )


def _baseline_start_week() -> Column:
    return F.expr("start_week - (end_week - start_week + 1)")


def _is_before_cut(week: Column) -> Column:
    return week.between(_baseline_start_week(), F.col("start_week") - 1)


def _is_during_cut(week: Column) -> Column:
    return week.between(F.col("start_week"), F.col("end_week"))


def _is_unlinked(week: Column) -> Column:
    return F.find_in_set(week.cast("string"), "linked") == 0


def price_cuts(promotions: DataFrame, window: WeekWindow) -> DataFrame:
    """Return the distinct price cuts that fit in the window with an equal-length prior baseline."""
    start = F.col("start_week")
    end = F.col("end_week")
    fits_window = F.when(
        in_window(start, window) & in_window(end, window),
        _baseline_start_week() >= window.start,
    )
    cuts = promotions.filter(
        (F.col("mechanic") == PRICE_CUT) & (start <= end) & fits_window
    )
    return cuts.select(*_PRICE_CUT_KEY).distinct()


def price_cut_effects(
    lines: DataFrame,
    window: WeekWindow,
    scores: DataFrame,
    promotions: DataFrame,
    cutoffs: Cutoffs = Cutoffs(),
    relation: str = "substitute",
) -> DataFrame:
    """Count each substitute's or complement's baskets during a price cut and its baseline."""
    partner_col = f"{relation}_id"
    partners = (
        scores.filter(_RELATIONS[relation](cutoffs))
        .select(*PAIR_KEY)
        .toDF("product_id", partner_col)
    )
    cut_partners = materialize(
        price_cuts(promotions, window).join(partners, "product_id")
    )
    partner_lines = lines.withColumnRenamed("product_id", partner_col).join(
        cut_partners, partner_col, "left_semi"
    )
    return (
        cut_partners.join(
            _baskets_by_weeks(partner_lines, partner_col), partner_col, "left"
        )
        .groupBy(*_PRICE_CUT_KEY, partner_col)
        .agg(
            _count_baskets_in_weeks(_is_before_cut).alias("baskets_before"),
            _count_baskets_in_weeks(_is_during_cut).alias("baskets_during"),
        )
        .withColumn("basket_ratio", F.try_divide("baskets_during", "baskets_before"))
    )


def price_cut_revenue(
    revenue: DataFrame,
    window: WeekWindow,
    scores: DataFrame,
    promotions: DataFrame,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Compute each price cut's revenue change for its product, substitutes and complements.

    The change is total `weekly_revenue` during the cut minus that of as many preceding weeks.
    """
    cuts = materialize(price_cuts(promotions, window))
    partners = union_all(
        scores.filter(is_related(cutoffs)).select(
            *PAIR_KEY, F.lit(relation).alias("relation")
        )
        for relation, is_related in _RELATIONS.items()
    ).toDF("product_id", "partner", "relation")
    self_pairs = cuts.withColumns(
        {"partner": F.col("product_id"), "relation": F.lit("own")}
    )
    week = F.col("week_id")
    cents = F.col("revenue_cents")
    change = (
        F.when(_is_during_cut(week), cents)
        .when(_is_before_cut(week), -cents)
        .otherwise(0)
    )
    changes = (
        materialize(union_all([self_pairs, cuts.join(partners, "product_id")]))
        .join(revenue.withColumnRenamed("product_id", "partner"), "partner", "left")
        .groupBy(*_PRICE_CUT_KEY, "partner", "relation")
        .agg(F.sum(change).alias("change"))
    )
    kind = F.col("relation")
    return changes.groupBy(*_PRICE_CUT_KEY).agg(
        *[
            F.count_if(kind == relation).alias(f"n_{relation}s")
            for relation in _RELATIONS
        ],
        *[
            F.sum(F.when(kind == name, F.col("change")).otherwise(0)).alias(
                f"{name}_change_cents"
            )
            for name in ("own", *_RELATIONS)
        ],
        F.sum("change").alias("net_change_cents"),
    )


def linked_pairs(promotions: DataFrame, window: WeekWindow) -> DataFrame:
    """Return the pairs that share a link-save promotion, with comma-separated `linked` weeks."""
    start = F.greatest("start_week", F.lit(window.start))
    end = F.least("end_week", F.lit(window.end))
    promo_weeks = promotions.filter(
        (F.col("mechanic") == LINK_SAVE) & (start <= end) & in_window(start, window)
    ).select(
        "promo_id", "product_id", F.explode(F.sequence(start, end)).alias("week_id")
    )
    offers = materialize(product_sets(promo_weeks, ["promo_id", "week_id"], "offer"))
    links = cooccurrence(offers, [PairAggregate("offers", "offer")], by=["week_id"])
    weeks = F.sort_array(F.collect_list("week_id")).cast("array<string>")
    return links.groupBy(*PAIR_KEY).agg(F.array_join(weeks, ",").alias("linked"))


def role_excluding_linked_weeks(
    lines: DataFrame,
    window: WeekWindow,
    pairs: DataFrame,
    promotions: DataFrame,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compare each linked pair's role index with and without the lines from its linked weeks.

    Pairs with the same linked weeks share one model, restricted to their products, and all models
    are counted in one pass. Other products' lines are needed only for each customer's basket count
    outside the linked weeks.
    """
    by = ["linked"]
    links = materialize(linked_pairs(promotions, window))
    # Spark pushes the semi join down below the scoring, so unlinked pairs are never scored.
    roles = pairs.join(links, list(PAIR_KEY), "left_semi").select(
        *PAIR_KEY, "role_index"
    )
    links = materialize(roles.join(links, list(PAIR_KEY)))
    model_products = links.select(
        *by, F.explode(F.array(*PAIR_KEY)).alias("product_id")
    ).distinct()
    model_lines = lines.join(materialize(model_products), "product_id")
    unlinked_lines = materialize(model_lines.filter(_is_unlinked(F.col("week_id"))))
    basket_counts = (
        unlinked_lines.select(*by, "customer_id")
        .distinct()
        .join(_baskets_by_weeks(lines, "customer_id"), "customer_id")
        .groupBy(*by, "customer_id")
        .agg(_count_baskets_in_weeks(_is_unlinked).alias("n_baskets"))
    )
    profiles = customer_profile(basket_items(unlinked_lines, by), by).drop("n_baskets")
    holders = union_all(
        [
            customer_holders(profiles.join(basket_counts, [*by, "customer_id"])),
            purchase_holders(unlinked_lines, by, kinds=["basket", "week", "store"]),
        ]
    )
    unlinked_roles = score_pairs(
        count_holders(materialize(holders), by), limits
    ).select(*by, *PAIR_KEY, F.col("role_index").alias("role_outside"))
    linked_weeks = F.size(F.split("linked", ",")).cast("bigint").alias("linked_weeks")
    comparison = links.join(unlinked_roles, [*by, *PAIR_KEY], "left")
    return comparison.select(*PAIR_KEY, linked_weeks, "role_index", "role_outside")
