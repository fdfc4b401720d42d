"""Customer identity resolution by card and household, outlier detection and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.functions.sampling import uniform
from basketkin.graph.components import connected_components
from basketkin.operators.counts import basket_items, customer_profile
from basketkin.operators.relational import with_group_size
from basketkin.sources.scratch import materialize, materialize_with_metrics


def _card_payments(payments: DataFrame) -> DataFrame:
    card_payments = payments.filter(F.col("card_token") != "")
    return card_payments.select(F.col("ticket_number").alias("basket_id"), "card_token")


def card_customers(payments: DataFrame) -> DataFrame:
    """Use each basket's maximum card token as `customer_id`, for stores without loyalty cards."""
    by_basket = _card_payments(payments).groupBy("basket_id")
    return by_basket.agg(F.max("card_token").alias("customer_id"))


def households(sales: DataFrame, payments: DataFrame, max_cards: int = 20) -> DataFrame:
    """Group the customers in `sales` who share payment cards, directly or transitively.

    An account with more than `max_cards` cards is assumed not to be a person and is not linked.
    """
    identified = sales.filter(F.col("customer_id").isNotNull())
    baskets = materialize(
        identified.groupBy("basket_id").agg(F.max("customer_id").alias("customer_id"))
    )
    cards = (
        _card_payments(payments)
        .join(baskets, "basket_id")
        .select("customer_id", "card_token")
    )
    cards = with_group_size(materialize(cards.distinct()), ["customer_id"], "cards")
    cards = materialize(cards.filter(F.col("cards") <= max_cards))
    # Link each card's users to the lowest id rather than pairwise, to keep the edge count linear.
    first_users = cards.groupBy("card_token").agg(
        F.min("customer_id").alias("first_user"), F.count("*").alias("users")
    )
    edges = cards.join(
        materialize(first_users.filter(F.col("users") > 1)), "card_token"
    )
    components = connected_components(edges, ("customer_id", "first_user"))
    components = with_group_size(components, ["component"], "size")
    return (
        baskets.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("household_id"),
            F.coalesce("size", F.lit(1)).alias("household_size"),
        )
    )


def outsized_customers(
    lines: DataFrame, basket_factor: int = 10, product_factor: int = 5
) -> DataFrame:
    """Return customers whose basket or distinct product count exceeds its factor times the mean."""
    n_products = F.size("products").cast("bigint")
    stats = customer_profile(basket_items(lines)).select(
        "customer_id",
        "n_baskets",
        n_products.alias("n_products"),
        F.shiftright(n_products * (n_products - 1), 1).alias("n_pairs"),
    )
    sum_exprs = {name: F.coalesce(F.sum(name), F.lit(0)) for name in stats.columns[1:]}
    stats, totals = materialize_with_metrics(stats, customers=F.count("*"), **sum_exprs)
    n_customers = max(totals["customers"], 1)
    return stats.filter(
        (F.col("n_baskets") > basket_factor * totals["n_baskets"] // n_customers)
        | (F.col("n_products") > product_factor * totals["n_products"] // n_customers)
    ).withColumns(
        {
            "basket_share": F.try_divide("n_baskets", F.lit(totals["n_baskets"])),
            "pair_share": F.try_divide("n_pairs", F.lit(totals["n_pairs"])),
        }
    )


def sample_customers(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all lines of a deterministic customer sample. Row-level sampling would split pairs."""
    return lines.filter(uniform(F.col("customer_id"), seed) < fraction)


def history_sizes(lines: DataFrame) -> DataFrame:
    """Count each customer's lines, distinct baskets and distinct products."""
    return lines.groupBy("customer_id").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("basket_id").alias("n_baskets"),
        F.count_distinct("product_id").alias("n_products"),
    )
