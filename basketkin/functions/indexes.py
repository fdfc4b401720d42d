"""Column expressions for the similarity and role indexes of an enriched product pair.

Each index is 100 * observed / expected. Similarity measures whether the same customers buy both
products. Role measures whether those customers buy them in the same basket (complements) or
instead of each other (substitutes). Expected counts are scaled down when the two products were
not sold in the same stores or weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketkin.functions.exact import Ratio
from basketkin.settings import Limits

# Reason codes: sentinel index values for pairs that cannot be scored.
INSUFFICIENT_DATA = -1
NO_COMMON_STORE = -2
NO_COMMON_WEEK = -3
TOO_FEW_CUSTOMERS = -4


def store_factor() -> Ratio:
    """Return the pair's common stores as a fraction of the smaller store count."""
    return Ratio(("stores_both",), ("least(store_count_a, store_count_b)",))


def week_factor(week_offset: int = 1) -> Ratio:
    """Return the pair's common weeks as a fraction of the smaller week count plus `week_offset`."""
    return Ratio(
        ("weeks_both",), (f"least(week_count_a, week_count_b) + {week_offset:d}",)
    )


def expected_customers() -> Ratio:
    """Return the expected number of customers buying both products, assuming independence."""
    return Ratio(("customer_count_a", "customer_count_b"), ("total_customers",))


def expected_baskets() -> Ratio:
    """Return the number of common customers' baskets expected to contain both products by chance."""
    return Ratio(("baskets_a", "baskets_b"), ("baskets_any",))


def corrected_customers() -> Ratio:
    """Return the expected customer count, adjusted for store overlap."""
    return expected_customers() * store_factor()


def corrected_baskets(week_offset: int = 1) -> Ratio:
    """Return the expected basket count, adjusted for overlap in selling weeks."""
    return expected_baskets() * week_factor(week_offset)


def similarity_index(limits: Limits = Limits()) -> Column:
    """Return observed common customers as a percentage of expected, or a reason code."""
    observed = "customers_both"
    expected = corrected_customers()
    limit = limits.similarity_customers
    return (
        F.when((F.col(observed) <= limit) & expected.at_most(limit), INSUFFICIENT_DATA)
        .when(expected.is_zero(), NO_COMMON_STORE)
        .otherwise(expected.index_of(observed))
    )


def role_index(limits: Limits = Limits()) -> Column:
    """Return observed common baskets as a percentage of expected, or a reason code."""
    observed = "baskets_both"
    expected = corrected_baskets(limits.week_offset)
    limit = limits.role_baskets
    return (
        F.when((F.col(observed) <= limit) & expected.at_most(limit), INSUFFICIENT_DATA)
        .when(corrected_customers().is_zero(), NO_COMMON_STORE)
        .when(expected.is_zero(), NO_COMMON_WEEK)
        .when(F.col("customers_both") <= limits.role_customers, TOO_FEW_CUSTOMERS)
        .otherwise(expected.index_of(observed))
    )


def reported_weeks(week_offset: int = 1) -> Column:
    """Return the pair's common week count plus `week_offset`, as reported in the score table."""
    return F.col("weeks_both") + week_offset
