"""Confidence intervals for the sampling error of the similarity and role indexes.

Customers are randomly assigned to groups and every index is recomputed with each group left out in
turn (the delete-a-group jackknife; Kott, 2001). The customer is the resampling unit, because one
customer's baskets are not independent. Counts are additive over customers, so each customer's pairs
are counted once and reused in all replicates. Store and week availability is treated as fixed.

The intervals are symmetric on the square-root scale, where a small count is approximately normal.
Resampling is unreliable for very small counts, so no interval is narrower than the Poisson interval
of its count. That minimum width is relaxed only for counts above the number of groups, towards the
smaller dispersion obtained by conditioning on both products' marginal counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.functions import indexes
from basketkin.functions.sampling import bucket
from basketkin.operators.cooccurrence import cooccurrence
from basketkin.operators.counts import (
    BASKETS_ANY,
    BASKETS_BOTH,
    BASKETS_EACH,
    CUSTOMERS_BOTH,
    PAIR_KEY,
    CountModel,
    holder_totals,
    holders_per_product,
    purchase_holders,
)
from basketkin.operators.presence import Presence
from basketkin.operators.relational import join_both_sides
from basketkin.operators.scoring import INDEXES, enrich_pairs, with_indexes
from basketkin.settings import Cutoffs, Limits
from basketkin.sources.scratch import materialize

_RESAMPLED_TALLIES = (CUSTOMERS_BOTH, BASKETS_ANY, BASKETS_EACH, BASKETS_BOTH)
_COUNT_COLUMNS = [column for tally in _RESAMPLED_TALLIES for column in tally.columns]


def index_intervals(
    lines: DataFrame,
    confidence: float = 0.95,
    n_groups: int = 20,
    seed: int = 0,
    limits: Limits = Limits(),
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Return both indexes per pair, each with its untruncated estimate, interval and verdict.

    Estimates ignore `limits` and are null only where there is no expected count. The verdict is
    `above` or `below` if the whole interval is on that side of the cutoff, else `uncertain`.
    """
    if n_groups < 5:
        raise ValueError("An interval needs at least five groups of customers.")
    holders = purchase_holders(lines, kinds=("customer", "basket"))
    group = bucket(F.col("customer_id"), n_groups, seed).cast("int")
    grouped_holders = materialize(holders.withColumn("group", group))
    model = Presence.of(lines).complete(_count_by_group(grouped_holders))
    model = replace(model, products=materialize(model.products))
    pairs = with_indexes(
        enrich_pairs(model, limits.week_offset, ["shares"]), limits
    ).select(
        *PAIR_KEY,
        "shares",
        *_COUNT_COLUMNS,
        *INDEXES,
        indexes.corrected_customers().as_double().alias("customers_expected"),
        indexes.corrected_baskets(limits.week_offset)
        .as_double()
        .alias("baskets_expected"),
        _conditional_dispersion("customer_count", "total_customers").alias(
            "customers_spread"
        ),
        _conditional_dispersion("baskets", "baskets_any").alias("baskets_spread"),
    )
    probability = (1 + confidence) / 2
    return _with_variances(pairs, grouped_holders, n_groups).select(
        *PAIR_KEY,
        "customers_both",
        *_interval_columns(
            "similarity", "customers", probability, n_groups, cutoffs.similarity
        ),
        *_interval_columns("role", "baskets", probability, n_groups, cutoffs.role),
    )


def _count_by_group(grouped_holders: DataFrame) -> CountModel:
    """Count customers and baskets, summing each pair's per-group counts (retained as `shares`)."""
    sums = [F.sum(column).alias(column) for column in _COUNT_COLUMNS]
    group_counts = F.sort_array(
        F.collect_list(F.struct("group", *_COUNT_COLUMNS))
    ).alias("shares")
    by_pair = (
        cooccurrence(grouped_holders, _RESAMPLED_TALLIES, ["group"])
        .repartition(*PAIR_KEY)
        .groupBy(*PAIR_KEY)
    )
    return CountModel(
        holder_totals(grouped_holders).drop("total_weeks", "total_stores"),
        holders_per_product(grouped_holders).drop("week_count", "store_count"),
        by_pair.agg(*sums, group_counts),
    )


def _conditional_dispersion(count_col: str, total_col: str) -> Column:
    """Return a co-occurrence count's standard deviation relative to Poisson, given its marginals."""
    fraction_without_a, fraction_without_b = (
        1 - F.col(f"{count_col}_{side}") / F.col(total_col) for side in "ab"
    )
    return F.sqrt(fraction_without_a * fraction_without_b)


def _poisson_bound(events: Column, probability: float) -> Column:
    """Approximate the Poisson mean at which P(X >= events) is `probability` (Wilson-Hilferty)."""
    z = NormalDist().inv_cdf(probability)
    cube_root = F.greatest(1 - 1 / (9 * events) + z / (3 * F.sqrt(events)), F.lit(0))
    exact = F.when(events <= 0, 0.0).when(events == 1, -math.log1p(-probability))
    return exact.otherwise(events * F.pow(cube_root, 3))


def _interval_columns(
    index: str, unit: str, probability: float, n_groups: int, cutoff: int
) -> list[Column]:
    count = F.col(f"{unit}_both")
    scale = F.try_divide(F.lit(100), f"{unit}_expected")
    # The jackknife gives no variance for a count from a single group, which could be pure noise.
    relative_error = F.coalesce(F.sqrt(F.abs(f"{index}_variance")), F.lit(1))
    margin = _student_quantile(probability, n_groups - 1) * relative_error
    # Exclude the first shared customer to offset selection bias: every listed pair has one.
    adjusted_count = count - 1 if unit == "customers" else count
    bounds = _poisson_bound(adjusted_count, 1 - probability), _poisson_bound(
        count + 1, probability
    )
    dispersion = F.greatest(
        f"{unit}_spread", n_groups / F.greatest(count, F.lit(n_groups))
    )
    poisson_low, poisson_high = (
        count + (bound - count) * dispersion for bound in bounds
    )
    count_low = F.least(count * F.pow(F.greatest(1 - margin, F.lit(0)), 2), poisson_low)
    count_high = F.greatest(count * F.pow(1 + margin, 2), poisson_high)
    # A single shared customer cannot establish significance, so extend the interval to the cutoff.
    cutoff_bound = F.when((F.col("customers_both") == 1) & scale.isNotNull(), cutoff)
    estimate = scale * count
    low = F.least(scale * count_low, cutoff_bound)
    high = F.greatest(scale * count_high, cutoff_bound)
    verdict = (
        F.when(low > cutoff, "above")
        .when(high < cutoff, "below")
        .otherwise("uncertain")
    )
    columns = {"estimate": estimate, "low": low, "high": high, "verdict": verdict}
    return [
        F.col(f"{index}_index"),
        *[col.alias(f"{index}_{suffix}") for suffix, col in columns.items()],
    ]


def _with_variances(
    pairs: DataFrame, grouped_holders: DataFrame, n_groups: int
) -> DataFrame:
    """Add the relative jackknife variance of each index's square root.

    Leaving out a group with no shared customer of the pair does not affect the role index, and
    scales the similarity index only by the products' `lifts`. Only the other groups therefore need
    a row, as a correction to that baseline.
    """

    def remaining_fraction(group_counts: Column, count_col: str) -> Column:
        return 1 - F.try_divide(group_counts[count_col], count_col)

    def pair_factor(group: Column | int) -> Column:
        return F.get("lifts_a", group) * F.get("lifts_b", group)

    def variance_term(factor: Column) -> Column:
        return F.pow(factor - 1, 2) * ((n_groups - 1) / n_groups)

    def similarity_correction(group_counts: Column) -> Column:
        factor = pair_factor(group_counts["group"])
        return variance_term(
            factor * F.sqrt(remaining_fraction(group_counts, "customers_both"))
        ) - variance_term(factor)

    def role_variance_term(group_counts: Column) -> Column:
        both, total, a, b = (
            remaining_fraction(group_counts, f"baskets_{name}")
            for name in ("both", "any", "a", "b")
        )
        return variance_term(F.sqrt(F.try_divide(both * total, a * b)))

    def sum_over_groups(term_fn: Callable[[Column], Column]) -> Column:
        """Sum `term_fn` over `shares`, skipping nulls; return null if every term is null."""
        terms = F.transform("shares", term_fn)
        initial = F.lit(None).cast("double")
        return F.aggregate(terms, initial, lambda acc, x: F.coalesce(acc + x, acc, x))

    product_factors = _jackknife_product_factors(
        grouped_holders.filter(F.col("kind") == "customer"), n_groups
    )
    sums = F.struct(
        sum_over_groups(similarity_correction).alias("correction"),
        sum_over_groups(role_variance_term).alias("role_variance"),
    )
    # Spark interprets higher-order functions; a one-row generator stops them being inlined below.
    resampled = join_both_sides(pairs, product_factors, ["lifts"]).select(
        "*", F.inline(F.array(sums))
    )
    variance = F.col("correction") + sum(
        variance_term(pair_factor(group)) for group in range(n_groups)
    )
    return resampled.withColumn("similarity_variance", variance)


def _jackknife_product_factors(customers: DataFrame, n_groups: int) -> DataFrame:
    """Compute each product's scaling factor on sqrt(similarity) when each group is left out."""
    group_sizes = dict(customers.groupBy("group").count().collect())
    total_customers = max(sum(group_sizes.values()), 1)

    def product_factor(group: int) -> Column:
        remaining_buyers = F.sum(
            F.when(F.col("group") != group, F.col("customer_count"))
        )
        remaining_fraction = 1 - group_sizes.get(group, 0) / total_customers
        return F.sqrt(
            remaining_fraction**0.5 * F.sum("customer_count") / remaining_buyers
        )

    by_product = holders_per_product(customers, ["group"]).groupBy("product_id")
    return materialize(
        by_product.agg(F.array(*map(product_factor, range(n_groups))).alias("lifts"))
    )


def _student_quantile(probability: float, dof: int) -> float:
    """Approximate the Student's t quantile from the normal one (Abramowitz and Stegun, 26.7.5)."""
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
