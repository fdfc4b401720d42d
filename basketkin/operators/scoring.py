"""Stage 3: compute the Similarity Index and the Role Index from counts.

`score_pairs` returns one row per pair, with `product_a < product_b` and the underlying counts.
`score_model` returns the table to publish, which lists every pair in both directions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.functions import indexes
from basketkin.operators.counts import (
    PAIR_KEY,
    PAIR_COUNTS,
    PRODUCT_COUNTS,
    TOTAL_COUNTS,
    CountModel,
)
from basketkin.operators.relational import join_both_sides
from basketkin.settings import Limits

INDEXES = ("similarity_index", "role_index")
MEASURES = (*INDEXES, "stores_both", "weeks_both_reported")


def _has_valid_counts(count_cols: Sequence[str], divisor_col: str) -> Column:
    return (F.least(*count_cols) >= 0) & (F.col(divisor_col) > 0)


def enrich_pairs(
    model: CountModel, week_offset: int = 1, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each pair to its model's customer total and the counts of both products.

    Stored counts may be corrupt. A pair is dropped if a total or product row is missing, a count
    is negative, its product IDs are out of order, or an expected count would divide by zero.
    `extra_cols` lists additional pair columns to pass through.
    """
    by = list(model.by)
    totals = model.totals.filter(_has_valid_counts(TOTAL_COUNTS, "total_customers"))
    products = model.products.filter(_has_valid_counts(PRODUCT_COUNTS, "store_count"))
    products = products.filter(F.col("week_count") > -week_offset)
    pairs = model.pairs.select(*by, *PAIR_KEY, *PAIR_COUNTS, *extra_cols).filter(
        _has_valid_counts(PAIR_COUNTS, "baskets_any")
        & (F.col("product_a") < F.col("product_b"))
    )
    # Join products first: published pairs are bucketed so that this join avoids a shuffle.
    enriched = join_both_sides(pairs, products, PRODUCT_COUNTS, by)
    columns = [
        *pairs.columns,
        "total_customers",
        *enriched.columns[len(pairs.columns) :],
    ]
    if by:
        return enriched.join(totals.select(*by, "total_customers"), by).select(columns)
    (total_customers,) = totals.select("total_customers").first() or (None,)
    enriched = enriched.withColumn(
        "total_customers", F.lit(total_customers).cast("bigint")
    )
    return enriched.filter(F.lit(total_customers is not None)).select(columns)


def pair_expectations(enriched: DataFrame, week_offset: int = 1) -> DataFrame:
    """Add the store and week correction factors, and the raw and corrected expected counts."""
    ratios = {
        "store_factor": indexes.store_factor(),
        "week_factor": indexes.week_factor(week_offset),
        "expected_customers": indexes.expected_customers(),
        "expected_baskets": indexes.expected_baskets(),
        "corrected_customers": indexes.corrected_customers(),
        "corrected_baskets": indexes.corrected_baskets(week_offset),
    }
    return enriched.withColumns(
        {name: ratio.as_double() for name, ratio in ratios.items()}
    )


def reliability_flags(enriched: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add the nine insufficient-data flags, evaluated on exact values."""
    customer_threshold = limits.similarity_customers
    basket_threshold = limits.role_baskets
    corrected_customers = indexes.corrected_customers()
    corrected_baskets = indexes.corrected_baskets(limits.week_offset)
    return enriched.withColumns(
        {
            "few_observed_customers": F.col("customers_both") <= customer_threshold,
            "few_expected_customers": indexes.expected_customers().at_most(
                customer_threshold
            ),
            "few_corrected_customers": corrected_customers.at_most(customer_threshold),
            "few_role_customers": F.col("customers_both") <= limits.role_customers,
            "few_observed_baskets": F.col("baskets_both") <= basket_threshold,
            "few_expected_baskets": indexes.expected_baskets().at_most(
                basket_threshold
            ),
            "few_corrected_baskets": corrected_baskets.at_most(basket_threshold),
            "zero_corrected_customers": corrected_customers.is_zero(),
            "zero_corrected_baskets": corrected_baskets.is_zero(),
        }
    )


def with_indexes(
    enriched: DataFrame, limits: Limits = Limits(), prefix: str = ""
) -> DataFrame:
    """Add the similarity and role indexes to enriched pairs."""
    scored = enriched
    for name, expr in zip(
        INDEXES, (indexes.similarity_index(limits), indexes.role_index(limits))
    ):
        # A one-row generator stops Spark from inlining the expression into later filters or merging
        # it with the next one. Either makes codegen emit a method too large for the JVM to compile.
        index_col = F.explode_outer(F.array("_index")).alias(prefix + name)
        scored = scored.withColumn("_index", expr).select(*scored.columns, index_col)
    return scored


def score_enriched(enriched: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add the published measures to each pair: both indexes and the reported week count."""
    reported_weeks = indexes.reported_weeks(limits.week_offset)
    return with_indexes(enriched, limits).withColumn(
        "weeks_both_reported", reported_weeks
    )


def score_pairs(model: CountModel, limits: Limits = Limits()) -> DataFrame:
    """Return one row per valid pair, with its counts and measures."""
    return score_enriched(enrich_pairs(model, limits.week_offset), limits)


def mirror_pairs(
    pairs: DataFrame, by: Sequence[str] = (), measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each pair in both directions, with its symmetric `measures`."""
    directions = [
        F.struct(F.col(first).alias("product_a"), F.col(second).alias("product_b"))
        for first, second in (PAIR_KEY, PAIR_KEY[::-1])
    ]
    return pairs.select(*by, F.inline(F.array(*directions)), *measures)


def score_model(model: CountModel, limits: Limits = Limits()) -> DataFrame:
    """Run stage 3 end to end and return the final score table."""
    return mirror_pairs(score_pairs(model, limits), model.by)
