"""Data quality checks on each stage's input, to run before incurring the cost of the stage."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.operators.counts import (
    PAIR_KEY,
    PAIR_COUNTS,
    PRODUCT_COUNTS,
    TOTAL_COUNTS,
    CountModel,
)
from basketkin.operators.prepare import (
    LINE_COLUMNS,
    RESOLVED_KEYS,
    attach_week,
    scan_sales,
    resolve_basket_keys,
)
from basketkin.operators.relational import (
    with_join_hint,
    join_both_sides,
    labels_table,
    enable_skew_join,
    union_all,
)
from basketkin.settings import WEEKS_PER_YEAR, SalesColumns, WeekWindow
from basketkin.sources.scratch import materialize, materialize_with_metrics

OUTCOMES = (
    "no_date",
    "no_customer",
    "no_store",
    "before_window",
    "after_window",
    "kept",
)
_SINGLE_VALUED_BASKET_KEYS = ("customer", "store", "week")


def _has_multiple_values(key: str) -> Column:
    """Check whether a group has differing non-null values. Far cheaper than a distinct count."""
    return F.min(key) < F.max(key)


def _count_violations(
    df: DataFrame, row_checks: Mapping[str, Column], basket_checks: Mapping[str, Column]
) -> DataFrame:
    """Count the rows and the baskets that fail each check in one pass."""
    conflicts = {
        f"basket_many_{kind}s": _has_multiple_values(f"{kind}_id")
        for kind in _SINGLE_VALUED_BASKET_KEYS
    }
    checks = {name: F.count_if(check) for name, check in row_checks.items()}
    checks |= {
        name: check.cast("bigint")
        for name, check in (basket_checks | conflicts).items()
    }
    baskets = df.groupBy("basket_id").agg(
        *[check.alias(name) for name, check in checks.items()]
    )
    totals = baskets.agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in checks])
    return totals.unpivot([], list(checks), "check_name", "violations")


def check_sales(
    sales: DataFrame,
    calendar: DataFrame,
    catalog: DataFrame,
    stores: DataFrame,
    columns: SalesColumns = SalesColumns(),
) -> DataFrame:
    """Count null and unmatched keys, duplicate rows and inconsistent baskets in raw sales."""
    df = attach_week(scan_sales(sales, columns), calendar, columns, keep_undated=True)
    for dimension, key in ((catalog, "product_id"), (stores, "store_id")):
        df = df.join(
            dimension.select(key, F.col(key).alias(f"listed_{key}")), key, "left"
        )

    def is_unmatched(key: str, lookup_col: str) -> Column:
        return F.col(key).isNotNull() & F.col(lookup_col).isNull()

    row_checks = {
        "null_customer": F.col("customer_id").isNull(),
        "null_store": F.col("store_id").isNull(),
        "null_date": F.col("date_key").isNull(),
        "unknown_date": is_unmatched("date_key", "week_id"),
        "unknown_product": is_unmatched("product_id", "listed_product_id"),
        "unknown_store": is_unmatched("store_id", "listed_store_id"),
    }
    basket_checks = {
        "basket_without_customer": F.count("customer_id") == 0,
        "basket_without_store": F.count("store_id") == 0,
    }
    duplicate_counts = sales.groupBy(*sales.columns).agg(
        (F.count("*") - 1).alias("_copies")
    )
    duplicate_total = duplicate_counts.agg(
        F.lit("repeated_row"), F.zeroifnull(F.sum("_copies"))
    )
    return _count_violations(df, row_checks, basket_checks).union(duplicate_total)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Count null keys and baskets with conflicting keys in purchase lines."""
    null_checks = {
        f"null_{key.removesuffix('_id')}": F.col(key).isNull() for key in LINE_COLUMNS
    }
    return _count_violations(lines, null_checks, {})


def label_outcomes(
    sales: DataFrame,
    calendar: DataFrame | None = None,
    columns: SalesColumns = SalesColumns(),
    skip: int = 1,
    weeks: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Label every raw row with its `basket_id`, `week_id` and stage 1 `outcome`."""
    df = scan_sales(sales, columns, keep=sales.columns)
    df = attach_week(df, calendar, columns, keep_undated=True)
    week = F.col("week_id")
    dated_keys = {key: F.when(week.isNotNull(), F.col(key)) for key in RESOLVED_KEYS}
    baskets, metrics = materialize_with_metrics(
        resolve_basket_keys(df.withColumns(dated_keys)),
        start=F.min("first_week"),
        largest=F.max("n_lines"),
        baskets=F.count("*"),
    )
    baskets = with_join_hint(baskets, metrics["baskets"])
    window = WeekWindow(metrics["start"], metrics["start"]).opening(skip, weeks)
    resolved = baskets.select(
        "basket_id", *[F.col(key).alias(f"_{key}") for key in RESOLVED_KEYS]
    )
    outcome = (
        F.when(week.isNull(), "no_date")
        .when(F.col("_customer_id").isNull(), "no_customer")
        .when(F.col("_store_id").isNull(), "no_store")
        .when(week < window.start, "before_window")
        .when(week > window.end, "after_window")
        .otherwise("kept")
    )
    output_cols = dict.fromkeys([*sales.columns, "basket_id", "week_id"])
    joined = enable_skew_join(
        df.join(resolved, "basket_id", "left"), metrics["largest"]
    )
    return joined.select(*output_cols, outcome.alias("outcome"))


def outcome_funnel(labelled: DataFrame) -> DataFrame:
    """Summarize lines, baskets and weeks per `label_outcomes` outcome, including empty outcomes."""
    outcomes = labels_table(labelled.sparkSession, "outcome", OUTCOMES)
    stats = labelled.groupBy("outcome").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("basket_id").alias("n_baskets"),
        F.min("week_id").alias("first_week"),
        F.max("week_id").alias("last_week"),
    )
    return outcomes.join(stats, "outcome", "left").fillna(0, ["n_lines", "n_baskets"])


def basket_conflicts(dated_sales: DataFrame) -> DataFrame:
    """Report baskets with conflicting customers, stores or weeks, and their resolved keys."""
    in_conflict = reduce(
        operator.or_,
        (_has_multiple_values(f"{kind}_id") for kind in _SINGLE_VALUED_BASKET_KEYS),
    )
    resolved_cols = [F.max(key).alias(f"_{key}") for key in RESOLVED_KEYS]
    # Pre-aggregate to one row per key combination, regardless of how many lines a basket has.
    keys = ["basket_id", *[f"{kind}_id" for kind in _SINGLE_VALUED_BASKET_KEYS]]
    key_counts = materialize(
        dated_sales.groupBy(*keys).agg(F.count("*").alias("lines"))
    )
    conflicts = key_counts.groupBy("basket_id").agg(
        *resolved_cols, in_conflict.alias("in_conflict")
    )
    is_reassigned = reduce(
        operator.or_, (F.col(key) != F.col(f"_{key}") for key in RESOLVED_KEYS)
    )
    return (
        key_counts.join(materialize(conflicts.filter("in_conflict")), "basket_id")
        .groupBy("basket_id")
        .agg(
            *[
                F.count_distinct(f"{kind}_id").alias(f"n_{kind}s")
                for kind in _SINGLE_VALUED_BASKET_KEYS
            ],
            *[F.max(key).alias(key) for key in RESOLVED_KEYS],
            F.sum("lines").alias("n_lines"),
            F.sum(F.when(is_reassigned, F.col("lines")).otherwise(0)).alias(
                "lines_reassigned"
            ),
        )
    )


def _is_valid_pair() -> Column:
    customers_both = F.col("customers_both")
    baskets_both = F.col("baskets_both")
    min_baskets = F.least("baskets_a", "baskets_b")
    baskets_either = (
        F.col("baskets_a").cast("decimal(20,0)") + F.col("baskets_b") - baskets_both
    )
    return (
        (F.col("product_a") < F.col("product_b"))
        & (F.least(*PAIR_COUNTS) >= 0)
        & customers_both.between(
            1, F.least(min_baskets, "customer_count_a", "customer_count_b")
        )
        & (baskets_both <= min_baskets)
        & (baskets_either <= F.col("baskets_any"))
        & (F.col("stores_both") <= F.least("store_count_a", "store_count_b"))
        & (F.col("weeks_both") <= F.least("week_count_a", "week_count_b"))
    )


def audit_counts(model: CountModel) -> DataFrame:
    """Report missing rows and rows that violate count invariants for each stored model."""
    by = list(model.by)
    totals = model.totals.select(*by, *TOTAL_COUNTS)
    exceeds_total = [
        F.col(count) > F.col(total)
        for count, total in zip(PRODUCT_COUNTS, TOTAL_COUNTS)
    ]
    is_invalid_product = (
        (F.least(*PRODUCT_COUNTS) < 0)
        | (F.col("customer_count") > F.col("basket_count"))
        | reduce(operator.or_, exceeds_total)
    )
    pairs = model.pairs.select(*by, *PAIR_KEY, *PAIR_COUNTS)
    pairs = join_both_sides(pairs, model.products, PRODUCT_COUNTS, by, "left")
    is_orphan = F.col("customer_count_a").isNull() | F.col("customer_count_b").isNull()

    def select_flags(df: DataFrame, **flags: Column | bool) -> DataFrame:
        return df.select(
            *by, *[F.lit(flag).alias(name) for name, flag in flags.items()]
        )

    flagged = union_all(
        [
            select_flags(totals, has_totals=True),
            select_flags(
                model.products.join(totals, by, "left"),
                product_rows=True,
                bad_products=is_invalid_product,
            ),
            select_flags(
                pairs,
                pair_rows=True,
                orphan_pairs=is_orphan,
                bad_pairs=~is_orphan & ~_is_valid_pair(),
            ),
        ]
    )
    flag_cols = (
        "product_rows",
        "pair_rows",
        "bad_products",
        "orphan_pairs",
        "bad_pairs",
    )
    return flagged.groupBy(*by).agg(
        (F.count("has_totals") > 0).alias("has_totals"),
        *[F.count_if(name).alias(name) for name in flag_cols],
    )
