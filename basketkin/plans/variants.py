"""Jobs that run the model at other grains, on purchase subsets, or with other customer keys.

When a job needs several models, their counts are computed in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.operators import sensitivity
from basketkin.operators.counts import BY_MODEL, PAIR_KEY, count_model
from basketkin.operators.customers import card_customers, households, outsized_customers
from basketkin.operators.grains import score_grains
from basketkin.operators.prepare import scan_sales, resolve_sales, with_scope
from basketkin.operators.relational import rank_rows
from basketkin.operators.scoring import MEASURES, score_model, score_pairs
from basketkin.plans.inputs import GRAINS, Retailer
from basketkin.settings import ModelSettings
from basketkin.sources.models import load_counts, load_scores, save_counts, save_scores
from basketkin.sources.scratch import materialize, scratch_scope

WEEKS_PER_QUARTER = 13


def score_product_levels(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score brands, sections, categories and departments instead of individual products."""
    retailer = Retailer(spark, data_dir, settings)
    return score_grains(retailer.lines, retailer.catalog(), GRAINS, settings.limits)


def score_within_departments(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score one model per department, measuring similarity among that department's customers."""
    retailer = Retailer(spark, data_dir, settings)
    lines = with_scope(
        retailer.purchase_lines, retailer.catalog(), "product_id", "department_name"
    )
    return score_model(count_model(lines, ["department_name"]), settings.limits)


def score_models_by_region(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Build, save and score one model per store region, assigning IDs in region name order."""
    retailer = Retailer(spark, data_dir, settings)
    output = retailer.output(output)
    stores = retailer.table("store_dim")
    region_names = stores.select("region_name").dropna().distinct()
    ranked_regions = rank_rows(region_names, (), [F.asc("region_name")], "model_id")
    # Every output table is joined to `regions`, so it is written in that DataFrame's session.
    regions = materialize(ranked_regions, retailer.session)
    store_regions = materialize(stores.join(regions, "region_name"))
    lines = with_scope(retailer.purchase_lines, store_regions, "store_id", "model_id")

    def add_region_name(df: DataFrame, alias: str = "model_desc") -> DataFrame:
        return regions.select("model_id", F.col("region_name").alias(alias)).join(
            df, "model_id"
        )

    with scratch_scope():
        save_counts(
            count_model(lines, BY_MODEL).transform(add_region_name, BY_MODEL), output
        )
    scores = score_model(load_counts(retailer.session, output), settings.limits)
    save_scores(add_region_name(scores, "region_name"), output)
    return load_scores(spark, output).select("region_name", *PAIR_KEY, *MEASURES)


def score_card_linked_customers(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Run the model without loyalty numbers, linking baskets by payment card instead."""
    retailer = Retailer(spark, data_dir, settings)
    cards = card_customers(retailer.table("basket_payments"))
    resolved_sales = resolve_sales(retailer.dated_sales(), cards)
    lines = resolved_sales.within(
        resolved_sales.span.opening(settings.skip_weeks, settings.weeks)
    )
    return score_model(count_model(lines), settings.limits)


def link_households(
    spark: SparkSession,
    data_dir: str,
    max_cards: int = 20,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Group loyalty numbers that share payment cards into households, a better customer key."""
    retailer = Retailer(spark, data_dir, settings)
    sales = scan_sales(retailer.sales(), settings.columns)
    return households(sales, retailer.table("basket_payments"), max_cards)


def score_household_customers(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Run the model with household as the customer key, grouping a family's baskets together."""
    household_lookup = link_households(spark, data_dir, settings=settings)
    members = materialize(household_lookup.filter(F.col("household_size") > 1))
    lines = Retailer(spark, data_dir, settings).purchase_lines.join(
        members, "customer_id", "left"
    )
    customer_key = F.coalesce("household_id", "customer_id")
    return score_model(
        count_model(lines.withColumn("customer_id", customer_key)), settings.limits
    )


def score_without_outsized_customers(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Rescore without outliers (house cards, trade accounts) to show which scores they distort."""
    retailer = Retailer(spark, data_dir, settings)
    outliers = materialize(outsized_customers(retailer.lines).select("customer_id"))
    counts = count_model(retailer.lines.join(outliers, "customer_id", "left_anti"))
    rescored_pairs = score_pairs(counts, settings.limits)
    return sensitivity.index_changes(retailer.year_pairs(), rescored_pairs, "without")


def seasonal_score_stability(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score each quarter separately to identify relationships that are stable across the year."""
    retailer = Retailer(spark, data_dir, settings)
    quarter = F.floor(
        (F.col("week_id") - F.lit(retailer.window.start)) / WEEKS_PER_QUARTER
    )
    quarterly_counts = count_model(
        retailer.lines.withColumn("quarter", quarter), ["quarter"]
    )
    pairs = score_pairs(quarterly_counts, settings.limits)
    return sensitivity.period_stability(pairs, "quarters", cutoffs=settings.cutoffs)


def online_versus_all_channels(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Cross-tabulate all-channel and online-only relationships, including pairs missing online."""
    retailer = Retailer(spark, data_dir, settings)
    online_stores = retailer.table("store_dim").filter(
        F.col("store_format") == "online"
    )
    counts = count_model(retailer.lines.join(online_stores, "store_id", "left_semi"))
    online_pairs = score_pairs(counts, settings.limits)
    aliases = ("relation_all", "relation_online")
    return sensitivity.relation_crosstab(
        retailer.year_pairs(), online_pairs, aliases, settings.cutoffs
    )
