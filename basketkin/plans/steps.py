"""Jobs that return intermediate tables, for tracing a score back to the source sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.functions.relations import is_complement, is_substitute
from basketkin.graph import picture
from basketkin.operators import counts, evidence, extracts, prepare, quality, scoring
from basketkin.operators.prepare import LINE_COLUMNS
from basketkin.operators.relational import with_join_hint
from basketkin.plans.inputs import Retailer
from basketkin.settings import ModelSettings
from basketkin.sources.scratch import materialize_with_metrics


def attach_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines that have a known date, with their original keys and week ID."""
    return Retailer(spark, data_dir).dated_sales().select(*LINE_COLUMNS)


def filter_week_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated sales lines in the model year, including anonymous sales."""
    dated_sales = attach_week(spark, data_dir)
    return prepare.filter_week_window(dated_sales, prepare.week_window(dated_sales))


def _resolve_basket_key(lines: DataFrame, key: str) -> DataFrame:
    return prepare.resolve_basket_keys(lines, [key]).select("basket_id", key).dropna()


def _fill_basket_key(lines: DataFrame, key: str) -> DataFrame:
    baskets, metrics = materialize_with_metrics(
        _resolve_basket_key(lines, key), baskets=F.count("*")
    )
    filled = prepare.fill_from_baskets(
        lines, with_join_hint(baskets, metrics["baskets"]), [key]
    )
    return filled.select(*LINE_COLUMNS)


def basket_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved customer ID for each basket that has one."""
    return _resolve_basket_key(attach_week(spark, data_dir), "customer_id")


def basket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved store ID for each basket that has one."""
    return _resolve_basket_key(attach_week(spark, data_dir), "store_id")


def fill_basket_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated line its basket's resolved customer ID, dropping baskets without one."""
    return _fill_basket_key(attach_week(spark, data_dir), "customer_id")


def fill_basket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated line its basket's resolved store ID, dropping baskets without one."""
    return _fill_basket_key(attach_week(spark, data_dir), "store_id")


def prepare_lines(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the model year's purchase lines without exporting them."""
    return Retailer(spark, data_dir, settings).purchase_lines


def at_grain(
    spark: SparkSession,
    data_dir: str,
    level: str = "brand_name",
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the model year's purchase lines with products mapped to `level` (brand by default)."""
    retailer = Retailer(spark, data_dir, settings)
    return prepare.at_grain(retailer.purchase_lines, retailer.catalog(), level)


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the accepted extracts, which bypass stage 1."""
    validated = extracts.validate_extracts(
        Retailer(spark, data_dir).table("purchase_files")
    )
    return quality.validate_lines(validated.lines)


def basket_items(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return each basket in the model year with its distinct products."""
    return counts.basket_items(Retailer(spark, data_dir, settings).purchase_lines)


def product_counts(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Count the customers, baskets, weeks and stores for each product sold in the model year."""
    return counts.product_counts(Retailer(spark, data_dir, settings).purchases)


def pair_basket_counts(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Count the baskets containing both products, for each pair that co-occurs in a basket."""
    lines = Retailer(spark, data_dir, settings).purchase_lines
    return counts.pair_counts(lines, [counts.BASKETS_BOTH])


def pair_customer_counts(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Count each pair's shared customers and their baskets, in total and per product."""
    metrics = [counts.CUSTOMERS_BOTH, counts.BASKETS_ANY, counts.BASKETS_EACH]
    return counts.pair_counts(
        Retailer(spark, data_dir, settings).purchase_lines, metrics
    )


def shared_weeks(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """For each pair with a shared customer, count the weeks when both products sold to anyone."""
    metrics = [counts.CUSTOMERS_BOTH, counts.WEEKS_BOTH]
    return counts.pair_counts(Retailer(spark, data_dir, settings).purchases, metrics)


def shared_stores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """For each pair with a shared customer, count the stores where both products sold to anyone."""
    metrics = [counts.CUSTOMERS_BOTH, counts.STORES_BOTH]
    return counts.pair_counts(Retailer(spark, data_dir, settings).purchases, metrics)


def pair_counts(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return all seven counts for each pair with a shared customer in the model year."""
    return Retailer(spark, data_dir, settings).year_counts().pairs


def _load_selected_pairs(
    retailer: Retailer, path: str | None, default_filter: Column
) -> DataFrame:
    return (
        retailer.spark.read.parquet(path)
        if path
        else retailer.related_scores().filter(default_filter)
    )


def basket_pairs(
    spark: SparkSession,
    data_dir: str,
    pairs: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the baskets that contain both products of each selected pair.

    `pairs` is the path to a Parquet table of `product_a` and `product_b`. Defaults to all complements.
    """
    retailer = Retailer(spark, data_dir, settings)
    default_filter = is_complement(settings.cutoffs)
    return evidence.basket_pairs(
        retailer.lines, _load_selected_pairs(retailer, pairs, default_filter)
    )


def customer_pairs(
    spark: SparkSession,
    data_dir: str,
    pairs: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the customers who bought both products of each selected pair.

    `pairs` is the path to a Parquet table of `product_a` and `product_b`. Defaults to all substitutes.
    """
    retailer = Retailer(spark, data_dir, settings)
    default_filter = is_substitute(settings.cutoffs)
    return evidence.customer_pairs(
        retailer.lines, _load_selected_pairs(retailer, pairs, default_filter)
    )


def enrich_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid stored pair with all the counts needed to score it."""
    return scoring.enrich_pairs(Retailer(spark, data_dir).stored_counts())


def score_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute the model year's scores directly from sales lines, without saving stage outputs."""
    return scoring.mirror_pairs(Retailer(spark, data_dir, settings).year_pairs())


def affinity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each stored model's similarity graph."""
    retailer = Retailer(spark, data_dir)
    graph = picture.build_affinity_graph(
        retailer.stored_pairs(), retailer.catalog(), counts.BY_MODEL
    )
    return graph.edges
