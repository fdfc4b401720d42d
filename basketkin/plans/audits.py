"""Data quality jobs that validate a stage's input or report the rows it drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.operators import customers, extracts, quality, sensitivity
from basketkin.plans.inputs import Retailer
from basketkin.settings import Limits, ModelSettings
from basketkin.sources.outputs import OutputFolder


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales lines and baskets that violate each of the model's input rules."""
    retailer = Retailer(spark, data_dir)
    dimensions = ("date_dim", "product_dim", "store_dim")
    return quality.check_sales(retailer.sales(), *map(retailer.table, dimensions))


def sales_drop_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count all sales lines by filter outcome and write the dropped lines to `quarantine`."""
    retailer = Retailer(spark, data_dir)
    labelled_sales = quality.label_outcomes(
        retailer.sales(), retailer.table("date_dim")
    )
    dropped_sales = labelled_sales.filter(F.col("outcome") != "kept")
    OutputFolder(spark, retailer.output(output)).save("quarantine", dropped_sales)
    return quality.outcome_funnel(labelled_sales)


def conflicting_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the baskets whose lines have conflicting customer, store or week values."""
    return quality.basket_conflicts(Retailer(spark, data_dir).dated_sales())


def audit_purchase_files(
    spark: SparkSession, data_dir: str, delimiter: str = "\t"
) -> DataFrame:
    """Check each text extract for malformed lines, a missing header and sort order violations."""
    return extracts.audit_extracts(
        Retailer(spark, data_dir).table("purchase_files"), delimiter
    )


def audit_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored models that are incomplete or have inconsistent counts."""
    return quality.audit_counts(Retailer(spark, data_dir).stored_counts())


def scoring_row_counts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Count the pairs skipped, scored or assigned each reason code, per stored model."""
    return sensitivity.scoring_funnel(Retailer(spark, data_dir).stored_counts(), limits)


def outsized_customers(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Find outlier customers (house cards, trade accounts) that skew basket or pair volumes."""
    return customers.outsized_customers(
        Retailer(spark, data_dir, settings).purchase_lines
    )
