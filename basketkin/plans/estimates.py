"""Jobs for approximation, sampling and confidence intervals on the exact scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketkin.operators import estimates
from basketkin.operators.counts import BY_MODEL
from basketkin.operators.customers import history_sizes, sample_customers
from basketkin.operators.overlap import overlapping_products
from basketkin.operators.uncertainty import index_intervals
from basketkin.plans.inputs import GRAINS, Retailer
from basketkin.settings import ModelSettings
from basketkin.sources.outputs import OutputFolder


def approx_rolling_product_reach(
    spark: SparkSession, data_dir: str, weeks: int = 13
) -> DataFrame:
    """Estimate each product's distinct customers over a rolling quarter."""
    return estimates.rolling_reach(Retailer(spark, data_dir).dated_sales(), weeks)


def approx_similarity_index(
    spark: SparkSession,
    data_dir: str,
    min_percent: int = 1,
    error: float = 0.05,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Estimate similarity between popular products from a sample of their customers."""
    lines = Retailer(spark, data_dir, settings).purchase_lines
    return estimates.estimate_similarity(lines, min_percent, error)


def approx_shared_customer_pairs(
    spark: SparkSession,
    data_dir: str,
    min_overlap: float = 0.2,
    error: float = 0.05,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Search all products for pairs with high customer overlap."""
    lines = Retailer(spark, data_dir, settings).purchase_lines
    return overlapping_products(lines, min_overlap, error)


def approx_pair_table_size(
    spark: SparkSession,
    data_dir: str,
    error: float = 0.03,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Estimate the pair-counting workload and pair table size at each grain before a full run."""
    retailer = Retailer(spark, data_dir, settings)
    grain_columns = {grain: GRAINS[grain] for grain in ("brand", "section", "category")}
    return estimates.pair_workload(
        retailer.purchase_lines, retailer.catalog(), grain_columns, error
    )


def approx_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of both indexes per stored model, to help choose cutoffs."""
    return estimates.index_quantiles(Retailer(spark, data_dir).stored_pairs(), BY_MODEL)


def sample_customer_histories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Write the full histories of a deterministic customer sample, as input for a trial run."""
    retailer = Retailer(spark, data_dir, settings)
    sample = sample_customers(retailer.purchase_lines, fraction, seed)
    return history_sizes(
        OutputFolder(spark, retailer.output(output)).save("lines", sample)
    )


def index_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    confidence: float = 0.95,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute confidence intervals for both indexes of each pair by resampling customers."""
    lines = Retailer(spark, data_dir, settings).lines
    return index_intervals(
        lines, confidence, limits=settings.limits, cutoffs=settings.cutoffs
    )
