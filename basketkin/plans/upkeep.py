"""Maintenance jobs that update stored purchase lines, counts and scores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.operators.counts import CountModel
from basketkin.operators.prepare import (
    LATE_AFTER_DAYS,
    attach_load_delay,
    attach_week,
    scan_sales,
)
from basketkin.operators.scoring import score_model
from basketkin.plans.inputs import Retailer
from basketkin.settings import ModelSettings, ModelTag
from basketkin.sources.models import load_counts, replace_model, save_counts
from basketkin.sources.scratch import materialize, scratch_scope
from basketkin.sources.upkeep import LineStore, publish_scores, refresh_scores


def replace_stored_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_id: int | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Recompute one model in a shared store (the oldest by default) and summarize all models.

    The replacement runs twice to simulate a retry and demonstrate that it is idempotent.
    """
    retailer = Retailer(spark, data_dir, settings)
    output = retailer.output(output)
    stored_counts = retailer.stored_counts()
    save_counts(stored_counts, output)
    if model_id is None:
        (model_id,) = stored_counts.totals.agg(F.min("model_id")).first()
    if model_id is not None:
        with scratch_scope():
            new_counts = retailer.year_counts()
            new_counts = replace(new_counts, pairs=materialize(new_counts.pairs))
            for _ in range(2):
                replace_model(new_counts, ModelTag(model_id, "recount"), output)
    return _summarize_models(load_counts(spark, output))


def _summarize_models(model: CountModel) -> DataFrame:
    def aggregate(df: DataFrame, count_alias: str, sum_col: str) -> DataFrame:
        by_model = df.groupBy("model_id")
        return by_model.agg(
            F.count("*").alias(count_alias), F.sum(sum_col).alias(f"{sum_col}_sum")
        )

    metric_cols = [
        "product_rows",
        "pair_rows",
        "basket_count_sum",
        "customers_both_sum",
    ]
    return (
        model.totals.join(
            aggregate(model.pairs, "pair_rows", "customers_both"), "model_id", "full"
        )
        .join(
            aggregate(model.products, "product_rows", "basket_count"),
            "model_id",
            "full",
        )
        .select("model_id", "model_desc", "total_customers", *metric_cols)
        .fillna(0, metric_cols)
    )


def merge_late_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Load on-time sales into the line store, merge late-arriving sales and return the changes.

    The store tracks batches by name, so merging a batch is idempotent.
    """
    retailer = Retailer(spark, data_dir)
    calendar = retailer.table("date_dim")
    sales = attach_load_delay(retailer.sales(), calendar)
    dated_sales = attach_week(scan_sales(sales, keep=["delay_days"]), calendar)
    is_late = F.col("delay_days") > late_after_days
    line_store = LineStore(retailer.session, retailer.output(output))
    line_store.load(dated_sales.filter(~is_late))
    return line_store.merge(dated_sales.filter(is_late), batch="late sales")


def refresh_scores_latest_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Publish first-year scores, refresh them to the latest complete year and return the changes.

    Only buckets that differ from the published ones are written, so a repeated refresh writes none.
    """
    retailer = Retailer(spark, data_dir, settings)
    output = retailer.output(output)
    latest_pairs = retailer.latest_pairs()
    with scratch_scope():
        publish_scores(score_model(retailer.year_counts(), settings.limits), output)
    return refresh_scores(latest_pairs, output)
