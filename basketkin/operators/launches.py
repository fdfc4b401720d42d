"""Classify the buyers of newly launched products by their purchases of substitutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.functions.relations import is_substitute
from basketkin.functions.weeks import in_window
from basketkin.operators.counts import PAIR_KEY
from basketkin.settings import Cutoffs, WeekWindow
from basketkin.sources.scratch import materialize


def classify_launch_buyers(
    lines: DataFrame,
    window: WeekWindow,
    scores: DataFrame,
    margin_weeks: int = 8,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Count buyers by type for each product first sold at least `margin_weeks` inside the window.

    A buyer is `new` if they bought none of its substitutes before the week they first bought it.
    Otherwise they are `switched` if they bought none after that week, or `shared` if they did.
    """
    # One row per customer and product, so even a house account is bounded by the catalogue size.
    purchase_spans = materialize(
        lines.groupBy("customer_id", "product_id").agg(
            F.min("week_id").alias("first"), F.max("week_id").alias("last")
        )
    )
    week = F.col("launch_week")
    launches = purchase_spans.groupBy("product_id").agg(
        F.min("first").alias("launch_week")
    )
    has_margin = in_window(week - margin_weeks, window) & in_window(
        week + margin_weeks, window
    )
    launches = materialize(launches.filter(has_margin))
    substitutes = (
        scores.filter(is_substitute(cutoffs))
        .select(*PAIR_KEY)
        .toDF("product_id", "rival")
    )
    substitutes = materialize(substitutes.join(launches, "product_id", "left_semi"))
    substitute_spans = purchase_spans.toDF(
        "customer_id", "rival", "rival_first", "rival_last"
    )
    buyers = (
        purchase_spans.join(launches, "product_id")
        .join(substitutes, "product_id", "left")
        .join(substitute_spans, ["customer_id", "rival"], "left")
        .groupBy("product_id", "launch_week", "customer_id")
        .agg(
            F.count("rival").alias("n_substitutes"),
            F.expr("count_if(rival_first < first) > 0 AS before"),
            F.expr("count_if(rival_last > first) > 0 AS after"),
        )
    )
    bought_before = F.col("before")
    bought_after = F.col("after")
    return buyers.groupBy("product_id", "launch_week", "n_substitutes").agg(
        F.count("*").alias("buyers"),
        F.count_if(~bought_before).alias("new_buyers"),
        F.count_if(bought_before & ~bought_after).alias("switched_buyers"),
        F.count_if(bought_before & bought_after).alias("shared_buyers"),
    )
