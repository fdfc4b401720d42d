"""Predict a product's catalogue category from its k nearest neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.operators.counts import PAIR_KEY
from basketkin.operators.relational import top_k_per_group
from basketkin.sources.scratch import materialize


def infer_categories(
    scores: DataFrame,
    catalog: DataFrame,
    level: str = "category_name",
    num_neighbours: int = 10,
) -> DataFrame:
    """Return the listed and predicted category of each scored product.

    The prediction is a similarity-weighted vote of the nearest neighbours. A product's own label
    is excluded, so a mismatch suggests it is miscategorized. Products without labelled neighbours
    fall back to the most frequent category among the other products.
    """
    scored_pairs = materialize(
        scores.filter(F.col("similarity_index") >= 0).select(
            *PAIR_KEY, "similarity_index"
        )
    )
    labels = catalog.select("product_id", F.col(level).alias("listed_category"))
    products = scored_pairs.select(F.col("product_a").alias("product_id")).distinct()
    products = materialize(products.join(labels, "product_id", "left"))

    neighbours = scored_pairs.join(
        products.dropna().toDF("product_b", "vote"), "product_b"
    )
    similarity_order = [F.desc("similarity_index"), F.asc("product_b")]
    vote_totals = (
        top_k_per_group(neighbours, ["product_a"], similarity_order, num_neighbours)
        .groupBy(F.col("product_a").alias("product_id"), "vote")
        .agg(F.sum("similarity_index").alias("support"))
    )
    top_votes = top_k_per_group(
        vote_totals, ["product_id"], [F.desc("support"), F.asc("vote")], 1
    )
    predicted = F.coalesce("vote", _leave_one_out_mode(products)).alias(
        "predicted_category"
    )
    return products.join(top_votes, "product_id", "left").select(
        *products.columns, predicted
    )


def _leave_one_out_mode(products: DataFrame) -> Column:
    """Return a column with the most frequent category, excluding the current product.

    Excluding one product can only promote the second most frequent, so two candidates suffice.
    """
    label_col = F.col("listed_category")
    category_counts = products.dropna().groupBy(label_col).count()
    candidates = [F.lit(None).cast("struct<others:bigint,category:string>")]
    for category, count in category_counts.orderBy(
        F.desc("count"), label_col.desc()
    ).take(2):
        other_count = F.lit(count) - label_col.eqNullSafe(category).cast("bigint")
        candidate = F.struct(
            other_count.alias("others"), F.lit(category).alias("category")
        )
        candidates.append(F.when(other_count > 0, candidate))
    return F.array_max(F.array(*candidates))["category"]


def category_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the accuracy on labelled products and the majority-class baseline accuracy."""
    is_correct = F.col("predicted_category") == F.col("listed_category")
    category_counts = (
        predictions.dropna(subset="listed_category")
        .groupBy("listed_category")
        .agg(F.count("*").alias("size"), F.count_if(is_correct).alias("right"))
    )
    metrics = category_counts.agg(
        (F.sum("right") / F.sum("size")).alias("accuracy"),
        (F.max("size") / F.sum("size")).alias("commonest_category_accuracy"),
    )
    return metrics.first().asDict()
