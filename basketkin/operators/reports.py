"""Reporting transforms that filter, rank, enrich and classify pair scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.functions.relations import relation
from basketkin.operators.relational import join_both_sides, rank_rows, top_k_per_group
from basketkin.settings import Cutoffs

DESCRIPTIONS = {
    "product_desc": "desc",
    "brand_name": "brand",
    "category_name": "category",
}


def filter_coverage(
    scores: DataFrame, store_cutoff: int = 500, week_cutoff: int = 50
) -> DataFrame:
    """Keep pairs whose shared store count and reported week count both exceed their cutoffs."""
    return scores.filter(
        (F.col("stores_both") > store_cutoff)
        & (F.col("weeks_both_reported") > week_cutoff)
    )


def rank_pairs(
    scores: DataFrame, by: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """Add each pair's `rank` in its model, most similar first; keep the top `limit` if given."""
    order = [F.desc("similarity_index"), F.asc("product_a"), F.asc("product_b")]
    return (
        rank_rows(scores, by, order)
        if limit is None
        else top_k_per_group(scores, by, order, limit)
    )


def describe_products(
    scores: DataFrame, catalog: DataFrame, attributes: Mapping[str, str] = DESCRIPTIONS
) -> DataFrame:
    """Add catalogue attributes for both products, or nulls if a product is not in the catalogue."""
    return join_both_sides(scores, catalog, attributes, how="left")


def classify_pairs(scores: DataFrame, cutoffs: Cutoffs = Cutoffs()) -> DataFrame:
    """Add a `relation` column that classifies each pair."""
    return scores.withColumn("relation", relation(cutoffs))


def group_cohesion(scores: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Compare within-group and between-group product similarity for each catalogue group.

    `scores` must contain a single model, with each pair in both directions.
    """
    groups = catalog.select("product_id", level).dropna()
    similarity = F.col("similarity_index")
    pairs = join_both_sides(scores.filter(similarity >= 0), groups, {level: "group"})
    same_group = F.col("group_a") == F.col("group_b")
    scopes = {"inside": same_group, "outside": ~same_group}
    product_stats = pairs.groupBy("product_a", F.col("group_a").alias(level)).agg(
        F.min_by(~same_group, F.struct(-similarity, "product_b")).alias(
            "nearest_outside"
        ),
        *[
            F.sum(F.when(cond, similarity)).alias(f"sum_{scope}")
            for scope, cond in scopes.items()
        ],
        *[F.count_if(cond).alias(f"rows_{scope}") for scope, cond in scopes.items()],
    )
    return product_stats.groupBy(level).agg(
        F.count("*").alias("n_products"),
        *[
            F.try_divide(F.sum(f"sum_{scope}"), F.sum(f"rows_{scope}")).alias(
                f"mean_{scope}"
            )
            for scope in scopes
        ],
        F.count_if("nearest_outside").alias("n_nearest_outside"),
    )
