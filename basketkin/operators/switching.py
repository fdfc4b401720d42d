"""Estimated demand transfer from delisted products, and observed product switching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketkin.functions.relations import is_substitute, switching_weight
from basketkin.graph.flow import propagate
from basketkin.operators.counts import PAIR_KEY
from basketkin.operators.prepare import with_scope
from basketkin.operators.relational import join_both_sides, preceding_max, union_all
from basketkin.settings import Cutoffs
from basketkin.sources.scratch import materialize


def switching_shares(
    scores: DataFrame, by: Sequence[str] = (), cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Estimate the `share` of `product_a`'s demand transferred to each substitute `product_b`."""
    weights = scores.filter(is_substitute(cutoffs)).select(
        *by, *PAIR_KEY, switching_weight(cutoffs).alias("weight")
    )
    total_weight = F.sum(F.col("weight").cast("double")).over(
        Window.partitionBy(*by, "product_a")
    )
    return weights.withColumn("share", F.col("weight") / total_weight)


def _select_ids_as(products: DataFrame, alias: str) -> DataFrame:
    return products.select(F.col("product_id").alias(alias))


def direct_transfer(
    products: DataFrame, shares: DataFrame, delisted: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate direct demand transfer to retained substitutes, per delisted product with sales."""
    retention = (
        shares.join(_select_ids_as(delisted, "product_b"), "product_b", "left_anti")
        .groupBy(*by, F.col("product_a").alias("product_id"))
        .agg(
            F.count("*").alias("kept_substitutes"),
            F.sum("share").alias("retained_share"),
            F.min_by("product_b", F.struct(-F.col("weight"), "product_b")).alias(
                "main_receiver"
            ),
        )
    )
    return (
        products.filter(F.col("basket_count") > 0)
        .join(delisted, "product_id", "left_semi")
        .join(retention, [*by, "product_id"], "left")
        .fillna(0, ["kept_substitutes", "retained_share"])
        .select(
            *by,
            "product_id",
            "basket_count",
            "kept_substitutes",
            "retained_share",
            (F.col("basket_count") * F.col("retained_share")).alias("baskets_retained"),
            "main_receiver",
        )
    )


def cascading_transfer(
    products: DataFrame,
    shares: DataFrame,
    delisted: DataFrame,
    by: Sequence[str] = (),
    steps: int = 10,
) -> DataFrame:
    """Estimate baskets per product after propagating delisted demand for `steps` iterations.

    Demand still assigned to a delisted product after the last iteration is counted as lost.
    """
    keys = [*by, "product_id"]
    delisted_flags = delisted.select("product_id", F.lit(True).alias("delisted"))
    baseline = (
        products.join(delisted_flags, "product_id", "left")
        .fillna(False, ["delisted"])
        .select(*keys, "delisted", F.col("basket_count").alias("baskets_before"))
    )
    edges = materialize(
        shares.join(_select_ids_as(delisted, "product_a"), "product_a", "left_semi")
    )
    self_loops = (
        baseline.select(*by, *[F.col("product_id").alias(side) for side in PAIR_KEY])
        .join(edges, [*by, "product_a"], "left_anti")
        .withColumn("share", F.lit(1.0))
    )
    demand = baseline.select(
        *keys, F.col("baskets_before").cast("double").alias("value")
    )
    propagated = propagate(
        demand, materialize(union_all([edges.drop("weight"), self_loops])), by, steps
    )
    joined = baseline.join(propagated, keys, "left").fillna(0, ["value"])
    return joined.select(
        *baseline.columns,
        F.when(F.col("delisted"), 0.0).otherwise(F.col("value")).alias("baskets_after"),
        F.when(F.col("delisted"), F.col("value")).otherwise(0.0).alias("baskets_lost"),
    )


def brand_switching(
    products: DataFrame, shares: DataFrame, catalog: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate product switching shares into brand-to-brand flows, weighted by basket count."""
    baskets = products.select(
        *by, F.col("product_id").alias("product_a"), "basket_count"
    )
    brands = catalog.select("product_id", "brand_name").dropna()
    transfers = join_both_sides(
        shares.join(baskets, [*by, "product_a"]), brands, ["brand_name"]
    )
    flows = transfers.groupBy(
        *by,
        F.col("brand_name_a").alias("from_brand"),
        F.col("brand_name_b").alias("to_brand"),
    ).agg(
        F.count("*").alias("n_pairs"),
        F.sum(F.col("share") * F.col("basket_count")).alias("baskets_moved"),
    )
    total_moved = F.sum("baskets_moved").over(Window.partitionBy(*by, "from_brand"))
    return flows.withColumn("share", F.try_divide("baskets_moved", total_moved))


def observed_switches(
    lines: DataFrame, catalog: DataFrame, level: str = "section_name"
) -> DataFrame:
    """Count how often customers switch products between consecutive purchases in a section.

    Baskets with more than one distinct product from the section are ambiguous and are skipped.
    """
    baskets = (
        with_scope(lines, catalog, "product_id", level)
        .groupBy("customer_id", "basket_id", level)
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("week_id").alias("week_id"),
            (F.min("product_id") == F.max("product_id")).alias("is_choice"),
        )
    )
    transitions = preceding_max(
        baskets.filter("is_choice").drop("is_choice"),
        keys=["customer_id", level],
        order=["week_id", "basket_id"],
        value=F.struct("week_id", "basket_id", "product_id"),
        name="previous",
    )
    total_transitions = F.sum("switches").over(Window.partitionBy("from_product"))
    return (
        transitions.select(
            F.col("previous.product_id").alias("from_product"),
            F.col("product_id").alias("to_product"),
        )
        .dropna()
        .groupBy("from_product", "to_product")
        .agg(F.count("*").alias("switches"))
        .withColumn("switch_rate", F.col("switches") / total_transitions)
        .filter(F.col("from_product") != F.col("to_product"))
    )
