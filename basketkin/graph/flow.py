"""Iterative value propagation over weighted edges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketkin.functions.relations import is_complement
from basketkin.operators.counts import BY_MODEL, PAIR_KEY
from basketkin.operators.relational import with_group_size
from basketkin.settings import Cutoffs
from basketkin.sources.scratch import ScratchChain, materialize

STEPS_PER_PLAN = 5


def propagate(
    values: DataFrame,
    edges: DataFrame,
    by: Sequence[str],
    steps: int,
    update: Callable[[Column], Column] = lambda inflow: inflow,
) -> DataFrame:
    """Propagate a `share` of each `value` from `product_a` to `product_b` for `steps` iterations.

    A product's next value is `update` applied to its total inflow; products that receive nothing
    are dropped. `edges` is read on every iteration and should be materialized.
    """
    edges = edges.withColumnRenamed("product_a", "product_id")
    checkpoints = ScratchChain()
    for step in range(steps):
        if step and step % STEPS_PER_PLAN == 0:
            with checkpoints.step():
                values = checkpoints.keep(values)
        values = (
            edges.join(values, [*by, "product_id"])
            .groupBy(*by, F.col("product_b").alias("product_id"))
            .agg(update(F.sum(F.col("value") * F.col("share"))).alias("value"))
        )
    return values


def complement_centrality(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    steps: int = 20,
    damping: float = 0.85,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Compute PageRank over complements, weighted by role index. Scores sum to 1 per model."""
    role = F.col("role_index").cast("double")
    share = (role / F.sum(role).over(Window.partitionBy(*by, "product_a"))).alias(
        "share"
    )
    edges = materialize(
        scores.filter(is_complement(cutoffs)).select(*by, *PAIR_KEY, share)
    )
    products = edges.groupBy(*by, F.col("product_a").alias("product_id")).agg(
        F.count("*").alias("n_complements")
    )
    # Normalize by the node count only at the end, so the iterations do not need it.
    initial_ranks = products.select(*by, "product_id", F.lit(1.0).alias("value"))
    ranks = propagate(
        initial_ranks, edges, by, steps, lambda inflow: 1 - damping + damping * inflow
    )
    return (
        with_group_size(products, by, "n")
        .join(ranks, [*by, "product_id"])
        .select(*products.columns, (F.col("value") / F.col("n")).alias("centrality"))
    )
