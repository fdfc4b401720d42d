"""Product community detection using the Louvain method (Blondel et al., 2008).

In each iteration, every node finds the neighbouring community with the highest modularity gain.
Iterations use joins and aggregations, so no task has to load a whole community. Communities are
then contracted into single nodes and the process repeats on the coarsened graph until it converges.
A final refinement on the original graph reassigns products misplaced by an early merge.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketkin.functions.relations import is_similar
from basketkin.functions.sampling import uniform
from basketkin.operators.counts import PAIR_KEY
from basketkin.operators.relational import union_all
from basketkin.settings import Cutoffs
from basketkin.sources.scratch import ScratchChain, materialize_with_metrics

# Move only a fraction of nodes per iteration so neighbours do not oscillate between communities.
MOVE_FRACTION = 0.7


class _Objective(NamedTuple):
    total_weight: float
    resolution: float
    tolerance: float


def detect_communities(
    scores: DataFrame,
    resolution: float = 1.0,
    tolerance: float = 0.001,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Return `community_id` (lowest member ID) and `community_size` for products in a similar pair.

    `scores` must contain one model's pairs in both directions; edges are weighted by similarity.
    A higher `resolution` gives smaller communities. Modularity gains below `tolerance` are ignored.
    """
    weight = F.col("similarity_index").cast("double")
    edges = (
        scores.filter(is_similar(cutoffs))
        .select(*PAIR_KEY, weight)
        .toDF("node", "other", "weight")
    )
    edges, metrics = materialize_with_metrics(edges, weight=F.sum("weight"))
    objective = _Objective(metrics["weight"] or 1.0, resolution, tolerance)

    if tolerance <= 0:
        raise ValueError("The tolerance must be above zero.")

    coarse_edges = edges
    product_labels = _init_singleton_communities(edges)
    checkpoints = ScratchChain()
    improved = True
    while improved:
        with checkpoints.step():
            labels, improved = _run_local_moves(
                coarse_edges, _init_singleton_communities(coarse_edges), objective
            )
            product_labels = checkpoints.keep(
                _relabel(product_labels, labels, "community")
            )
            if improved:
                relabelled_edges = _relabel(
                    _relabel(coarse_edges, labels, "node"), labels, "other"
                )
                community_edges = relabelled_edges.groupBy("node", "other").agg(
                    F.sum("weight").alias("weight")
                )
                coarse_edges = checkpoints.keep(community_edges)

    community_window = Window.partitionBy("community")
    return _run_local_moves(edges, product_labels, objective)[0].select(
        F.col("node").alias("product_id"),
        F.min("node").over(community_window).alias("community_id"),
        F.count("*").over(community_window).alias("community_size"),
    )


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    return strengths.withColumn("community", F.col("node"))


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    lookup = labels.select("node", "community").toDF(column, "label")
    return df.join(lookup, column).withColumn(column, F.col("label")).select(df.columns)


def _run_local_moves(
    edges: DataFrame, labels: DataFrame, objective: _Objective
) -> tuple[DataFrame, bool]:
    """Move nodes between communities until the total potential gain is within the tolerance.

    Simultaneous moves can conflict. An iteration that fails to improve modularity is rolled back
    and retried with fewer nodes, so modularity only rises. Returns the labels and whether any moved.
    """
    checkpoints = ScratchChain()
    modularity = -math.inf
    move_fraction = MOVE_FRACTION
    gain = F.col("best.gain") - F.col("gain_here")
    # Decimal sums are order-independent.
    metric_exprs = {"modularity": F.col("gain_here"), "promised": gain}
    metric_exprs = {
        name: F.zeroifnull(F.sum(expr.cast("decimal(28,20)")))
        for name, expr in metric_exprs.items()
    }
    for iteration in itertools.count():
        with checkpoints.step():
            candidate, metrics = checkpoints.keep_measured(
                _compute_modularity_gains(edges, labels, objective), **metric_exprs
            )
            if metrics["modularity"] > modularity:
                state, modularity, potential_gain = (
                    candidate,
                    metrics["modularity"],
                    metrics["promised"],
                )
                move_fraction = min(2 * move_fraction, MOVE_FRACTION)
            else:
                state, move_fraction = checkpoints.keep(state), max(
                    move_fraction / 2, MOVE_FRACTION / iteration
                )
        if potential_gain <= objective.tolerance:
            return state.select(labels.columns), iteration > 0
        should_move = (uniform(F.col("node"), iteration) < move_fraction) & (gain > 0)
        next_community = F.when(should_move, F.col("best.community")).otherwise(
            F.col("community")
        )
        labels = state.select("node", "strength", next_community.alias("community"))


def _compute_modularity_gains(
    edges: DataFrame, labels: DataFrame, objective: _Objective
) -> DataFrame:
    """Compute each node's modularity gain for its current community and its best candidate."""
    neighbour_edges = _relabel(
        edges.filter(F.col("node") != F.col("other")), labels, "other"
    )
    own_community_edges = labels.select(
        "node", F.col("community").alias("other"), F.lit(0.0).alias("weight")
    )
    volumes = labels.groupBy(F.col("community").alias("other")).agg(
        F.sum("strength").alias("volume")
    )
    is_own_community = F.col("other") == F.col("community")
    volume_without_node = F.col("volume") - F.when(
        is_own_community, F.col("strength")
    ).otherwise(0)
    expected_weight = F.col("strength") * volume_without_node / objective.total_weight
    gain = (
        F.col("weight") - objective.resolution * expected_weight
    ) / objective.total_weight
    return (
        union_all([neighbour_edges, own_community_edges])
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
        .join(volumes, "other")
        .join(labels, "node")
        .groupBy("node", "strength", "community")
        .agg(
            F.max(F.when(is_own_community, gain)).alias("gain_here"),
            F.max(
                F.struct(gain.alias("gain"), F.col("other").alias("community"))
            ).alias("best"),
        )
    )
