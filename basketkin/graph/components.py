"""Connected components, with an iteration count logarithmic in the longest path length.

Every edge points from a node to a parent with a lower ID. Each iteration contracts bounded batches
of edges into stars around their minimum node, then repoints every edge to its parent's minimum
parent (the "large star" step of Kiveris et al., 2014). No task has to load a whole component.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.functions.relations import is_substitute
from basketkin.kernels.batches import TARGET_BATCH_BYTES, rebatch_by_key
from basketkin.kernels.graphs import spanning_forest
from basketkin.operators.counts import PAIR_KEY
from basketkin.operators.relational import union_all, with_group_size
from basketkin.settings import Cutoffs
from basketkin.sources.scratch import ScratchChain


def connected_components(
    edges: DataFrame,
    endpoint_cols: Sequence[str],
    by: Sequence[str] = (),
    batch_bytes: int = TARGET_BATCH_BYTES,
) -> DataFrame:
    """Return each non-isolated `node` with the minimum node ID in its component as `component`."""
    parent_edges = edges.select(
        *by,
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    parent_edges = parent_edges.filter(F.col("node") != F.col("parent"))
    min_parent = F.col("lowest_parent")
    max_parent = F.col("highest_parent")
    checkpoints = ScratchChain()
    while True:
        with checkpoints.step():
            parent_edges = checkpoints.keep(
                _contract_to_stars(parent_edges, by, batch_bytes)
            )
            needs_update = (min_parent < max_parent) | (
                min_parent.isNotNull() & F.col("is_parent")
            )
            nodes, metrics = checkpoints.keep_measured(
                _summarize_nodes(parent_edges, by), unsettled=F.count_if(needs_update)
            )
        if not metrics["unsettled"]:
            return nodes.select(
                *by, "node", F.coalesce(min_parent, "node").alias("component")
            )
        grandparents = nodes.select(
            *by, F.col("node").alias("parent"), min_parent
        ).dropna()
        shortcut_edges = parent_edges.join(
            grandparents, [*by, "parent"], "left"
        ).select(*by, "node", F.coalesce(min_parent, "parent").alias("parent"))
        # A node's edges can span batches, so connect its parents to ensure they are still merged.
        parent_edges = shortcut_edges.union(
            nodes.filter(min_parent < max_parent).select(*by, max_parent, min_parent)
        )


def _contract_to_stars(
    edges: DataFrame, by: Sequence[str], batch_bytes: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, by, batch_bytes):
            endpoints = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("node", "parent")
            ]
            _, nodes, roots = spanning_forest(*endpoints)
            is_leaf = nodes != roots
            key_arrays = [pa.repeat(batch[name][0], is_leaf.sum()) for name in by]
            yield pa.record_batch(
                [*key_arrays, nodes[is_leaf], roots[is_leaf]], schema=batch.schema
            )

    sorted_edges = (
        edges.distinct()
        .hint("rebalance", *by, "node")
        .sortWithinPartitions(*by, "node")
    )
    return sorted_edges.mapInArrow(contract_partition, edges.schema)


def _summarize_nodes(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    endpoints = union_all([edges, edges.select(*by, F.col("parent").alias("node"))])
    return endpoints.groupBy(*by, "node").agg(
        F.min("parent").alias("lowest_parent"),
        F.max("parent").alias("highest_parent"),
        F.bool_or(F.col("parent").isNull()).alias("is_parent"),
    )


def find_substitute_groups(
    pairs: DataFrame, by: Sequence[str] = (), cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Group direct and transitive substitutes. Each group represents one customer need."""
    members = connected_components(pairs.filter(is_substitute(cutoffs)), PAIR_KEY, by)
    members = members.toDF(*by, "product_id", "group_id")
    return with_group_size(members, [*by, "group_id"], "group_size")
