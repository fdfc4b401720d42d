"""Build the similarity graph, or its spanning forest, for force-directed visualization."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.functions.relations import is_similar
from basketkin.functions.sampling import bucket
from basketkin.kernels.graphs import spanning_forest
from basketkin.operators.counts import BY_MODEL, PAIR_KEY
from basketkin.operators.scoring import INDEXES
from basketkin.settings import Cutoffs
from basketkin.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 100_000


class Graph(NamedTuple):
    nodes: DataFrame
    edges: DataFrame


def build_affinity_graph(
    pairs: DataFrame,
    catalog: DataFrame,
    by: Sequence[str] = (),
    cutoffs: Cutoffs = Cutoffs(),
) -> Graph:
    """Build a graph of similar pairs, with a label, degree and strength for each product node."""
    edges = materialize(
        pairs.filter(is_similar(cutoffs)).select(*by, *PAIR_KEY, *INDEXES)
    )
    labels = catalog.select(
        "product_id",
        F.col("product_desc").alias("label"),
        F.col("category_name").alias("group_name"),
    )
    nodes = (
        edges.withColumn("product_id", F.explode(F.array(*PAIR_KEY)))
        .groupBy(*by, "product_id")
        .agg(F.count("*").alias("degree"), F.sum("similarity_index").alias("strength"))
        .join(labels, "product_id", "left")
    )
    return Graph(nodes.select(*by, *labels.columns, "degree", "strength"), edges)


def maximum_spanning_forest(
    pairs: DataFrame,
    by: Sequence[str] = BY_MODEL,
    cutoffs: Cutoffs = Cutoffs(),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute each model's maximum spanning forest of similar pairs, breaking ties by lowest pair key.

    An edge that closes a cycle of stronger edges in any subset cannot be in the forest. Edges are
    hash-partitioned into bounded shards, each shard is reduced to its own forest, and the result
    is repartitioned until each model fits in one shard (the filtering of Lattanzi et al., 2011).
    """
    columns = [*by, *PAIR_KEY, "similarity_index"]
    order = [
        ("similarity_index", "descending"),
        *[(column, "ascending") for column in PAIR_KEY],
    ]

    def filter_to_forest(shard: pa.Table) -> pa.Table:
        shard = shard.select(columns).sort_by(order)
        in_forest, _, _ = spanning_forest(
            shard["product_a"].to_numpy(), shard["product_b"].to_numpy()
        )
        return shard.filter(in_forest)

    # A shard needs many more edges than the model has nodes, or no edges would be pruned.
    num_nodes = F.approx_count_distinct("product_a") + F.approx_count_distinct(
        "product_b"
    )
    num_shards = F.ceil(F.count("*") / F.greatest(F.lit(edges_per_task), 3 * num_nodes))
    edges = pairs.filter(is_similar(cutoffs)).select(columns)
    for iteration in itertools.count():
        edges = materialize(edges)
        shard_counts, metrics = materialize_with_metrics(
            edges.groupBy(*by).agg(num_shards.alias("shards")),
            again=F.count_if(F.col("shards") > 1),
        )
        edges = (
            edges.join(shard_counts, list(by))
            .withColumn(
                "shard", bucket(F.struct(*PAIR_KEY), F.col("shards"), seed=iteration)
            )
            .groupBy(*by, "shard")
            .applyInArrow(filter_to_forest, edges.schema)
        )
        if not metrics["again"]:
            return edges
