"""Find product bundles as the top-k triangles in the complement graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketkin.functions.relations import is_complement
from basketkin.operators.counts import BY_MODEL, PAIR_KEY
from basketkin.operators.relational import join_both_sides, top_k_per_group, union_all
from basketkin.operators.scoring import INDEXES
from basketkin.settings import Cutoffs
from basketkin.sources.scratch import materialize, materialize_with_metrics

TRIPLE = (*PAIR_KEY, "product_c")
INITIAL_DEPTH = 1024
DEPTH_GROWTH = 8


def find_top_bundles(
    pairs: DataFrame,
    k: int = 20,
    by: Sequence[str] = BY_MODEL,
    cutoffs: Cutoffs = Cutoffs(),
    depth: int = INITIAL_DEPTH,
) -> DataFrame:
    """Return each model's top `k` triples of mutual complements, ranked by their weakest pair.

    The result is exact without enumerating every triangle. If the edges with the highest role
    indexes already form `k` triangles, no triangle with a weaker edge can outrank them. The search
    starts with each model's top `depth` edges and expands only for models with fewer than `k`.
    """
    by = list(by)
    complements = pairs.filter(is_complement(cutoffs)).select(*by, *PAIR_KEY, *INDEXES)
    edges = _with_depth(materialize(complements), by)
    order = [F.desc("min_role"), F.desc("min_similarity"), *map(F.asc, TRIPLE)]
    results = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges, deeper=F.count_if(F.col("depth") >= depth)
        )
        top_bundles = top_k_per_group(
            _find_triangles(edges.filter(F.col("depth") < depth), by), by, order, k
        )
        top_bundles = top_bundles.select(
            *by, *TRIPLE, "rank", "min_role", "min_similarity"
        )
        if not metrics["deeper"]:
            return union_all([top_bundles, *results])
        top_bundles = materialize(top_bundles)
        completed_models = top_bundles.filter(F.col("rank") == k).select(*by)
        results.append(top_bundles.join(completed_models, by, "left_semi"))
        edges = edges.join(completed_models, by, "left_anti")
        depth *= DEPTH_GROWTH


def _with_depth(edges: DataFrame, by: list[str]) -> DataFrame:
    """Add `depth`, the number of edges in the same model with a higher role index."""
    running_count = F.sum("count").over(
        Window.partitionBy(*by).orderBy(F.desc("role_index"))
    )
    role_counts = edges.groupBy(*by, "role_index").count()
    depths = role_counts.select(
        *by, "role_index", (running_count - F.col("count")).alias("depth")
    )
    return edges.join(depths, [*by, "role_index"])


def _find_triangles(edges: DataFrame, by: list[str]) -> DataFrame:
    """List each triangle once, orienting edges toward the higher-degree node to limit join fan-out."""
    endpoints = edges.select(*by, F.explode(F.array(*PAIR_KEY)).alias("product_id"))
    degrees = endpoints.groupBy(*by, "product_id").agg(F.count("*").alias("degree"))
    is_forward = F.col("degree_a") <= F.col("degree_b")
    directed_edges = materialize(
        join_both_sides(edges, degrees, ["degree"], by).select(
            *by,
            F.when(is_forward, F.col("product_a"))
            .otherwise(F.col("product_b"))
            .alias("tail"),
            F.when(is_forward, F.col("product_b"))
            .otherwise(F.col("product_a"))
            .alias("head"),
            *INDEXES,
        )
    )

    def alias_edges(src: str, dst: str) -> DataFrame:
        return directed_edges.toDF(
            *by, src, dst, f"similarity_{src}{dst}", f"role_{src}{dst}"
        )

    paths = alias_edges("u", "v").join(alias_edges("v", "w"), [*by, "v"])
    sorted_nodes = F.sort_array(F.array("u", "v", "w"))
    return paths.join(alias_edges("u", "w"), [*by, "u", "w"]).select(
        *by,
        *[sorted_nodes[position].alias(name) for position, name in enumerate(TRIPLE)],
        F.least("role_uv", "role_vw", "role_uw").alias("min_role"),
        F.least("similarity_uv", "similarity_vw", "similarity_uw").alias(
            "min_similarity"
        ),
    )
