"""Jobs that analyse the product affinity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketkin.graph import bundles, communities, components, flow, picture
from basketkin.operators.counts import BY_MODEL
from basketkin.plans.inputs import Retailer
from basketkin.settings import Cutoffs, ModelSettings
from basketkin.sources.outputs import OutputFolder


def affinity_graph_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Export the similarity graph's `nodes` and `edges` as JSON, and return the nodes."""
    retailer = Retailer(spark, data_dir)
    graph = picture.build_affinity_graph(
        retailer.stored_pairs(), retailer.catalog(), BY_MODEL, cutoffs
    )
    folder = OutputFolder(spark, retailer.output(output))
    folder.write(graph._asdict(), format="json", ignoreNullFields=False)
    return folder.read("nodes")


def affinity_backbone(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Reduce each similarity graph to its maximum spanning forest for clearer visualisation."""
    return picture.maximum_spanning_forest(
        Retailer(spark, data_dir).stored_pairs(), BY_MODEL, cutoffs
    )


def affinity_communities(
    spark: SparkSession,
    data_dir: str,
    resolution: float = 1.0,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Detect communities in the year's similarity graph, for colouring nodes in visualisations."""
    scores = Retailer(spark, data_dir, settings).related_scores()
    return communities.detect_communities(scores, resolution, cutoffs=settings.cutoffs)


def substitute_groups(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Find the connected components of the substitute graph, each representing a customer need."""
    return components.find_substitute_groups(
        Retailer(spark, data_dir).stored_pairs(), BY_MODEL, cutoffs
    )


def complement_bundles(
    spark: SparkSession, data_dir: str, k: int = 20, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return the top `k` bundles of three mutually complementary products per stored model."""
    return bundles.find_top_bundles(
        Retailer(spark, data_dir).stored_pairs(), k, BY_MODEL, cutoffs
    )


def product_centrality(
    spark: SparkSession, data_dir: str, steps: int = 20
) -> DataFrame:
    """Compute PageRank on each stored model's complement graph to identify anchor products."""
    return flow.complement_centrality(
        Retailer(spark, data_dir).stored_scores(), BY_MODEL, steps
    )
