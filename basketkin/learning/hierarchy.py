"""Hierarchical clustering of products based only on purchase behaviour."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.kernels.ward import ward_levels
from basketkin.sources.scratch import materialize

LEVELS = {"top_group": 4, "middle_group": 12, "fine_group": 36}
# Round coordinates to this precision to remove floating-point noise from summation order.
_DECIMALS = 8


def build_hierarchy(
    coordinates: DataFrame,
    levels: Mapping[str, int] = LEVELS,
    clusters_per_group: int = 4,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Assign each product a 0-based group id per level, with finer groups nested in coarser ones.

    Seeded k-means first builds `clusters_per_group` clusters per group of the finest level,
    iterating until the relative gain in between-cluster sum of squares is at most `tolerance`.
    Ward linkage on those few centroids then produces the levels. The result is independent of the
    input partitioning.
    """
    levels_finest_first = sorted(levels, key=levels.get, reverse=True)
    group_counts = [levels[name] for name in levels_finest_first]
    if group_counts[-1] < 1:
        raise ValueError("Every level needs at least one group.")
    rounded = F.transform("coords", lambda value: F.round(value, _DECIMALS)).alias(
        "point"
    )
    points = materialize(coordinates.select("product_id", rounded))
    distinct_points = points.groupBy("point").agg(F.min("product_id").alias("first"))
    candidates = distinct_points.orderBy(F.xxhash64(F.lit(seed), "first"), "first")
    centroids = np.array(
        [row.point for row in candidates.take(clusters_per_group * group_counts[0])]
    )
    if not len(centroids):
        return points.select("product_id", *[F.lit(0).alias(name) for name in levels])

    previous_dispersion = 0.0
    while True:
        cluster_col = _nearest_centroid(centroids)
        cluster_ids, weights, centroids = _cluster_means(
            points, cluster_col, centroids.shape[1]
        )
        dispersion = ((centroids - np.average(centroids, 0, weights)) ** 2).sum(
            axis=1
        ) @ weights
        if dispersion <= previous_dispersion * (1 + tolerance):
            break
        previous_dispersion = dispersion

    group_cols = {}
    for name, (labels, _, _) in zip(
        levels_finest_first, ward_levels(centroids, weights, group_counts)
    ):
        group_ids = np.zeros(cluster_ids.max() + 1, int)
        group_ids[cluster_ids] = np.unique(labels, return_inverse=True)[1]
        group_cols[name] = F.get(
            F.expr(f"array({', '.join(map(str, group_ids))})"), "cluster"
        )
    labelled = points.withColumn("cluster", cluster_col)
    return labelled.select(
        "product_id", *[group_cols[name].alias(name) for name in levels]
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def assign_cluster(points: pa.Array) -> pa.Array:
        vectors = points.flatten().to_numpy().reshape(-1, centroids.shape[1])
        squared_distances = [
            ((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids
        ]
        return pa.array(np.argmin(squared_distances, axis=0), pa.int32())

    return assign_cluster("point")


def _cluster_means(
    points: DataFrame, cluster_col: Column, dims: int
) -> tuple[np.ndarray, ...]:
    """Return cluster ids, sizes and centroids, ordered by each cluster's minimum product id."""
    # Sum as decimals so that the result does not depend on summation order.
    sums = [
        F.sum(F.get("point", axis).cast(f"decimal(28,{_DECIMALS})"))
        for axis in range(dims)
    ]
    grouped = points.withColumn("cluster", cluster_col).groupBy("cluster")
    rows = grouped.agg(F.min("product_id"), F.count("*"), F.array(*sums)).collect()
    cluster_ids, _, sizes, sums = zip(*sorted(rows, key=lambda row: row[1]))
    return (
        np.array(cluster_ids),
        np.array(sizes),
        np.array(sums, float) / np.array(sizes)[:, None],
    )
