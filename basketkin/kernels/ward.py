"""Agglomerative clustering with Ward linkage on one bounded batch of weighted points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def ward_levels(
    points: np.ndarray, weights: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge clusters down to each cluster count in `sizes`, which must be descending.

    For each level, yields every point's cluster label (the index of the cluster's first point),
    cluster centroid and cluster weight. Identical points are always merged.
    """
    centroids, weights = points.astype(float), weights.astype(float)
    labels = np.arange(len(points))
    active = np.ones(len(points), bool)

    def compute_merge_costs(cluster: int) -> np.ndarray:
        squared_distances = ((centroids - centroids[cluster]) ** 2).sum(axis=1)
        costs = (
            squared_distances
            * weights
            * weights[cluster]
            / (weights + weights[cluster])
        )
        costs[~active] = costs[cluster] = np.inf
        return costs

    costs = np.stack([compute_merge_costs(cluster) for cluster in labels])
    for num_clusters in sizes:
        while True:
            target, source = sorted(np.unravel_index(costs.argmin(), costs.shape))
            if active.sum() <= num_clusters and costs[target, source] > 0:
                break
            weights[target] += weights[source]
            centroids[target] += (
                (centroids[source] - centroids[target])
                * weights[source]
                / weights[target]
            )
            labels[labels == source] = target
            active[source] = False
            costs[source, :] = costs[:, source] = np.inf
            costs[target, :] = costs[:, target] = compute_merge_costs(target)
        yield labels.copy(), centroids[labels], weights[labels]
