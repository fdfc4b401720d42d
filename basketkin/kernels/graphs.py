"""Graph algorithms that run on one bounded batch of edges."""

from __future__ import annotations

import numpy as np


def spanning_forest(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build a spanning forest with Boruvka's algorithm from edges sorted best first.

    Returns a mask of the selected edges, the sorted nodes, and the smallest node in each node's
    connected component.
    """
    nodes, endpoints = np.unique(np.stack([first, second]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    tree_ids = np.arange(len(nodes))
    is_selected = np.zeros(len(first), bool)
    cross_edges = np.flatnonzero(endpoints[0] != endpoints[1])
    while len(cross_edges):
        best_edge = np.full(len(nodes), len(first))
        for side in endpoints:
            np.minimum.at(best_edge, tree_ids[side[cross_edges]], cross_edges)
        trees = np.flatnonzero(best_edge < len(first))
        is_selected[best_edge[trees]] = True
        parent = np.arange(len(nodes))
        parent[trees] = tree_ids[endpoints[:, best_edge[trees]]].sum(axis=0) - trees
        # Two trees that select each other form a cycle; break it by making the lower id the root.
        roots = trees[(parent[parent[trees]] == trees) & (trees < parent[trees])]
        parent[roots] = roots
        while (parent != parent[parent]).any():
            parent = parent[parent]
        tree_ids = parent[tree_ids]
        cross_edges = cross_edges[
            tree_ids[endpoints[0, cross_edges]] != tree_ids[endpoints[1, cross_edges]]
        ]
    _, min_node_indices, component_ids = np.unique(
        tree_ids, return_index=True, return_inverse=True
    )
    return is_selected, nodes, nodes[min_node_indices[component_ids]]


def links_from_survivors(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a mask of the edges whose source node is retained.

    Edges run from earlier to later nodes. A node is retained unless a retained node links to it.
    """
    order = np.argsort(src)
    sources, starts = np.unique(src[order], return_index=True)
    removed: set[int] = set()
    mask = np.zeros(len(src), bool)
    for source, out_edges in zip(sources.tolist(), np.split(order, starts[1:])):
        if source not in removed:
            mask[out_edges] = True
            removed.update(dst[out_edges].tolist())
    return mask
