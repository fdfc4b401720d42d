"""Maximum-weight bipartite matching between the clusters of two clusterings."""

from __future__ import annotations

import numpy as np


def max_weight_matching(weights: np.ndarray) -> np.ndarray:
    """Return each row's column in a maximum-weight matching, or -1 if the row is unmatched.

    Uses the Hungarian algorithm (Kuhn, 1955): rows are added one at a time along the shortest
    augmenting path, and potentials keep the reduced costs non-negative. Weights must be
    non-negative integers. Zero-weight pairs are never matched.
    """
    num_rows, num_columns = weights.shape
    costs = -np.pad(
        weights.astype(np.int64), [(0, 0), (0, max(num_rows - num_columns, 0))]
    )
    potentials = np.zeros(costs.shape[1], np.int64)
    row_by_column = np.full(costs.shape[1], -1)
    column_by_row = np.full(num_rows, -1)
    for new_row in range(num_rows):
        distances = costs[new_row] - potentials
        predecessors = np.full(len(potentials), new_row)
        visited = np.zeros(len(potentials), bool)
        while True:
            column = np.flatnonzero(~visited)[distances[~visited].argmin()]
            visited[column], row = True, row_by_column[column]
            if row < 0:
                break
            new_distances = costs[row] - potentials
            new_distances += distances[column] - new_distances[column]
            predecessors[new_distances < distances] = row
            distances = np.minimum(distances, new_distances)
        potentials[visited] += distances[visited] - distances[column]
        while column >= 0:
            row = row_by_column[column] = predecessors[column]
            column, column_by_row[row] = column_by_row[row], column
    return np.where(costs[np.arange(num_rows), column_by_row] < 0, column_by_row, -1)
