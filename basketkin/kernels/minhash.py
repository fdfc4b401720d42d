"""LSH band keys from one-permutation MinHash sketches (Li, Owen and Zhang, 2012)."""

from __future__ import annotations

import numpy as np


class MinHashBands:
    """LSH banding: sets with Jaccard similarity J collide in a band with probability ~J ** `rows`.

    A sketch holds a set's minimum hash in each of `bins` bins. Densification (Shrivastava, 2017)
    fills each empty bin from the first non-empty bin in its own random probe order, so small sets
    get as many bands as large ones.
    """

    def __init__(self, bins: int, bands: int, rows: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        probe_ranks = np.tile(
            np.arange(bins, dtype=np.min_scalar_type(-bins)), (bins, 1)
        )
        self._turns = rng.permuted(probe_ranks, axis=1).T.copy()
        np.fill_diagonal(self._turns, -1)
        self._members = np.stack(
            [rng.choice(bins, rows, replace=False) for _ in range(bands)]
        )
        self._weights = rng.integers(1 << 62, size=(bands, rows)) * 2 + 1

    def keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one key per band, given the minimum hashes of a sketch's non-empty bins."""
        signature = min_hashes[
            self._turns[min_hashes % len(self._turns)].argmin(axis=0)
        ]
        return (signature[self._members] * self._weights).sum(axis=1)
