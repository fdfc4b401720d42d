"""Sequential greedy algorithms that run on one bounded batch (a wave) of the product graph.

A wave has one row per `product_id`. Its `links` column is an adjacency list of `partner` and
`weight` structs.
"""

from __future__ import annotations

import heapq
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Gains are compared at this precision so that floating-point error does not break ties.
GAIN_DECIMALS = 6


def _build_wave_adjacency(
    wave: pa.Table, weight_type: pa.DataType
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and edge weights of each product's neighbours within the wave."""
    links = wave["links"].combine_chunks()
    dst_rows = pc.index_in(
        links.flatten().field("partner"), wave["product_id"].combine_chunks()
    )
    src_rows = links.value_parent_indices().filter(dst_rows.is_valid()).to_numpy()
    weights = (
        links.flatten()
        .field("weight")
        .filter(dst_rows.is_valid())
        .cast(weight_type)
        .to_numpy()
    )
    offsets = src_rows.searchsorted(np.arange(1, len(wave)))
    return list(
        zip(
            np.split(dst_rows.drop_null().to_numpy(), offsets),
            np.split(weights, offsets),
        )
    )


def pick_greedily(wave: pa.Table) -> pa.Table:
    """Greedily select products by `gain`, reducing each neighbour's gain by the edge weight.

    Ties are broken by highest `basket_count`, then lowest id. Selection stops after `room`
    products, or when an `undecided` product outside the wave could be next. Those products
    initially ranked below the entire wave, and gains never increase.
    """
    wave = wave.sort_by([("basket_count", "descending"), ("product_id", "ascending")])
    adjacency = _build_wave_adjacency(wave, pa.float64())
    gains = wave["gain"].cast(pa.float64()).to_numpy().copy()

    def get_priority(row: int) -> tuple[float, int]:
        return -round(float(gains[row]), GAIN_DECIMALS), row

    heap = sorted(map(get_priority, range(len(wave))))
    selected = []
    capacity = wave["room"][0].as_py()
    cutoff = heap[-1] if len(wave) < wave["undecided"][0].as_py() else (np.inf, 0)
    while len(selected) < capacity and heap and heap[0] <= cutoff:
        row = heap[0][1]
        if heap[0] != get_priority(row):
            heapq.heapreplace(heap, get_priority(row))
            continue
        selected.append(heapq.heappop(heap)[1])
        neighbours, weights = adjacency[row]
        gains[neighbours] -= weights
    return wave.take(selected)


def settle_slots(wave: pa.Table) -> pa.Table:
    """Reassign products one at a time to their lowest-load `slot` until no move lowers a load.

    `loads` holds a product's total edge weight per slot, including edges that leave the wave.
    Slots are 1-based, and 0 means unassigned. Ties go to the slot with the fewest products.
    """
    wave = wave.sort_by("place")
    adjacency = _build_wave_adjacency(wave, pa.int64())
    slots = wave["slot"].to_pylist()
    loads = wave["loads"].combine_chunks().flatten().to_numpy().reshape(len(wave), -1)
    loads = np.pad(loads, [(0, 0), (1, 0)])
    sizes = np.bincount(slots, minlength=loads.shape[1]).tolist()
    queue = deque(range(len(wave)))
    is_queued = np.ones(len(wave), bool)
    while queue:
        row = queue.popleft()
        is_queued[row], row_loads, old_slot = False, loads[row].tolist(), slots[row]
        new_slot = min(
            range(1, len(row_loads)), key=lambda slot: (row_loads[slot], sizes[slot])
        )
        if old_slot and row_loads[new_slot] >= row_loads[old_slot]:
            continue
        neighbours, weights = adjacency[row]
        loads[neighbours, old_slot] -= weights
        loads[neighbours, new_slot] += weights
        slots[row], sizes[old_slot], sizes[new_slot] = (
            new_slot,
            sizes[old_slot] - 1,
            sizes[new_slot] + 1,
        )
        queue.extend(neighbours[~is_queued[neighbours]].tolist())
        is_queued[neighbours] = True
    return wave.set_column(
        wave.schema.get_field_index("slot"), "slot", pa.array(slots, pa.int32())
    )
