"""Assign promotion slots so that strong substitutes are rarely promoted together.

This is a local search for max k-cut. Every move lowers the total weight within slots, so the search
converges. Each product's final conflict weight is at most its total weight divided by the slot count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.graph.waves import (
    LINKS_PER_WAVE,
    select_first_wave,
    build_adjacency_lists,
)
from basketkin.kernels.choices import settle_slots
from basketkin.operators.counts import BY_MODEL
from basketkin.sources.scratch import ScratchChain


def assign_slots(
    edges: DataFrame,
    num_slots: int = 4,
    by: Sequence[str] = BY_MODEL,
    wave_links: int = LINKS_PER_WAVE,
) -> DataFrame:
    """Assign each product in `edges` a locally optimal `slot`, numbered from 1.

    Within each `by` group, `edges` must list each pair in both directions with the same integer
    `weight`. Also returns each product's `total_weight` and its within-slot `clash_weight`.
    """
    if num_slots < 1:
        raise ValueError("A promotion cycle needs at least one slot.")
    by, join_keys, slot = list(by), [*by, "product_id"], F.col("slot")
    conflict_weight = F.get("loads", slot - 1)
    should_move = (slot == 0) | (conflict_weight > F.array_min("loads"))
    order = [F.desc("total_weight"), F.asc("product_id")]

    state = build_adjacency_lists(edges, by, F.sum("weight").alias("total_weight"))
    checkpoints = ScratchChain()
    state = state.withColumns(
        {"slot": F.lit(0), "loads": F.lit([0] * num_slots).cast("array<long>")}
    )
    while True:
        with checkpoints.step():
            state, metrics = checkpoints.keep_measured(
                state, restless=F.count_if(should_move)
            )
            if not metrics["restless"]:
                return state.select(
                    *join_keys,
                    slot,
                    "total_weight",
                    conflict_weight.alias("clash_weight"),
                )
            wave = select_first_wave(state.filter(should_move), by, order, wave_links)
            assignments = wave.groupBy(by).applyInArrow(settle_slots, wave.schema)
            assignments = checkpoints.keep(
                assignments.select(*join_keys, slot.alias("moved"))
            )
        state = state.join(assignments, join_keys, "left").withColumn(
            "slot", F.coalesce("moved", slot)
        )
        state = state.drop("moved", "loads").join(
            _compute_slot_loads(state, by, num_slots), join_keys
        )


def _compute_slot_loads(state: DataFrame, by: list[str], num_slots: int) -> DataFrame:
    """Sum each product's edge weights by the slot its neighbours are assigned to."""
    slot_sums = (
        F.expr(f"sum(IF(slot = {slot}, weight, 0))") for slot in range(1, num_slots + 1)
    )
    edges = state.select(*by, "slot", F.inline("links")).withColumnRenamed(
        "partner", "product_id"
    )
    return edges.groupBy(*by, "product_id").agg(F.array(*slot_sums).alias("loads"))
