"""Assortment optimization: select a limited set of products to maximize retained demand.

A kept product retains its baskets; a dropped product retains the share that switches to kept
products. This objective is monotone and submodular, so greedy selection achieves at least 63% of
the optimum (Nemhauser, Wolsey and Fisher, 1978) and is usually near-optimal.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.graph.waves import (
    LINKS_PER_WAVE,
    select_first_wave,
    build_adjacency_lists,
)
from basketkin.kernels.choices import GAIN_DECIMALS, pick_greedily
from basketkin.operators.counts import BY_MODEL, PAIR_KEY
from basketkin.operators.relational import join_both_sides
from basketkin.sources.scratch import (
    ScratchChain,
    materialize,
    materialize_with_metrics,
)

# Decimal sums are order-independent, which keeps reruns deterministic.
_BASKET_COUNT_TYPE = "decimal(34,12)"


def select_assortment(
    products: DataFrame,
    shares: DataFrame,
    keep: float = 0.5,
    by: Sequence[str] = BY_MODEL,
    wave_links: int = LINKS_PER_WAVE,
) -> DataFrame:
    """Return each sold product with its `kept` flag and `baskets_retained`.

    Each `by` group keeps the fraction `keep` of its products, rounded up. `shares` is the output
    of `switching_shares`. The result matches sequential greedy selection for any `wave_links`.
    Ties in gain are broken by higher basket count, then by lower product ID.
    """
    if not 0 <= keep <= 1:
        raise ValueError("The share of products to keep lies between 0 and 1.")
    by, join_keys = list(by), [*by, "product_id"]
    sold_products = materialize(
        products.filter(F.col("basket_count") > 0).select(*join_keys, "basket_count")
    )
    flow = (
        (F.col("share") * F.col("basket_count_a"))
        .cast(_BASKET_COUNT_TYPE)
        .alias("flow")
    )
    flows = join_both_sides(shares, sold_products, ["basket_count"], by)
    flows = materialize(flows.select(*by, *PAIR_KEY, flow))
    quota = F.ceil(F.count("*") * F.lit(Decimal(str(keep)))).cast("long")
    agg_exprs = (quota - F.count_if("kept")).alias("room"), F.expr(
        "count_if(NOT kept) AS undecided"
    )
    order = [
        F.round("gain", GAIN_DECIMALS).desc(),
        F.desc("basket_count"),
        F.asc("product_id"),
    ]

    state = _compute_initial_gains(sold_products, flows, by)
    checkpoints = ScratchChain()
    while True:
        with checkpoints.step():
            state = checkpoints.keep(state)
            capacities = state.groupBy(by).agg(*agg_exprs).filter(F.col("room") > 0)
            capacities, metrics = materialize_with_metrics(
                capacities, groups=F.count("*")
            )
            if not metrics["groups"]:
                break
            wave = select_first_wave(
                state.filter(~F.col("kept")).join(capacities, by), by, order, wave_links
            )
            selected = checkpoints.keep(
                wave.groupBy(by).applyInArrow(pick_greedily, wave.schema)
            )
        state = _update_gains(state, selected, by)

    kept_products = state.filter("kept").select(
        *by, F.col("product_id").alias("product_b")
    )
    transfers = (
        flows.join(kept_products, kept_products.columns, "semi")
        .groupBy(*by, "product_a")
        .sum("flow")
    )
    baskets_retained = F.when(F.col("kept"), F.col("basket_count")).otherwise(
        F.zeroifnull("moved")
    )
    return state.join(transfers.toDF(*join_keys, "moved"), join_keys, "left").select(
        *sold_products.columns,
        "kept",
        baskets_retained.cast("double").alias("baskets_retained"),
    )


def _compute_initial_gains(
    sold_products: DataFrame, flows: DataFrame, by: list[str]
) -> DataFrame:
    """Compute each product's initial marginal gain: its own baskets plus all inflows.

    Once a neighbour is selected, flows between the two in either direction are deducted from `gain`.
    """
    stack_sql = "stack(2, product_a, product_b, false, product_b, product_a, true)"
    edges = (
        flows.selectExpr(*by, "flow", f"{stack_sql} AS (product_a, product_b, inward)")
        .groupBy(*by, *PAIR_KEY)
        .agg(
            F.sum("flow").alias("weight"),
            F.expr("sum(flow) FILTER (WHERE inward) AS inflow"),
        )
    )
    adjacency_lists = build_adjacency_lists(edges, by, F.sum("inflow").alias("inflow"))
    return sold_products.join(adjacency_lists, [*by, "product_id"], "left").select(
        *sold_products.columns,
        F.coalesce("links", F.array()).alias("links"),
        (F.col("basket_count") + F.zeroifnull("inflow").cast(_BASKET_COUNT_TYPE)).alias(
            "gain"
        ),
        F.lit(False).alias("kept"),
    )


def _update_gains(state: DataFrame, selected: DataFrame, by: list[str]) -> DataFrame:
    join_keys = [*by, "product_id"]
    gain_reductions = (
        selected.select(*by, F.inline("links")).groupBy(*by, "partner").sum("weight")
    )
    joined = state.join(selected.select(*join_keys, "place"), join_keys, "left")
    gain = F.col("gain") - F.zeroifnull("lost").cast(_BASKET_COUNT_TYPE)
    updates = {
        "gain": gain.cast(_BASKET_COUNT_TYPE),
        "kept": F.col("kept") | F.isnotnull("place"),
    }
    updated_state = joined.join(
        gain_reductions.toDF(*join_keys, "lost"), join_keys, "left"
    ).withColumns(updates)
    return updated_state.select(state.columns)
