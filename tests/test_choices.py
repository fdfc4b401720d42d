"""Test assortment selection and promotion slot assignment against naive and exhaustive searches."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from basketkin.graph.assortment import select_assortment
from basketkin.graph.slots import assign_slots
from tests.support import rows_of, table

PRODUCT_SCHEMA = "model_id long, product_id long, basket_count long"
SHARE_SCHEMA = (
    "model_id long, product_a long, product_b long, weight long, share double"
)


class Market:
    """Synthetic products with random basket counts (some zero) and substitution weights."""

    def __init__(self, seed: int) -> None:
        rng, self.weights = random.Random(seed), {}
        self.baskets = {
            n: rng.choice([0, 5, 5, rng.randint(1, 999)]) for n in range(seed % 13)
        }
        for a, b in combinations(self.baskets, 2):
            if rng.random() < (seed % 4) / 4:
                self.weights[a, b] = self.weights[b, a] = rng.randint(1, 999)
        self.totals = Counter()
        for (a, _), weight in self.weights.items():
            self.totals[a] += weight
        self.shares = {
            (a, b): Fraction(w, self.totals[a]) for (a, b), w in self.weights.items()
        }
        self.sold = [product for product, baskets in self.baskets.items() if baskets]

    def retained(self, product: int, selected) -> Fraction:
        share = (
            1
            if product in selected
            else sum(self.shares.get((product, b), 0) for b in selected)
        )
        return self.baskets[product] * share

    def value(self, selected) -> Fraction:
        return sum(self.retained(product, selected) for product in self.sold)

    def greedy(self, size: int) -> set[int]:
        selected = set()
        while len(selected) < size:
            candidates = set(self.sold) - selected
            selected.add(
                max(
                    candidates,
                    key=lambda n: (self.value(selected | {n}), self.baskets[n], -n),
                )
            )
        return selected


MARKETS = [Market(seed) for seed in range(104)]


@pytest.fixture(scope="module")
def products(spark):
    rows = (
        (model, *row)
        for model, market in enumerate(MARKETS)
        for row in market.baskets.items()
    )
    return table(spark, rows, PRODUCT_SCHEMA)


@pytest.fixture(scope="module")
def shares(spark):
    rows = (
        (model, *pair, weight, float(market.shares[pair]))
        for model, market in enumerate(MARKETS)
        for pair, weight in market.weights.items()
    )
    return table(spark, rows, SHARE_SCHEMA)


@pytest.mark.parametrize("keep, wave_links", [("0.7", 1_000_000), ("0.3", 20)])
def test_assortment_matches_greedy_search_and_is_near_optimal(
    products, shares, keep, wave_links
):
    actual = rows_of(
        select_assortment(products, shares, float(keep), wave_links=wave_links)
    )
    expected = []
    for model, market in enumerate(MARKETS):
        selected = market.greedy(math.ceil(Fraction(keep) * len(market.sold)))
        optimum = max(map(market.value, combinations(market.sold, len(selected))))
        assert market.value(selected) >= 0.63 * optimum
        for product in market.sold:
            retained = pytest.approx(
                float(market.retained(product, selected)), rel=1e-9
            )
            expected.append(
                (model, product, market.baskets[product], product in selected, retained)
            )
    assert actual == expected


def test_assortment_handles_empty_input_and_zero_or_invalid_keep(products, shares):
    empty_assortment = select_assortment(products, shares, keep=0)
    assert set(rows_of(empty_assortment, "kept", "baskets_retained")) == {(False, 0)}
    assert rows_of(select_assortment(products.limit(0), shares.limit(0))) == []
    with pytest.raises(ValueError):
        select_assortment(products, shares, keep=1.5)


@pytest.mark.parametrize("slots, wave_links", [(4, 1_000_000), (2, 70)])
def test_slot_assignment_is_locally_optimal(shares, slots, wave_links):
    actual = rows_of(assign_slots(shares, slots, wave_links=wave_links))
    keys = [
        (model, n)
        for model, market in enumerate(MARKETS)
        for n in sorted(market.totals)
    ]
    assignments = {(model, product): slot for model, product, slot, *_ in actual}
    assert [row[:2] for row in actual] == keys
    for model, product, slot, total, conflict_weight in actual:
        costs = dict.fromkeys(range(1, slots + 1), 0)
        for (a, b), weight in MARKETS[model].weights.items():
            costs[assignments[model, b]] += weight * (a == product)
        assert conflict_weight == costs[slot] == min(costs.values()) and total == sum(
            costs.values()
        )


def test_slot_assignment_is_independent_of_partitioning(shares):
    assert rows_of(assign_slots(shares)) == rows_of(assign_slots(shares.repartition(5)))
    assert rows_of(assign_slots(shares.limit(0))) == []
