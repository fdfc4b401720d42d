"""Pure-Python reference implementations of the model and its graph algorithms."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from basketkin import Limits


def random_lines(seed: int, customers: int = 40, products: int = 12) -> list[tuple]:
    """Generate purchase lines with duplicates, reused basket IDs, multi-week baskets and edge-case IDs."""
    rng = random.Random(seed)
    product_ids = [0, -7, 2**62, *range(1, products - 2)]
    popularity = [1 / (rank + 1) for rank in range(products)]
    lines = []
    for customer in range(-1, customers - 1):
        for basket in range(60 if customer == 0 else rng.randint(1, 6)):
            store = rng.randint(-1, 4)
            week = rng.randint(1, 8)
            for product in rng.choices(product_ids, popularity, k=rng.randint(1, 6)):
                lines.append(
                    (store, product, customer, basket, week + (rng.random() < 0.05))
                )
    return lines


def collect_product_sets(lines) -> dict:
    """Return the distinct customers, baskets, weeks and stores for each product."""
    sets = defaultdict(lambda: (set(), set(), set(), set()))
    for store, product, customer, basket, week in lines:
        for seen, value in zip(
            sets[product], (customer, (customer, basket), week, store)
        ):
            seen.add(value)
    return dict(sorted(sets.items()))


def totals(lines) -> tuple:
    return tuple(
        len(set().union(*(sets[i] for sets in collect_product_sets(lines).values())))
        for i in range(4)
    )


def products(lines) -> list[tuple]:
    return [
        (product, *map(len, sets))
        for product, sets in collect_product_sets(lines).items()
    ]


def pairs(lines) -> list[tuple]:
    all_baskets = {(customer, basket) for _, _, customer, basket, _ in lines}
    rows = []
    for (a, sets_a), (b, sets_b) in combinations(
        collect_product_sets(lines).items(), 2
    ):
        customers, baskets, weeks, stores = (x & y for x, y in zip(sets_a, sets_b))
        basket_counts = [
            sum(c in customers for c, _ in keys)
            for keys in (all_baskets, sets_a[1], sets_b[1])
        ]
        if customers:
            rows.append(
                (
                    a,
                    b,
                    len(customers),
                    *basket_counts,
                    len(baskets),
                    len(stores),
                    len(weeks),
                )
            )
    return rows


def compute_indexes(
    total_customers: int, counts_a, counts_b, pair_counts, limits: Limits = Limits()
) -> tuple[int, int]:
    """Compute the similarity and role indexes from four counts per product and seven pair counts."""
    customers, baskets_any, baskets_a, baskets_b, baskets, stores, weeks = pair_counts
    expected_customers = Fraction(
        counts_a[0] * counts_b[0], total_customers
    ) * Fraction(stores, min(counts_a[3], counts_b[3]))
    week_share = Fraction(weeks, min(counts_a[2], counts_b[2]) + limits.week_offset)
    expected_baskets = Fraction(baskets_a * baskets_b, baskets_any) * week_share
    if max(customers, expected_customers) <= limits.similarity_customers:
        similarity = -1
    else:
        similarity = (
            math.floor(100 * customers / expected_customers)
            if expected_customers
            else -2
        )
    exclusions = [
        max(baskets, expected_baskets) <= limits.role_baskets,
        expected_customers == 0,
        expected_baskets == 0,
        customers <= limits.role_customers,
    ]
    role = (
        -1 - exclusions.index(True)
        if any(exclusions)
        else math.floor(100 * baskets / expected_baskets)
    )
    return similarity, role


def scores(lines, limits: Limits = Limits()) -> list[tuple]:
    product_counts = {product: counts for product, *counts in products(lines)}
    total_customers = totals(lines)[0]
    return [
        (
            a,
            b,
            *compute_indexes(
                total_customers,
                product_counts[a],
                product_counts[b],
                pair_counts,
                limits,
            ),
        )
        for a, b, *pair_counts in pairs(lines)
    ]


def forest(edges) -> tuple[list, dict]:
    """Return Kruskal's spanning forest edges in input order and each node's minimum component member."""
    components = {node: {node} for edge in edges for node in edge[:2]}
    forest_edges = []
    for edge in edges:
        component_a = components[edge[0]]
        component_b = components[edge[1]]
        if component_a is not component_b:
            forest_edges.append(edge)
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return forest_edges, {node: min(members) for node, members in components.items()}
