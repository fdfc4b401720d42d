from __future__ import annotations

import random
from itertools import combinations

import pytest

from basketkin.operators import ranging, switching
from tests.support import LINE_SCHEMA, SCORE_SCHEMA, with_reversed_pairs, rows_of, table
from tests.test_selling import make_scores_df


def test_direct_and_cascading_transfers_conserve_demand(spark):
    # 1 and 2 are delisted mutual substitutes; 4 has only retained substitutes, and 5 has none.
    scores = make_scores_df(
        spark, [(1, 2, 200, 0), (2, 3, 400, 0), (4, 3, 101, 99), (5, 3, 900, -1)]
    )
    shares = switching.switching_shares(scores)
    assert rows_of(shares.filter("product_a = 2")) == [
        (2, 1, 10_000, 0.25),
        (2, 3, 30_000, 0.75),
    ]
    products = table(
        spark, [(p, 64) for p in range(1, 6)], "product_id long, basket_count long"
    )
    delisted = table(spark, [(1,), (2,), (4,), (5,)], "product_id long")
    assert rows_of(switching.direct_transfer(products, shares, delisted)) == [
        (1, 64, 0, 0.0, 0.0, None),
        (2, 64, 1, 0.75, 48.0, 3),
        (4, 64, 1, 1.0, 64.0, 3),
        (5, 64, 0, 0.0, 0.0, None),
    ]
    assert rows_of(
        switching.cascading_transfer(products, shares, delisted, steps=6)
    ) == [
        (1, True, 64, 0.0, 1.0),
        (2, True, 64, 0.0, 1.0),
        (3, False, 64, 254.0, 0.0),
        (4, True, 64, 0.0, 0.0),
        (5, True, 64, 0.0, 64.0),
    ]


def test_observed_switches_ignores_baskets_with_multiple_products_in_a_section(spark):
    purchases = [
        (1, 9, 1),
        (1, 9, 1),
        (1, 3, 2),
        (1, 4, 3),
        (2, 4, 3),
        (2, 5, 3),
        (3, 6, 4),
    ]
    lines = table(
        spark, [(1, p, 1, basket, week) for p, basket, week in purchases], LINE_SCHEMA
    )
    sections = [(1, "tea"), (2, "tea"), (3, None)]
    catalog = table(spark, sections, "product_id long, section_name string")
    assert rows_of(switching.observed_switches(lines, catalog)) == [(1, 2, 1, 0.5)]


def test_range_gaps_excludes_products_with_stocked_substitute(spark):
    assortments = {1: [1, 2, 3, 4, 5], 2: [4], 3: [1, 2, 5]}
    lines = table(
        spark,
        [(s, p, 1, 1, 1) for s in assortments for p in assortments[s]],
        LINE_SCHEMA,
    )
    popularity = [(1, 50), (2, 40), (3, 40), (4, 20), (5, 10)]
    products = table(spark, popularity, "product_id long, customer_count long")
    gaps = ranging.range_gaps(
        lines, products, make_scores_df(spark, [(1, 4, 200, 0)]), k=2
    )
    assert rows_of(gaps) == [(2, 2, 1, 40, 0), (2, 3, 2, 40, 0), (3, 3, 1, 40, 0)]


@pytest.mark.parametrize("wave_size", [13, 2048])
def test_core_range_matches_greedy_selection_on_long_substitute_chains(
    spark, wave_size
):
    rng = random.Random(0)
    popularity = {(1, p): 100 - p for p in range(40)}
    popularity |= {(2, p): rng.randint(0, 5) for p in range(40)}
    edges = [(1, p, p + 1) for p in range(39)]
    edges += [(2, *pair) for pair in rng.sample(list(combinations(range(40), 2)), 70)]
    edges = with_reversed_pairs(edges)
    expected = []
    for model, product in sorted(popularity, key=lambda key: (-popularity[key], key)):
        core_products = [p for m, p, is_core, _ in expected if is_core and m == model]
        substitutes = [p for p in core_products if (model, p, product) in edges]
        if popularity[model, product]:
            expected.append(
                (
                    model,
                    product,
                    not substitutes,
                    substitutes[0] if substitutes else None,
                )
            )
    rows = [(*key, count) for key, count in popularity.items()]
    products = table(spark, rows, "model_id long, product_id long, customer_count long")
    scores = table(spark, [(*edge, 200, 0) for edge in edges], SCORE_SCHEMA)
    assert rows_of(ranging.core_range(products, scores, wave_size=wave_size)) == sorted(
        expected
    )
