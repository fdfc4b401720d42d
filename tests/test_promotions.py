from __future__ import annotations

import pytest

from basketkin import Limits, WeekWindow, count_model, materialize, score_pairs
from basketkin.operators import prices, promotions
from basketkin.sources.warehouse import SCHEMAS
from tests import naive
from tests.support import LINE_SCHEMA, rows_of, table
from tests.test_selling import make_scores_df

REVENUE_SCHEMA = "product_id long, week_id long, revenue_cents long"


def test_role_excluding_linked_weeks_matches_naive_recomputation(spark):
    promotion_rows = [
        *[(1, product, "link_save", 2, 3) for product in (0, 0, -7, 1)],
        *[(2, product, "link_save", 3, 4) for product in (0, -7)],
        (3, 2, "link_save", -50, None),
        (3, 3, "link_save", 7, 900),
        (3, 4, "link_save", 1, None),
        (3, 5, "link_save", 6, 5),
        *[(4, product, "price_cut", 1, 2) for product in (5, 6)],
    ]
    linked_weeks = {(-7, 0): {2, 3, 4}, (-7, 1): {2, 3}, (0, 1): {2, 3}}
    linked_weeks |= {(2, 3): {7, 8, 9}, (2, 4): set(range(1, 10)), (3, 4): {7, 8, 9}}
    rows = naive.random_lines(seed=7, customers=80)
    limits = Limits(0, 1, 2)

    def compute_role(pair: tuple[int, int], excluded_weeks: set[int]) -> int | None:
        scores = naive.scores(
            [line for line in rows if line[4] not in excluded_weeks], limits
        )
        return next((score[3] for score in scores if score[:2] == pair), None)

    lines = table(spark, rows, LINE_SCHEMA)
    pairs = score_pairs(count_model(lines), limits)
    promotions_df = table(spark, promotion_rows, SCHEMAS["promotions"])
    actual = promotions.role_excluding_linked_weeks(
        lines, WeekWindow(1, 9), pairs, promotions_df, limits
    )
    assert rows_of(actual) == [
        (*pair, len(weeks), compute_role(pair, set()), compute_role(pair, weeks))
        for pair, weeks in linked_weeks.items()
    ]
    two_year_roles = promotions.role_excluding_linked_weeks(
        lines, WeekWindow(1, 104), pairs, promotions_df, limits
    )
    assert [row[2] for row in rows_of(two_year_roles)] == [3, 2, 2, 98, 104, 98]


def test_multi_week_basket_is_counted_once_per_period(spark):
    sales = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 5)]
    lines = table(
        spark, [(1, 2, 1, basket, week) for basket, week in sales], LINE_SCHEMA
    )
    week_ranges = [
        (3, 4),
        (3, 4),
        (5, 5),
        (2, 3),
        (6, 7),
        (4, None),
        (4, 3),
        (-(2**62), 2**62),
    ]
    price_cuts = [
        (promo_id, 1, "price_cut", *span) for promo_id, span in enumerate(week_ranges)
    ]
    actual = promotions.price_cut_effects(
        lines,
        WeekWindow(1, 6),
        make_scores_df(spark, [(1, 2, 200, 0)]),
        table(spark, price_cuts, SCHEMAS["promotions"]),
    )
    assert rows_of(actual) == [(1, 3, 4, 2, 2, 1, 0.5), (1, 5, 5, 2, 0, 1, None)]


def test_cross_elasticities_recovers_known_elasticity(spark):
    # Demand for product 2 is the square of product 1's lowest price; its own price is constant.
    rows = [
        (1, week, 0, price)
        for week in (1, 2, 3)
        for price in (float(week), 9.0, 0.0, None)
    ]
    rows += [
        (2, week, basket, 1.0) for week in (1, 2, 3) for basket in range(week**2)
    ] * 2
    sales = table(
        spark, rows, "product_id long, week_id long, basket_id long, paid double"
    )
    weekly_demand = prices.weekly_demand(sales, "paid")
    actual = prices.cross_elasticities(
        weekly_demand, make_scores_df(spark, [(1, 2, 200, 0)]), 3
    )
    assert rows_of(actual) == [(1, 2, 3, pytest.approx(2.0))]


def test_recovers_own_price_elasticity_and_estimates_revenue_impact(spark):
    # Demand for product 1 is 36 / price**2 baskets; product 2 has a constant price.
    rows = [
        (1, week, n, float(week)) for week in (1, 2, 3) for n in range(36 // week**2)
    ]
    rows += [(2, week, 0, 1.0) for week in (1, 2, 3)]
    sales = table(
        spark, rows, "product_id long, week_id long, basket_id long, paid double"
    )
    own_elasticities = prices.own_elasticities(
        prices.weekly_demand(sales, "paid"), min_weeks=3
    )
    assert rows_of(own_elasticities) == [(1, 3, pytest.approx(-2.0))]
    cross_elasticities = table(
        spark, [(1, 2, 0.5)], "product_a long, product_b long, elasticity double"
    )
    revenue = table(spark, [(1, 1, 600), (1, 2, 400), (2, 1, 3000)], REVENUE_SCHEMA)
    effects = rows_of(
        prices.price_rise_effects(own_elasticities, cross_elasticities, revenue)
    )
    assert effects == [pytest.approx((1, -2, 1000, 1, -10, 15, 5))]


def test_second_year_price_cut_shows_halo_and_cannibalization(spark):
    window = WeekWindow(1, 104)
    scores = make_scores_df(spark, [(1, 2, 200, 300), (1, 3, 200, 0)])
    price_cut = table(spark, [(1, 1, "price_cut", 100, 101)], SCHEMAS["promotions"])
    line_rows = [
        (1, 2, 1, basket, week)
        for basket, week in enumerate((97, 98, 100, 101, 101, 102))
    ]
    lines = table(spark, line_rows, LINE_SCHEMA)
    halo = promotions.price_cut_effects(
        lines, window, scores, price_cut, relation="complement"
    )
    assert rows_of(halo) == [(1, 100, 101, 2, 1, 3, 3.0)]
    revenue_rows = [
        (1, 99, 500),
        (1, 100, 450),
        (2, 97, 999),
        (2, 101, 80),
        (3, 98, 70),
        (3, 100, 60),
    ]
    net_impact = promotions.price_cut_revenue(
        table(spark, revenue_rows, REVENUE_SCHEMA), window, scores, price_cut
    )
    assert rows_of(net_impact) == [(1, 100, 101, 1, 1, -50, -10, 80, 20)]


def test_role_index_is_evaluated_only_for_linked_pairs(spark):
    lines = table(spark, [(1, item, 1, 1, 1) for item in (1, 2, 3)], LINE_SCHEMA)
    promotions_df = table(
        spark, [(1, item, "link_save", 1, 1) for item in (1, 2)], SCHEMAS["promotions"]
    )
    pairs = materialize(
        table(spark, [(1, 2), (1, 3), (2, 3)], "product_a long, product_b long")
    )
    role_expr = "IF(product_b = 2, 150L, raise_error('scored without a link'))"
    scored_pairs = pairs.selectExpr(
        "*", f"explode_outer(array({role_expr})) AS role_index"
    )
    actual = promotions.role_excluding_linked_weeks(
        lines, WeekWindow(1, 9), scored_pairs, promotions_df
    )
    assert rows_of(actual) == [(1, 2, 1, 150, None)]
