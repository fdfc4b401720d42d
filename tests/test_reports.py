"""Reports and comparisons, checked against hand-calculated boundary cases on small inputs."""

from __future__ import annotations

import pytest

from basketkin import Limits, WeekWindow
from basketkin.graph.picture import build_affinity_graph
from basketkin.operators import counts, reports, scoring, sensitivity
from basketkin.operators.calibration import evaluate_cutoffs
from basketkin.operators.customers import card_customers
from basketkin.operators.grains import score_grains
from basketkin.operators.launches import classify_launch_buyers
from basketkin.operators.switching import brand_switching
from basketkin.sources.warehouse import SCHEMAS
from tests.support import LINE_SCHEMA, SCORE_SCHEMA, rows_of, table
from tests.test_scoring import VALID_COUNTS, stored
from tests.test_selling import make_scores_df


@pytest.fixture
def catalog(spark):
    rows = [
        (1, "Green tea", "Leaf", "tea", "drinks"),
        (2, "Black tea", "Leaf", "tea", "drinks"),
        (3, "Soap", "leaf", "soap", "home"),
        (4, None, None, None, None),
    ]
    return table(spark, [(*row, None, None) for row in rows], SCHEMAS["product_dim"])


def make_pairs_df(spark, *pairs: tuple):
    return table(spark, [(1, *pair) for pair in pairs], SCORE_SCHEMA)


def test_computes_correction_factors_and_expected_counts(spark):
    result_df = scoring.pair_expectations(
        scoring.enrich_pairs(stored(spark, [VALID_COUNTS]))
    )
    assert rows_of(result_df)[0][-6:] == pytest.approx(
        (6 / 6, 39 / 41, 12, 10, 12, 390 / 41)
    )


def test_reliability_flags_are_set_at_threshold_but_not_above(spark):
    def make_model(total_customers: int, *pair: int) -> dict:
        product = (10, 1, 9, 4)
        return {
            "totals": (total_customers, 1, 1, 1),
            "a": product,
            "b": product,
            "pair": (1, 2, *pair),
        }

    models = [
        make_model(
            20, 5, 40, 20, 20, 10, 4, 10
        ),  # 5 customers and 10 baskets, observed and expected
        make_model(19, 6, 39, 20, 20, 11, 4, 10),  # Just above each threshold
        make_model(
            10, 6, 20, 20, 20, 11, 2, 5
        ),  # Expected counts are doubled before correction
        make_model(10, 6, 20, 20, 20, 11, 0, 0),
    ]
    flagged_df = scoring.reliability_flags(scoring.enrich_pairs(stored(spark, models)))
    flags = [
        "".join(str(int(flag)) for flag in row[-9:]) for row in rows_of(flagged_df)
    ]
    assert flags == ["111111100", "000000000", "001000100", "001000111"]


def test_coverage_must_exceed_both_thresholds(spark):
    rows = [(stores, weeks) for stores in (500, 501) for weeks in (50, 51)]
    scores_df = table(spark, rows, "stores_both long, weeks_both_reported long")
    assert rows_of(reports.filter_coverage(scores_df)) == [(501, 51)]


@pytest.mark.parametrize("limit", [None, 3])
def test_rank_pairs_breaks_ties_by_product_id_and_ranks_reason_codes_last(spark, limit):
    sorted_pairs = [
        (9, 9, 300, 0),
        (1, 2, 150, 0),
        (1, 3, 150, 0),
        (2, 1, 150, 0),
        (0, 1, -1, 0),
    ]
    ranked_df = reports.rank_pairs(
        make_pairs_df(spark, *sorted_pairs[::-1]), limit=limit
    )
    expected = [(rank, *pair[:2]) for rank, pair in enumerate(sorted_pairs[:limit], 1)]
    assert rows_of(ranked_df, "rank", *counts.PAIR_KEY) == expected


def test_describe_products_keeps_pairs_with_unlisted_products(spark, catalog):
    result_df = reports.describe_products(
        make_pairs_df(spark, (1, 9, 150, 50)), catalog
    )
    assert rows_of(result_df) == [
        (1, 1, 9, 150, 50, "Green tea", "Leaf", "drinks", *[None] * 3)
    ]


def test_presence_and_counts_of_sold_unsold_and_unlisted_products(spark, catalog):
    sales = [(7, 1, 1, 1, 12), (5, 1, 2, 1, 3), (5, 1, 2, 1, 3), (5, 9, 2, 1, 4)]
    lines_df = table(spark, sales, LINE_SCHEMA)
    assert rows_of(counts.product_presence(lines_df)) == [
        (1, [3, 12], [5, 7]),
        (9, [4], [5]),
    ]
    assert rows_of(
        counts.add_unsold_products(counts.product_counts(lines_df), catalog)
    ) == [
        (1, True, 2, 2, 2, 2),
        *[(product, True, 0, 0, 0, 0) for product in (2, 3, 4)],
        (9, False, 1, 1, 1, 1),
    ]


def test_affinity_graph_links_pairs_scoring_above_chance(spark, catalog):
    pairs_df = make_pairs_df(spark, (1, 2, 101, -1), (1, 9, 300, 0), (2, 3, 100, 500))
    graph = build_affinity_graph(pairs_df, catalog)
    assert rows_of(graph.edges) == [(1, 2, 101, -1), (1, 9, 300, 0)]
    assert rows_of(graph.nodes) == [
        (1, "Green tea", "drinks", 2, 401),
        (2, "Black tea", "drinks", 1, 101),
        (9, None, None, 1, 300),
    ]


def test_cohesion_ignores_reason_codes_and_products_without_a_group(spark, catalog):
    scores_df = make_scores_df(
        spark, [(1, 2, 200, 0), (1, 3, 200, 0), (2, 3, -1, 0), (2, 4, 900, 0)]
    )
    assert rows_of(reports.group_cohesion(scores_df, catalog, "category_name")) == [
        ("drinks", 2, 200, 200, 0),
        ("home", 1, None, 200, 1),
    ]


def test_brand_switching_is_basket_weighted_and_case_sensitive(spark, catalog):
    products_df = table(
        spark, [(1, 100), (2, 20)], "product_id long, basket_count long"
    )
    share_rows = [(1, 2, 0.25), (1, 3, 0.55), (1, 4, 0.2), (2, 3, 1.0)]
    shares_df = table(spark, share_rows, "product_a long, product_b long, share double")
    assert rows_of(brand_switching(products_df, shares_df, catalog)) == [
        ("Leaf", "Leaf", 1, 25, pytest.approx(0.25)),
        ("Leaf", "leaf", 2, pytest.approx(75), pytest.approx(0.75)),
    ]


def test_stability_requires_two_scored_periods(spark):
    period_scores = [(1, 2, 150, 101), (1, 2, 101, 99), (1, 2, 100, 0), (1, 2, -1, -1)]
    pairs_df = make_pairs_df(spark, *period_scores, (1, 3, 500, 500), (1, 3, -2, -2))
    assert rows_of(sensitivity.period_stability(pairs_df, "quarters")) == [
        (1, 2, 3, 100, 150, 1, 1)
    ]


def test_compares_two_models_by_product_pair(spark):
    full_df = make_pairs_df(spark, (1, 2, 150, 200), (1, 3, 150, 200), (2, 3, 150, 200))
    subset_df = make_pairs_df(spark, (1, 2, 150, 200), (1, 3, 150, 99))
    assert rows_of(
        sensitivity.relation_crosstab(full_df, subset_df, ("whole", "part"))
    ) == [
        ("complement", relation, 1)
        for relation in ("absent", "complement", "substitute")
    ]
    assert rows_of(sensitivity.index_changes(full_df, subset_df, "part")) == [
        (1, 3, 150, 200, 150, 99),
        (2, 3, 150, 200, None, None),
    ]


def test_score_changes_when_threshold_reaches_count(spark):
    alternatives = {"just under": Limits(19, 19, 24), "reached": Limits(20, 20, 24)}
    changes_df = sensitivity.limit_changes(stored(spark, [VALID_COUNTS]), alternatives)
    assert rows_of(changes_df) == [("reached", 0, 1, 2, 166, 262, -1, -4)]


def test_brand_grain_counts_distinct_customers(spark, catalog):
    purchases = [(1, 1), (2, 1), (3, 1), (1, 2), (3, 3), (4, 4)]
    lines_df = table(
        spark,
        [(1, product, customer, 1, 1) for product, customer in purchases],
        LINE_SCHEMA,
    )
    # Three customers bought a branded product: two bought each brand and one bought both,
    # so the similarity index is 100 * 1 / (2 * 2 / 3).
    assert rows_of(
        score_grains(lines_df, catalog, {"brand": "brand_name"}, Limits(0, 0, 0))
    ) == [
        ("brand", "Leaf", "leaf", 75, 200, 1, 2),
        ("brand", "leaf", "Leaf", 75, 200, 1, 2),
    ]


def test_basket_is_assigned_to_max_card_token(spark):
    # Synthetic card tokens.
    rows = [(1, "a", "debit"), (1, "b", "credit"), (1, None, "cash"), (2, "", "debit")]
    assert rows_of(card_customers(table(spark, rows, SCHEMAS["basket_payments"]))) == [
        (1, "b")
    ]


def test_evaluate_cutoffs_breaks_ties_by_strictest_cutoff(spark, catalog):
    pairs_df = make_pairs_df(
        spark, (1, 2, 201, 49), (1, 3, 200, 0), (2, 3, 900, 50), (1, 4, 900, 0)
    )
    assert rows_of(evaluate_cutoffs(pairs_df, catalog, (100, 200, 201), (50, 51))) == [
        (100, 50, 1, 2, 1, 1 / 2, 1, 2 / 3, False),
        (100, 51, 1, 3, 1, 1 / 3, 1, 1 / 2, False),
        (200, 50, 1, 1, 1, 1, 1, 1, True),
        (200, 51, 1, 2, 1, 1 / 2, 1, 2 / 3, False),
        (201, 50, 1, 0, 0, 0, 0, 0, False),
        (201, 51, 1, 1, 0, 0, 0, 0, False),
    ]
    best_df = evaluate_cutoffs(pairs_df.limit(0), catalog).filter("is_best")
    assert rows_of(best_df, "similarity_cut", "role_cut") == [(300, 25)]


def test_classifies_launch_buyers_as_new_switched_or_shared(spark):
    substitute_weeks = {1: [], 2: [9, 10], 3: [8, 9], 4: [1, 10]}
    rows = [
        (1, 2, customer, week, week)
        for customer, weeks in substitute_weeks.items()
        for week in weeks
    ]
    rows += [(1, 1, customer, 9, 9) for customer in substitute_weeks] + [
        (1, 3, 1, 8, 8),
        (1, 4, 1, 10, 10),
    ]
    lines_df = table(spark, rows, LINE_SCHEMA)
    scores_df = make_scores_df(spark, [(1, 2, 101, 99)])
    assert rows_of(classify_launch_buyers(lines_df, WeekWindow(1, 17), scores_df)) == [
        (1, 9, 1, 4, 2, 1, 1)
    ]
