from __future__ import annotations

import itertools
import random

import pytest

from basketkin import (
    CountModel,
    Cutoffs,
    Limits,
    classify_pairs,
    count_model,
    score_model,
)
from basketkin.operators import scoring, sensitivity
from basketkin.operators.quality import audit_counts
from basketkin.sources.warehouse import SCHEMAS
from tests import naive
from tests.support import LINE_SCHEMA, SCORE_SCHEMA, rows_of, table
from tests.test_counts import HAND_LINES

SCORE_COLUMNS = ("product_a", "product_b", "similarity_index", "role_index")

# Groups of identical customers, as (customer count, baskets of (product, store, week) lines).
SHOPPERS = [
    (12, [[(1, 1, 1), (2, 1, 1)], [(3, 1, 2)]]),
    (18, [[(4, 1, 1)], [(5, 1, 1)], [(4, 1, 2)], [(5, 1, 2)]]),
    (44, [[(6, 1, 1)], [(7, 2, 1)]]),
    (11, [[(8, 1, 1), (9, 1, 2)]]),
    (5, [[(10, 1, week), (11, 1, week)] for week in (1, 2, 3)]),
    (
        6,
        [
            [(12, 1, 1)],
            [(12, 2, 1), (13, 2, 1)],
            [(12, 2, 2), (13, 2, 2)],
            [(13, 3, 3)],
        ],
    ),
    (10, [[(14, 1, 1), (15, 1, 1)]]),
]
VALID_COUNTS = {"totals": (100, 900, 52, 9), "a": (30, 90, 50, 8), "b": (40, 80, 40, 6)}
VALID_COUNTS["pair"] = (1, 2, 20, 300, 60, 50, 25, 6, 39)


def stored(spark, models: list[dict]) -> CountModel:
    """Build a CountModel with one model ID per entry.

    Each entry has a pair row and, optionally, a totals row and rows for products 1 and 2.
    """
    rows = {"totals": [], "products": [], "pairs": []}
    for model_id, model in enumerate(models):
        tag = (model_id, None)
        rows["totals"] += [(*tag, *model["totals"])] if model["totals"] else []
        rows["products"] += [
            (*tag, p, *model[side]) for p, side in ((1, "a"), (2, "b")) if model[side]
        ]
        rows["pairs"].append((*tag, *model["pair"]))
    tables = [table(spark, rows[name], SCHEMAS[f"model_{name}"]) for name in rows]
    return CountModel(*tables, by=("model_id",))


def test_scores_are_truncated_and_symmetric(spark):
    model = count_model(table(spark, HAND_LINES, LINE_SCHEMA))
    assert rows_of(score_model(model, Limits(0, 0, 0))) == [
        (1, 2, 133, 100, 2, 3),
        (1, 3, 100, 300, 2, 2),
        (2, 1, 133, 100, 2, 3),
        (2, 3, 133, 112, 2, 3),
        (3, 1, 100, 300, 2, 2),
        (3, 2, 133, 112, 2, 3),
    ]


def test_reason_codes_and_threshold_boundaries(spark):
    customers = [baskets for count, baskets in SHOPPERS for _ in range(count)]
    lines = [
        (store, product, customer, basket_id, week)
        for customer, baskets in enumerate(customers)
        for basket_id, basket in enumerate(baskets)
        for product, store, week in basket
    ]
    expected = [
        (1, 2, 883, 400),
        (1, 3, 883, -1),
        (2, 3, 883, -1),
        (4, 5, 588, 0),
        (6, 7, -2, -2),
        (8, 9, 963, -3),
        (10, 11, -1, -4),
        (12, 13, 3533, 133),
        (14, 15, 1060, -1),
    ]
    scores_df = scoring.score_pairs(count_model(table(spark, lines, LINE_SCHEMA)))
    assert rows_of(scores_df, *SCORE_COLUMNS) == naive.scores(lines) == expected


@pytest.mark.parametrize("limits", [Limits(), Limits(0, 1, 2, week_offset=0)], ids=str)
def test_index_arithmetic_is_exact_across_count_magnitudes(spark, limits):
    rng, models = random.Random(0), []
    for max_count, _ in itertools.product([4, 30, 10**4, 10**7, 10**14], range(200)):

        def draw_large(low: int = 0) -> int:
            return rng.randint(low, max_count)

        def draw_small(low: int = 0) -> int:
            return rng.randint(low, min(max_count, 1500))

        a, b = (
            (draw_large(), draw_large(), draw_small(1), draw_small(1)) for _ in "ab"
        )
        pair = (
            1,
            2,
            draw_large(),
            draw_large(1),
            draw_large(),
            draw_large(),
            draw_large(),
            draw_small(),
            draw_small(),
        )
        models.append(
            {"totals": (draw_large(1), 0, 0, 0), "a": a, "b": b, "pair": pair}
        )
    # 29 observed out of 100 expected must give 29, although double precision truncates to 28.
    # The second case is just below 100.
    for observed, buyers in ((29, 100), (10**17 - 1, 10**17)):
        product = (buyers, 1, 1, 1)
        pair = (1, 2, observed, 1, 1, 1, 1, 1, 1)
        models.append({"totals": product, "a": product, "b": product, "pair": pair})
    expected = [
        (
            model_id,
            *naive.compute_indexes(
                m["totals"][0], m["a"], m["b"], m["pair"][2:], limits
            ),
        )
        for model_id, m in enumerate(models)
    ]
    scores_df = scoring.score_pairs(stored(spark, models), limits)
    assert rows_of(scores_df, "model_id", "similarity_index", "role_index") == expected
    assert [row[1] for row in expected[-2:]] == [29, 99]


def test_index_overflow_raises_instead_of_wrapping_to_reason_code(spark):
    single_buyer_counts = (1, 1, 1, 1500)
    overflow_counts = {
        "totals": (10**9, 1, 1, 1),
        "pair": (1, 2, 10**9, 1, 1, 1, 1, 1, 1),
    }
    model = stored(
        spark, [overflow_counts | {"a": single_buyer_counts, "b": single_buyer_counts}]
    )
    with pytest.raises(Exception, match="INDEX_OVERFLOW"):
        scoring.score_pairs(model).collect()


def test_representable_indexes_are_exact_for_64_bit_counts(spark):
    rng, models = random.Random(1), []
    for _ in range(100):
        counts = iter(lambda: rng.randrange(2**57, 2**63 - 1), None)
        totals, a, b, pair = (
            tuple(itertools.islice(counts, size)) for size in (4, 4, 4, 7)
        )
        models.append({"totals": totals, "a": a, "b": b, "pair": (1, 2, *pair)})
    for total_customers, buyers, observed in (
        (10**18, 10**18, 9 * 10**17),
        (91 * 10**15, 1, 1),
    ):
        product = (buyers, 1, 1, 1)
        pair = (1, 2, observed, 1, 1, 1, 1, 1, 1)
        models.append(
            {
                "totals": (total_customers, 1, 1, 1),
                "a": product,
                "b": product,
                "pair": pair,
            }
        )
    limits = Limits(0, 0, 0)
    actual = rows_of(
        scoring.score_pairs(stored(spark, models), limits),
        "model_id",
        *SCORE_COLUMNS[2:],
    )
    assert actual == [
        (
            model_id,
            *naive.compute_indexes(
                m["totals"][0], m["a"], m["b"], m["pair"][2:], limits
            ),
        )
        for model_id, m in enumerate(models)
    ]
    assert [row[1] for row in actual[-2:]] == [90, 91 * 10**17]


def test_invalid_models_are_skipped_counted_and_reported(spark):
    overrides = [
        {},
        {"totals": None},
        {"b": None},
        {"totals": (0, 900, 52, 9)},
        {"totals": (100, 900, -1, 9)},
        {"a": (30, 90, 50, 0)},
        {"a": (30, -1, 50, 8)},
        {"pair": (2, 1, 20, 300, 60, 50, 25, 6, 39)},
        {"pair": (1, 2, 20, 0, 60, 50, 25, 6, 39)},
        {"pair": (1, 2, 20, 300, 60, 50, 25, 6, -1)},
    ]
    model = stored(spark, [VALID_COUNTS | override for override in overrides])
    assert rows_of(score_model(model)) == [
        (0, 1, 2, 166, 262, 6, 40),
        (0, 2, 1, 166, 262, 6, 40),
    ]
    skipped = rows_of(
        sensitivity.scoring_funnel(model), "model_id", "pairs_skipped", "final_rows"
    )
    assert skipped == [(0, 0, 2), *[(model_id, 1, 0) for model_id in range(1, 10)]]
    audit_columns = (
        "model_id",
        "has_totals",
        "bad_products",
        "orphan_pairs",
        "bad_pairs",
    )
    assert rows_of(audit_counts(model), *audit_columns) == [
        (0, True, 0, 0, 0),
        (1, False, 0, 0, 0),
        (2, True, 0, 1, 0),
        (3, True, 2, 0, 0),
        (4, True, 2, 0, 0),
        (5, True, 0, 0, 1),
        (6, True, 1, 0, 0),
        (7, True, 0, 0, 1),
        (8, True, 0, 0, 1),
        (9, True, 0, 0, 1),
    ]


def test_role_without_offset_is_null_for_product_with_zero_weeks(spark):
    effects_df = sensitivity.correction_effects(
        stored(spark, [VALID_COUNTS, VALID_COUNTS | {"a": (30, 90, 0, 8)}])
    )
    actual = rows_of(effects_df, "model_id", "role_uncorrected", "role_no_offset")
    assert actual == [(0, 250, 256), (1, 250, None)]


def test_reason_codes_are_not_treated_as_scores(spark):
    labels = {
        (-2, 300): "unscored",
        (100, 300): "unrelated",
        (101, -1): "similar",
        (101, 0): "substitute",
        (101, 100): "neutral",
        (101, 101): "complement",
    }
    scores_df = table(spark, [(1, 1, 2, *indexes) for indexes in labels], SCORE_SCHEMA)
    assert {row[3:5]: row[5] for row in rows_of(classify_pairs(scores_df))} == labels
    relabelled = [
        row[5] for row in rows_of(classify_pairs(scores_df, Cutoffs(50, 101)))
    ]
    assert relabelled == [
        "unscored",
        "complement",
        "similar",
        *["substitute"] * 2,
        "neutral",
    ]
    with pytest.raises(ValueError, match="reason codes"):
        Cutoffs(similarity=-2)


def test_drift_compares_each_run_with_previous_run_in_same_scope(spark):
    scopes = [(1, "tea"), (2, "Tea"), (3, None), (4, None), (5, "tea"), (9, "tea")]
    totals_df = table(spark, scopes, "model_id long, model_desc string")
    pairs = [
        (1, 1, 2, 150, 50),
        (1, 1, 3, 150, 50),
        (5, 1, 2, 170, -1),
        (5, 1, 3, 120, 10),
    ]
    pairs += [(2, 1, 2, 0, 0), (4, 1, 2, 0, 0)]
    assert rows_of(
        sensitivity.relation_drift(table(spark, pairs, SCORE_SCHEMA), totals_df)
    ) == [
        (5, 1, 2, 1, "similar", "substitute", 20, None),
        (9, 1, 2, 5, "absent", "similar", None, None),
        (9, 1, 3, 5, "absent", "substitute", None, None),
    ]
