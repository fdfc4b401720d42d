"""Test sampling and resampling estimators on simulated purchases with known true indexes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from basketkin import Limits, materialize
from basketkin.operators import estimates
from basketkin.operators.cooccurrence import cooccurrence
from basketkin.operators.overlap import (
    candidate_pairs,
    customer_sketches,
    overlapping_products,
)
from basketkin.operators.uncertainty import index_intervals
from tests.support import LINE_SCHEMA, rows_of, table

CUSTOMERS, BASKETS, PRODUCTS = 3000, 6, 24


@pytest.fixture(scope="module")
def bought() -> np.ndarray:
    """Return a boolean purchase array indexed by (customer, basket, product).

    Products 0 and 1 are positively correlated; all others are independent.
    """
    rng = np.random.default_rng(0)
    bought = rng.random((CUSTOMERS, BASKETS, PRODUCTS)) < np.linspace(
        0.02, 0.12, PRODUCTS
    )
    bought[..., 1] |= bought[..., 0]
    return bought


@pytest.fixture(scope="module")
def lines(spark, bought):
    rows = pd.DataFrame(
        np.argwhere(bought), columns=["customer_id", "basket_id", "product_id"]
    )
    return materialize(
        spark.createDataFrame(rows.assign(store_id=1, week_id=rows.basket_id))
    )


@pytest.fixture(scope="module")
def common(bought) -> np.ndarray:
    purchases = bought.any(axis=1).astype(int)
    return purchases.T @ purchases


def test_sampled_shared_customer_estimate_is_unbiased(lines, common):
    actual = estimates.estimate_similarity(lines, error=3.2 / 300**0.5).toPandas()
    a, b = actual.product_a, actual.product_b
    assert len(actual) == PRODUCTS * (PRODUCTS - 1) // 2
    max_count = np.maximum(common[a, a], common[b, b])
    errors = (actual.customers_both_estimate - common[a, b]) / np.sqrt(
        common[a, b] * max_count / 300
    )
    assert 0 < errors.abs().max() < 3.2 and abs(errors.mean()) < 0.5


def test_sketches_find_overlapping_pair(lines, common):
    overlap = common[0, 1] / common[1, 1]
    actual = overlapping_products(lines, min_overlap=0.45, error=0.03)
    assert rows_of(actual) == [(0, 1, pytest.approx(overlap, abs=0.05))]


def test_candidate_generation_keeps_similar_pairs_and_prunes_most_others(spark):
    purchases = np.random.default_rng(0).random((4000, 100)) < 0.03
    purchases[:, 50:] |= purchases[:, :50]
    rows = pd.DataFrame(np.argwhere(purchases), columns=["customer_id", "product_id"])
    sketches = customer_sketches(spark.createDataFrame(rows), bins=256)
    candidates = set(
        rows_of(candidate_pairs(sketches, 256, min_overlap=0.2, recall=0.99))
    )
    assert candidates >= {(n, n + 50) for n in range(50)}
    assert len(candidates) < 0.05 * (np.triu(purchases.T @ purchases, 1) > 0).sum()


def test_pair_workload_samples_large_catalog(spark, monkeypatch):
    def cooccurrence_spy(*args, **kwargs):
        results.append(cooccurrence(*args, **kwargs))
        return results[-1]

    results = []
    monkeypatch.setattr(estimates, "cooccurrence", cooccurrence_spy)
    lines = spark.range(200_000).selectExpr(
        "id AS product_id", "id % 1000 AS customer_id"
    )
    num_pairs = 1000 * 200 * 199 // 2
    actual = estimates.pair_workload(lines, table(spark, [], "product_id long"), {})
    assert rows_of(actual) == [
        ("product", 200_000, num_pairs, pytest.approx(num_pairs, rel=0.03))
    ]
    assert results[0].count() < num_pairs / 100


def test_pair_workload_estimates_distinct_pair_count(spark):
    rng = np.random.default_rng(0)
    purchases = rng.random((300, 600)) < 0.04
    purchases[0, :300] = True
    lines = table(
        spark,
        [(1, p, c, c, 1) for c, p in np.argwhere(purchases).tolist()],
        LINE_SCHEMA,
    )
    brands = [(0, "x", None), (1, "x", None), (2, "", None), (3, None, None)]
    catalog = table(
        spark, brands, "product_id long, brand_name string, aisle_name string"
    )
    levels = {"brand": "brand_name", "aisle": "aisle_name"}
    pair_counts = np.triu(purchases.T.astype(int) @ purchases, 1)
    assert rows_of(estimates.pair_workload(lines, catalog, levels, error=0.05)) == [
        ("aisle", 0, 0, 0),
        ("brand", 2, (purchases[:, :2].any(axis=1) & purchases[:, 2]).sum(), 1),
        (
            "product",
            600,
            pair_counts.sum(),
            pytest.approx((pair_counts > 0).sum(), rel=0.05),
        ),
    ]


def test_intervals_cover_true_values_and_match_customer_bootstrap(lines, bought):
    actual = index_intervals(lines, limits=Limits(week_offset=0)).toPandas()
    correlated = (actual.product_a == 0) & (actual.product_b == 1)
    assert actual[correlated][
        ["similarity_verdict", "role_verdict"]
    ].values.tolist() == [["above"] * 2]
    assert 0.9 <= (actual.similarity_verdict[~correlated] == "uncertain").mean() <= 0.99

    a = actual.product_a.to_numpy()
    b = actual.product_b.to_numpy()
    baskets = bought.sum(axis=1)
    has_both = (baskets[:, a] > 0) & (baskets[:, b] > 0)
    visits = bought.any(axis=2).sum(axis=1, keepdims=True)
    weights = np.random.default_rng(1).poisson(size=(300, CUSTOMERS)).astype(float)
    num_both = weights @ (bought[..., a] & bought[..., b]).sum(axis=1)
    total, num_a, num_b = (
        weights @ (n * has_both) for n in (visits, baskets[:, a], baskets[:, b])
    )
    low, high = np.percentile(
        100 * num_both * total / (num_a * num_b), [2.5, 97.5], axis=0
    )
    assert np.median(
        (actual.role_high - actual.role_low) / (high - low)
    ) == pytest.approx(1, abs=0.2)


def test_single_shared_customer_yields_uncertain_verdicts(spark):
    lines = [(1, product, 0, basket, 1) for product in (1, 2) for basket in range(50)]
    lines += [(1, 3, customer, 99, 1) for customer in range(50)]
    actual = index_intervals(table(spark, lines, LINE_SCHEMA))
    assert set(rows_of(actual, "similarity_verdict", "role_verdict")) == {
        ("uncertain", "uncertain")
    }


def test_false_positive_rate_is_bounded_for_low_support_pairs(spark):
    rng = np.random.default_rng(2)
    bought = rng.random((500, 4, 120)) < np.geomspace(0.004, 0.08, 120)
    bought[..., 0] = True
    rows = pd.DataFrame(
        np.argwhere(bought), columns=["customer_id", "basket_id", "product_id"]
    )
    lines = spark.createDataFrame(rows.assign(store_id=1, week_id=1))
    actual = (
        index_intervals(lines, limits=Limits(week_offset=0))
        .where("product_a > 0")
        .toPandas()
    )
    assert actual.customers_both.median() <= 3
    for index in ("similarity", "role"):
        assert (actual[f"{index}_verdict"] != "uncertain").mean() <= 0.05


@pytest.mark.parametrize("customers, verdict", [(4, "uncertain"), (8, "below")])
def test_zero_cooccurrence_significance_depends_on_expected_count(
    spark, customers, verdict
):
    lines = [
        (1, product, c, product, 1) for product in (1, 2) for c in range(customers)
    ]
    actual = index_intervals(
        table(spark, lines, LINE_SCHEMA), limits=Limits(week_offset=0)
    )
    upper_bound = pytest.approx(100 * 3.689 / (customers / 2), rel=0.001)
    assert rows_of(actual, "role_high", "role_verdict") == [(upper_bound, verdict)]
