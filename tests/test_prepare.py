from __future__ import annotations

from datetime import date

import pytest

from basketkin import SalesColumns, WeekWindow, at_grain, count_model, prepare_lines
from basketkin.operators import quality
from basketkin.operators.counts import count_baskets
from basketkin.operators.prepare import (
    attach_week,
    basket_lines,
    gather_baskets,
    scan_sales,
    week_window,
)
from tests.support import LINE_SCHEMA, SALES_SCHEMA, rows_of, table

DIRTY_SALES = [
    (1, 1, 1, 10, 1),  # first week of data, skipped
    (1, 1, 1, 11, 2),  # first week of the window
    (1, 1, 1, 11, 2),  # duplicate row, retained
    (None, 2, None, 11, 2),  # null store and customer, filled from the same basket
    (9, 3, 9, 11, None),  # null date, ignored when resolving basket 11
    (9, 3, 9, 11, 77),  # date missing from the calendar, also ignored
    (2, 1, 5, 12, 3),  # last week of the window; resolves to the basket's max store ID
    (3, 2, 2, 12, 3),  # resolves to the basket's max customer ID
    (1, 1, None, 13, 2),  # no customer
    (None, 1, 3, 14, 2),  # no store
    (None, 3, None, 16, 3),  # filled from a line outside the window
    (4, 1, 4, 16, 4),  # after the window
]


@pytest.fixture
def sales(spark):
    return table(spark, DIRTY_SALES, SALES_SCHEMA)


@pytest.fixture
def calendar(spark):
    return table(
        spark,
        [(1, 100), (2, 101), (3, 152), (4, 153)],
        "d_date_sk long, d_week_seq long",
    )


def test_baskets_are_resolved_before_window_filter(sales, calendar):
    assert rows_of(prepare_lines(sales, calendar)) == [
        (1, 1, 1, 11, 101),
        (1, 1, 1, 11, 101),
        (1, 2, 1, 11, 101),
        (3, 1, 5, 12, 152),
        (3, 2, 5, 12, 152),
        (4, 3, 4, 16, 152),
    ]


def test_aggregated_baskets_match_line_level_purchases_and_counts(sales, calendar):
    aggregated = gather_baskets(attach_week(scan_sales(sales), calendar))
    baskets = aggregated.within(aggregated.span.opening())
    lines = prepare_lines(sales, calendar)
    assert rows_of(basket_lines(baskets)) == rows_of(lines.distinct())
    actual = count_baskets(baskets).tables()
    expected = count_model(lines).tables()
    assert [*map(rows_of, actual.values())] == [*map(rows_of, expected.values())]


def test_only_multi_week_baskets_are_filtered_per_item(spark):
    weeks = {1: (5, 5), 2: (9, 9), 3: (5, 9), 4: (1, 9), 5: (5, None)}
    lines = [
        (1, n, 1, basket, week)
        for basket in weeks
        for n, week in enumerate(weeks[basket])
    ]
    aggregated = gather_baskets(table(spark, lines, LINE_SCHEMA))
    assert rows_of(aggregated.baskets.dropna(), "basket_id", "only_week") == [
        (1, 5),
        (2, 9),
    ]
    filtered_lines = basket_lines(aggregated.within(WeekWindow(4, 6)))
    assert rows_of(filtered_lines) == sorted(line for line in lines if line[4] == 5)


def test_week_window_is_configurable(sales, calendar):
    assert week_window(attach_week(scan_sales(sales), calendar)) == WeekWindow(101, 152)
    assert rows_of(prepare_lines(sales, calendar, skip=0, weeks=1)) == [
        (1, 1, 1, 10, 100)
    ]
    assert WeekWindow(100, 153).closing() == WeekWindow(101, 152)


def test_prepare_lines_returns_empty_when_all_dates_are_null(sales, calendar):
    assert prepare_lines(sales.filter("ss_sold_date_sk IS NULL"), calendar).count() == 0


def test_prepare_lines_maps_custom_columns_and_derives_weeks_without_calendar(spark):
    days = [
        date(1970, 1, 4),
        date(1970, 1, 5),
        date(1970, 1, 11),
        date(1970, 1, 12),
        None,
    ]
    rows = [("web", "tea", "ann", str(day), day) for day in days]
    orders = table(
        spark, rows, "shop string, item string, member string, cart string, day date"
    )
    lines = prepare_lines(
        orders, columns=SalesColumns("shop", "item", "member", "cart", "day")
    )
    assert rows_of(lines, "basket_id", "week_id") == [
        ("1970-01-05", 0),
        ("1970-01-11", 0),
        ("1970-01-12", 1),
    ]


def test_at_grain_preserves_exact_values_and_drops_missing_ones(spark):
    lines = table(spark, [(1, product, 1, 1, 1) for product in range(6)], LINE_SCHEMA)
    brands = list(enumerate(["Acme", "acme", "Acme ", "", None]))
    catalog = table(spark, brands, "product_id long, brand string")
    actual = rows_of(at_grain(lines, catalog, "brand"), "product_id")
    assert actual == [("",), ("Acme",), ("Acme ",), ("acme",)]


def test_outcome_funnel_accounts_for_every_line(sales, calendar):
    assert rows_of(quality.outcome_funnel(quality.label_outcomes(sales, calendar))) == [
        ("after_window", 1, 1, 153, 153),
        ("before_window", 1, 1, 100, 100),
        ("kept", 6, 3, 101, 152),
        ("no_customer", 1, 1, 101, 101),
        ("no_date", 2, 1, None, None),
        ("no_store", 1, 1, 101, 101),
    ]


def test_basket_conflicts_ignores_nulls(sales, calendar):
    conflicts = quality.basket_conflicts(attach_week(scan_sales(sales), calendar))
    assert rows_of(conflicts) == [(12, 2, 2, 1, 5, 3, 2, 2), (16, 1, 1, 2, 4, 4, 2, 0)]


def test_check_sales_counts_violations_per_rule(spark, sales, calendar):
    catalog = table(spark, [(1,), (2,)], "product_id long")
    stores = table(spark, [(1,), (2,), (3,), (4,)], "store_id long")
    assert dict(rows_of(quality.check_sales(sales, calendar, catalog, stores))) == {
        "null_customer": 3,
        "null_store": 3,
        "null_date": 1,
        "unknown_date": 1,
        "unknown_product": 3,
        "unknown_store": 2,
        "repeated_row": 1,
        "basket_without_customer": 1,
        "basket_without_store": 1,
        "basket_many_customers": 2,
        "basket_many_stores": 2,
        "basket_many_weeks": 1,
    }


def test_validate_lines_reports_null_keys_and_multi_customer_baskets(spark):
    lines = table(
        spark, [(1, 1, 1, 1, 1), (1, None, 2, 1, 1), (1, 1, 3, 2, None)], LINE_SCHEMA
    )
    failed_checks = quality.validate_lines(lines).filter("violations > 0")
    assert rows_of(failed_checks) == [
        ("basket_many_customers", 1),
        ("null_product", 1),
        ("null_week", 1),
    ]
