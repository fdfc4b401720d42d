from __future__ import annotations

from basketkin.operators import customers
from tests import naive
from tests.support import LINE_SCHEMA, rows_of, table


def test_households_link_transitively_except_for_accounts_over_max_cards(spark):
    # The card tokens are synthetic test data.
    cards = {
        1: ["a"],
        2: ["a", "b", "b"],
        3: ["b"],
        4: ["c", "", None],
        5: ["", None],
        6: ["A"],
    }
    cards |= {0: ["a", "c", "d"], 99: ["c", "A"]}
    payments = [(ticket, token) for ticket, tokens in cards.items() for token in tokens]
    sales = [(ticket, ticket) for ticket in range(8)] + [(3, -1), (3, None), (99, None)]
    actual = customers.households(
        table(spark, sales, "basket_id long, customer_id long"),
        table(spark, payments, "ticket_number long, card_token string"),
        max_cards=2,
    )
    singletons = [(customer, customer, 1) for customer in (0, 4, 5, 6, 7)]
    assert rows_of(actual) == sorted([(1, 1, 3), (2, 1, 3), (3, 1, 3), *singletons])


def test_customer_outlier_threshold_is_exclusive(spark):
    def find_outliers(num_baskets: int) -> list[tuple]:
        lines = [(1, 1, 0, b, 1) for b in range(num_baskets)] + [
            (1, 1, c, 0, 1) for c in (1, 2)
        ]
        return rows_of(
            customers.outsized_customers(table(spark, lines * 2, LINE_SCHEMA), 2)
        )

    assert find_outliers(4) == []
    assert find_outliers(6) == [(0, 6, 1, 0, 0.75, None)]


def test_sampling_keeps_full_histories_and_is_independent_of_row_order(spark):
    rows = naive.random_lines(seed=8, customers=200)
    sample = rows_of(customers.sample_customers(table(spark, rows, LINE_SCHEMA), 0.3))
    sampled_ids = {row[2] for row in sample}
    assert 35 < len(sampled_ids) < 85 and sample == sorted(
        row for row in rows if row[2] in sampled_ids
    )
    shuffled = table(spark, rows[::-1], LINE_SCHEMA).repartition(5)
    assert rows_of(customers.sample_customers(shuffled, 0.3)) == sample
    assert rows_of(customers.sample_customers(shuffled, 0.3, seed=1)) != sample
