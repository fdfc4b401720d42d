from __future__ import annotations

import pyarrow as pa
import pytest

from basketkin.kernels.votes import rebatch_by_customer
from tests.support import (
    LINE_SCHEMA,
    SCORE_SCHEMA,
    with_reversed_pairs,
    table,
)


def make_scores_df(spark, pairs):
    return table(spark, with_reversed_pairs((1, *pair) for pair in pairs), SCORE_SCHEMA)


def make_basket_lines_df(spark, baskets: dict[int, list[int]]):
    lines = [
        (1, product, key, key, 1)
        for key, products in baskets.items()
        for product in products
    ]
    return table(spark, lines, LINE_SCHEMA)


def test_rebatch_keeps_each_customer_in_one_batch():
    batches = [
        pa.record_batch({"customer_id": ids})
        for ids in ([None, 1], [1, 1], [1, 2, 3], [3])
    ]
    actual = [
        batch["customer_id"].to_pylist() for batch in rebatch_by_customer(batches)
    ]
    assert actual == [[None], [1, 1, 1, 1, 2], [3, 3]]
