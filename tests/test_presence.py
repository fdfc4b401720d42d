from __future__ import annotations

import random
import re
from itertools import combinations

from basketkin.operators.presence import (
    Presence,
    assign_bit_positions,
    extract_presence,
)
from tests import naive
from tests.support import LINE_SCHEMA, get_physical_plan, rows_of, table


def test_multi_word_bitmaps_count_shared_stores_and_weeks(spark):
    rng = random.Random(0)
    stores = [(-3) ** (n % 40) + 10_000 * n for n in range(1649)]
    product_stores = [
        stores,
        stores[:64],
        stores[63:65],
        *(rng.sample(stores, n) for n in (1, 700, 1200)),
    ]
    lines = [
        (s, p, 1, 1, rng.randrange(70))
        for p, store_ids in enumerate(product_stores)
        for s in store_ids
    ]
    presence = Presence.of(table(spark, lines, LINE_SCHEMA))
    reference = naive.collect_product_sets(lines)
    assert presence.totals == {"stores": 1649, "weeks": 70}
    assert max(len(words) for (words,) in rows_of(presence.bitmaps, "stores")) == 26
    expected = [
        (
            a,
            b,
            len(reference[a][3] & reference[b][3]),
            len(reference[a][2] & reference[b][2]),
        )
        for a, b in combinations(reference, 2)
    ]
    expected.append((99, 0, 0, 0))
    pairs = table(
        spark, [row[:2] for row in expected], "product_a long, product_b long"
    )
    assert rows_of(presence.with_shared(pairs)) == expected
    assert not re.search(
        "array_intersect|Python|InArrow", get_physical_plan(presence.with_shared(pairs))
    )


def test_new_stores_and_weeks_get_next_bit_positions(spark):
    first_batch, second_batch = (
        extract_presence(
            table(spark, [(key, 1, 1, 1, key % 10) for key in keys], LINE_SCHEMA)
        )
        for keys in ((35, 25), (35, 14))
    )
    positions = rows_of(
        assign_bit_positions(second_batch, assign_bit_positions(first_batch))
    )
    assert positions == [
        (None, 4, 1),
        (None, 5, 0),
        (14, None, 2),
        (25, None, 0),
        (35, None, 1),
    ]
