from __future__ import annotations

from bisect import bisect
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketkin.llm.source_mixing import (
    SourceMix,
    allocate_budget,
    assign_round_robin_weights,
)
from tests.llm import naive
from tests.llm.support import EDGE_CASE_DOCS, documents, sort_rows
from tests.support import rows_of, table

WEIGHTS = {"a": 5, "b": 2, "c": 1}


@settings(deadline=None, database=None)
@given(
    st.integers(0, 500),
    st.lists(st.tuples(st.integers(1, 9), st.integers(0, 99)), min_size=1),
)
def test_budget_allocation_matches_iterative_redistribution(spark, budget, sources):
    weights, limits = zip(*sources)
    expected = naive.capped_shares(budget, weights, limits)
    sources_df = table(spark, sources, "weight long, limit long")
    shares = sources_df.select(
        allocate_budget(sources_df.coalesce(1), budget)
    ).collect()
    assert [share for (share,) in shares] == pytest.approx(expected)


def test_schedule_is_deterministic_and_balanced_at_every_prefix(spark):
    docs = documents(
        spark, [(n, "w " * (1 + n % 40), "en", "abc"[n % 3]) for n in range(240)]
    )
    mixes = [
        SourceMix(df, WEIGHTS, 1, 2, block_size=16)
        for df in (docs, docs.repartition(5))
    ]
    schedule, repartitioned_schedule = (rows_of(mix.schedule()) for mix in mixes)
    assert schedule == repartitioned_schedule

    slot_sizes, source_by_slot = Counter(), {}
    for slot, position, source, _, _, start, end in schedule:
        assert (
            position == slot_sizes[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        slot_sizes[slot] += end - start
    assert (
        max(slot_sizes.values()) == 16
        and sum(size < 16 for size in slot_sizes.values()) <= 3
    )
    for source, weight in WEIGHTS.items():
        running_counts = np.cumsum(
            [slot_source == source for slot_source in source_by_slot.values()]
        )
        assert (
            np.abs(
                running_counts - np.arange(1, len(running_counts) + 1) * weight / 8
            ).max()
            < 3
        )
        sampled_words = sum(
            slot_sizes[slot] for slot in slot_sizes if source_by_slot[slot] == source
        )
        assert sampled_words == round(4920 * weight / 8)
    word_keys = [
        (doc_id, epoch, i)
        for *_, doc_id, epoch, start, end in schedule
        for i in range(start, end)
    ]
    assert len(word_keys) == len(set(word_keys))


def test_edge_case_rows_meet_source_targets_within_max_passes(awkward):
    source_weights = dict(rows_of(assign_round_robin_weights(awkward, (5, 2, 1))))
    assert source_weights == {"a": 5, "b": 2, "é": 1, None: 5}
    mix = SourceMix(awkward, dict.fromkeys(source_weights, 1), volume=1.8, max_passes=2)
    usage = mix.usage().collect()
    expected_sizes = sort_rows(
        (row[0], len(naive.words(row[1]))) for row in EDGE_CASE_DOCS
    )
    assert sort_rows((row.doc_id, row.size) for row in usage) == expected_sizes
    for source in source_weights:
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
    mixed = mix.documents()
    assert mixed.columns == awkward.columns
    row_counts = Counter(rows_of(mixed))
    assert set(row_counts) <= set(rows_of(awkward))
    assert [row_counts[row] for row in rows_of(awkward.filter("source IS NULL"))] == [
        2,
        0,
    ]


def test_unweighted_sources_and_empty_input_yield_no_samples(spark, nothing):
    docs = documents(spark, [(1, "x y", "en", "a"), (2, "z", "en", "other")])
    assert rows_of(SourceMix(docs, WEIGHTS).usage(), "doc_id", "taken") == [
        (1, 2),
        (2, 0),
    ]
    assert rows_of(SourceMix(nothing, {}).usage()) == []


def test_slot_assignment_matches_golden_ratio_sequence(spark):
    docs = documents(
        spark, [(n, "w " * 800, "en", source) for n, source in enumerate(WEIGHTS)]
    )
    remaining_blocks = {"a": 150, "b": 60, "c": 30}
    expected = []
    bounds = list(accumulate(remaining_blocks.values()))
    for slot in count():
        source = "abc"[bisect(bounds, (slot + 1) * (5**0.5 - 1) / 2 % 1 * bounds[-1])]
        if remaining_blocks[source]:
            remaining_blocks[source] -= 1
            expected.append((slot, source))
        if not any(remaining_blocks.values()):
            break
    schedule = SourceMix(docs, WEIGHTS, max_passes=2, block_size=10).schedule()
    assert rows_of(schedule, "slot", "source") == expected


def test_duplicate_rows_are_each_emitted_once_per_pass(spark):
    docs = documents(spark, [(1, "x y")] * 2)
    assert SourceMix(docs, WEIGHTS, volume=1.5, max_passes=2).documents().count() == 3


def test_meets_every_target_with_200k_sources(spark):
    columns = (
        "id AS doc_id",
        "'host' || id AS source",
        "repeat('w ', INT(1 + id % 7)) AS text",
    )
    docs = spark.range(200_000).selectExpr(*columns)
    usage = SourceMix(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), volume=1.5, max_passes=2
    ).usage()
    aggregates = (
        "count(*)",
        "max(abs(taken - target)) <= 0.5",
        "sum(target) / sum(size)",
    )
    assert tuple(usage.selectExpr(*aggregates).first()) == (
        200_000,
        True,
        pytest.approx(1.5),
    )
