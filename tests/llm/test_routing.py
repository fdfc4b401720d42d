from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketkin.llm.kernels.parcels import initial_span, range_slices
from basketkin.llm.routing import ROUTING_COLUMNS, ROUTING_SCHEMA, Exchange
from tests.support import rows_of, table

MESSAGE_SCHEMA = f"site string, {ROUTING_SCHEMA}, keys array<long>"
FAN_OUT = 4


def all_to_all(spark, bucket_counts: dict[str, int]) -> tuple[list[tuple], Exchange]:
    """Build messages and their exchange: per site, N senders each send a key to all N buckets."""

    def split_by_range(keys: np.ndarray, span: int) -> list[tuple]:
        return [
            (first_bucket, keys[key_slice].tolist())
            for first_bucket, key_slice in range_slices(keys, span)
        ]

    def forward_requests(requests, span: int) -> list[tuple]:
        return split_by_range(
            np.unique(np.concatenate(requests["keys"].to_pylist())), span
        )

    rows = []
    for site, n_buckets in bucket_counts.items():
        span = initial_span(n_buckets, FAN_OUT)
        messages = split_by_range(np.arange(n_buckets), span)
        rows += [
            (site, sender, 0, span, *message)
            for sender in range(n_buckets)
            for message in messages
        ]
    messages = table(spark, rows, MESSAGE_SCHEMA)
    return rows, Exchange(
        messages, forward_requests, max(bucket_counts.values()), FAN_OUT, by=["site"]
    )


def test_initial_span_limits_ranges_per_sender_to_fan_out():
    assert [initial_span(n_buckets, 4) for n_buckets in (0, 1, 4, 5, 16, 17)] == [
        1,
        1,
        1,
        4,
        4,
        16,
    ]
    with pytest.raises(ValueError):
        initial_span(10, 1)


def test_delivered_row_count_scales_linearly_with_senders(spark):
    bucket_counts = {"small": 16, "large": 64}
    delivered = all_to_all(spark, bucket_counts)[1].delivered
    aggregates = F.count("*").alias("rows"), F.count_distinct("bucket").alias("buckets")
    actual = rows_of(delivered.groupBy("site", "span").agg(*aggregates))
    assert [(site, span) for site, span, *_ in actual] == [("large", 1), ("small", 1)]
    assert all(
        n_buckets == bucket_counts[site] >= n_rows / FAN_OUT
        for site, _, n_rows, n_buckets in actual
    )


def test_every_request_gets_a_response_regardless_of_hop_count(spark):
    def build_responses(requests, responses) -> list[tuple]:
        lookup = dict(
            entry for entries in responses["squares"].to_pylist() for entry in entries
        )
        return [
            ([(key, lookup[key]) for key in keys],)
            for keys in requests["keys"].to_pylist()
        ]

    sent, exchange = all_to_all(spark, {"direct": 3, "one relay": 7, "two relays": 21})
    squares = F.expr(
        "map_from_arrays(keys, transform(keys, key -> key * key)) AS squares"
    )
    responses = exchange.returned(
        exchange.delivered.select("site", *ROUTING_COLUMNS, squares), build_responses
    )
    expected = [(*address, [key * key for key in keys]) for *address, keys in sent]
    actual = responses.withColumn("squares", F.map_values("squares")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
