"""Route packed key lists to their buckets, and responses back, with bounded fan-out.

Sender and bucket counts both grow with the corpus, so one row per sender and bucket would grow
quadratically. Instead, a sender splits its keys into at most `fan_out` messages, each for a range
of buckets. A relay merges about one bucket's worth of messages for the same range and splits the
result into narrower ranges, until each is a single bucket. Responses follow the reverse path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from basketkin.llm.kernels.parcels import initial_span
from basketkin.llm.kernels.text import rows_to_table
from basketkin.sources.scratch import materialize

# One relay hop can address a million buckets; two hops can address a billion.
FAN_OUT = 1024
# A message from `sender` has passed `hops` relays and targets `span` buckets starting at `bucket`.
ROUTING_COLUMNS = ("sender", "hops", "span", "bucket")
ROUTING_SCHEMA = ", ".join(f"{name} long" for name in ROUTING_COLUMNS)

# Maps a relay's messages and a narrower span to the first bucket and payload of each new message.
Forward = Callable[[pa.Table, int], Iterable[tuple]]
# Maps a relay's messages and received responses to a response payload (or None) per message.
Backward = Callable[[pa.Table, pa.Table], Iterable[tuple | None]]


def sender_group(num_groups: int) -> Column:
    """Hash-partition senders into `num_groups` groups."""
    return F.pmod(F.xxhash64("sender"), F.lit(num_groups))


class Exchange:
    """Relay `messages` until each targets a single bucket, exposing the result as `delivered`.

    Messages and responses have the `by` columns, then `ROUTING_COLUMNS`, then their payload. Each
    `by` key has its own buckets, at most `buckets`, and its messages start at their `initial_span`.
    If a bucket's messages would fill several tasks, `copies` specifies how many. Relay input is
    materialized so that a relay sees the same messages on the return path and after a retry.
    """

    def __init__(
        self,
        messages: DataFrame,
        forward: Forward,
        buckets: int,
        fan_out: int = FAN_OUT,
        by: Sequence[str] = (),
        copies: int = 1,
    ) -> None:
        self._by = list(by)
        self._relayed: list[tuple[int, DataFrame]] = []
        span = initial_span(buckets, fan_out)
        while span > 1:
            messages = materialize(messages)
            is_pending = F.col("span") == span
            pending = messages.where(is_pending).withColumn(
                "relay", sender_group(span * copies)
            )
            self._relayed.append((span, pending))
            span //= fan_out
            messages = messages.where(~is_pending).union(
                self._passed_on(pending, forward, span)
            )
        self.delivered = messages

    def returned(self, responses: DataFrame, backward: Backward) -> DataFrame:
        """Route responses, addressed like the delivered messages, back to the original senders."""
        for span, messages in reversed(self._relayed):
            responses = materialize(responses)
            at_origin = F.col("hops") == 0
            first_bucket = F.col("bucket") - F.col("bucket") % span
            pending = responses.where(~at_origin).withColumn("first", first_bucket)
            responses = responses.where(at_origin).union(
                self._passed_back(messages, pending, backward)
            )
        return responses

    def _passed_on(self, messages: DataFrame, forward: Forward, span: int) -> DataFrame:
        by = self._by
        schema = messages.drop("relay").schema
        arrow_schema = to_arrow_schema(schema)

        def relay(incoming: pa.Table) -> pa.Table:
            *sender, hops = (
                incoming[name][0].as_py() for name in (*by, "relay", "hops")
            )
            rows = [
                (*sender, hops + 1, span, *message)
                for message in forward(incoming, span)
            ]
            return rows_to_table(rows, arrow_schema)

        return messages.groupBy(*by, "relay", "bucket").applyInArrow(relay, schema)

    def _passed_back(
        self, messages: DataFrame, responses: DataFrame, backward: Backward
    ) -> DataFrame:
        by = self._by
        schema = responses.drop("first").schema
        arrow_schema = to_arrow_schema(schema)
        address_columns = [*by, *ROUTING_COLUMNS]

        def relay(incoming: pa.Table, response_table: pa.Table) -> pa.Table:
            addresses = zip(*incoming.select(address_columns).to_pydict().values())
            replies = zip(
                addresses, backward(incoming, response_table.sort_by("bucket"))
            )
            return rows_to_table(
                [(*address, *reply) for address, reply in replies if reply],
                arrow_schema,
            )

        grouped = messages.groupBy(*by, "relay", "bucket")
        return grouped.cogroup(responses.groupBy(*by, "sender", "first")).applyInArrow(
            relay, schema
        )
