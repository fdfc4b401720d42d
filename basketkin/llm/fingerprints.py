"""Document fingerprints based on a homomorphic multiset hash, using only built-in expressions.

Each paragraph (a non-empty line) is hashed to a wide vector of signed 16-bit integers, and a
text's fingerprint is the sum of those vectors modulo 2 ** 32. The hash ignores paragraph order but
counts duplicates. Inserting or deleting a paragraph adds or subtracts its vector.

The sum is also a random projection of the paragraph counts, so two fingerprints can be used to
estimate paragraph overlap. The hash detects accidental changes but is not cryptographically secure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 64


def fingerprint(text: Column | str, lanes: int = LANES) -> Column:
    """Compute a text's fingerprint as an integer array. Null or empty text gives all zeros."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")

    def add_digest(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums, lambda total, lane: total + F.shiftright(F.xxhash64(lane, digest), 48)
        )

    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    sums = F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("long"), lanes), add_digest
    )
    return F.transform(sums, _wrap_to_int32)


def insert_paragraphs(
    fingerprints: Column | str, text: Column | str, lanes: int = LANES
) -> Column:
    """Add the paragraphs of `text` to a fingerprint, without needing the original document."""
    return F.zip_with(
        fingerprints,
        fingerprint(text, lanes),
        lambda a, b: _wrap_to_int32(a.cast("long") + b),
    )


def delete_paragraphs(
    fingerprints: Column | str, text: Column | str, lanes: int = LANES
) -> Column:
    """Subtract the paragraphs of `text` from a fingerprint."""
    return F.zip_with(
        fingerprints,
        fingerprint(text, lanes),
        lambda a, b: _wrap_to_int32(a.cast("long") - b),
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the paragraph-level Jaccard similarity (0 to 1) from two fingerprints.

    Equal fingerprints give exactly 1. Otherwise the error is about `0.5 / sqrt(lanes)`.
    """

    def sum_over_lanes(term_fn) -> Column:
        terms = F.zip_with(left, right, lambda a, b: term_fn(a.cast("double"), b))
        return F.aggregate(terms, F.lit(0.0), lambda acc, value: acc + value)

    dot_product = F.greatest(sum_over_lanes(lambda a, b: a * b), F.lit(0.0))
    squared_distance = sum_over_lanes(lambda a, b: (a - b) * (a - b))
    estimate = F.coalesce(
        1 / (1 + F.try_divide(squared_distance, dot_product)), F.lit(0.0)
    )
    return F.when(F.equal_null(left, right), 1.0).otherwise(estimate)


def to_hex(fingerprints: Column | str) -> Column:
    """Format a fingerprint as a string of eight lowercase hex digits per lane."""
    digits = F.transform(
        fingerprints, lambda lane: F.right(F.lpad(F.hex(lane), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its `text`, without a shuffle."""
    return docs.select("doc_id", fingerprint("text", lanes).alias("fingerprint"))


def combine_fingerprints(
    df: DataFrame, by: Sequence[str], lanes: int = LANES
) -> DataFrame:
    """Aggregate each group into a single `fingerprint`, for example to compare two snapshots.

    Uses map-side partial aggregation, so groups can be arbitrarily large.
    """
    values = (F.col("fingerprint")[lane].cast("decimal(18)") for lane in range(lanes))
    sums = [
        (F.coalesce(F.sum(value), F.lit(0)) % (1 << 32)).cast("long")
        for value in values
    ]
    return df.groupBy(*by).agg(
        F.transform(F.array(*sums), _wrap_to_int32).alias("fingerprint")
    )


def _wrap_to_int32(total: Column) -> Column:
    """Wrap a long to a signed 32-bit integer, modulo 2 ** 32."""
    return F.shiftright(F.shiftleft(total, 32), 32).cast("int")
