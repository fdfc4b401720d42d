"""Bitmaps of small integers, stored as arrays of 64-bit words. Missing trailing words are zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64
# Unroll this many words so they use Spark codegen; the rest fall back to an interpreted loop.
_MAX_UNROLLED_WORDS = 16


def word_and_bit(position: str) -> tuple[Column, Column]:
    """Return the word index and single-bit mask for a bit position."""
    return F.expr(f"INT({position} DIV {WORD_BITS})"), F.expr(
        f"1L << ({position} % {WORD_BITS})"
    )


def to_bitmap(words: Column) -> Column:
    """Build a bitmap from a map of word index to word."""
    indices = F.sequence(F.lit(0), F.zeroifnull(F.array_max(F.map_keys(words))))
    return F.transform(indices, lambda index: F.coalesce(words[index], F.lit(0)))


def bitmap_cardinality(bitmap: str) -> Column:
    """Count the set bits in a bitmap."""
    return F.expr(
        f"aggregate({bitmap}, 0L, (total, word) -> total + coalesce(bit_count(word), 0))"
    )


def intersection_cardinality(left: str, right: str, num_bits: int) -> Column:
    """Count the bits set in both bitmaps, assuming all bit positions are below `num_bits`."""
    num_words = -(-num_bits // WORD_BITS)
    indices = range(min(num_words, _MAX_UNROLLED_WORDS))
    terms = (
        f"coalesce(bit_count(get({left}, {i}) & get({right}, {i})), 0)" for i in indices
    )
    unrolled_count = F.expr(" + ".join(["0L", *terms]))
    if num_words <= _MAX_UNROLLED_WORDS:
        return unrolled_count
    tails = ", ".join(
        f"slice({bitmap}, {_MAX_UNROLLED_WORDS + 1}, {num_words})"
        for bitmap in (left, right)
    )
    return unrolled_count + F.zeroifnull(
        bitmap_cardinality(f"zip_with({tails}, (a, b) -> a & b)")
    )
