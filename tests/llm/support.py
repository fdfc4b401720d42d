"""Helpers for building small document DataFrames, plus a dataset of edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row size score ids fingerprint text_hash blob holder key rules doc verdict first count token "
    "name label host shard n position vector id _salt _slice start end sections identity copy"
).split()


def random_prose(num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = "an er ti on the ré ñá üb ly st".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 9 + [".\n"]) for word in words).strip()


EDGE_CASE_DOCS = [
    (1, random_prose(60, 1), "en", "a"),
    (1, random_prose(60, 1), "en", "a"),
    (1, random_prose(40, 2), "en", "b"),
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, " \t\r\n\x0b\x0c", "de", "b"),
    (None, random_prose(30, 3), "fr", None),
    (-(2**63), "One WORD É 😀\x00 <|endoftext|>", "en", "é"),
    (2**63 - 1, random_prose(20_000, 4), "en", "a"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a document DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = ((*row, "en", "a")[:4] if len(row) == 2 else row for row in rows)
    return table(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `rows_of`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
