from __future__ import annotations

import hashlib
import struct

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketkin.llm import fingerprints as prints
from basketkin.llm.fingerprints import fingerprint
from tests.llm.support import EDGE_CASE_DOCS, sort_rows
from tests.support import get_physical_plan, rows_of, table


def reference_fingerprint(text: str | None) -> list[int]:
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    seeds = [
        xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(prints.LANES)
    ]
    high_bits = [
        [xxh64_intdigest(digest, seed) >> 48 for digest in digests] for seed in seeds
    ]
    return [sum((bits ^ 0x8000) - 0x8000 for bits in lane) for lane in high_bits]


def make_pairs_df(spark, *pairs: tuple):
    return table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, a string, b string",
    )


def test_edge_case_rows_match_reference_without_python_udfs_or_shuffles(
    awkward, nothing
):
    result_df = prints.fingerprint_documents(awkward.coalesce(1))
    assert rows_of(result_df) == sort_rows(
        (row[0], reference_fingerprint(row[1])) for row in EDGE_CASE_DOCS
    )
    assert not any(
        node in get_physical_plan(result_df, "simple")
        for node in ("Python", "InArrow", "Exchange")
    )
    assert rows_of(prints.fingerprint_documents(nothing)) == []


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    reordered = ("x\ny\nz", "z\n\nx\ny\n")
    repeated = ("x\ny", "x\ny\ny")
    pairs_df = make_pairs_df(spark, reordered, repeated, ("xy", "x\ny"), (None, ""))
    actual = rows_of(pairs_df.select("n", fingerprint("a") == fingerprint("b")))
    assert [is_equal for _, is_equal in actual] == [True, False, False, True]


def test_paragraph_insert_and_delete_update_fingerprint_incrementally(spark):
    pairs_df = make_pairs_df(spark, ("x\ny", "y\nz"))
    after_insert = prints.insert_paragraphs(fingerprint("a"), "b")
    after_delete = prints.delete_paragraphs(after_insert, F.lit("x\ny"))
    overflowed = prints.insert_paragraphs(F.lit([2**31 - 1] * prints.LANES), "b")
    actual = pairs_df.select(
        after_insert, after_delete, prints.to_hex(overflowed)
    ).first()
    assert actual[:2] == (
        reference_fingerprint("x\ny\ny\nz"),
        reference_fingerprint("y\nz"),
    )
    assert actual[2] == "".join(
        f"{2**31 - 1 + lane:08x}" for lane in reference_fingerprint("y\nz")
    )


def test_combined_fingerprint_matches_concatenated_text(awkward):
    combined_df = prints.combine_fingerprints(
        prints.fingerprint_documents(awkward), by=[]
    )
    assert rows_of(combined_df) == [
        (reference_fingerprint("\n".join(row[1] or "" for row in EDGE_CASE_DOCS)),)
    ]


def test_jaccard_estimate_approximates_paragraph_overlap(spark):
    def make_text(start: int) -> str:
        return "\n".join(map(str, range(start, start + 90)))

    pairs_df = make_pairs_df(
        spark,
        *[(make_text(0), make_text(n)) for n in (0, 10, 30, 90)],
        ("", None),
        ("", "x"),
    )
    actual = rows_of(
        pairs_df.select(
            "n", prints.estimate_jaccard(fingerprint("a"), fingerprint("b"))
        )
    )
    assert [value for _, value in actual] == pytest.approx(
        [1, 0.8, 0.5, 0, 1, 0], abs=0.15
    )
