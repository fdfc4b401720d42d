from __future__ import annotations

import hashlib
import time
from itertools import product

from pyspark.sql import functions as F

from basketkin.llm.queries import secret_findings
from basketkin.llm.secret_scan import BASE_RULES, Rule, redact_secrets, scan_secrets
from tests.llm import naive
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import rows_of, table

# All credentials in this file are fake test values.
HEX = "0123456789abcdef01234567"
SECRET_SAMPLES = [
    f"é😀 PassWord = '{HEX}' and AKIA{'Z9' * 8}",
    f"token=short AKIA{'Z' * 15} {HEX[1:]} ſecret=abcdefgh",
    'token=token=abc "api_key": "a/b+c.d-e" apikey:123456',
    f"{random_prose(20_000)} secret: at-the-very-end",
]
WEB_TOKEN = "eyJmade-up_1.eyJmade-up_2.signature-3"
VERSION_SCHEMA = "path string, revision long, text string"


def test_findings_match_reference_implementation(spark, nothing):
    rows = [
        *EDGE_CASE_DOCS,
        *[(7, text) for text in SECRET_SAMPLES],
        (None, SECRET_SAMPLES[0]),
    ]
    findings = scan_secrets(
        with_conflicting_columns(documents(spark, rows)), BASE_RULES
    )
    expected = sort_rows((row[0], naive.find_secrets(row[1])) for row in rows)
    assert rows_of(findings, "doc_id", "findings") == expected
    assert rows_of(scan_secrets(nothing)) == []


def test_report_spans_whole_assignment_and_checks_length_of_value_only(spark, tmp_path):
    docs = documents(spark, [(1, f'é Token = "{HEX}"'), (2, "password=short")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(secret_findings(spark, str(tmp_path))) == [
        (
            doc_id,
            n_matches,
            0,
            n_matches,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, n_matches, spans in [(1, 1, "assign:2:35,hex:11:35"), (2, 0, "")]
    ]


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    cache_path = str(tmp_path / "ledger")
    word_rule = Rule("word", "open sesame")

    def scan(rows: list[tuple], *rules: Rule) -> tuple[list, list]:
        findings = scan_secrets(
            table(spark, rows, VERSION_SCHEMA), rules, cache_path, ["path", "revision"]
        )
        cached = spark.read.parquet(cache_path).select("blob", F.explode("rules"))
        return rows_of(findings, "path", "revision", "findings.kind"), rows_of(cached)

    history = [("a", 1, HEX), ("copy", 1, HEX), ("a", 2, "open sesame")]
    findings, first_cache = scan(history, *BASE_RULES)
    assert (
        findings == [("a", 1, ["hex"]), ("a", 2, []), ("copy", 1, ["hex"])]
        and len(first_cache) == 2 * 3
    )

    findings, second_cache = scan(
        [*history, ("a", 3, HEX), ("b", 1, "new")], *BASE_RULES, word_rule
    )
    assert findings[1:3] == [("a", 2, ["word"]), ("a", 3, ["hex"])]
    assert len(second_cache) == len(set(second_cache)) == 3 * 4

    updated_rule = Rule("word", "open barley")
    findings, third_cache = scan(history[2:], *BASE_RULES, updated_rule)
    assert findings == [("a", 2, [])]
    assert set(third_cache) - set(second_cache) == {
        (hashlib.sha256(b"open sesame").digest(), updated_rule.version)
    }


def test_redaction_merges_overlaps_and_preserves_clean_rows(spark):
    redacted_by_input = {
        SECRET_SAMPLES[0]: "é😀 PassWord = '#' and #",
        f"{HEX} see ftp://user:made-up@host.example": "# see ftp://user:#@host.example",
        f"Bearer {'x' * 20}": "Bearer #",
    }
    input_df, expected_df = (
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_DOCS, *product((1, None), texts)])
        )
        for texts in (redacted_by_input, redacted_by_input.values())
    )
    assert rows_of(
        redact_secrets(input_df, scan_secrets(input_df), mask="#")
    ) == rows_of(expected_df)


def test_extended_rules_detect_secrets_and_ignore_near_misses(spark):
    def make_pem_block(label: str, body: str) -> str:
        return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"

    encrypted_body = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,XYZ\n\nTUFERSBVUA=="
    cases = [
        (
            "private_key",
            "",
            make_pem_block("PRIVATE KEY", "TUFERSBVUA=="),
            make_pem_block("PUBLIC KEY", "X"),
        ),
        (
            "private_key",
            "",
            make_pem_block("RSA PRIVATE KEY", encrypted_body),
            "-----BEGIN PRIVATE KEY----- no",
        ),
        (
            "private_key",
            "",
            make_pem_block("PGP PRIVATE KEY BLOCK", "TUFERSBVUA=="),
            "",
        ),
        ("web_token", "", WEB_TOKEN, f" x{WEB_TOKEN}"),
        ("web_token", "é(", WEB_TOKEN, ") eyJmade-up_1.eyJmade-up_2"),
        (
            "url_password",
            "db://me:",
            "made-up",
            "@host.example http://host.example:80/a@b",
        ),
        ("bearer", "Bearer ", "made-up" * 3, " Bearer of news"),
    ]
    docs = documents(
        spark, [(doc_id, "".join(case[1:])) for doc_id, case in enumerate(cases)]
    )
    assert [
        findings for _, findings in rows_of(scan_secrets(docs), "doc_id", "findings")
    ] == [
        [(kind, len(prefix), len(prefix + secret))] for kind, prefix, secret, _ in cases
    ]


def test_large_texts_with_many_full_and_partial_matches_finish_within_time_limit(spark):
    def make_docs(digest: str, token: str):
        log = (
            f"commit {digest} é {'is a change that was made up for the test ' * 2}\n"
            * 100_000
        )
        return documents(spark, [(1, log), (2, f"{'eyJ-' * 500_000} {token}")])

    input_df = make_docs(HEX, WEB_TOKEN)
    start_time = time.monotonic()
    actual = rows_of(
        redact_secrets(input_df, scan_secrets(input_df), mask="#").selectExpr(
            "md5(text)"
        )
    )
    assert time.monotonic() - start_time < 60
    assert actual == rows_of(make_docs("#", "#").selectExpr("md5(text)"))
