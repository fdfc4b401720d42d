"""Test the text jobs and corpus pipeline on the sample tables against reference implementations."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle, islice

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from basketkin import materialize
from basketkin.llm import queries, queries_sql
from tests.llm import naive
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, connect, rows_of

JOBS = (
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.bpe_round_trip,
    queries.source_mix,
    queries.secret_findings,
    queries.toxicity_scores,
    queries.page_texts,
    queries.near_duplicate_groups,
    queries.embedding_neighbours,
    queries.section_token_counts,
    queries.quality_scores,
)


@pytest.fixture(scope="module")
def rows_from(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            job: pool.submit(lambda f: f(spark, folder).collect(), job) for job in JOBS
        }
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def column(folder):
    def read_column_by_id(table_name: str, column_name: str) -> dict:
        arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
        return dict(
            zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
        )

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(column):
    return {doc_id: text or "" for doc_id, text in column("documents", "text").items()}


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def hash_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_language_model_scores(rows_from, texts):
    rows = rows_from(queries.language_model_scores)
    train_texts = [text for doc_id, text in texts.items() if hash_fold(doc_id, 7) != 2]
    expected = naive.unigram_scores(train_texts, [texts[row.doc_id] for row in rows])
    np.testing.assert_allclose(
        [(r.n_tokens, r.n_known, r.base_score) for r in rows], expected
    )
    assert {r.doc_id: r.held_out for r in rows} == {
        doc_id: hash_fold(doc_id, 7) == 2 for doc_id in texts
    }
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5


def test_bpe_round_trip_and_section_counts(rows_from, texts, tokenizer):
    ids = {
        doc_id: np.array(tokenizer.encode(text).ids, "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (k, len(ids[k]), digest(ids[k].tobytes()), digest(texts[k].encode()))
        for k in ids
    ]
    assert sorted(rows_from(queries.bpe_round_trip)) == sorted(expected)
    token_counts = Counter()
    for row in rows_from(queries.section_token_counts):
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_source_mix(rows_from, texts, column):
    rows = rows_from(queries.source_mix)
    sizes = Counter()
    sampled_words = Counter()
    for doc_id, source in column("documents", "source").items():
        sizes[source] += len(naive.words(texts[doc_id]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = list(islice(cycle((5, 2, 1)), len(sizes)))
    limits = [2 * sizes[s] for s in sources]
    targets = dict(
        zip(sources, naive.capped_shares(1.5 * sizes.total(), weights, limits))
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 2 * row.size == 2 * len(naive.words(texts[row.doc_id]))
        sampled_words[row.source] += row.taken
    assert len(rows) == len(texts) and sampled_words == pytest.approx(targets, abs=0.51)


def test_secret_findings(rows_from, texts):
    def build_expected_row(doc_id: int) -> tuple:
        spans = naive.find_secrets(texts[doc_id], whole_match=True)
        counts = Counter(span[0] for span in spans)
        serialized = ",".join("%s:%d:%d" % s for s in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest(serialized.encode()),
            serialized,
        )

    assert sorted(rows_from(queries.secret_findings)) == sorted(
        map(build_expected_row, texts)
    )


def test_toxicity_f1_on_held_out_labels(rows_from, texts, column):
    rows = rows_from(queries.toxicity_scores)
    labels = column("labels", "toxic")
    assert {r.doc_id: r.held_out for r in rows} == {
        doc_id: hash_fold(doc_id, 3) == 1 for doc_id in texts
    }
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.85
    )


def test_page_texts_extracts_article_content(rows_from, column):
    def extract_article(page: str | None) -> str:
        inner_html = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        blocks = re.split("</?(?:h1|p|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in column("pages", "html").items()
    }
    assert {row.page_id: row.text for row in rows_from(queries.page_texts)} == expected


def test_near_duplicate_groups(rows_from, texts):
    hashes = {doc_id: naive.simhash(text) for doc_id, text in texts.items()}
    expected = [
        (k, f"{hashes[k]:016x}", group_id)
        for k, group_id in naive.hamming_groups(hashes, 4).items()
    ]
    assert sorted(
        row[:3] for row in rows_from(queries.near_duplicate_groups)
    ) == sorted(expected)


def test_embedding_neighbours(rows_from, column):
    vectors = {
        vec_id: vector
        for vec_id, vector in column("embeddings", "embedding").items()
        if vector
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = {
        (query, vec_id)
        for query in query_ids
        for vec_id, _ in naive.top_products(vectors, query, 20)
    }
    actual = {
        (row.query_id, row.vec_id) for row in rows_from(queries.embedding_neighbours)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("name", ["benchmark_search", "spelling_variants"])
def test_job_matches_reference_sql(spark, folder, name):
    actual = getattr(queries, name)(spark, folder).toArrow()
    assert_matches_sql(actual, connect(folder), getattr(queries_sql, name.upper()))


def test_quality_f1_on_held_out_labels(rows_from, texts, column):
    rows = rows_from(queries.quality_scores)
    labels = column("labels", "quality")
    assert {r.doc_id: r.held_out for r in rows} == {
        doc_id: hash_fold(doc_id, 3) == 1 for doc_id in texts
    }
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[0, 0] / (2 * confusion[0, 0] + confusion[1, 0] + confusion[0, 1])
        >= 0.9
    )


def test_pipeline_output_is_filtered_deduplicated_and_redacted(
    rows_from, texts, column, tokenizer
):
    rows = rows_from(corpus_pipeline.run)
    labels = column("labels", "toxic")
    decoded = {
        row.doc_id: tokenizer.decode(row.ids, skip_special_tokens=False) for row in rows
    }
    assert (
        max(Counter(row.doc_id for row in rows).values()) == 2
        and len(decoded) > len(texts) / 2
    )
    assert sum(labels.get(doc_id) == 1 for doc_id in decoded) <= 0.1 * list(
        labels.values()
    ).count(1)
    groups = naive.hamming_groups(
        {doc_id: naive.simhash(texts[doc_id]) for doc_id in decoded}, 4
    )
    assert len(set(groups.values())) == len(decoded)
    for doc_id, text in decoded.items():
        assert not naive.find_secrets(text) and (text == texts[doc_id]) != bool(
            naive.find_secrets(texts[doc_id])
        )


def stage_results(spark, folder, docs) -> list[list[tuple]]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        results.append(rows_of(docs))
    return results


def test_every_stage_handles_empty_input(spark, folder, nothing):
    assert stage_results(spark, folder, nothing) == [[]] * len(corpus_pipeline.STAGES)


def test_every_stage_handles_edge_case_rows(spark, folder, tokenizer):
    def build_rows(*records: tuple) -> list[tuple]:
        return rows_of(with_conflicting_columns(documents(spark, records)))

    # This is a fake password for testing.
    secret_row, masked_row = (
        (None, f"password={value}", None, "c") for value in ("qwerty", "[REDACTED]")
    )
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_DOCS, secret_row]))
    filtered, deduped, redacted, mixed, encoded = stage_results(spark, folder, docs)
    unique = [EDGE_CASE_DOCS[i] for i in (0, 2, 3, 6, 7, 8)]
    assert (filtered, deduped, redacted) == (
        rows_of(docs),
        build_rows(*unique, secret_row),
        build_rows(*unique, masked_row),
    )
    row_counts = Counter(mixed)
    assert [row_counts[row] for row in redacted if row[3] != "a"] == [2, 2, 2, 2, 0]
    assert set(row_counts) <= set(redacted) and all(
        row_counts[row] in (1, 2) for row in redacted if row[1]
    )
    expected = sort_rows((row[0], tokenizer.encode(row[1]).ids) for row in mixed)
    assert sort_rows((row[0], row[-1]) for row in encoded) == expected
    blank_docs = documents(spark, [(None, None), (1, "")])
    assert (
        rows_of(corpus_pipeline.encode_tokens(spark, blank_docs, folder), "ids")
        == [([],)] * 2
    )
