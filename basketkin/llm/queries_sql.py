"""Reference implementations of some `queries` in plain DuckDB SQL, using independent algorithms."""

from __future__ import annotations

import string


def _runs(pattern: str) -> str:
    lowercased = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"unnest(regexp_extract_all({lowercased}, '{pattern}'))"


_TERMS = _runs(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

BENCHMARK_SEARCH = f"""
    WITH uses AS (SELECT doc_id, {_TERMS} AS term FROM documents),
    asked AS (SELECT item_id, {_TERMS} AS term FROM (SELECT DISTINCT * FROM benchmark)),
    corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM uses),
    counts AS (
        SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
               count(*) OVER (PARTITION BY term) AS df
        FROM uses GROUP BY doc_id, term),
    gains AS (
        SELECT doc_id, term, 25 + 75 * n * n_documents // n_terms AS norm,
               floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
                   * (1000000000 * tf // (1000 * tf + 8 * norm)) AS gain
        FROM counts, corpus),
    scores AS (
        SELECT item_id, doc_id, sum(gain)::BIGINT AS score
        FROM asked JOIN gains USING (term) GROUP BY ALL)
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
           doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""

LETTER_RUNS = f"SELECT doc_id, {_runs('[A-Za-zÀ-ÿ]+')} AS word FROM documents"


def spelling_variants_sql(words_sql: str) -> str:
    """Build SQL that finds spelling variants in a `word` column via single-character deletions."""
    return f"""
    WITH RECURSIVE words AS MATERIALIZED (
        SELECT word, count(*) AS n FROM ({words_sql})
        WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
    gaps AS MATERIALIZED (
        SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
        FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
    near AS (
        SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
        WHERE a.word <> b.word
        UNION SELECT word, rest FROM gaps
        UNION SELECT rest, word FROM gaps),
    best AS (
        SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other,
               max(n) AS other_n
        FROM near JOIN words ON words.word = other GROUP BY near.word),
    judged AS MATERIALIZED (
        SELECT word, n, coalesce(n_near, 0) AS n_near, if(other_n >= 10 * n, other, NULL) AS form,
               if(other_n >= 10 * n, other_n, NULL) AS form_n
        FROM words LEFT JOIN best USING (word)),
    roots(word, root) AS (
        SELECT word, word FROM judged WHERE form IS NULL
        UNION ALL SELECT judged.word, root FROM judged JOIN roots ON form = roots.word)
    SELECT word, form, root, n, n_near, form_n FROM judged JOIN roots USING (word)"""


SPELLING_VARIANTS = spelling_variants_sql(LETTER_RUNS)
