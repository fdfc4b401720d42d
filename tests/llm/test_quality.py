from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from basketkin.llm import quality
from basketkin.llm.kernels.crf import CrfSettings, LineCrf, forward_backward, log_loss
from basketkin.llm.kernels.lines import extract_line_features
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import rows_of, table

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic word corruptions used to generate low-quality text.
WORD_CORRUPTIONS = (
    "{}###".format,
    "{} |".format,
    "{0} {0} {0}".format,
    lambda word: f"{word.upper()}!!",
)


def line(seed: int, is_good: bool) -> str:
    words = random_prose(random.Random(seed).randint(8, 30), seed).split()
    return " ".join(
        words if is_good else map(WORD_CORRUPTIONS[seed % len(WORD_CORRUPTIONS)], words)
    )


def make_text(seed: int, is_good: bool) -> str:
    return "\n".join(line(101 * seed + 4 * n, is_good) for n in range(1 + seed % 7))


@pytest.fixture(scope="module")
def field(spark):
    docs = documents(
        spark,
        [*[(n, make_text(n, n % 3 > 0)) for n in range(10, 250)], *EDGE_CASE_DOCS],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(1, 250)] + [
        (13, 0),
        (12, None),
        (None, 0),
    ]
    labels = with_conflicting_columns(table(spark, labels, LABEL_SCHEMA))
    return quality.train_quality_model(with_conflicting_columns(docs), labels)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    chain_offsets = np.array([0, 1, 8, 10, 15])
    scores = rng.normal(0, 3, 15)
    transitions = rng.normal(0, 2, (2, 2))
    expected, expected_log_z = np.zeros((2, 2, 15)), 0
    for start, end in pairwise(chain_offsets):
        for labels in product((0, 1), repeat=end - start):
            label_pairs = list(pairwise(labels))
            weight = np.exp(
                scores[start:end] @ labels
                + sum(transitions[pair] for pair in label_pairs)
            )
            expected[:, labels[0], start] += weight / 2
            for position, label_pair in enumerate(label_pairs, start + 1):
                expected[*label_pair, position] += weight
        expected_log_z += np.log(expected[..., start].sum())
    pair_marginals, log_z = forward_backward(scores, transitions, chain_offsets)
    np.testing.assert_allclose(pair_marginals, expected / expected.sum(axis=(0, 1)))
    assert log_z == pytest.approx(expected_log_z)


def test_gradient_matches_finite_differences():
    features, _ = extract_line_features(
        pa.array([make_text(3, True), "", make_text(5, False)])
    )
    rng = np.random.default_rng(0)
    n_params = len(LineCrf().parameters)
    params = rng.normal(0, 0.1, n_params)
    labels = rng.integers(2, size=len(features.levels))
    for step in rng.normal(0, 1e-6, (5, n_params)):
        (loss_plus, _), (loss_minus, _) = (
            log_loss(params + s, features, labels) for s in (step, -step)
        )
        slope = log_loss(params, features, labels)[1] @ step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(slope, rel=1e-5)


def test_classifies_held_out_documents(spark, field):
    docs = documents(spark, [(n, make_text(n, n < 1050)) for n in range(1000, 1100)])
    scores = [
        score
        for _, score in rows_of(quality.score_quality(docs, field), "doc_id", "score")
    ]
    assert min(scores[:50]) >= 0.5 > max(scores[50:])


def test_mixed_document_gets_line_labels_and_length_weighted_score(spark, field):
    expected_labels = [True] * 4 + [False] * 3 + [True] * 5 + [False] * 2
    lines = [line(5000 + i, is_good) for i, is_good in enumerate(expected_labels)]
    text = "\n".join(lines)
    weights = [len(line_text) + 1 for line_text in lines]
    docs = documents(spark, [(1, text)])
    _, line_numbers, starts, ends, probabilities, is_good = zip(
        *rows_of(quality.label_lines(docs, field))
    )
    assert list(is_good) == expected_labels and line_numbers == tuple(range(1, 15))
    assert [text[start:end] for start, end in zip(starts, ends)] == lines
    expected = (1, pytest.approx(np.average(probabilities, weights=weights)), 14, 5)
    assert rows_of(quality.score_quality(docs, field)) == [expected]


def test_ambiguous_line_takes_label_of_adjacent_lines(field):
    texts = [
        f"{line(1, is_good)}\nan er er\n{line(2, is_good)}" for is_good in (True, False)
    ]
    good_context_prob, bad_context_prob = field.marginals(
        extract_line_features(pa.array(texts))[0]
    )[[1, 4]]
    assert good_context_prob > 0.5 > bad_context_prob


def test_learns_line_quality_from_lexical_features_alone():
    def make_features(seeds: range):
        phrases = ("click subscribe", "quiet riverside")
        return extract_line_features(
            pa.array([f"{line(n, True)} {phrases[n % 2]}" for n in seeds])
        )[0]

    crf = LineCrf()
    crf.fit(make_features(range(400)), np.arange(400) % 2, CrfSettings())
    assert (
        crf.marginals(make_features(range(400, 500))).round() == np.arange(100) % 2
    ).mean() > 0.95


def test_marginals_are_batch_independent_and_stable_on_long_documents(field):
    texts = [
        make_text(1, True),
        "",
        f"{line(1, True)}\n" * 50_000 + line(2, False),
        "x",
    ]
    unbatched = np.concatenate(
        [field.marginals(extract_line_features(pa.array([text]))[0]) for text in texts]
    )
    batched = field.marginals(extract_line_features(pa.array(texts))[0])
    assert (
        np.array_equal(unbatched, batched) and ((0 <= batched) & (batched <= 1)).all()
    )


def test_scores_every_edge_case_row(awkward, nothing, field):
    actual = rows_of(
        quality.score_quality(awkward, field), "doc_id", "n_lines", "score"
    )
    line_counts = sort_rows(
        (row[0], (row[1] or "").count("\n") + 1) for row in EDGE_CASE_DOCS
    )
    assert [row[:2] for row in actual] == line_counts and all(
        0 <= row[2] <= 1 for row in actual
    )
    assert len({score for doc_id, _, score in actual if doc_id in (2, 3)}) == 1
    assert quality.label_lines(awkward, field).count() == sum(
        n_lines for _, n_lines in line_counts
    )
    assert rows_of(quality.score_quality(nothing, field)) == []


def test_score_is_one_half_without_training_labels(spark, awkward):
    untrained = quality.train_quality_model(awkward, table(spark, [], LABEL_SCHEMA))
    assert set(rows_of(quality.score_quality(awkward, untrained), "score")) == {(0.5,)}


@pytest.mark.parametrize("max_rows, max_bytes, size", [(20, 1000, 20), (20, 125, 12)])
def test_training_sample_respects_row_and_byte_limits(
    spark, monkeypatch, max_rows, max_bytes, size
):
    sample_sizes = []
    monkeypatch.setattr(
        LineCrf, "fit", lambda _, features, labels, __: sample_sizes.append(len(labels))
    )
    docs = documents(spark, [(n, "x" * 10) for n in range(100)])
    labels = table(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    quality.train_quality_model(docs, labels, max_rows, max_bytes)
    assert sample_sizes == [size]
