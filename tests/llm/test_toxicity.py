from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from basketkin.llm import toxicity
from basketkin.llm.kernels.convnet import ConvNet, NetworkSettings
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    random_prose,
    with_conflicting_columns,
)
from tests.support import rows_of, table

# Made-up insults used to generate toxic test data.
INSULTS = ("grobnik", "Snarfle", "zwurgel!", "zwurgine")
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    words = random_prose(40, seed).split()
    for _ in range(3 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def network(spark):
    docs = documents(
        spark,
        [*[(n, make_text(n, n % 4 == 0)) for n in range(10, 210)], *EDGE_CASE_DOCS],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(1, 210)] + [
        (12, 0),
        (13, None),
        (None, 1),
    ]
    return toxicity.train_classifier(
        with_conflicting_columns(docs),
        with_conflicting_columns(table(spark, labels, LABEL_SCHEMA)),
    )


def test_classifies_held_out_documents(network):
    scores = network.score(
        pa.array([make_text(n, n % 2 == 0) for n in range(1000, 1100)])
    )
    assert scores[::2].min() >= 0.7 > scores[1::2].max()


def test_drops_long_documents_with_toxic_suffix_and_keeps_clean_rows(spark, network):
    toxic_rows = [
        (doc_id, f"{random_prose(20_000)} {make_text(7, True)}", None, None)
        for doc_id in (1, None)
    ]
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_DOCS, *toxic_rows]))
    predictions = toxicity.classify_toxicity(
        docs, table(spark, [], LABEL_SCHEMA), network
    )
    assert [0 <= score <= 1 for (score,) in rows_of(predictions, "score")] == [
        True
    ] * docs.count()
    clean_docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    assert rows_of(toxicity.drop_toxic(docs, predictions)) == rows_of(clean_docs)


def test_learns_toxic_bigrams_of_benign_words():
    def make_example(seed: int) -> str:
        parts = [random_prose(20, 3 * seed + n) for n in range(3)]
        return ("{} you rot {} {}" if seed % 2 else "{} you {} rot {}").format(*parts)

    model = ConvNet(NetworkSettings(steps=200))
    seeds = range(200)
    model.fit(
        pa.table({"text": [*map(make_example, seeds)], "label": [n % 2 for n in seeds]})
    )
    scores = model.score(pa.array([*map(make_example, range(1000, 1040))]))
    assert scores[1::2].min() >= 0.7 > scores[::2].max()


def test_scores_are_batch_independent(network):
    texts = [make_text(1, True), "", "grobnik", make_text(2, False)]
    unbatched = [network.score(pa.array([text]))[0] for text in texts]
    assert network.score(pa.array(texts)) == pytest.approx(unbatched, abs=1e-6)


def test_rejects_no_rows_when_labels_have_one_class(spark, awkward, nothing):
    labels = table(spark, [(1, 1)], LABEL_SCHEMA)
    assert set(rows_of(toxicity.classify_toxicity(awkward, labels), "rejected")) == {
        (False,)
    }
    assert rows_of(toxicity.classify_toxicity(nothing, labels)) == []


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.405),
        "high": (0.855, 0.95),
        "plain": (0.1, 0.9),
        "rare": (0.1, 0.2),
    }
    rows = [
        (lang, score, label)
        for lang, class_scores in scores_by_lang.items()
        for label, score in [*enumerate(class_scores)] * (2 if lang == "rare" else 10)
    ]
    schema = "doc_id long, lang string, score double, toxic int"
    labelled_scores = table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    thresholds = toxicity.calibrate_thresholds(labelled_scores, labelled_scores)
    assert rows_of(thresholds) == [("high", 0.86), ("low", 0.4), ("plain", 0.7)]


def test_gradients_match_finite_differences():
    model = ConvNet(NetworkSettings(embedding_rate=0))
    rng = np.random.default_rng(0)
    features = rng.random((12, 3), np.float32)
    buckets = rng.integers(99, size=(12, 2))
    lengths = np.array([5, 7])
    labels = np.array([0, 1])

    def compute_loss() -> float:
        windows, bounds, _ = model._windows(model._embed(features, buckets), lengths)
        scores = model._probabilities(model._pool(windows, bounds)[0])
        return -np.log(np.abs(1 - labels - scores)).mean()

    gradient = model._learn_batch(features, buckets, lengths, labels)[0]
    initial_loss = compute_loss()
    model._filters += 0.01 * gradient
    assert compute_loss() - initial_loss == pytest.approx(
        0.01 * (gradient**2).sum(), rel=0.05
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    def record_class_sizes(model, sample):
        model.sizes = np.bincount(sample["label"])

    monkeypatch.setattr(
        toxicity, "ConvNet", type("Noting", (ConvNet,), {"fit": record_class_sizes})
    )
    docs = documents(spark, [(n, "x" * (10 if n % 2 else 1)) for n in range(100)])
    labels = table(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    model = toxicity.train_classifier(
        docs, labels, rows_per_label=20, bytes_per_label=125
    )
    assert model.sizes.tolist() == [20, 12]


def test_thresholds_are_calibrated_on_held_out_labels(spark, nothing, monkeypatch):
    doc_ids_by_step = {}

    def patch_step(step: str, return_value):
        def record_doc_ids(_, labels):
            doc_ids_by_step[step] = {doc_id for (doc_id,) in rows_of(labels, "doc_id")}
            return return_value

        monkeypatch.setattr(toxicity, step, record_doc_ids)

    patch_step("train_classifier", ConvNet(NetworkSettings()))
    patch_step(
        "calibrate_thresholds", table(spark, [], "lang string, threshold double")
    )
    toxicity.classify_toxicity(
        nothing, table(spark, [(n, n % 2) for n in range(500)], LABEL_SCHEMA)
    )
    train_ids, held_out_ids = doc_ids_by_step.values()
    assert (
        sorted([*train_ids, *held_out_ids]) == list(range(500))
        and 70 < len(held_out_ids) < 130
    )


def test_scores_match_reference_forward_pass(network):
    weight_by_hash = dict(zip(network._evident.tolist(), network._evidence.tolist()))

    def embed_text(text: str) -> list[list[float]]:
        rows, prev_hash = [], 1
        for word in re.findall(r"[^\W_]+", text.lower()):
            word_hash, stem_hash = xxh64_intdigest(word.encode()), xxh64_intdigest(
                word[:4].encode(), 1
            )
            features = [
                weight_by_hash.get(h, 0)
                for h in (word_hash, stem_hash, (word_hash + 3 * prev_hash) % 2**64)
            ]
            rows.append(
                [
                    *features,
                    *sum(
                        network._embeddings[h % 2**16] for h in (word_hash, stem_hash)
                    ),
                ]
            )
            prev_hash = word_hash
        return rows

    def score_text(text: str) -> float:
        rows = [[0] * 9] * 3 + embed_text(text) + [[0] * 9] * 2
        log_odds = float(network._bias[0])
        for filter_index, width in enumerate([1] * 6 + [2] * 6 + [3] * 6):
            weights = network._filters[filter_index][: 9 * width]
            activations = (
                weights @ np.ravel(rows[i : i + width]) for i in range(len(rows) - 2)
            )
            for rank, value in enumerate(sorted(activations, reverse=True)[:3]):
                rectified = max(value + network._offsets[filter_index], 0)
                log_odds += network._weights[rank, filter_index] * rectified
        return 1 / (1 + np.exp(-log_odds))

    texts = [
        "",
        "Grobnik!",
        *(make_text(seed, seed % 2 == 0) for seed in range(2000, 2006)),
    ]
    assert network.score(pa.array(texts)) == pytest.approx(
        list(map(score_text, texts)), rel=1e-4
    )
