from __future__ import annotations

import tracemalloc
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from basketkin.llm.kernels.context_counts import ContextOdds, sum_by_key, read_counts
from basketkin.llm.kernels.context_mixing import (
    HuffmanCode,
    ByteStream,
    Predictor,
    code_lengths,
    windows,
)
from basketkin.llm.language_model import (
    MixingSettings,
    score_texts,
    train_language_model,
)
from tests.llm import naive
from tests.llm.support import EDGE_CASE_DOCS, documents, sort_rows, random_prose
from tests.support import rows_of

SENTENCE = "the quick brown fox jumps over the lazy dog"


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"{random_prose(200, seed)} {SENTENCE}" for seed in range(100, 160)]
    return train_language_model(documents(spark, enumerate(texts)))


def collect_context_counts(model) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(*read_counts(model.contexts.toArrow()))


@cache
def odds_of(model) -> ContextOdds:
    return ContextOdds(*collect_context_counts(model), model.code)


def compute_code_lengths(model, stream: ByteStream, **overrides) -> np.ndarray:
    settings = replace(model.settings, **overrides)
    log_odds = odds_of(model).look_up(np.unique(stream.keys(settings.predictors)))
    adaptation_args = settings.update_bytes, settings.learning_rate
    return code_lengths(
        stream, model.code, settings.predictors, log_odds, *adaptation_args
    )


def random_letters(alphabet: str, size: int, seed: int) -> str:
    """Generate a synthetic string of `size` random characters from `alphabet`."""
    return "".join(np.random.default_rng(seed).choice(list(alphabet), size))


def make_byte_stream(*texts: str) -> ByteStream:
    return ByteStream.of(pa.array(texts))


def test_unigram_scores_match_reference_for_broadcast_and_joined_counts(awkward):
    trained_model = train_language_model(awkward.filter("doc_id BETWEEN 1 AND 3"))
    expected = naive.unigram_scores(
        [row[1] for row in EDGE_CASE_DOCS[:5]], [row[1] for row in EDGE_CASE_DOCS]
    )
    expected = sort_rows(
        (row[0], *metrics) for row, metrics in zip(EDGE_CASE_DOCS, expected)
    )
    actual = rows_of(score_texts(awkward, trained_model, common_tokens=20))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    assert all(-np.inf < row[4] < 0 < row[6] for row in actual)


def test_untrained_model_scores_eight_bits_per_byte(spark, nothing):
    untrained_model = train_language_model(nothing)
    scores_df = score_texts(documents(spark, [(1, "ab  c")]), untrained_model)
    assert rows_of(scores_df.drop("score")) == [(1, 3, 0, 0.0, 5, pytest.approx(8))]
    assert rows_of(score_texts(nothing, untrained_model)) == []


def test_in_distribution_text_and_word_order_need_fewer_bits(model):
    text = random_prose(300, 1)
    reordered = " ".join(SENTENCE.split()[::-1])
    stream = make_byte_stream(text, text[::-1], SENTENCE, reordered)
    text_bpb, reversed_bpb, sentence_bpb, reordered_bpb = compute_code_lengths(
        model, stream
    ) / np.diff(stream.bounds)
    assert (
        text_bpb < 2.2
        and reversed_bpb > 2 * text_bpb
        and sentence_bpb < reordered_bpb / 2
    )


def test_next_byte_probabilities_sum_to_one(model):
    stream = make_byte_stream(random_prose(80, 1))

    def compute_bits(data: np.ndarray) -> float:
        bounds = np.minimum(stream.bounds, len(data)), np.minimum(
            stream.word_bounds, len(data)
        )
        positions = stream.words[: len(data)], stream.depths[: len(data)]
        return compute_code_lengths(model, ByteStream(data, *bounds, *positions))[0]

    prefix = stream.data[:-1]
    costs = np.array(
        [compute_bits(np.append(prefix, np.uint8(byte))) for byte in range(256)]
    )
    assert (2 ** (compute_bits(prefix) - costs)).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_and_refiner_each_adapt_to_out_of_distribution_text(model):
    stream = make_byte_stream(random_prose(2000, 1)[::-1])
    static_bits = compute_code_lengths(model, stream, update_bytes=len(stream.data))
    assert (
        compute_code_lengths(model, stream)
        < compute_code_lengths(model, stream, learning_rate=0)
        < static_bits
    )


def test_mixer_adapts_to_out_of_distribution_passage_late_in_long_text(model):
    prefix = random_prose(8000, 1)
    reversed_passage = random_prose(100, 2)[::-1]
    assert len(prefix) > 16_384 and len(reversed_passage) > model.settings.update_bytes
    texts = (" ".join([prefix, *[reversed_passage] * repeats]) for repeats in range(3))
    first_bits, second_bits = np.diff(
        compute_code_lengths(model, make_byte_stream(*texts))
    )
    assert second_bits < 0.9 * first_bits


def test_prediction_uses_five_bytes_of_context(spark):
    trained_model = train_language_model(
        documents(spark, enumerate(["p a bc", "q a bd"] * 20))
    )
    seen_bits, unseen_bits = compute_code_lengths(
        trained_model, make_byte_stream("p a bc", "q a bc")
    )
    assert seen_bits + 1 < unseen_bits


def test_scores_are_independent_of_batching_and_partitioning(spark, model):
    texts = [random_prose(300, 1), "", random_prose(5, 2)]
    unbatched_bits = [
        compute_code_lengths(model, make_byte_stream(text))[0] for text in texts
    ]
    assert (
        compute_code_lengths(model, make_byte_stream(*texts)).tolist() == unbatched_bits
    )
    docs_df = documents(spark, enumerate(texts))
    single_partition, multi_partition = (
        collect_context_counts(train_language_model(docs_df.repartition(n)))
        for n in (1, 3)
    )
    assert single_partition[1].any() and all(
        map(np.array_equal, single_partition, multi_partition)
    )


def test_context_counts_do_not_collide_and_unseen_contexts_have_even_odds(spark):
    texts = [random_letters("abcdefghijklm", 20_000, seed) for seed in range(10)]
    # Each scored text fits in one update block, so its cost reflects the counts without adaptation.
    settings = MixingSettings(
        (Predictor("byte", 4, (1, 1, 1, 1)),), update_bytes=10_000
    )
    trained_model = train_language_model(documents(spark, enumerate(texts)), settings)
    padded = ["\n" * 4 + text + "\n" for text in texts]
    expected = Counter(text[i : i + 5] for text in padded for i in range(len(text) - 4))
    assert sorted(collect_context_counts(trained_model)[1].tolist()) == sorted(
        expected.values()
    )

    unseen_texts = ["z", "z" + random_letters("nopqrstuvwxyz", 5_000, 0)]
    scores_df = score_texts(documents(spark, enumerate(unseen_texts)), trained_model)
    (_, short_bits), (_, long_bits) = rows_of(
        scores_df.selectExpr("doc_id", "n_bytes * bits_per_byte bits")
    )
    assert long_bits - short_bits == pytest.approx(8 * 5_000, rel=1e-6)


def test_bucket_count_scales_without_changing_scores(spark, monkeypatch):
    texts = [random_prose(200, seed) for seed in range(40)]
    docs_df = documents(spark, enumerate(texts))
    baseline_model = train_language_model(docs_df.filter("doc_id < 12"))
    monkeypatch.setattr("basketkin.llm.language_model._MODEL_CHUNK_BYTES", 800)
    chunked_model = train_language_model(docs_df.filter("doc_id < 12"))
    actual = rows_of(
        score_texts(docs_df, chunked_model).selectExpr(
            "doc_id", "n_bytes * bits_per_byte bits"
        )
    )
    assert chunked_model.buckets > baseline_model.buckets
    assert [bits for _, bits in actual] == pytest.approx(
        compute_code_lengths(baseline_model, make_byte_stream(*texts)), 1e-12
    )


def test_relay_stages_and_windowing_preserve_counts_and_scores(spark, monkeypatch):
    texts = [
        random_prose(1500, 0),
        "",
        "a " + random_letters("abc", 3000, 0) + " b",
        random_prose(30, 1),
        random_prose(9, 2),
    ]
    docs_df = documents(spark, enumerate(texts))
    baseline_model = train_language_model(docs_df)
    monkeypatch.setattr("basketkin.llm.language_model._MODEL_CHUNK_BYTES", 1000)
    relayed_model = train_language_model(docs_df, MixingSettings(fan_out=3))
    assert relayed_model.buckets > 9 and all(
        map(
            np.array_equal,
            collect_context_counts(baseline_model),
            collect_context_counts(relayed_model),
        )
    )
    scores_df = score_texts(docs_df, relayed_model).selectExpr(
        "doc_id", "n_bytes", "n_bytes * bits_per_byte b"
    )
    (_, sizes, bits), stream = zip(*rows_of(scores_df)), make_byte_stream(*texts)
    assert list(sizes) == np.diff(stream.bounds).tolist()
    assert bits == pytest.approx(compute_code_lengths(baseline_model, stream), 1e-12)


@pytest.mark.parametrize("window_bytes", [1, 2, 7, 64])
def test_windowed_context_keys_match_full_text(window_bytes):
    text = f"  {random_prose(40, 1)} \t {random_letters('abc', 200, 0)} a B c\n"
    predictors = (*MixingSettings().predictors, Predictor("word", 6, (0, 0, 0, 0)))
    text_windows = windows(
        pa.array([text]), predictors, 4 * window_bytes, block_bytes=1
    )
    keys = np.hstack([stream.keys(predictors) for _, stream in text_windows])
    assert np.array_equal(keys, make_byte_stream(text).keys(predictors))


@pytest.mark.parametrize("unit", ["ten bytes ", "onelongone"])
def test_windowing_bounds_peak_memory_for_long_text(unit):
    texts = pa.array([unit * 1_000_000])
    predictors = MixingSettings().predictors
    tracemalloc.start()
    text_windows = windows(texts, predictors, 1 << 20, block_bytes=256)
    size = sum(stream.keys(predictors).shape[1] for _, stream in text_windows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size >= 10_000_000 and peak < 6 * size


def test_frequent_bytes_get_shortest_huffman_codes():
    stream = make_byte_stream("ab" * 1000)
    lengths = HuffmanCode(
        np.bincount(stream.pairs(), minlength=1 << 16)
    ).lengths.reshape(256, 256)
    assert lengths[ord("a"), ord("b")] == 1 and ((0.5**lengths).sum(axis=1) == 1).all()


def test_scores_match_bitwise_reference_coder(spark):
    train_texts = [random_prose(300, seed) for seed in range(4)]
    text = f"{random_prose(150, 9)} Unseen WORDS"
    trained_model = train_language_model(documents(spark, enumerate(train_texts)))
    code = trained_model.code

    def get_code_path(prev_byte: int, byte: int) -> list[int]:
        start = code.starts[256 * prev_byte + byte]
        length = code.lengths[256 * prev_byte + byte]
        return code.outcomes[start : start + length].tolist()

    weights = [predictor.weights for predictor in trained_model.settings.predictors]
    actual = rows_of(score_texts(documents(spark, [(1, text)]), trained_model), "score")
    assert actual == [
        (
            pytest.approx(
                naive.mixture_score(train_texts, text, get_code_path, weights), rel=1e-4
            ),
        )
    ]
