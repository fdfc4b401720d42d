from __future__ import annotations

from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from basketkin.llm.kernels.context_counts import ContextOdds
from basketkin.llm.kernels.context_mixing import (
    HuffmanCode,
    ByteStream,
    Predictor,
    windows,
)
from basketkin.llm.kernels.context_scheme import ContextScheme
from basketkin.llm.kernels.context_tallies import (
    ContextCounts,
    build_responses,
    read_responses,
)
from basketkin.llm.kernels.text import concat_ranges, split_words
from basketkin.llm.kernels.word_paths import SplitDepths
from tests.llm.support import random_prose

ORDERS = {"byte": (0, 1, 5, 7, 9), "word": (1, 2, 4)}
PREDICTORS = [
    Predictor(unit, order, (0, 0, 0, 0)) for unit in ORDERS for order in ORDERS[unit]
]
MESSAGE_COLUMNS = ["bucket", "keys", "roots", "sizes", "paths", "counts", "path_counts"]
# Synthetic data: words with long common prefixes, control bytes, and empty or very short texts.
EDGE_CASE_TEXTS = [
    "",
    "a",
    "z" * 90,
    f"{'z' * 39}y {'z' * 40}y {'z' * 41}",
    "\x00\x01 größer 日本語 \x7f",
    "",
]


def table(rows: list[tuple], columns: list[str]) -> pa.Table:
    return pa.table(dict(zip(columns, map(list, zip(*rows)))))


@pytest.mark.parametrize("crowded", [0.5, 8, 1e9])
@pytest.mark.parametrize("window_bytes", [13, 100_000])
def test_path_counts_and_odds_match_per_byte_keys(window_bytes, crowded):
    train_texts = pa.array(
        [random_prose(120, 1).lower(), *EDGE_CASE_TEXTS, random_prose(60, 1).lower()]
    )
    full_stream, (words, _) = ByteStream.of(train_texts), split_words(train_texts)
    code = HuffmanCode(np.bincount(full_stream.pairs(), minlength=1 << 16))
    tokens = pa.concat_arrays([words, pa.array([""] * len(train_texts))])
    token_counts = pa.table(tokens.value_counts().flatten(), ["token", "count"])
    scheme = ContextScheme(
        code, PREDICTORS, SplitDepths(token_counts, len(tokens), crowded)
    )

    def split_into_windows(texts: pa.Array) -> list[ByteStream]:
        return [stream for _, stream in windows(texts, PREDICTORS, 4 * window_bytes, 1)]

    messages = [
        msg
        for stream in split_into_windows(train_texts)
        for msg in scheme.count(stream).parcels(3, 1)
    ]
    counts = ContextCounts.read(table(messages, MESSAGE_COLUMNS)).merged()
    expected = np.unique(full_stream.keys(PREDICTORS), return_counts=True)
    assert all(map(np.array_equal, astuple(scheme.spell_out(counts)), expected))

    pages = table(counts.pages(1000), MESSAGE_COLUMNS[1:])
    odds = ContextOdds(*expected, code)
    for stream in split_into_windows(
        pa.array(
            [
                random_prose(30, 1),
                *EDGE_CASE_TEXTS,
                random_prose(20, 2),
                "zzzq " * 3 + "q" * 30,
            ]
        )
    ):
        responses = build_responses(
            table(scheme.count(stream).requests(3, 1), MESSAGE_COLUMNS), pages, code
        )
        bucket_odds = [(bucket, *response) for bucket, response in enumerate(responses)]
        bucket_odds = read_responses(
            table(bucket_odds, ["bucket", "log_odds", "path_odds"])
        )
        log_odds, slots = scheme.locate(stream, *bucket_odds)
        for starts, keys in zip(slots, stream.keys(PREDICTORS), strict=True):
            actual = log_odds[concat_ranges(starts, code.lengths[stream.pairs()])]
            assert np.array_equal(actual, odds.look_up(keys))
