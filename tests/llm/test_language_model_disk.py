from __future__ import annotations

import os
import time
from contextlib import suppress

import numpy as np

from basketkin.llm.language_model import score_texts, train_language_model
from tests.llm.support import documents
from tests.support import rows_of


def random_texts(num_texts: int, num_words: int) -> list[str]:
    """Generate synthetic texts of random words in which nearly every bigram is unique."""
    rng = np.random.default_rng(0)
    vocabulary = ["".join(word) for word in rng.choice(list("abcde"), (3000, 9))]
    return [" ".join(text) for text in rng.choice(vocabulary, (num_texts, num_words))]


def file_sizes(directories: list[str]) -> dict[str, int]:
    sizes = {}
    for parent, _, filenames in (
        entry for directory in directories for entry in os.walk(directory)
    ):
        for path in (os.path.join(parent, name) for name in filenames):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


def test_training_and_scoring_retain_under_twice_input_size_on_disk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "basketkin.sources.scratch.shared_root", lambda _: str(tmp_path)
    )
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    directories = [str(tmp_path), *block_manager.localDirsString()]
    texts = random_texts(100, 1000)
    existing_files = file_sizes(directories)
    max_bytes = 2 * sum(map(len, texts))

    def get_added_bytes() -> int:
        return sum(
            size
            for path, size in file_sizes(directories).items()
            if path not in existing_files
        )

    docs_df = documents(spark, enumerate(texts))
    assert len(rows_of(score_texts(docs_df, train_language_model(docs_df)))) == len(
        texts
    )
    # Spark deletes shuffle files in the background.
    deadline = time.monotonic() + 5
    while get_added_bytes() >= max_bytes and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_added_bytes() < max_bytes


def test_multi_pass_scoring_matches_single_pass_and_preserves_session_state(
    spark, monkeypatch
):
    rows = list(enumerate(random_texts(40, 60)))
    docs_df = documents(spark, [*rows, rows[0], (None, rows[1][1]), (None, None)])
    original_conf = spark.conf.getAll
    model = train_language_model(docs_df.filter("doc_id < 30"))
    monkeypatch.setattr("basketkin.llm.language_model._MODEL_CHUNK_BYTES", 2500)
    multi_pass_df = score_texts(docs_df, model)
    monkeypatch.setattr("basketkin.llm.language_model._MOST_WAVES", 1)
    single_pass_rows = rows_of(score_texts(docs_df, model))
    assert len(single_pass_rows) == 43 and rows_of(multi_pass_df) == single_pass_rows
    assert multi_pass_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert (
        not spark.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .count()
    )
