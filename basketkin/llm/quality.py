"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

The CRF models each line together with its neighbours. It is trained on a bounded sample of labelled
texts, with features extracted on the executors. A document's quality is the expected fraction of
its text that lies in good lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.llm.frames import broadcast, map_texts
from basketkin.llm.kernels.crf import CrfSettings, LineCrf
from basketkin.llm.kernels.lines import (
    NUM_FEATURES,
    LineFeatures,
    extract_line_features,
)
from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    segment_sums,
    unflatten_lists,
    flatten_lists,
)
from basketkin.llm.samples import draw_sample, deduplicate_labels

GOOD_QUALITY_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    settings: CrfSettings = CrfSettings(),
) -> LineCrf:
    """Train the CRF on the `text` of the documents listed in `labels` (`doc_id`, `quality`).

    Uses a deterministic sample of whole texts, capped at `max_rows` rows and `max_bytes` bytes; no
    text may exceed a tenth of `max_bytes`. Null labels and ids are ignored, and an id with both
    labels counts as good. Without labelled texts the model is untrained and scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        features, _ = extract_line_features(texts)
        levels = unflatten_lists(
            features.levels.ravel(), features.chains * NUM_FEATURES
        )
        return [
            levels,
            unflatten_lists(
                unflatten_lists(features.words, features.word_bounds), features.chains
            ),
        ]

    unique_labels = deduplicate_labels(labels, "quality")
    sample = draw_sample(
        docs, unique_labels, max_rows, max_bytes, settings.seed, per_label=False
    )
    sample = map_texts(
        sample, extract_features, "levels array<tinyint>, words array<array<smallint>>"
    )
    sample = sample.toArrow().sort_by("draw")
    model = LineCrf()
    if len(sample):
        words_by_line, chain_offsets = flatten_lists(sample["words"].combine_chunks())
        words, word_offsets = flatten_lists(words_by_line)
        levels = (
            sample["levels"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
        )
        features = LineFeatures(chain_offsets, levels, words.to_numpy(), word_offsets)
        model.fit(features, sample["label"].to_numpy(), settings)
    return model


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Score each text independently; return `doc_id`, `score` (0 to 1), `n_lines`, `n_bad_lines`.

    The score is the mean probability that a line is good, weighted by line length in code points
    plus one for the line ending. An empty or null text is scored as a single blank line.
    """
    broadcast_model = broadcast(docs, model)
    threshold = GOOD_QUALITY_THRESHOLD

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, lengths = extract_line_features(texts)
        good_probs = broadcast_model.value.marginals(features)
        chain_offsets = features.chains
        scores = segment_sums(good_probs * (lengths + 1), chain_offsets) / segment_sums(
            lengths + 1, chain_offsets
        )
        return [
            scores,
            np.diff(chain_offsets),
            np.diff(lengths_to_offsets(good_probs < threshold)[chain_offsets]),
        ]

    score_schema = "score double, n_lines long, n_bad_lines long"
    return map_texts(docs.select("doc_id", "text"), score_batch, score_schema)


def label_lines(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return one row per line of each text: `doc_id`, 1-based `line_no`, `start` and `end` in code
    points (excluding the line feed), its `probability` of being good, and a `good` flag.
    """
    broadcast_model = broadcast(docs, model)

    def label_batch(texts: pa.Array) -> list[pa.Array]:
        features, lengths = extract_line_features(texts)
        offsets = lengths_to_offsets(lengths + 1)
        starts = offsets[:-1] - np.repeat(
            offsets[features.chains[:-1]], np.diff(features.chains)
        )
        columns = starts, starts + lengths, broadcast_model.value.marginals(features)
        labelled = pa.StructArray.from_arrays(columns, ["start", "end", "probability"])
        return [unflatten_lists(labelled, features.chains)]

    lines_schema = "lines array<struct<start: long, end: long, probability: double>>"
    lines = map_texts(docs.select("doc_id", "text"), label_batch, lines_schema)
    return lines.select("doc_id", F.posexplode("lines").alias("place", "line")).select(
        "doc_id",
        (F.col("place") + 1).alias("line_no"),
        "line.*",
        (F.col("line.probability") >= GOOD_QUALITY_THRESHOLD).alias("good"),
    )
