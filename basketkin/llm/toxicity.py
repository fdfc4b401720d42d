"""Toxicity scoring with a convolutional classifier and per-language threshold calibration.

The model is trained in a single task on a bounded sample, then broadcast to score all texts.
Thresholds are calibrated from a score histogram of held-out labelled rows.
"""

from __future__ import annotations

import pickle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.llm.frames import broadcast, join_by_document, map_texts, text_hash
from basketkin.llm.kernels.convnet import ConvNet, NetworkSettings
from basketkin.llm.samples import draw_sample, deduplicate_labels
from basketkin.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.7
_THRESHOLD_STEPS = 100
_CALIBRATION_FOLDS = 5
_CHUNK_BYTES = 1 << 19


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    bytes_per_label: int = 16 << 20,
    settings: NetworkSettings = NetworkSettings(),
) -> ConvNet:
    """Train the classifier on the `text` of the documents in `labels` (`doc_id`, `toxic`).

    Training uses a deterministic sample of full texts, capped at `rows_per_label` rows and
    `bytes_per_label` bytes per label. No text may exceed a tenth of the byte limit. Null labels
    and ids are ignored, and an id with conflicting labels is treated as toxic. If either class is
    missing, the model stays untrained and rejects nothing.
    """

    def fit(sample: pa.Table) -> pa.Table:
        network = ConvNet(settings)
        network.fit(sample.sort_by("draw"))
        return pa.table({"learnt": [pickle.dumps(network.learnt())]})

    unique_labels = deduplicate_labels(labels, "toxic")
    limits = (rows_per_label, bytes_per_label)
    sample = draw_sample(docs, unique_labels, *limits, settings.seed, per_label=True)
    network = ConvNet(settings)
    for (model_state,) in sample.groupBy().applyInArrow(fit, "learnt binary").collect():
        network.restore(pickle.loads(model_state))
    return network


def score_toxicity(docs: DataFrame, network: ConvNet) -> DataFrame:
    """Return `doc_id`, `lang`, `text_hash` and a `score` in [0, 1] based only on the row's text."""
    rows = docs.select("doc_id", "lang", text_hash().alias("text_hash"), "text")
    network_bc = broadcast(docs, network)
    return map_texts(
        rows,
        lambda texts: [network_bc.value.score(texts)],
        "score double",
        _CHUNK_BYTES,
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_labelled: int = 10
) -> DataFrame:
    """Return the `threshold` per `lang`, in steps of 0.01, that minimizes misclassified rows.

    Ties go to the threshold closest to the default. Languages with fewer than `min_labelled` rows
    in either class are omitted.
    """
    eligible = deduplicate_labels(labels, "toxic")
    labelled = scores.select("doc_id", "lang", "score").join(eligible, "doc_id")
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("level")
    histogram = labelled.groupBy("lang", "label", score_bin).count()
    candidates = histogram.withColumn(
        "cut", F.explode(F.lit(list(range(1, _THRESHOLD_STEPS))))
    )
    n_rows = F.col("count")
    is_toxic = F.col("label") == 1
    metrics = candidates.groupBy(
        "lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.sum(
            n_rows * (is_toxic != (F.col("level") >= F.col("cut"))).cast("int")
        ).alias("errors"),
        F.least(
            *(F.sum(n_rows * mask.cast("int")) for mask in (is_toxic, ~is_toxic))
        ).alias("fewest"),
    )
    sort_key = F.struct(
        "errors", F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = metrics.filter(F.col("fewest") >= min_labelled)
    return eligible.groupBy("lang").agg(
        F.min_by("threshold", sort_key).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, network: ConvNet | None = None
) -> DataFrame:
    """Score each row and flag it as `rejected` if it is at or above its language's `threshold`.

    If `network` is omitted, one is trained with a fifth of the labelled ids held out for
    calibration, since scores on training data would be overconfident. Otherwise all `labels` are
    used for calibration. Null and uncalibrated languages use the default threshold.
    """
    if network is None:
        is_holdout = F.pmod(F.hash("doc_id"), _CALIBRATION_FOLDS) == 0
        network = train_classifier(docs, labels.filter(~is_holdout))
        labels = labels.filter(is_holdout)
    scores = materialize(score_toxicity(docs, network))
    thresholds = materialize(calibrate_thresholds(scores, labels).hint("rebalance"))
    joined = scores.join(thresholds, "lang", "left").fillna(
        DEFAULT_THRESHOLD, ["threshold"]
    )
    return joined.select(
        *scores.columns, "threshold", F.expr("score >= threshold AS rejected")
    )


def drop_toxic(docs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `classify_toxicity` did not reject."""
    rejected = predictions.filter("rejected").select("doc_id", "text_hash")
    return join_by_document(docs, rejected, "anti").select("doc.*")
