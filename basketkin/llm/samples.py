"""Label deduplication and size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.llm.frames import text_or_empty
from basketkin.operators.relational import union_all
from basketkin.sources.scratch import materialize


def deduplicate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary `label` per `doc_id`, ignoring nulls and resolving conflicts to 1."""
    binary = labels.select(
        "doc_id", (F.col(column).cast("int") > 0).cast("int").alias("label")
    )
    return binary.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    seed: int,
    per_label: bool,
) -> DataFrame:
    """Deterministically sample whole texts, returning `text`, `label` and random sort key `draw`.

    The `max_rows` and `max_bytes` limits apply to each label if `per_label` is set, otherwise to
    the whole sample. Texts larger than a tenth of `max_bytes` are excluded. `labels` must come from
    `deduplicate_labels`, and each id contributes at most one text.
    """
    stratum, strata = (F.col("label"), (0, 1)) if per_label else (F.lit(0), (0,))
    matched = labels.join(docs.select("doc_id"), "doc_id", "semi")
    matched = matched.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    sampled = union_all(
        matched.filter(stratum == n).orderBy("draw").limit(max_rows) for n in strata
    )
    size = F.octet_length("text")
    texts = docs.select("doc_id", text_or_empty()).join(F.broadcast(sampled), "doc_id")
    texts = texts.filter(size <= max_bytes // 10).groupBy("draw", "label")
    texts = materialize(texts.agg(F.min("text").alias("text")))
    total_bytes = [0] * len(strata)
    cutoffs = [None] * len(strata)
    for sort_key, stratum_id, text_bytes in sorted(
        texts.select("draw", stratum, size).collect()
    ):
        total_bytes[stratum_id] += text_bytes
        if total_bytes[stratum_id] <= max_bytes:
            cutoffs[stratum_id] = sort_key
    return texts.filter(F.col("draw") <= F.lit(cutoffs)[stratum])
