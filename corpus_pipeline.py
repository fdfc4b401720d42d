"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory and read back, so executor loss never causes an earlier stage to be recomputed.
Every stage processes texts without truncation and returns empty output for empty input. All but
the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketkin.llm.bpe import encode_texts, load_tokenizer
from basketkin.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from basketkin.llm.queries import standard_mix, token_digests, training_labels
from basketkin.llm.secret_scan import redact_secrets, scan_secrets
from basketkin.llm.toxicity import drop_toxic, classify_toxicity
from basketkin.sources.scratch import ScratchChain
from basketkin.sources.warehouse import Warehouse


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Each row is scored on its own text, so duplicates get the same result and null ids have no
    effect. Null text is scored as an empty string, and a null language uses the default threshold.
    """
    return drop_toxic(docs, classify_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates.

    Null, empty and blank texts form one group, and exact duplicate rows are also removed. A row
    with a null id is kept only if its group has no non-null id. Ties on id are broken by text hash.
    """
    return drop_near_duplicates(
        docs, group_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret. No document is dropped, and those without secrets are unchanged.

    Null and empty texts are preserved. Duplicates and rows with a null id are masked as usual,
    overlapping secrets share one mask, and `n_chars` is updated to match the masked text.
    """
    return redact_secrets(docs, scan_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero, one or two times according to the source mix.

    Null texts and texts without words are never sampled. A null source sorts last. Duplicates and
    rows with a null id count as separate documents, and the result is deterministic.
    """
    return standard_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null or empty text yields no tokens. Duplicates and rows with a null id each produce a row.
    """
    encoded = encode_texts(docs, load_tokenizer(), forms=("ids", "packed", "decoded"))
    return encoded.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`. Only the latest result is kept."""
    docs = Warehouse(spark, sf_dir).table("documents")
    chain = ScratchChain()
    for _, stage in STAGES:
        with chain.step():
            docs = chain.keep(stage(spark, docs, sf_dir))
    return docs
