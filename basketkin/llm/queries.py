"""Text operator jobs. Each `job(spark, data_dir)` applies an operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.llm.bpe import encode_texts, load_tokenizer
from basketkin.llm.frames import in_fold
from basketkin.llm.html_extraction import extract_main_text
from basketkin.llm.language_model import score_texts, train_language_model
from basketkin.llm.lexical_search import search_documents
from basketkin.llm.near_duplicates import group_near_duplicates
from basketkin.llm.neighbours import nearest_neighbours
from basketkin.llm.quality import (
    GOOD_QUALITY_THRESHOLD,
    score_quality,
    train_quality_model,
)
from basketkin.llm.secret_scan import BASE_RULES, REPORT_RULES, scan_secrets
from basketkin.llm.source_mixing import SourceMix, assign_round_robin_weights
from basketkin.llm.spelling import (
    MIN_LENGTH,
    count_words,
    group_spellings,
    extract_words,
)
from basketkin.llm.token_counts import count_section_tokens, outline_sections
from basketkin.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from basketkin.sources.warehouse import Warehouse


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = Warehouse(spark, data_dir).table("documents")
    held_out = in_fold(2, folds=7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of `packed` and `decoded`."""
    return [
        F.expr("length(packed) div 4").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    docs = Warehouse(spark, data_dir).table("documents")
    encoded = encode_texts(docs, load_tokenizer(tokenizer), forms=("packed", "decoded"))
    return encoded.select("doc_id", *token_digests())


def standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 1.5x the corpus size in up to two passes, with round-robin weights 5, 2, 1."""
    return SourceMix(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), volume=1.5, max_passes=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return standard_mix(Warehouse(spark, data_dir).table("documents")).usage()


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report secrets per document: counts and a digest for the three base kinds, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        Warehouse(spark, data_dir).table("documents"), REPORT_RULES, ledger
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels. A third of the ids are held out for evaluation."""
    return Warehouse(spark, data_dir).table("labels").filter(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = Warehouse(spark, data_dir).table("documents")
    return classify_toxicity(docs, training_labels(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "rejected",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(Warehouse(spark, data_dir).table("pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component."""
    return group_near_duplicates(Warehouse(spark, data_dir).table("documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Search all embeddings for the `k` nearest to each one whose id is divisible by 20."""
    vectors = Warehouse(spark, data_dir).table("embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k).neighbours


def section_token_counts(
    spark: SparkSession,
    data_dir: str,
    rule: str = "first",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count the tokens in each document's opening sentence, lead, body and last line."""
    docs = Warehouse(spark, data_dir).table("documents")
    return count_section_tokens(
        docs, outline_sections(), load_tokenizer(tokenizer), rule
    )


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` documents for each benchmark item to detect possible contamination."""
    warehouse = Warehouse(spark, data_dir)
    return search_documents(
        warehouse.table("documents"), warehouse.table("benchmark"), k
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality as the expected fraction of its text in good lines."""
    docs = Warehouse(spark, data_dir).table("documents")
    model = train_quality_model(docs, training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "n_lines",
        "n_bad_lines",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words of at least `MIN_LENGTH` letters to their more frequent spelling, if any."""
    occurrences = extract_words(
        Warehouse(spark, data_dir).table("documents"), MIN_LENGTH
    )
    return group_spellings(count_words(occurrences))


def _is_held_out() -> Column:
    return in_fold(1, folds=3)
