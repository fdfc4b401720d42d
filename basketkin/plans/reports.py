"""Jobs that report on pair scores and explain how they were computed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.operators import calibration, reports, scoring, sensitivity
from basketkin.operators.counts import BY_MODEL, PAIR_KEY
from basketkin.operators.scoring import INDEXES
from basketkin.plans.inputs import Retailer
from basketkin.settings import Cutoffs, Limits, ModelSettings
from basketkin.sources.outputs import OutputFolder

ALTERNATIVE_LIMITS = {"loose": Limits(0, 1, 2), "strict": Limits(20, 30, 50)}


def pair_expectations_and_flags(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each stored pair's correction factors, expected counts and nine reliability flags."""
    enriched = scoring.enrich_pairs(
        Retailer(spark, data_dir).stored_counts(), limits.week_offset
    )
    expectations = scoring.pair_expectations(enriched, limits.week_offset)
    count_columns = set(enriched.columns) - {*BY_MODEL, *PAIR_KEY}
    return scoring.reliability_flags(expectations, limits).drop(*count_columns)


def widely_sold_pairs(
    spark: SparkSession, data_dir: str, stores_over: int = 500, weeks_over: int = 50
) -> DataFrame:
    """Rank stored pairs by similarity, keeping those above the store and week coverage thresholds."""
    scores = Retailer(spark, data_dir).stored_scores()
    return reports.rank_pairs(
        reports.filter_coverage(scores, stores_over, weeks_over), BY_MODEL
    )


def top_similar_pairs(
    spark: SparkSession,
    data_dir: str,
    limit: int = 100,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the model year's most similar pairs with their shared customer counts."""
    scored = (
        Retailer(spark, data_dir, settings)
        .year_pairs()
        .filter(F.col("similarity_index") >= 0)
    )
    return reports.rank_pairs(scored, limit=limit).select(
        *PAIR_KEY, "rank", *INDEXES, "customers_both"
    )


def described_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored models' scores with both products' description, brand and category."""
    retailer = Retailer(spark, data_dir)
    scores = retailer.stored_scores().select(*BY_MODEL, *PAIR_KEY, *INDEXES)
    enriched = reports.describe_products(scores, retailer.catalog())
    return OutputFolder(spark, retailer.output(output)).save(
        "described_scores", enriched
    )


def classify_pairs(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Label every stored pair as complement, substitute or neither."""
    scores = Retailer(spark, data_dir).stored_scores()
    return reports.classify_pairs(
        scores.select(*BY_MODEL, *PAIR_KEY, *INDEXES), cutoffs
    )


def category_cohesion(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compare within-category and cross-category product similarity for each category."""
    retailer = Retailer(spark, data_dir, settings)
    scores = scoring.mirror_pairs(retailer.year_pairs())
    return reports.group_cohesion(scores, retailer.catalog(), "category_name")


def calibrate_substitute_cutoffs(
    spark: SparkSession,
    data_dir: str,
    similarity_cuts: Sequence[int] = calibration.SIMILARITY_CUTOFFS,
    role_cuts: Sequence[int] = calibration.ROLE_CUTOFFS,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Grid-search the substitute cutoffs, using catalog sections as ground truth."""
    retailer = Retailer(spark, data_dir, settings)
    pairs = retailer.year_pairs()
    return calibration.evaluate_cutoffs(
        pairs, retailer.catalog(), similarity_cuts, role_cuts
    )


def rescore_with_other_limits(
    spark: SparkSession,
    data_dir: str,
    alternatives: Mapping[str, Limits] = ALTERNATIVE_LIMITS,
) -> DataFrame:
    """List the stored pairs whose scores change under looser or stricter limits."""
    return sensitivity.limit_changes(
        Retailer(spark, data_dir).stored_counts(), alternatives
    )


def correction_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of the store correction, week correction and week offset on each score."""
    return sensitivity.correction_effects(Retailer(spark, data_dir).stored_counts())


def score_drift_between_models(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """List the pairs whose relation changed since the previous run of the same scope."""
    retailer = Retailer(spark, data_dir)
    totals = retailer.stored_counts().totals
    return sensitivity.relation_drift(retailer.stored_pairs(), totals, cutoffs)
