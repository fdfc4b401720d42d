"""Sensitivity analysis: how scores depend on thresholds, correction factors and input purchases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.functions import indexes
from basketkin.functions.relations import is_complement, is_substitute, relation
from basketkin.operators.counts import BY_MODEL, PAIR_KEY, CountModel
from basketkin.operators.relational import preceding_max
from basketkin.operators.scoring import INDEXES, score_pairs, with_indexes
from basketkin.settings import Cutoffs, Limits
from basketkin.sources.scratch import materialize

_REASONS = {
    "similarity": {
        "thin": indexes.INSUFFICIENT_DATA,
        "no_store": indexes.NO_COMMON_STORE,
    },
    "role": {
        "thin": indexes.INSUFFICIENT_DATA,
        "no_store": indexes.NO_COMMON_STORE,
        "no_week": indexes.NO_COMMON_WEEK,
        "few_customers": indexes.TOO_FEW_CUSTOMERS,
    },
}


def scoring_funnel(model: CountModel, limits: Limits = Limits()) -> DataFrame:
    """Count pairs read, skipped and published, and each index's outcomes, per stored model."""
    outcomes = {}
    for index, reasons in _REASONS.items():
        score = F.col(f"{index}_index")
        outcomes[f"{index}_scored"] = score >= 0
        outcomes |= {
            f"{index}_{reason}": score == code for reason, code in reasons.items()
        }
    by = list(model.by)
    input_counts = model.pairs.groupBy(*by).agg(F.count("*").alias("pairs_read"))
    count_exprs = [
        F.count_if(outcome).alias(name) for name, outcome in outcomes.items()
    ]
    scored = (
        score_pairs(model, limits)
        .groupBy(*by)
        .agg(F.count("*").alias("usable"), *count_exprs)
    )
    return (
        input_counts.join(scored, by, "left")
        .fillna(0, ["usable", *outcomes])
        .select(
            *by,
            "pairs_read",
            (F.col("pairs_read") - F.col("usable")).alias("pairs_skipped"),
            (2 * F.col("usable")).alias("final_rows"),
            *outcomes,
        )
    )


def limit_changes(
    model: CountModel, limit_sets: Mapping[str, Limits], limits: Limits = Limits()
) -> DataFrame:
    """Return pairs whose indexes change under each `limit_set`, in one pass over the counts."""
    if any(
        limit_set.week_offset != limits.week_offset for limit_set in limit_sets.values()
    ):
        raise ValueError(
            "Limit sets must share one week offset; see correction_effects."
        )
    pairs, scenarios = score_pairs(model, limits), []
    for i, (name, limit_set) in enumerate(limit_sets.items()):
        pairs = with_indexes(pairs, limit_set, prefix=f"set{i}_")
        index_cols = [
            F.col(f"set{i}_{index}").alias(f"new_{index}") for index in INDEXES
        ]
        scenarios.append(F.struct(F.lit(name).alias("limit_set"), *index_cols))
    base_cols = [*model.by, *PAIR_KEY, *INDEXES]
    new_cols = [f"new_{index}" for index in INDEXES]
    return (
        pairs.select(*base_cols, F.inline(F.array(*scenarios)))
        .filter(F.array(*INDEXES) != F.array(*new_cols))
        .select("limit_set", *base_cols, *new_cols)
    )


def correction_effects(model: CountModel, limits: Limits = Limits()) -> DataFrame:
    """Return fully scored pairs, adding their uncorrected and zero-week-offset scores."""
    customers_col = "customers_both"
    baskets_col = "baskets_both"
    has_weeks = F.least("week_count_a", "week_count_b") > 0
    no_offset = F.when(
        has_weeks, indexes.corrected_baskets(week_offset=0).index_of(baskets_col)
    )
    return (
        score_pairs(model, limits)
        .filter(F.least(*INDEXES) >= 0)
        .select(
            *model.by,
            *PAIR_KEY,
            *INDEXES,
            indexes.expected_customers()
            .index_of(customers_col)
            .alias("similarity_uncorrected"),
            indexes.expected_baskets().index_of(baskets_col).alias("role_uncorrected"),
            no_offset.alias("role_no_offset"),
        )
    )


def index_changes(pairs: DataFrame, other_pairs: DataFrame, label: str) -> DataFrame:
    """Return pairs that are missing or scored differently in `other_pairs`, with both results."""
    aliases = [f"similarity_{label}", f"role_{label}"]
    other_key = ("other_a", "other_b")
    other_scores = other_pairs.select(*PAIR_KEY, *INDEXES).toDF(*other_key, *aliases)
    key_types = [pairs.schema[name].dataType for name in PAIR_KEY]

    def hash_key(id_cols: tuple[str, str]) -> Column:
        """Hash the join key inline, because a hash column would not compress in the shuffle."""
        return F.xxhash64(
            *[F.col(name).try_cast(dtype) for name, dtype in zip(id_cols, key_types)]
        )

    # Spark radix-sorts a single integer join key, which is much faster than comparing two keys. The
    # IDs are still checked, but with BETWEEN, because equality would make them join keys again.
    id_predicates = [
        f"product_{side} BETWEEN other_{side} AND other_{side}" for side in "ab"
    ]
    same_pair = (hash_key(PAIR_KEY) == hash_key(other_key)) & F.expr(
        " AND ".join(id_predicates)
    )
    joined = pairs.select(*PAIR_KEY, *INDEXES).join(other_scores, same_pair, "left")
    return joined.select(*PAIR_KEY, *INDEXES, *aliases).filter(
        F.array(*INDEXES) != F.array(*aliases)
    )


def relation_crosstab(
    pairs: DataFrame,
    subset_pairs: DataFrame,
    names: tuple[str, str],
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Cross-tabulate pair relations between a model and one built on a subset of its purchases."""
    full, subset = (
        df.select(*PAIR_KEY, relation(cutoffs).alias(name))
        for df, name in zip((pairs, subset_pairs), names)
    )
    joined = full.join(subset, list(PAIR_KEY), "left").fillna("absent", list(names))
    return joined.groupBy(*names).agg(F.count("*").alias("n_pairs"))


def period_stability(
    pairs: DataFrame,
    period_label: str,
    min_periods: int = 2,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Summarise each pair across per-period models, using `period_label` in output column names."""

    def count_where(condition: Column, name: str) -> Column:
        return F.count_if(condition).cast("int").alias(name)

    is_scored = F.col("similarity_index") >= 0
    return (
        pairs.filter(is_scored)
        .groupBy(*PAIR_KEY)
        .agg(
            count_where(is_scored, f"{period_label}_scored"),
            F.min("similarity_index").alias("min_similarity"),
            F.max("similarity_index").alias("max_similarity"),
            count_where(is_complement(cutoffs), f"complement_{period_label}"),
            count_where(is_substitute(cutoffs), f"substitute_{period_label}"),
        )
        .filter(F.col(f"{period_label}_scored") >= min_periods)
    )


def model_predecessors(totals: DataFrame) -> DataFrame:
    """Map each model to the previous run of the same scope (`model_desc`), omitting first runs."""
    runs = preceding_max(
        totals.select("model_id", "model_desc").dropna(),
        keys=["model_desc"],
        order=["model_id"],
        value=F.col("model_id"),
        name="previous_model_id",
    )
    return runs.select("model_id", "previous_model_id").dropna()


def relation_drift(
    pairs: DataFrame, totals: DataFrame, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return pairs whose relation changed between a stored model and its predecessor."""
    lineage = materialize(model_predecessors(totals))
    score_cols = [
        F.when(F.col(index) >= 0, F.col(index)).alias(index) for index in INDEXES
    ]
    labelled = materialize(
        pairs.select(
            *BY_MODEL, *PAIR_KEY, relation(cutoffs).alias("relation"), *score_cols
        )
    )
    rename_map = {
        name: f"previous_{name}" for name in ("model_id", "relation", *INDEXES)
    }
    previous = labelled.withColumnsRenamed(rename_map).join(
        lineage, "previous_model_id"
    )
    join_keys = ["model_id", *PAIR_KEY, "previous_model_id"]
    change_cols = [
        (F.col(index) - F.col(f"previous_{index}")).alias(
            index.replace("_index", "_change")
        )
        for index in INDEXES
    ]
    return (
        labelled.join(lineage, "model_id")
        .join(previous, join_keys, "full")
        .fillna("absent", ["relation", "previous_relation"])
        .filter(F.col("relation") != F.col("previous_relation"))
        .select(*join_keys, "relation", "previous_relation", *change_cols)
    )
