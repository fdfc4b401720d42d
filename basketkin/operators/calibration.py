"""Calibrate the cutoffs for substitute products, using the catalogue as ground truth."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketkin.operators.relational import join_both_sides

SIMILARITY_CUTOFFS = tuple(range(50, 301, 25))
ROLE_CUTOFFS = tuple(range(25, 151, 25))
_TRIALS_SCHEMA = (
    "similarity_cut int, role_cut int, n_same_section bigint, n_flagged bigint, n_agreed bigint, "
    "precision_rate double, recall_rate double, f1_score double, is_best boolean"
)


def evaluate_cutoffs(
    pairs: DataFrame,
    catalog: DataFrame,
    similarity_cutoffs: Sequence[int] = SIMILARITY_CUTOFFS,
    role_cutoffs: Sequence[int] = ROLE_CUTOFFS,
) -> DataFrame:
    """Grid-search the cutoffs, treating scored pairs in the same section as true substitutes.

    `is_best` marks the highest F1 score, with ties going to the strictest cutoffs. Spark aggregates
    the pairs into bins between the cutoffs, so each trial only sums a few counts on the driver.
    """

    def floor_to_cutoff(index: Column, cutoffs: Sequence[int]) -> Column:
        return F.greatest(
            F.lit(-1), *[F.when(index >= cutoff, cutoff) for cutoff in cutoffs]
        )

    similarity = F.col("similarity_index")
    role = F.col("role_index")
    sections = catalog.select("product_id", "section_name").dropna()
    scored = pairs.filter((similarity >= 0) & (role >= 0))
    with_sections = join_both_sides(scored, sections, ["section_name"])
    bins = with_sections.groupBy(
        floor_to_cutoff(similarity - 1, similarity_cutoffs).alias("above"),
        floor_to_cutoff(role, role_cutoffs).alias("from_role"),
    )
    same_section = F.count_if(F.col("section_name_a") == F.col("section_name_b"))
    bins = bins.agg(F.count("*").alias("pairs"), same_section.alias("same")).collect()
    n_actual = sum(b.same for b in bins)

    trials = []
    for similarity_cutoff, role_cutoff in product(
        set(similarity_cutoffs), set(role_cutoffs)
    ):
        selected = [
            b
            for b in bins
            if b.above >= similarity_cutoff and b.from_role < role_cutoff
        ]
        n_pred, tp = sum(b.pairs for b in selected), sum(b.same for b in selected)
        metrics = [
            Fraction(2 * tp, n or 1)
            for n in (2 * n_pred, 2 * n_actual, n_pred + n_actual)
        ]
        sort_key = (metrics[-1], similarity_cutoff, -role_cutoff)
        values = (
            similarity_cutoff,
            role_cutoff,
            n_actual,
            n_pred,
            tp,
            *map(float, metrics),
        )
        trials.append((sort_key, values))
    rows = sorted((*values, sort_key == max(trials)[0]) for sort_key, values in trials)
    columns = dict(zip(StructType.fromDDL(_TRIALS_SCHEMA).names, zip(*rows)))
    return pairs.sparkSession.createDataFrame(pa.table(columns), _TRIALS_SCHEMA)
