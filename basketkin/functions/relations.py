"""Classify pairs by their similarity and role indexes. Reason codes are never treated as scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketkin.settings import Cutoffs


def is_similar(cutoffs: Cutoffs = Cutoffs()) -> Column:
    """Check whether the two products share more customers than expected by chance."""
    return F.col("similarity_index") > cutoffs.similarity


def is_complement(cutoffs: Cutoffs = Cutoffs()) -> Column:
    """Check whether the products are similar and bought together more often than expected."""
    return is_similar(cutoffs) & (F.col("role_index") > cutoffs.role)


def is_substitute(cutoffs: Cutoffs = Cutoffs()) -> Column:
    """Check whether the products are similar and bought together less than expected, or never."""
    return is_similar(cutoffs) & F.col("role_index").between(0, cutoffs.role - 1)


def relation(cutoffs: Cutoffs = Cutoffs()) -> Column:
    """Return the pair's relation label; `similar` means that its role could not be scored."""
    return (
        F.when(F.col("similarity_index") < 0, "unscored")
        .when(~is_similar(cutoffs), "unrelated")
        .when(F.col("role_index") < 0, "similar")
        .when(F.col("role_index") > cutoffs.role, "complement")
        .when(F.col("role_index") < cutoffs.role, "substitute")
        .otherwise("neutral")
    )


def switching_weight(cutoffs: Cutoffs = Cutoffs()) -> Column:
    """Return a substitute's demand transfer weight, which rises with similarity and falls with role."""
    return (F.col("similarity_index") - cutoffs.similarity) * (
        cutoffs.role - F.col("role_index")
    )


def distance() -> Column:
    """Convert similarity to a distance: 1/2 at chance level, and 1 if zero or unscored."""
    return 100 / (100 + F.greatest("similarity_index", F.lit(0)).cast("double"))
