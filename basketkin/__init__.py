"""Basket affinity analysis on Spark: find similar, complementary and substitute products."""

from basketkin.operators.counts import CountModel, count_model, tag_model
from basketkin.operators.prepare import at_grain, prepare_lines
from basketkin.operators.reports import classify_pairs
from basketkin.operators.scoring import score_model, score_pairs
from basketkin.operators.switching import switching_shares
from basketkin.plans.count_run import CountRun
from basketkin.plans.run import ModelRun
from basketkin.session import build_session
from basketkin.settings import (
    Cutoffs,
    Limits,
    ModelSettings,
    ModelTag,
    SalesColumns,
    WeekWindow,
)
from basketkin.sources.database import Database
from basketkin.sources.models import load_counts, load_scores, save_counts, save_scores
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import materialize, scratch_scope
from basketkin.sources.text import read_lines_tsv, write_lines_tsv

__all__ = [
    "CountModel",
    "CountRun",
    "Cutoffs",
    "Database",
    "Limits",
    "ModelRun",
    "ModelSettings",
    "ModelTag",
    "OutputFolder",
    "SalesColumns",
    "WeekWindow",
    "at_grain",
    "build_session",
    "classify_pairs",
    "count_model",
    "load_counts",
    "load_scores",
    "materialize",
    "prepare_lines",
    "read_lines_tsv",
    "save_counts",
    "save_scores",
    "score_model",
    "score_pairs",
    "scratch_scope",
    "switching_shares",
    "tag_model",
    "write_lines_tsv",
]
