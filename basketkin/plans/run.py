"""Resumable end-to-end pipeline from raw sales lines to stored scores."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketkin.operators.counts import CountModel, count_model, tag_model
from basketkin.operators.prepare import (
    LINE_COLUMNS,
    attach_week,
    scan_sales,
    resolve_sales,
)
from basketkin.operators.scoring import enrich_pairs, mirror_pairs, score_enriched
from basketkin.settings import WEEKS_PER_YEAR, Limits, ModelTag, SalesColumns
from basketkin.sources.models import load_counts, load_scores, save_counts, save_scores
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import scratch_scope
from basketkin.sources.text import read_lines_tsv, write_lines_tsv

logger = logging.getLogger(__name__)

STAGES = ("lines", "counts", "scores")


def write_scores(
    model: CountModel, path: str, limits: Limits = Limits(), shared: bool = True
) -> dict[str, int]:
    """Score a tagged count model and write the scores table.

    Returns the row count at each scoring step, also saved as `report` in the folder's metadata.
    """
    observations = {"expectations": Observation(), "flags": Observation()}
    row_count = F.count("*").alias("rows")
    enriched = enrich_pairs(model, limits.week_offset).observe(
        observations["expectations"], row_count
    )
    scored = score_enriched(enriched, limits).observe(observations["flags"], row_count)
    rows_written = save_scores(mirror_pairs(scored, model.by), path, shared)
    # Spark prunes the observations, along with the rest of the plan, when the input is empty.
    row_counts = {
        name: obs.get["rows"] if rows_written else 0
        for name, obs in observations.items()
    }
    row_counts["final"] = rows_written
    OutputFolder(model.pairs.sparkSession, path).note(report=row_counts)
    logger.info("Rows after each scoring step: %s", row_counts)
    return row_counts


def _checksum() -> Column:
    """Build a checksum of dated sales that is independent of file layout and row order."""
    hashes = F.xxhash64(*LINE_COLUMNS, *map(F.isnull, LINE_COLUMNS))
    return F.sum(hashes.cast("decimal(20)"))


@dataclass(frozen=True)
class StageReport:
    """Row counts of a stage's output tables, and whether they were reused from an earlier run."""

    rows: dict[str, int]
    reused: bool


@dataclass(frozen=True)
class ModelRun:
    """A pipeline run's input, settings and output folder, which has one subfolder per stage.

    Each completed stage records a fingerprint under the `recipe` metadata key: its settings and the
    upstream stage's run ID or, for the first stage, a checksum of the dated sales. Resuming reuses
    every output whose fingerprint still matches, so a run that failed during scoring, or has new
    limits, skips preparation and counting.
    """

    sales: DataFrame
    calendar: DataFrame | None
    output: str
    tag: ModelTag = ModelTag()
    columns: SalesColumns = SalesColumns()
    skip_weeks: int = 1
    weeks: int = WEEKS_PER_YEAR
    limits: Limits = Limits()

    def execute(
        self, resume: bool = False, until: str = STAGES[-1]
    ) -> dict[str, StageReport]:
        """Run the stages up to and including `until`. With `resume`, skip up-to-date stages."""
        window = {"skip_weeks": self.skip_weeks, "weeks": self.weeks}
        stages: dict[str, tuple[Callable[[], dict[str, int]], dict[str, Any]]] = {
            "lines": (self._prepare, asdict(self.columns) | window),
            "counts": (self._count, asdict(self.tag)),
            "scores": (self._score, asdict(self.limits)),
        }
        reports, source_id = {}, None
        if resume and self._folder("lines").has("lines"):
            source_id = str(self._dated().agg(_checksum()).first()[0])
        for stage in STAGES[: STAGES.index(until) + 1]:
            run_stage, settings = stages[stage]
            fingerprint = {**settings, "source": source_id}
            folder = self._folder(stage)
            reused = (
                resume
                and folder.notes.get("recipe") == fingerprint
                and folder.has(*folder.tables)
            )
            if not reused:
                folder.note(recipe=None)
                with scratch_scope():
                    row_counts = run_stage()
                folder = self._folder(stage)
                fingerprint["source"] = folder.notes.get("checksum", source_id)
                folder.note(recipe=fingerprint, rows=row_counts, run=uuid.uuid4().hex)
            source_id = folder.notes["run"]
            row_counts = folder.notes["rows"]
            reports[stage] = StageReport(row_counts, reused)
            logger.info(
                "Stage %s %s: %s", stage, "kept" if reused else "wrote", row_counts
            )
        return reports

    def path(self, stage: str) -> str:
        return f"{self.output}/{stage}"

    def lines(self) -> DataFrame:
        return read_lines_tsv(self._spark, self.path("lines"))

    def counts(self) -> CountModel:
        return load_counts(self._spark, self.path("counts"))

    def scores(self) -> DataFrame:
        return load_scores(self._spark, self.path("scores"))

    @property
    def _spark(self) -> SparkSession:
        return self.sales.sparkSession

    def _folder(self, stage: str) -> OutputFolder:
        return OutputFolder(self._spark, self.path(stage))

    def _dated(self) -> DataFrame:
        return attach_week(
            scan_sales(self.sales, self.columns), self.calendar, self.columns
        )

    def _prepare(self) -> dict[str, int]:
        resolved = resolve_sales(self._dated(), measure=_checksum())
        lines = resolved.within(resolved.span.opening(self.skip_weeks, self.weeks))
        rows_written = write_lines_tsv(lines, self.path("lines"))
        self._folder("lines").note(checksum=str(resolved.measured))
        return {"lines": rows_written}

    def _count(self) -> dict[str, int]:
        model = tag_model(count_model(self.lines()), self.tag)
        return save_counts(model, self.path("counts"), shared=False)

    def _score(self) -> dict[str, int]:
        row_counts = write_scores(
            self.counts(), self.path("scores"), self.limits, shared=False
        )
        return {"scores": row_counts["final"]}
