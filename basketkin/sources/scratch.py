"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by several downstream steps is materialized once as Parquet. Unlike caching, this
survives executor loss, truncates the lineage of iterative jobs, and gives Spark accurate size
statistics, so the result is broadcast only if it really is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from basketkin.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "folders", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return a path shared by all executors: the checkpoint directory, or else the warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def scratch_folder(spark: SparkSession, purpose: str = "table") -> str:
    """Create a folder under the shared root. It is removed when the application ends."""
    folder = TemporaryFolder(spark, shared_root(spark), f"basketkin-{purpose}")
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def _track_folders(folders: list[TemporaryFolder]) -> Iterator[None]:
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit."""
    folders: list[TemporaryFolder] = []
    try:
        with _track_folders(folders):
            yield
    finally:
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch Parquet and read them back, using the `spark` session if given."""
    spark = spark or rows.sparkSession
    path = scratch_folder(spark)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


class ScratchChain:
    """Manage scratch storage for steps that each read only the previous step's retained results.

    When a step ends, its unretained folders and the previous step's retained folders are removed.
    """

    def __init__(self) -> None:
        self._kept: list[TemporaryFolder] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        previous_folders, self._kept = self._kept, []
        with scratch_scope():
            yield
        if (scope := _scoped_folders.get()) is not None:
            scope.extend(self._kept)
        for folder in previous_folders:
            folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but retain the result for the next step."""
        with _track_folders(self._kept):
            return materialize(rows)

    def keep_measured(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `materialize_with_metrics`, but retain the result for the next step."""
        with _track_folders(self._kept):
            return materialize_with_metrics(rows, **measures)
