"""Spark session helpers and recommended configuration for basketkin jobs."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming queries never drop late records, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative and streaming jobs rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Delete a query's shuffle files when it completes instead of waiting for garbage collection.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Keep one writer open per bucket to avoid a sort. Spark falls back to sorting above this limit.
UNSORTED_BUCKETS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Rows of a few keys compress so well that sorting or aggregating takes about 20x their stored size.
TASK_BYTES = 16 << 20
# Approximate upper bound on the ratio of shuffle size to input file size for these rows.
_SHUFFLE_GROWTH = 4
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_PARTITION_COUNTS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("basketkin")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with `settings` as config overrides, leaving the original unchanged."""
    new_session, conf = spark.newSession(), spark.conf
    inherited_settings = {
        key: value
        for key, value in conf.getAll.items()
        if not key.startswith("spark.") or conf.isModifiable(key)
    }
    for key, value in {**inherited_settings, **settings}.items():
        new_session.conf.set(key, value)
    return new_session


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session in the same application without materializing it."""
    view_name = f"basketkin_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def create_sized_session(
    spark: SparkSession, input_bytes: int, extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that scales partition count, not partition size, with `input_bytes`.

    Partitions are never larger or fewer than those configured in `spark`. If the input fits in
    one task, `spark` is returned unchanged. `extra` settings apply only to a new session.
    """
    if input_bytes <= TASK_BYTES:
        return spark
    conf = spark.conf
    min_partitions = math.ceil(_SHUFFLE_GROWTH * input_bytes / TASK_BYTES)
    settings = {
        key: min(_parse_bytes(conf.get(key)), TASK_BYTES) for key in _TASK_SIZES
    }
    for key in _PARTITION_COUNTS:
        if configured_partitions := conf.get(key):
            settings[key] = max(int(configured_partitions), min_partitions)
    settings |= extra or {}
    return clone_session(spark, {key: str(value) for key, value in settings.items()})


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
