"""Output folders containing plain Spark tables.

Table `name` is stored at `<folder>/<name>` and contains only its current rows, so any reader can
load it directly. Reruns use Spark's overwrite mode; subfolders not written by this library are
rejected. Tables updated in place are partitioned by bucket, and only affected buckets are rewritten.

A small status file, `_status.json`, records which tables are complete. Each folder supports only
one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketkin.concurrency import for_each_table
from basketkin.sources import files
from basketkin.sources.scratch import materialize_with_metrics

BUCKET = "bucket"


def hash_bucket_expr(column: str, count: int = 16) -> str:
    """Return a SQL expression that hashes a column into `count` buckets."""
    return f"pmod(xxhash64({column}), {count:d})"


@dataclass
class TableMetadata:
    """A table's entry in the status file.

    `bucket_by` is a SQL expression for a row's bucket number. `details` holds writer-defined
    metadata, which is retained until the table is replaced.
    """

    schema: str
    format: str = "parquet"
    bucket_by: str | None = None
    complete: bool = False
    details: dict[str, Any] = field(default_factory=dict)


class OutputFolder:
    """A folder of output tables and the job metadata (`notes`) stored with them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._marker = f"{self.path}/_status.json"
        status_exists = files.exists(spark, self._marker)
        status = (
            json.loads(files.read_text(spark, self._marker)) if status_exists else {}
        )
        self.notes: dict[str, Any] = status.get("notes", {})
        self.tables = {
            name: TableMetadata(**entry)
            for name, entry in status.get("tables", {}).items()
        }
        self._staged: dict[str, list[int] | None] = status.get("staged", {})

    def has(self, *names: str) -> bool:
        """Return whether all the named tables exist and are complete."""
        return all(name in self.tables and self.tables[name].complete for name in names)

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given buckets."""
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.path} holds no complete table named {name!r}."
            )
        df = self._scan(self.tables[name], f"{self.path}/{name}")
        if not self.tables[name].bucket_by:
            return df
        return (df if buckets is None else df.filter(F.col(BUCKET).isin(buckets))).drop(
            BUCKET
        )

    def read_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the buckets that `keys` map to, pruning all other partitions."""
        expr = self.tables[name].bucket_by
        return self.read(
            name, keys.agg(F.collect_set(F.expr(expr))).first()[0] if expr else None
        )

    def write(
        self,
        tables: Mapping[str, DataFrame],
        bucket_by: str | None = None,
        format: str = "parquet",
        complete: bool = True,
        **options: Any,
    ) -> dict[str, int]:
        """Overwrite tables and return row counts. If `complete`, mark them complete together."""

        def overwrite(name: str, df: DataFrame) -> int:
            observation = Observation()
            df = _with_bucket(
                df.observe(observation, F.count("*").alias("rows")), bucket_by
            )
            writer = df.write.partitionBy([BUCKET] if bucket_by else [])
            writer = writer.options(partitionOverwriteMode="static", **options)
            writer.save(f"{self.path}/{name}", format, "overwrite")
            return observation.get["rows"]

        metadata = {
            name: TableMetadata(tables[name].schema.json(), format, bucket_by)
            for name in tables
        }
        with self.replacing(metadata, complete):
            return for_each_table(tables, overwrite)

    @contextmanager
    def replacing(
        self, tables: Mapping[str, TableMetadata], complete: bool = True
    ) -> Iterator[None]:
        """Mark tables incomplete while the block writes them, then apply `complete` on success."""
        self._claim(tables)
        self._staged = {
            name: buckets
            for name, buckets in self._staged.items()
            if name not in tables
        }
        self.note()
        yield
        self._complete(list(tables) if complete else [])

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one Parquet table and read it back."""
        self.write({name: rows})
        return self.read(name)

    def note(self, **notes: Any) -> None:
        """Merge `notes` into the job metadata and write the status file."""
        self.notes |= notes
        tables = {name: asdict(metadata) for name, metadata in self.tables.items()}
        status = {"tables": tables, "notes": self.notes, "staged": self._staged}
        files.write_text(self.spark, self._marker, json.dumps(status))

    @contextmanager
    def update(self, **notes: Any) -> Iterator[StagedUpdate]:
        """Stage table changes and commit them, along with `notes`, if the block succeeds.

        Spark cannot overwrite a path it is reading, so new buckets are first written to `_staged`.
        If the job fails while copying them into place, `recover` retries the copy.
        """
        self.recover()
        update = StagedUpdate(self)
        yield update
        self._claim(update.tables)
        self._staged = update.buckets
        self.note(**notes)
        self.recover()

    def recover(self) -> OutputFolder:
        """Finish committing any pending staged update."""

        def overwrite(name: str, df: DataFrame) -> None:
            path = f"{self.path}/{name}"
            buckets = self._staged[name]
            if not buckets:
                writer = df.write.option("partitionOverwriteMode", "static")
                writer.parquet(path, "overwrite", None if buckets is None else BUCKET)
                return
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(path, "overwrite", BUCKET)
            for bucket in buckets:
                if not files.exists(
                    self.spark, f"{self.staging(name)}/{BUCKET}={bucket}"
                ):
                    empty_df = df.drop(BUCKET).limit(0)
                    empty_df.write.parquet(f"{path}/{BUCKET}={bucket}", "overwrite")

        if names := list(self._staged):
            staged_dfs = {
                name: self._scan(self.tables[name], self.staging(name))
                for name in names
            }
            for_each_table(staged_dfs, overwrite)
            self._staged = {}
            self._complete(names)
        return self

    def staging(self, name: str) -> str:
        return f"{self.path}/_staged/{name}"

    def _claim(self, tables: Mapping[str, TableMetadata]) -> None:
        for name in tables.keys() - self.tables.keys():
            if files.exists(self.spark, f"{self.path}/{name}"):
                raise FileExistsError(
                    f"{self.path}/{name} was not written by this library."
                )
        self.tables |= tables

    def _complete(self, names: Sequence[str]) -> None:
        for name in names:
            self.tables[name].complete = True
        self.note()

    def _scan(self, metadata: TableMetadata, path: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(metadata.schema))
        if metadata.bucket_by:
            schema.add(BUCKET, "long")
        return self.spark.read.load(path, metadata.format, schema).select(schema.names)


class StagedUpdate:
    """Pending table changes, which are not visible in `folder` until the update is committed."""

    def __init__(self, folder: OutputFolder) -> None:
        self.folder = folder
        self.tables: dict[str, TableMetadata] = {}
        self.buckets: dict[str, list[int] | None] = {}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        bucket_by: str | None = None,
        buckets: list | None = None,
    ) -> None:
        """Overwrite a table, or only the given `buckets`, with `rows`."""
        self._stage(name, rows, bucket_by, (buckets or []) if bucket_by else None)

    def append(self, name: str, rows: DataFrame, batch: int) -> None:
        """Append a batch of rows to a table, using the batch number as its bucket."""
        self._stage(name, rows, f"{batch:d}", [batch])

    def upsert(
        self,
        name: str,
        changes: DataFrame,
        key: Sequence[str],
        removed: Column | None = None,
        bucket_by: str | None = None,
    ) -> None:
        """Replace all rows for each non-null key in `changes`; rows matching `removed` are deletes.

        `bucket_by` partitions a new table and may reference only key columns. Without buckets, any
        change rewrites the whole table.
        """
        folder = self.folder
        bucket_expr = (
            folder.tables[name].bucket_by if name in folder.tables else bucket_by
        )
        columns = changes.columns
        changes, metrics = materialize_with_metrics(
            changes.withColumn(
                "_removed", F.lit(False) if removed is None else removed
            ),
            touched=F.collect_set(F.expr(bucket_expr or "0")),
        )
        result_df = changes.filter("NOT _removed").select(columns)
        if name in folder.tables:
            if not metrics["touched"]:
                return
            target_df = folder.read(name, metrics["touched"])
            unchanged_df = target_df.join(changes, list(key), "left_anti").select(
                target_df.columns
            )
            result_df = unchanged_df.unionByName(result_df)
        self._stage(
            name, result_df, bucket_expr, metrics["touched"] if bucket_expr else None
        )

    def _stage(
        self, name: str, rows: DataFrame, rule: str | None, buckets: list | None
    ) -> None:
        output_df = _with_bucket(rows, rule).hint("rebalance", BUCKET) if rule else rows
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.folder.staging(name), "overwrite", BUCKET if rule else None)
        self.tables[name], self.buckets[name] = (
            TableMetadata(rows.schema.json(), bucket_by=rule),
            buckets,
        )


def _with_bucket(rows: DataFrame, rule: str | None) -> DataFrame:
    return rows.withColumn(BUCKET, F.expr(rule).cast("long")) if rule else rows
