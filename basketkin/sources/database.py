"""Publish counts and scores as Spark catalog tables for analysts who work in SQL.

The tables are external: their files are stored in a regular output folder, which outlives an
in-memory catalog. Pairs, scores and products are all bucketed by model and first product. This
spreads a large model across all buckets and avoids a shuffle when joining a pair to its first
product.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from basketkin.concurrency import for_each_table
from basketkin.operators.counts import BY_MODEL, CountModel
from basketkin.sources import files
from basketkin.sources.models import COUNT_TABLES
from basketkin.sources.outputs import OutputFolder, TableMetadata

PAIRS_PER_BUCKET = 4_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16
BUCKET_KEYS = {
    "products": ("model_id", "product_id"),
    "pairs": ("model_id", "product_a"),
    "scores": ("model_id", "product_a"),
}


def escape_sql_string(text: str) -> str:
    """Escape text for use in a single-quoted SQL string literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def compute_bucket_count(num_pairs: int) -> int:
    """Return a power-of-two bucket count, so that similarly sized tables get the same count."""
    return min(
        max(1 << (num_pairs // PAIRS_PER_BUCKET).bit_length(), MIN_BUCKETS), MAX_BUCKETS
    )


class Database:
    """A database, created if missing, with tables under `path` (default: the database location).

    Unrelated tables are never modified, and names used by a managed table or a view are rejected.
    As with any Spark table, a session that read a table before it was replaced must run
    `REFRESH TABLE`.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is no plain name for a database.")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        self.spark, self.name = spark, name
        self.path = files.qualify_path(
            spark, str(path or spark.catalog.getDatabase(name).locationUri)
        )

    def table(self, name: str) -> DataFrame:
        """Refresh and read a table by name."""
        self.spark.catalog.refreshTable(f"{self.name}.{name}")
        return self.spark.table(f"{self.name}.{name}")

    def counts(self) -> CountModel:
        return CountModel(*map(self.table, COUNT_TABLES), by=BY_MODEL)

    def publish_counts(self, model: CountModel, buckets: int | None = None) -> None:
        """Overwrite `totals`, `products` and `pairs`. The default `buckets` scales with pairs."""
        self._publish(
            model.tables(), buckets or compute_bucket_count(model.pairs.count())
        )

    def publish_scores(self, scores: DataFrame) -> None:
        """Overwrite `scores`, using the bucket count of the published `products` table."""
        products_meta = self.folder().tables.get("products")
        self._publish(
            {"scores": scores}, products_meta and products_meta.details.get("buckets")
        )

    def attach(self) -> list[str]:
        """Register the folder's complete Parquet tables in the catalog and return their names.

        Without a persistent metastore, each new application must do this.
        """
        folder = self.folder()
        names = [name for name in folder.tables if folder.has(name)]
        names = [name for name in names if folder.tables[name].format == "parquet"]
        self._claim(names)
        for name in names:
            schema_ddl = f"({folder.read(name).schema.toDDL()})"
            bucket_ddl = ""
            if buckets := folder.tables[name].details.get("buckets"):
                keys = ", ".join(BUCKET_KEYS[name])
                bucket_ddl = (
                    f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets:d} BUCKETS"
                )
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}.{name}")
            self.spark.sql(
                f"CREATE TABLE {self.name}.{name} {schema_ddl} USING parquet {bucket_ddl} "
                f"OPTIONS (recursiveFileLookup true) LOCATION '{escape_sql_string(self.path)}/{name}'"
            )
        return names

    def folder(self) -> OutputFolder:
        return OutputFolder(self.spark, self.path)

    def replacing(
        self, tables: Mapping[str, TableMetadata]
    ) -> AbstractContextManager[None]:
        """Like `OutputFolder.replacing`, for a block that also replaces the catalog entries."""
        self._claim(tables)
        return self.folder().replacing(tables)

    def _claim(self, names: Iterable[str]) -> None:
        """Require existing tables to be external; dropping a managed table deletes its files."""
        catalog = self.spark.catalog
        for table in (f"{self.name}.{name}" for name in names):
            if (
                catalog.tableExists(table)
                and catalog.getTable(table).tableType != "EXTERNAL"
            ):
                raise FileExistsError(f"{table} was not published by this library.")

    def _publish(self, tables: Mapping[str, DataFrame], buckets: int | None) -> None:
        buckets = buckets or MIN_BUCKETS

        def save_table(name: str, df: DataFrame) -> None:
            writer = df.write
            if keys := BUCKET_KEYS.get(name):
                # One task per bucket produces a single sorted file per bucket.
                writer = df.repartition(buckets, *keys).write
                writer = writer.bucketBy(buckets, *keys).sortBy(*keys)
            path = f"{self.path}/{name}"
            writer.saveAsTable(f"{self.name}.{name}", "parquet", "overwrite", path=path)

        def build_metadata(name: str, df: DataFrame) -> TableMetadata:
            details = {"buckets": buckets} if name in BUCKET_KEYS else {}
            return TableMetadata(df.schema.json(), details=details)

        with self.replacing(
            {name: build_metadata(name, tables[name]) for name in tables}
        ):
            for_each_table(tables, save_table)
