"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LINE_SCHEMA = (
    "store_id long, product_id long, customer_id long, basket_id long, week_id long"
)
SCORE_SCHEMA = "model_id long, product_a long, product_b long, similarity_index long, role_index long"
SALES_SCHEMA = (
    "ss_store_sk long, ss_item_sk long, ss_customer_sk long, ss_ticket_number long, "
    "ss_sold_date_sk long"
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that later scans do not need Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in frame.select(*(columns or "*")).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_parquet_rows(directory: Path) -> list[tuple]:
    """Read all Parquet files under a directory with DuckDB, independently of Spark."""
    scan_sql = f"read_parquet('{directory}/**/*.parquet', hive_partitioning = false)"
    return duckdb.connect().sql(f"FROM {scan_sql} ORDER BY ALL NULLS FIRST").fetchall()


def snapshot_files(directory: Path) -> set:
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def with_reversed_pairs(pairs: Iterable[tuple]) -> list[tuple]:
    """Return each (model, a, b, ...) row along with its reverse, (model, b, a, ...)."""
    return [
        row for m, a, b, *rest in pairs for row in ((m, a, b, *rest), (m, b, a, *rest))
    ]


def get_physical_plan(frame: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan, which is the final executed plan if `frame` was collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain(mode)
    return buffer.getvalue()


def max_output_rows(frame: DataFrame) -> int:
    """Return the largest output row count of any plan node. Collect `frame` before calling."""

    def subtree_max(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return subtree_max(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return subtree_max(node.plan())
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        row_count = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                row_count,
                *(subtree_max(children.apply(i)) for i in range(children.size())),
            ]
        )

    return subtree_max(frame._jdf.queryExecution().executedPlan())


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def connect(directory: str):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def assert_matches_sql(actual: pa.Table, connection, sql: str) -> None:
    """Assert that `actual` has the same schema and rows as the query, including duplicates.

    Doubles are compared with a relative tolerance of 1e-9.
    """
    connection.register("actual", actual)
    connection.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    columns, expected_columns = (
        [row[:2] for row in connection.sql(f"DESCRIBE {name}").fetchall()]
        for name in ("actual", "expected")
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    keys = ", ".join(f'"{name}"' for name, dtype in columns if dtype != "DOUBLE")
    extra, missing = (
        connection.sql(
            f"SELECT {keys} FROM {a} EXCEPT ALL SELECT {keys} FROM {b} LIMIT 5"
        )
        for a, b in (("actual", "expected"), ("expected", "actual"))
    )
    extra = extra.fetchall()
    missing = missing.fetchall()
    assert not extra and not missing, f"surplus rows {extra}, missing rows {missing}"
    for name in (name for name, dtype in columns if dtype == "DOUBLE"):
        values, expected_values = (
            connection.sql(f'SELECT "{name}" FROM {table_name} ORDER BY {keys}').df()[
                name
            ]
            for table_name in ("actual", "expected")
        )
        np.testing.assert_allclose(
            values, expected_values, rtol=1e-9, atol=1e-12, err_msg=name
        )
