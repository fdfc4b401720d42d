"""Run the scoring scripts on a database of published counts."""

from __future__ import annotations

from dataclasses import asdict
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketkin.session import clone_session
from basketkin.settings import Limits
from basketkin.sources.database import Database, escape_sql_string
from basketkin.sources.outputs import TableMetadata

RESULT_TABLE = "explained_scores"


def run_script(spark: SparkSession, name: str) -> None:
    """Run `functions`, `limits` or `scoring`. Statements must end with a semicolon and newline."""
    script = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for statement in script.split(";\n")[:-1]:
        spark.sql(statement)


def install_functions(database: Database) -> None:
    """Create the formula and flag functions and the `usable_pairs` view for all sessions."""
    run_script(_create_script_session(database), "functions")


def score_in_sql(database: Database, limits: Limits = Limits()) -> DataFrame:
    """Rebuild the `explained_scores` table using the installed functions and return it."""
    session = _create_script_session(database)
    metadata = TableMetadata(StructType().json())
    run_script(session, "limits")
    for name, value in asdict(limits).items():
        session.sql(f"SET VARIABLE {name} = {value:d}")
    with database.replacing({RESULT_TABLE: metadata}):
        run_script(session, "scoring")
        metadata.schema = database.table(RESULT_TABLE).schema.json()
    return database.table(RESULT_TABLE)


def _create_script_session(database: Database) -> SparkSession:
    """Create an isolated session, since the scripts switch database and declare variables."""
    substitutions = {
        "database": database.name,
        "folder": escape_sql_string(database.path),
    }
    return clone_session(
        database.spark, {"spark.sql.variable.substitute": "true", **substitutions}
    )
