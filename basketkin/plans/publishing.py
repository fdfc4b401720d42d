"""Jobs that publish the stored models as SQL tables for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.operators.relational import union_all
from basketkin.operators.scoring import score_model
from basketkin.plans.inputs import Retailer
from basketkin.settings import Limits
from basketkin.sources.database import Database
from basketkin.sql.scripts import install_functions, score_in_sql

_CONTROL_VALUES = {
    "totals": "total_baskets",
    "products": "customer_count",
    "pairs": "customers_both",
    "scores": "similarity_index + role_index",
}


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "affinity",
    limits: Limits = Limits(),
) -> DataFrame:
    """Publish all stored models as the catalog tables `totals`, `products`, `pairs` and `scores`.

    Data files are written to `output`, defaulting to the database location. Reads the tables back
    from the catalog and returns a row count and control sum for each table and model.
    """
    target_db = Database(spark, database, output)
    target_db.publish_counts(Retailer(spark, data_dir).stored_counts())
    target_db.publish_scores(score_model(target_db.counts(), limits))
    return union_all(
        target_db.table(table_name)
        .groupBy(F.lit(table_name).alias("table_name"), "model_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.expr(control_expr)).alias("control_sum"),
        )
        for table_name, control_expr in _CONTROL_VALUES.items()
    )


def score_counts_in_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "affinity_sql",
    limits: Limits = Limits(),
) -> DataFrame:
    """Run stage 3 in pure SQL and publish the stored models' scores with intermediate values.

    Creates the three count tables, `explained_scores`, and a SQL function for each formula and
    flag. Analysts can call these functions in their own queries with custom limits.
    """
    target_db = Database(spark, database, output)
    target_db.publish_counts(Retailer(spark, data_dir).stored_counts())
    install_functions(target_db)
    return score_in_sql(target_db, limits)
