"""Save and load counts and scores. Counts are expensive, so they are persisted for rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.concurrency import for_each_table
from basketkin.operators.counts import BY_MODEL, CountModel, tag_model
from basketkin.operators.relational import union_all
from basketkin.settings import ModelTag
from basketkin.sources.outputs import OutputFolder

COUNT_TABLES = ("totals", "products", "pairs")
# Partitioning by model would create millions of small files, so models share a few buckets.
MODEL_BUCKETS = 16
_MODEL_BUCKET_EXPR = f"pmod(model_id, {MODEL_BUCKETS})"


def _read_model_table(
    folder: OutputFolder, name: str, model_id: int | None
) -> DataFrame:
    if model_id is None:
        return folder.read(name)
    is_bucketed = (
        folder.has(name) and folder.tables[name].bucket_by == _MODEL_BUCKET_EXPR
    )
    df = folder.read(name, [model_id % MODEL_BUCKETS] if is_bucketed else None)
    return df.filter(F.col("model_id") == model_id)


def save_counts(model: CountModel, path: str, shared: bool = True) -> dict[str, int]:
    """Overwrite the three tagged count tables and return their row counts.

    If `shared`, tables are bucketed by model ID so that one model can be read or replaced cheaply.
    """
    folder = OutputFolder(model.pairs.sparkSession, path)
    return folder.write(model.tables(), _MODEL_BUCKET_EXPR if shared else None)


def load_counts(
    spark: SparkSession, path: str, model_id: int | None = None
) -> CountModel:
    """Load the stored counts, optionally filtered to one model."""
    folder = OutputFolder(spark, path)
    return CountModel(
        *[_read_model_table(folder, name, model_id) for name in COUNT_TABLES],
        by=BY_MODEL,
    )


def register_counts(model: CountModel, prefix: str = "counted") -> None:
    """Register the temp views `<prefix>_totals`, `<prefix>_products` and `<prefix>_pairs`."""
    for name, df in model.tables().items():
        df.createOrReplaceTempView(f"{prefix}_{name}")


def replace_model(model: CountModel, tag: ModelTag, path: str) -> None:
    """Replace all stored counts for `tag.model_id`, rewriting only that model's bucket."""
    spark = model.pairs.sparkSession
    # The tombstone deletes the model's old rows even from tables where it has no new rows.
    tombstone = spark.range(tag.model_id, tag.model_id + 1, numPartitions=1).toDF(
        "model_id"
    )

    def upsert(name: str, df: DataFrame) -> None:
        is_tombstone = F.col(df.columns[-1]).isNull()
        update.upsert(
            name, union_all([df, tombstone]), BY_MODEL, is_tombstone, _MODEL_BUCKET_EXPR
        )

    with OutputFolder(spark, path).update() as update:
        for_each_table(tag_model(model, tag).tables(), upsert)


def save_scores(scores: DataFrame, path: str, shared: bool = True) -> int:
    """Overwrite the scores table and return its row count."""
    folder = OutputFolder(scores.sparkSession, path)
    return folder.write({"scores": scores}, _MODEL_BUCKET_EXPR if shared else None)[
        "scores"
    ]


def load_scores(
    spark: SparkSession, path: str, model_id: int | None = None
) -> DataFrame:
    """Load the stored scores, optionally filtered to one model."""
    return _read_model_table(OutputFolder(spark, path), "scores", model_id)
