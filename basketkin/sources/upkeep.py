"""Incremental updates to stored purchase lines and published scores."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.functions.weeks import in_window
from basketkin.operators.counts import PAIR_KEY
from basketkin.operators.prepare import LINE_COLUMNS, resolve_sales
from basketkin.operators.relational import union_all
from basketkin.operators.scoring import INDEXES, MEASURES, mirror_pairs
from basketkin.settings import WEEKS_PER_YEAR, WeekWindow
from basketkin.sources.outputs import OutputFolder, hash_bucket_expr
from basketkin.sources.scratch import materialize, materialize_with_metrics

# Late-arriving lines belong to recent weeks, so older buckets do not need rewriting.
FOUR_WEEK_BUCKET_EXPR = "week_id div 4"


def _change_type(existed: Column, exists: Column) -> Column:
    return F.when(~existed, "insert").when(~exists, "delete").otherwise("update")


@dataclass(frozen=True)
class LineStore:
    """A store of purchase lines that supports merging late-arriving sales.

    The dated sales are stored alongside the lines because a late line can restore previously
    excluded ones, by supplying a dropped basket's missing customer or store or shifting the window.
    """

    spark: SparkSession
    path: str

    def load(
        self, dated_sales: DataFrame, skip: int = 1, weeks: int = WEEKS_PER_YEAR
    ) -> None:
        """Run a full load from dated sales, replacing any existing data."""
        folder = OutputFolder(self.spark, self.path)
        folder.note(batches=None)
        folder.write({"sales": dated_sales.select(*LINE_COLUMNS)}, bucket_by="0")
        resolved = resolve_sales(folder.read("sales"))
        folder.write(
            {"lines": resolved.within(resolved.span.opening(skip, weeks))},
            FOUR_WEEK_BUCKET_EXPR,
        )
        folder.note(skip=skip, weeks=weeks, span=asdict(resolved.span), batches=[])

    def lines(self) -> DataFrame:
        return OutputFolder(self.spark, self.path).read("lines")

    def merge(self, late_sales: DataFrame, batch: str) -> DataFrame:
        """Idempotently merge a named batch of dated sales and return the changed baskets.

        Only baskets in the batch, or in weeks that enter or leave the window, are
        reprocessed.
        """
        folder = OutputFolder(self.spark, self.path).recover()
        stored = folder.read("lines")
        metadata = folder.notes
        if metadata.get("batches") is None:
            raise FileNotFoundError(
                f"The store in {self.path} was not loaded to its end."
            )
        if batch in metadata["batches"]:
            return diff_baskets(stored.limit(0), stored.limit(0))
        late_sales, span = materialize_with_metrics(
            late_sales.select(*LINE_COLUMNS),
            start=F.least(F.min("week_id"), F.lit(metadata["span"]["start"])),
            end=F.greatest(F.max("week_id"), F.lit(metadata["span"]["end"])),
        )
        old_window, new_window = (
            WeekWindow(**bounds).opening(metadata["skip"], metadata["weeks"])
            for bounds in (metadata["span"], span)
        )
        stored_sales = folder.read("sales")
        week = F.col("week_id")
        affected = late_sales
        if new_window != old_window:
            membership_changed = in_window(week, new_window) != in_window(
                week, old_window
            )
            affected = late_sales.union(stored_sales.filter(membership_changed))
        affected = materialize(affected.select("basket_id").distinct())
        sales = materialize(
            stored_sales.join(affected, "basket_id", "left_semi").unionByName(
                late_sales
            )
        )
        lines = materialize(resolve_sales(sales).within(new_window))
        changes = materialize(
            diff_baskets(stored.join(affected, "basket_id", "left_semi"), lines)
        )

        batches = [*metadata["batches"], batch]
        key = ["basket_id", "week_id"]
        upserts = union_all([lines, stored.select(key)]).join(
            changes, "basket_id", "left_semi"
        )
        with folder.update(span=span, batches=batches) as update:
            update.append("sales", late_sales, len(batches))
            update.upsert("lines", upserts, key, removed=F.isnull("customer_id"))
        return changes


def diff_baskets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the baskets whose purchase lines differ in any column or in duplicate count."""
    sides = {"before": before, "after": after}
    line_counts = (
        union_all(df.withColumn("side", F.lit(side)) for side, df in sides.items())
        .groupBy(*LINE_COLUMNS)
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
    )
    agg_exprs = {
        f"{key}_{side}": F.max(F.when(F.col(side) > 0, F.col(f"{key}_id")))
        for key in ("customer", "store")
        for side in sides
    }
    agg_exprs |= {f"lines_{side}": F.sum(side) for side in sides}
    baskets = line_counts.groupBy("basket_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()],
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
    )
    change_type = _change_type(F.col("lines_before") > 0, F.col("lines_after") > 0)
    return baskets.filter("differs").select(
        "basket_id", change_type.alias("change_type"), *agg_exprs
    )


def publish_scores(scores: DataFrame, path: str, num_buckets: int = 16) -> None:
    """Write one model's scores bucketed by product, so a refresh can skip unchanged buckets."""
    folder = OutputFolder(scores.sparkSession, path)
    folder.write({"scores": scores}, hash_bucket_expr("product_a", num_buckets))


def refresh_scores(
    pairs: DataFrame, path: str, model_id: int | None = None
) -> DataFrame:
    """Sync one model's stored scores with newly scored `pairs`, rewriting only changed buckets.

    `model_id` is required unless the table holds exactly one model or has no `model_id` column.
    Returns every old or new pair in both directions, with its `change_type` and old indexes.
    """
    new_cols = list(MEASURES)
    old_cols = [f"old_{measure}" for measure in MEASURES]
    with OutputFolder(pairs.sparkSession, path).update(recipe=None) as update:
        published = update.folder.read("scores")
        model_tag = _resolve_model_tag(published, model_id)
        for name, value in model_tag.items():
            published = published.filter(F.col(name) == value)
        published = published.filter(F.col("product_a") < F.col("product_b"))
        joined = pairs.select(*PAIR_KEY, *new_cols).join(
            published.withColumnsRenamed(dict(zip(new_cols, old_cols))),
            list(PAIR_KEY),
            "full",
        )
        change_type = F.when(
            F.array(*new_cols) == F.array(*old_cols), "same"
        ).otherwise(
            _change_type(F.col(old_cols[0]).isNotNull(), F.col(new_cols[0]).isNotNull())
        )
        output_cols = ["change_type", *new_cols, *[f"old_{index}" for index in INDEXES]]
        changes = materialize(
            joined.withColumn("change_type", change_type).select(
                *PAIR_KEY, *output_cols
            )
        )
        upserts = mirror_pairs(
            changes.filter(F.col("change_type") != "same")
        ).withColumns(model_tag)
        update.upsert(
            "scores",
            upserts,
            [*model_tag, *PAIR_KEY],
            removed=F.col(new_cols[0]).isNull(),
        )
    return mirror_pairs(changes, measures=output_cols)


def _resolve_model_tag(scores: DataFrame, model_id: int | None) -> dict[str, Column]:
    if "model_id" not in scores.columns:
        return {}
    if model_id is None:
        model_id, max_model_id = scores.agg(
            F.min("model_id"), F.max("model_id")
        ).first()
        if model_id is None or model_id != max_model_id:
            raise ValueError("Say which model of the stored scores is to be refreshed.")
    return {"model_id": F.lit(model_id).cast("bigint")}
