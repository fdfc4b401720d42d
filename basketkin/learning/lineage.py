"""Keep group IDs stable when a hierarchy is retrained, so downstream reports stay valid."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketkin.kernels.matching import max_weight_matching
from basketkin.operators.relational import union_all
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import materialize, scratch_scope

# Maps each change type to the column that identifies the affected group.
_GROUP_COLUMN_BY_CHANGE = {"split": "old_group", "merged": "new_group"}


def align_group_ids(published: DataFrame, retrained: DataFrame) -> DataFrame:
    """Return each product's `old_group` and `new_group` per `level_name`, or null where absent.

    Both hierarchies have `product_id` and one `<level>_group` column per level. New groups are
    matched one-to-one to old IDs, maximizing the number of products that keep their group ID.
    Unmatched groups get IDs above the highest old ID, ordered by their minimum `product_id`.
    """
    old = _unpivot_levels(published, "old_group")
    new = _unpivot_levels(retrained, "learnt")
    joined = materialize(old.join(new, ["level_name", "product_id"], "full"))
    overlaps = joined.groupBy("level_name", "old_group", "learnt").agg(
        F.count("*").alias("shared"), F.min("product_id").alias("lowest")
    )

    def assign_group_ids(level: pa.Table) -> pa.Table:
        groups = level.sort_by("lowest")["learnt"].drop_null().unique().to_numpy()
        old_ids = np.unique(level["old_group"].drop_null())
        common = level.drop_null()
        weights = np.zeros((len(groups), len(old_ids)), np.int64)
        row_indices = groups.argsort()[np.sort(groups).searchsorted(common["learnt"])]
        weights[row_indices, old_ids.searchsorted(common["old_group"])] = common[
            "shared"
        ]
        matches = max_weight_matching(weights)
        new_ids = old_ids.max(initial=-1) + np.cumsum(matches < 0)
        new_ids[matches >= 0] = old_ids[matches[matches >= 0]]
        names = pa.repeat(level["level_name"][0], len(groups))
        return pa.table(
            {"level_name": names, "learnt": groups, "new_group": new_ids.astype("i4")}
        )

    # Each task gets one level's overlaps, whose size is bounded by group count, not product count.
    schema = "level_name string, learnt int, new_group int"
    id_mapping = materialize(
        overlaps.groupBy("level_name").applyInArrow(assign_group_ids, schema)
    )
    aligned = joined.join(id_mapping, ["level_name", "learnt"], "left")
    return aligned.select("level_name", "product_id", "old_group", "new_group")


def find_splits_and_merges(moves: DataFrame) -> DataFrame:
    """Return the group pairs where an old group was `split` or a new group `merged` several.

    Only products present in both hierarchies are counted, as `shared_products`.
    """
    overlaps = moves.dropna().groupBy("level_name", "old_group", "new_group")
    overlaps = overlaps.agg(F.count("*").alias("shared_products"))
    return union_all(
        overlaps.withColumn(
            "parts", F.count("*").over(Window.partitionBy("level_name", group_col))
        )
        .filter(F.col("parts") > 1)
        .select("level_name", F.lit(change).alias("change"), *overlaps.columns[1:])
        for change, group_col in _GROUP_COLUMN_BY_CHANGE.items()
    )


def republish_hierarchy(retrained: DataFrame, path: str) -> DataFrame:
    """Overwrite the `hierarchy` table at `path`, preserving group IDs (from 0 on the first run).

    Also writes `splits_and_merges`, and writes and returns `moves`: each product's old and new
    group per level, flagged with `was_split` for the old group and `was_merged` for the new one.
    """
    folder = OutputFolder(retrained.sparkSession, path)
    with scratch_scope(), folder.update() as update:
        published = (
            folder.read("hierarchy")
            if "hierarchy" in folder.tables
            else retrained.limit(0)
        )
        flagged = moves = materialize(align_group_ids(published, retrained))
        changes = materialize(find_splits_and_merges(moves))
        flag_cols = [f"was_{change}" for change in _GROUP_COLUMN_BY_CHANGE]
        for flag_col, (change, group_col) in zip(
            flag_cols, _GROUP_COLUMN_BY_CHANGE.items()
        ):
            groups = (
                changes.filter(F.col("change") == change)
                .select("level_name", group_col)
                .distinct()
            )
            flagged = flagged.join(
                groups.withColumn(flag_col, F.lit(True)), groups.columns, "left"
            )
        update.replace(
            "moves", flagged.select(*moves.columns, *flag_cols).fillna(False, flag_cols)
        )
        update.replace("splits_and_merges", changes)
        update.replace("hierarchy", _pivot_levels(moves, _get_level_names(retrained)))
    return folder.read("moves")


def _get_level_names(hierarchy: DataFrame) -> list[str]:
    return [
        name.removesuffix("_group")
        for name in hierarchy.columns
        if name.endswith("_group")
    ]


def _unpivot_levels(hierarchy: DataFrame, value_col: str) -> DataFrame:
    group_cols = [
        F.col(f"{level}_group").cast("int").alias(level)
        for level in _get_level_names(hierarchy)
    ]
    return hierarchy.unpivot("product_id", group_cols, "level_name", value_col)


def _pivot_levels(moves: DataFrame, levels: Sequence[str]) -> DataFrame:
    by_product = moves.dropna(subset="new_group").groupBy("product_id")
    pivoted = by_product.pivot("level_name", list(levels)).max("new_group")
    return pivoted.withColumnsRenamed({level: f"{level}_group" for level in levels})
