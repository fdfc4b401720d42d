"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are shuffled, concatenated and split into blocks of equal token count.
Slot `i` of the schedule is assigned to the source whose subinterval of [0, 1) contains the
fractional part of `i` times the golden ratio, and a source's n-th slot gets its n-th block. This
keeps sources close to their target proportions in every contiguous range of the schedule, not just
overall. All per-source state stays in Spark, so any number of sources is supported.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketkin.llm.frames import with_row_ids, text_hash, word_count
from basketkin.operators.relational import (
    rank_rows,
    running_total,
    shuffle_partitions,
    union_all,
)
from basketkin.sources.scratch import materialize, materialize_with_metrics

# Store points in [0, 1) as multiples of 2 ** -62 so that later slots do not lose precision.
_FIXED_POINT_SCALE = 1 << 62
_GOLDEN_STEP = (math.isqrt(5 * _FIXED_POINT_SCALE**2) - _FIXED_POINT_SCALE) // 2
_CELLS_PER_STRIP = 256


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = rank_rows(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def allocate_budget(sources: DataFrame, budget: float) -> Column:
    """Allocate a budget by `weight`, redistributing any excess over a row's `limit` by weight.

    Returns a column with each row's allocation. Uses water-filling: each pass over `sources`
    raises the allocation per unit of weight, until no more rows reach their limit.
    """
    weight = F.col("weight")
    limit = F.col("limit")
    level = 0.0
    while True:
        is_capped = limit <= weight * level
        sums = F.zeroifnull(F.sum(F.when(is_capped, limit))), F.sum(
            F.when(~is_capped, weight)
        )
        allocated, remaining_weight = sources.agg(*sums).first()
        if not remaining_weight or (budget - allocated) / remaining_weight <= level:
            return F.least(limit.cast("double"), weight * level)
        level = (budget - allocated) / remaining_weight


class SourceMix:
    """A weighted training mix of documents (`doc_id`, `source`, `text`).

    A budget of `volume` times the corpus size is split across sources by `weights`. Each source is
    capped at `max_passes` passes, and any shortfall is redistributed to the others. `size` measures
    a document and defaults to its word count. Each source contributes its target, rounded to a
    whole token.

    `weights` is a mapping or a DataFrame of `source` and `weight`. Null is treated as a regular
    source, and sources without a positive weight contribute nothing. Ordering is deterministic
    given the ids, texts and `seed`.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | DataFrame,
        volume: float = 1.0,
        max_passes: int = 1,
        block_size: int = 2048,
        size: Column | None = None,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._block_size = block_size
        self._seed = seed
        size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
        doc_sizes = with_row_ids(
            docs.select(
                "doc_id", "source", text_hash().alias("text_hash"), size.alias("size")
            )
        )
        sources, metrics = materialize_with_metrics(
            _summarize_sources(doc_sizes, weights), size=F.sum("source_size")
        )
        sources = sources.withColumn("limit", max_passes * F.col("source_size"))
        plan = (
            sources.withColumn(
                "target", allocate_budget(sources, volume * (metrics["size"] or 0))
            )
            .withColumn("quota", F.bround("target").cast("long"))
            .withColumn(
                "blocks", F.expr(f"(quota + {block_size - 1:d}) DIV {block_size:d}")
            )
            .withColumn("all", F.lit(0))
        )
        # A source's cumulative block offset also serves as its id.
        plan = running_total(
            plan, ["all"], [F.asc_nulls_last("source")], "blocks", "source_no"
        )
        plan, metrics = materialize_with_metrics(
            plan, blocks=F.zeroifnull(F.sum("blocks"))
        )
        source_stats = plan.selectExpr(
            "source AS name", "source_no", "source_size", "target", "quota"
        )
        self._sized = doc_sizes.join(
            source_stats, F.col("source").eqNullSafe(F.col("name"))
        )
        self._pieces = self._blocks().join(
            _assign_slots(plan, metrics["blocks"]), ["source_no", "block"]
        )

    def schedule(self) -> DataFrame:
        """Return one row per document segment: tokens `start` to `end`, at `position` in a `slot`.

        Training reads the slots in ascending order. Only a source's last block can be partial.
        """
        columns = ("slot", "position", "source", "doc_id", "pass_no", "start", "end")
        return self._pieces.select(*columns)

    def usage(self) -> DataFrame:
        """Return each row's `size` and tokens sampled (`taken`), plus source size and target."""
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )
        return self._taken().select(*columns)

    def documents(self) -> DataFrame:
        """Return the input rows, repeated once for each pass that samples them.

        Texts are never truncated: the one that crosses a source's target is included if at least
        half of it fits. Rows with the same id, source and text split their total passes evenly.
        """
        join_keys = ["identity", "text_hash"]
        id_columns = ("doc_id", "source")
        identity = F.xxhash64(*id_columns, *map(F.isnull, id_columns)).alias("identity")
        passes = F.sum(F.round(F.try_divide("taken", "size")).cast("int")).alias(
            "passes"
        )
        pass_counts = (
            self._taken()
            .groupBy(identity, "text_hash")
            .agg(passes, F.count("*").alias("n"))
        )
        rows = self._docs.select(
            F.struct("*").alias("doc"), identity, text_hash().alias(join_keys[1])
        )
        sampled = rows.join(materialize(pass_counts.filter("passes > 0")), join_keys)
        sampled = sampled.withColumn(
            "nth", F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
        )
        copies = F.expr("explode(array_repeat(0, INT((passes + nth - 1) DIV n)))")
        return sampled.withColumn("copy", copies).select("doc.*")

    def _taken(self) -> DataFrame:
        row_usage = self._pieces.groupBy("row").agg(
            F.sum(F.col("end") - F.col("start")).alias("taken"),
            F.min("slot").alias("first_slot"),
        )
        return self._sized.join(row_usage, "row", "left").fillna(0, ["taken"])

    def _blocks(self) -> DataFrame:
        """Split each source's documents into per-block segments, reshuffling on every pass."""
        rows = self._sized.filter("size > 0 AND quota > 0")
        last_pass = F.expr("(quota - 1) div source_size")
        rows = rows.withColumn("pass_no", F.explode(F.sequence(F.lit(0), last_pass)))
        sort_key = F.xxhash64(F.lit(self._seed), "pass_no", "doc_id", "text_hash")
        rows = rows.withColumn("draw", sort_key)
        rows = rows.drop("name", "source_size", "target", "text_hash")
        offsets = running_total(
            rows, ["source_no"], ["pass_no", "draw", "row"], "size", "first"
        )
        doc_start = F.col("first")
        block_size = self._block_size
        doc_end = F.least(doc_start + F.col("size"), "quota")
        offsets = offsets.filter("first < quota").withColumn("last", doc_end)
        blocks = F.expr(
            f"sequence(first div {block_size}, (last - 1) div {block_size})"
        )
        block_start = F.col("block") * block_size
        return offsets.withColumn("block", F.explode(blocks)).withColumns(
            {
                "position": F.greatest(doc_start - block_start, F.lit(0)),
                "start": F.greatest(block_start - doc_start, F.lit(0)),
                "end": F.least("last", block_start + block_size) - doc_start,
            }
        )


def _summarize_sources(
    doc_sizes: DataFrame, weights: Mapping[str | None, float] | DataFrame
) -> DataFrame:
    """Return the `source_size` and non-negative `weight` of each `source` that has rows."""
    if isinstance(weights, Mapping):
        columns = pa.array(weights, pa.string()), pa.array(
            weights.values(), pa.float64()
        )
        weights = doc_sizes.sparkSession.createDataFrame(
            pa.table(columns, ["source", "weight"])
        )
    combined = union_all(
        [doc_sizes.select("source", "size"), weights.select("source", "weight")]
    )
    weight = F.greatest(F.max("weight").cast("double"), F.lit(0)).alias("weight")
    sources = combined.groupBy("source").agg(F.sum("size").alias("source_size"), weight)
    return sources.dropna(subset="source_size")


def _assign_slots(plan: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each slot to a source, with its rank within that source as `block`.

    [0, 1) is divided into one cell per block, and each source owns a contiguous range of cells.
    Gaps between n golden-ratio points are always below 2 / n, so twice as many slots as blocks are
    enough for every source. Slots that a source does not need stay empty.
    """
    num_partitions = shuffle_partitions(plan)
    last_cell = "source_no + blocks - 1"
    starts = F.expr(f"explode(sequence(source_no, {last_cell}, {_CELLS_PER_STRIP}L))")
    strips = (
        plan.filter("blocks > 0")
        .withColumn("start", starts)
        .repartition(num_partitions, "start")
    )
    cells_sql = f"explode(sequence(start, least(start + {_CELLS_PER_STRIP - 1}, {last_cell}))) AS cell"
    point = f"CAST(id + 1 AS DECIMAL(18)) * {_GOLDEN_STEP} % {_FIXED_POINT_SCALE}"
    slots = plan.sparkSession.range(0, 2 * num_blocks, 1, num_partitions)
    slots = slots.selectExpr(
        "id AS slot",
        f"{point} * {num_blocks:d} DIV {_FIXED_POINT_SCALE} AS cell",
        "1 AS one",
    )
    # Force a sort-merge join: Spark would estimate one cell per source and broadcast them.
    slots = slots.join(strips.selectExpr("source_no", cells_sql).hint("merge"), "cell")
    ranked = running_total(slots, ["source_no"], ["slot"], "one", "block")
    return ranked.select("source_no", "block", "slot")
