"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors and queries are projected in several ways and range-sorted along a Hilbert curve through
each projection. A query's candidates are the vectors in a window around it on any curve, and each
candidate's exact score is computed once. The window is the smallest that reaches a target recall on
a sample of the queries, so it is narrow for clustered vectors and wide for unclustered ones.

Each vector is stored in a single block (a contiguous range of the first curve) along with its
positions on all curves. An index over the curves maps each query's windows to the blocks to search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.kernels.batches import rebatch_by_key
from basketkin.llm.frames import ddl_to_arrow_schema
from basketkin.llm.kernels.curves import (
    CandidateBlock,
    ShiftedCurves,
    to_padded_matrix,
    merge_hits,
)
from basketkin.operators.relational import running_total, shuffle_partitions
from basketkin.sources.scratch import materialize, materialize_with_metrics

_HITS_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_BLOCK_HITS_SCHEMA = f"{_HITS_SCHEMA}, compared long"
_CHUNK_BYTES = 2 << 20
_MASK_BITS = 64


@dataclass(frozen=True)
class CurveSettings:
    """Settings for a search over `curves` Hilbert curves, each with `axes` projected dimensions.

    Recall is measured against brute force on at most `sample_queries` queries. A task holds at
    most `block_rows` vectors at a time and about as many queries; this only affects performance.
    """

    curves: int = 16
    axes: int = 12
    target_recall: float = 0.96
    sample_queries: int = 256
    block_rows: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class NeighbourSearch:
    """Search result: the `neighbours`, the `window` on each side of a query, and sample `recall`.

    `comparisons` counts the inner products for all queries, excluding those used to measure recall.
    """

    neighbours: DataFrame
    window: int
    recall: float
    comparisons: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: CurveSettings = CurveSettings(),
) -> NeighbourSearch:
    """Find the approximate top `k` vectors by inner product for each query.

    Both inputs have an integer `vec_id` and an `embedding`. The neighbours are rows of `query_id`,
    `rank`, `vec_id` and the exact `score`. Ties are broken by ascending id, and a query never
    matches its own id. If there are fewer than `k` other vectors, all are returned.

    Rows are dropped if their id is null, or their vector is null, zero or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded.
    """
    points, metrics = materialize_with_metrics(
        _select_valid_vectors(vectors, is_query=False).unionByName(
            _select_valid_vectors(queries, is_query=True)
        ),
        width=F.max(F.size("vector")),
        vectors=F.count_if(~F.col("is_query")),
        longest=F.max(F.when(~F.col("is_query"), F.col("norm"))),
    )
    dim = metrics["width"] or 1
    positions = materialize(
        _curve_positions(points, dim, metrics["longest"] or 1.0, settings)
    )
    required_windows = _required_window_sizes(points, positions, k, dim, settings)
    target_windows = required_windows[
        : math.ceil(settings.target_recall * len(required_windows))
    ]
    window = max([k + 1, *target_windows])
    block_rows = min(
        settings.block_rows, metrics["vectors"] // shuffle_partitions(points) + 1
    )
    positions = positions.withColumn("block", F.expr(f"positions[0] DIV {block_rows}"))
    hits, search_metrics = materialize_with_metrics(
        _search_blocks(points, positions, k, dim, window, settings),
        compared=F.sum("compared"),
    )
    recall = (
        float(np.mean(np.array(required_windows) <= window))
        if required_windows
        else 1.0
    )
    return NeighbourSearch(
        _merge_and_rank_hits(hits.drop("compared"), k),
        window,
        recall,
        search_metrics["compared"] or 0,
    )


def _select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    df = df.withColumn("norm", norm).filter(
        F.isnotnull("id") & norm.between(5e-324, 1e308)
    )
    deduplicated = df.groupBy("id").agg(
        F.max(F.struct("vector", "norm")).alias("chosen")
    )
    return deduplicated.select("id", F.lit(is_query).alias("is_query"), "chosen.*")


def _curve_positions(
    points: DataFrame, dim: int, max_norm: float, settings: CurveSettings
) -> DataFrame:
    """Compute `positions` for each vector and query: the number of preceding vectors per curve."""
    curves = ShiftedCurves(dim + 1, settings.curves, settings.axes, settings.seed)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_key(batches, [], _CHUNK_BYTES):
            # An extra coordinate maps vectors onto a sphere, where distance ranks inner products.
            norms = chunk["norm"].to_numpy()
            scales = np.where(chunk["is_query"], norms, max_norm)
            extra_coord = np.sqrt(np.maximum(1 - (norms / scales) ** 2, 0))
            augmented = np.column_stack(
                [to_padded_matrix(chunk["vector"], dim) / scales[:, None], extra_coord]
            )
            keys = pa.array(list(curves.keys(augmented)), pa.list_(pa.int64()))
            yield chunk.select(["id", "is_query"]).append_column("keys", keys)

    keyed = materialize(
        points.mapInArrow(add_keys, "id long, is_query boolean, keys array<long>")
    )
    entries = keyed.select(
        "id",
        "is_query",
        F.posexplode("keys").alias("curve", "key"),
        F.expr("int(!is_query) AS n"),
    )
    ranked = running_total(entries, ["curve"], ["key", "n", "id"], "n", "position")
    by_curve = F.sort_array(F.collect_list(F.struct("curve", "position")))
    return ranked.groupBy("id", "is_query").agg(by_curve["position"].alias("positions"))


def _required_window_sizes(
    points: DataFrame, positions: DataFrame, k: int, dim: int, settings: CurveSettings
) -> list[int]:
    """Return the minimum window that finds each true neighbour of the sampled queries, sorted."""
    inputs = points.select("id", "vector", "is_query", F.lit([0]).alias("positions"))
    randomized_queries = inputs.filter("is_query").orderBy(
        F.xxhash64("id", F.lit(settings.seed)), "id"
    )
    sample = (
        randomized_queries.limit(settings.sample_queries)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_hits = []
        for chunk in rebatch_by_key(batches, [], _CHUNK_BYTES):
            for queries in sample:
                hits = CandidateBlock(chunk, dim).best(queries, k, window=1)
                top_hits = [
                    merge_hits(
                        pa.concat_batches([*top_hits, hits.drop_columns("compared")]), k
                    )
                ]
        yield from top_hits

    ground_truth = _merge_and_rank_hits(
        inputs.filter("NOT is_query").mapInArrow(search_brute_force, _HITS_SCHEMA), k
    )
    query_positions = positions.filter("is_query").selectExpr(
        "id AS query_id", "positions AS start"
    )
    vector_positions = positions.filter("NOT is_query").selectExpr(
        "id AS vec_id", "positions"
    )
    window_sizes = F.zip_with(
        "start", "positions", lambda a, b: F.greatest(a - b, b - a + 1)
    )
    pairs = ground_truth.join(query_positions, "query_id").join(
        vector_positions, "vec_id"
    )
    return sorted(row[0] for row in pairs.select(F.array_min(window_sizes)).collect())


def _assign_queries_to_blocks(positions: DataFrame, window: int) -> DataFrame:
    """Map each query `id` to every `block` with vectors in a cell that overlaps its windows.

    A cell is a range of `2 * window` positions on a curve. Sets of blocks are stored as bitmasks.
    """
    entries = positions.select(
        "*", F.posexplode("positions").alias("curve", "position")
    )
    cell_keys = ["curve", "cell"]
    merged_mask = F.bit_or("mask").alias("mask")
    cell_index = entries.filter("NOT is_query").selectExpr(
        "curve",
        f"position DIV {2 * window} AS cell",
        f"block - block % {_MASK_BITS} AS first_block",
        f"shiftleft(1L, int(block % {_MASK_BITS})) AS mask",
    )
    cell_index = materialize(
        cell_index.groupBy(*cell_keys, "first_block").agg(merged_mask)
    )
    first_cell, last_cell = (
        f"greatest(position + {n}, 0) DIV {2 * window}" for n in (-window, window - 1)
    )
    query_cells = entries.filter("is_query").selectExpr(
        "id", "curve", f"explode(sequence({first_cell}, {last_cell})) AS cell"
    )
    block_masks = (
        query_cells.join(cell_index, cell_keys)
        .groupBy("id", "first_block")
        .agg(merged_mask)
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_MASK_BITS - 1)), lambda n: F.getbit("mask", n) == 1
    )
    return block_masks.withColumn("bit", F.explode(set_bits)).selectExpr(
        "id", "first_block + bit AS block"
    )


def _search_blocks(
    points: DataFrame,
    positions: DataFrame,
    k: int,
    dim: int,
    window: int,
    settings: CurveSettings,
) -> DataFrame:
    """Find each query's top hits per assigned block, replicating hot blocks to spread the load."""
    indexed_points = points.join(positions, ["id", "is_query"])
    assignments = materialize(_assign_queries_to_blocks(positions, window))
    num_replicas = F.ceil(F.count("*") / settings.block_rows).alias("copies")
    replica_counts = materialize(assignments.groupBy("block").agg(num_replicas))
    columns = ["id", "vector", "positions"]
    vectors = indexed_points.filter("NOT is_query").join(replica_counts, "block")
    vectors = vectors.selectExpr(
        *columns, "block", "explode(sequence(0L, copies - 1)) AS copy"
    )
    queries = (
        indexed_points.filter("is_query")
        .drop("block")
        .join(assignments.join(replica_counts, "block"), "id")
    )
    queries = queries.selectExpr(
        *columns, "block", "pmod(xxhash64(id), copies) AS copy"
    )
    schema = ddl_to_arrow_schema(_BLOCK_HITS_SCHEMA)

    def search_block(block_queries: pa.Table, block_vectors: pa.Table) -> pa.Table:
        block_queries, block_vectors = (
            pa.concat_batches(table.to_batches())
            for table in (block_queries, block_vectors)
        )
        return pa.table(
            CandidateBlock(block_vectors, dim)
            .best(block_queries, k, window)
            .cast(schema)
        )

    # The data is small but compute-heavy, so Spark must not coalesce these partitions.
    grouped_queries, grouped_vectors = (
        df.repartition(shuffle_partitions(df), "block", "copy").groupBy("block", "copy")
        for df in (materialize(queries), vectors)
    )
    return grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_block, _BLOCK_HITS_SCHEMA
    )


def _merge_and_rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge any number of hit lists per query into its top `k` ranked rows."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in rebatch_by_key(batches, [], _CHUNK_BYTES):
            merged = merge_hits(pa.concat_batches([*pending, merge_hits(chunk, k)]), k)
            yield merged.slice(0, len(merged) - 1)
            pending = [merged.slice(len(merged) - 1)]
        yield from pending

    hits = hits.filter("size(ids) > 0")
    partitioned = hits.repartition(
        shuffle_partitions(hits), "query_id"
    ).sortWithinPartitions("query_id")
    exploded = partitioned.mapInArrow(merge_partition, _HITS_SCHEMA).select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores"))
    )
    columns = (
        "query_id",
        "pos + 1 AS rank",
        "col.ids AS vec_id",
        "col.scores AS score",
    )
    return exploded.selectExpr(*columns)
