"""Partition the product co-occurrence matrix into tasks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A 1,536 x 1,536 tile with seven counters per cell takes about 130 MB.
MAX_BLOCK_PRODUCTS = 1536
MAX_TILE_SLOTS = MAX_BLOCK_PRODUCTS**2
MIN_BLOCK_PRODUCTS = 128
# Four blocks make ten tiles, which keeps a small job parallel without a second shuffle.
PARALLEL_BLOCKS = 4
MAX_TASK_ITEMS = 64_000_000
MIN_TASK_ITEMS = 50_000


@dataclass(frozen=True)
class Workload:
    """Size statistics for a pair-counting job.

    Attributes:
        products: Number of distinct products in the largest group (model).
        items: Total number of elements across all product sets.
        partners: For the largest group, the sum of squared sizes of the product sets that
            generate candidate pairs, if there are any.
        share: The largest group's fraction of `items`.
    """

    products: int
    items: int
    partners: int | None = None
    share: float = 1.0

    @classmethod
    def measure(cls, products: DataFrame, by: Sequence[str]) -> Workload:
        """Compute the workload from the `items` and `partners` counts of each group's products."""
        sum_exprs = [F.sum(name).alias(name) for name in ("items", "partners")]
        groups = products.groupBy(*by).agg(F.count("*").alias("products"), *sum_exprs)
        max_share = F.max("items") / F.sum("items")
        stats = groups.agg(
            F.max("products"), F.sum("items"), F.max("partners"), max_share
        ).first()
        return cls(*[value or 0 for value in stats])


def _choose_task_count(num_items: int, cores: int) -> int:
    return max(
        math.ceil(num_items / MAX_TASK_ITEMS),
        min(cores, num_items // MIN_TASK_ITEMS),
        1,
    )


@dataclass(frozen=True)
class Tiling:
    """A partitioning of each matrix axis into `blocks` of products, with one tile per block pair.

    Within a tile, groups are hash-partitioned into `lanes` and each group's product sets are split
    into `shards`. Each (tile, shard, lane) is one task. `sparse` tiles store counters only for
    candidate pairs, so they cannot be sharded. `only` restricts the tiling to a range of tile IDs;
    see `part`.
    """

    blocks: int = 1
    shards: int = 1
    lanes: int = 1
    sparse: bool = False
    only: range | None = None

    def __post_init__(self) -> None:
        if self.sparse and self.shards > 1:
            raise ValueError(
                "A sparse tile needs all its holders to know which pairs exist."
            )

    @classmethod
    def fit(cls, workload: Workload, cores: int, parts: int = 1) -> Tiling:
        """Choose the tiling with the fewest blocks that keeps task size bounded.

        Each extra block increases shuffle volume. Dense tiles are bounded by product count and
        sparse tiles by co-occurrence count, so sparse tiles suit large ranges with so few customers
        that most pairs never co-occur. Each of the `parts` gets roughly two or more tiles, and
        enough tasks to use all cores.
        """
        min_blocks = max(
            1, min(PARALLEL_BLOCKS, workload.products // MIN_BLOCK_PRODUCTS)
        )
        min_blocks = (
            max(min_blocks, math.ceil(2 * math.sqrt(parts)))
            if parts > 1
            else min_blocks
        )
        blocks = max(min_blocks, math.ceil(workload.products / MAX_BLOCK_PRODUCTS))
        sparse_blocks = max(
            min_blocks,
            math.ceil(math.sqrt((workload.partners or 0) / MAX_TILE_SLOTS)),
            math.ceil(2 * workload.items * workload.share / MAX_TASK_ITEMS),
        )
        use_sparse = workload.partners is not None and sparse_blocks < blocks
        blocks = sparse_blocks if use_sparse else blocks
        tiles = cls(blocks).tasks
        tasks_per_tile = _choose_task_count(
            workload.items * blocks // tiles, cores * parts // tiles
        )
        shards = 1 if use_sparse else max(1, math.ceil(tasks_per_tile * workload.share))
        return cls(blocks, shards, math.ceil(tasks_per_tile / shards), use_sparse)

    def part(self, index: int, parts: int) -> Tiling:
        """Restrict the tiling to one of `parts` contiguous tile ranges with similar pair counts.

        `index` is zero-based.
        """

        def get_first_tile(part_index: int) -> int:
            half_tiles = part_index * self.blocks**2 // parts
            return max(half_tiles // 2, half_tiles - self._off_diagonal)

        return replace(
            self, only=range(get_first_tile(index), get_first_tile(index + 1))
        )

    @property
    def tiles(self) -> range:
        return (
            range(self._off_diagonal + self.blocks) if self.only is None else self.only
        )

    @property
    def tasks(self) -> int:
        return len(self.tiles) * self.shards * self.lanes

    @property
    def first_diagonal_task(self) -> int:
        return (self._off_diagonal - self.tiles.start) * self.shards * self.lanes

    @property
    def _off_diagonal(self) -> int:
        return math.comb(self.blocks, 2)

    def task_of(self, tile: Column, by: Sequence[str]) -> Column:
        """Compute each row's task ID from its tile, shard and lane.

        The shard is derived from the input partition ID, so routing is stable across task retries.
        """
        shard = F.spark_partition_id() % self.shards
        lane = F.pmod(F.xxhash64(*by), F.lit(self.lanes)) if by else F.lit(0)
        return (
            ((tile - self.tiles.start) * self.shards + shard) * self.lanes + lane
        ).cast("int")
