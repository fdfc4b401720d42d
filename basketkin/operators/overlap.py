"""Find products with similar customer sets using MinHash LSH, without counting all pairs.

Each product's customers are reduced to a fixed-size MinHash sketch. Products whose sketches match
on an entire band are candidates, and only candidates' sketches are compared. After a single pass
over the lines, no step depends on the number of customers.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.kernels.minhash import MinHashBands
from basketkin.kernels.tiles import PairAggregate
from basketkin.operators.cooccurrence import cooccurrence
from basketkin.operators.counts import PAIR_KEY
from basketkin.operators.relational import join_both_sides
from basketkin.sources.scratch import materialize

_ROWS_PER_BAND = 3


def overlapping_products(
    lines: DataFrame,
    min_overlap: float = 0.2,
    error: float = 0.05,
    recall: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Find product pairs whose customer sets have a Jaccard similarity of at least `min_overlap`.

    Each such pair is found with probability at least `recall`. Near `min_overlap`, `error` is four
    standard errors of the estimate. Pairs estimated up to `error` below it are also returned.
    """
    bins = max(math.ceil(16 * min_overlap * (1 - min_overlap) / error**2), 64)
    sketches = materialize(customer_sketches(lines, bins, seed))
    candidates = candidate_pairs(sketches, bins, min_overlap, recall, seed)
    matching_bins = F.size(F.array_intersect("lowest_a", "lowest_b"))
    overlap = matching_bins / F.size(F.array_union("filled_a", "filled_b"))
    return (
        join_both_sides(candidates, sketches, ["filled", "lowest"])
        .select(*PAIR_KEY, overlap.alias("overlap_estimate"))
        .filter(F.col("overlap_estimate") >= min_overlap - error)
    )


def customer_sketches(lines: DataFrame, bins: int, seed: int = 0) -> DataFrame:
    """Sketch each product's customers: non-empty bins (`filled`) and min hashes (`lowest`)."""
    hashed = lines.select(
        "product_id", F.xxhash64(F.lit(seed), "customer_id").alias("hash")
    )
    return (
        hashed.groupBy("product_id", F.pmod("hash", bins).cast("int").alias("bin"))
        .agg(F.min("hash").alias("hash"))
        .groupBy("product_id")
        .agg(
            F.collect_list("bin").alias("filled"),
            F.collect_list("hash").alias("lowest"),
        )
    )


def candidate_pairs(
    sketches: DataFrame, bins: int, min_overlap: float, recall: float, seed: int = 0
) -> DataFrame:
    """Return the pairs that match on at least one band, using enough bands to reach `recall`."""
    n_bands = math.ceil(-math.log1p(-recall) / min_overlap**_ROWS_PER_BAND)
    bands = MinHashBands(bins, n_bands, _ROWS_PER_BAND, seed)

    @F.arrow_udf("array<long>")
    def band_keys(min_hashes: pa.Array) -> pa.Array:
        return pa.array(
            [bands.keys(row.values.to_numpy()) for row in min_hashes],
            pa.list_(pa.int64()),
        )

    buckets = (
        sketches.select("product_id", F.explode(band_keys("lowest")).alias("key"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .filter(F.size("products") > 1)
        .select(F.lit("band").alias("kind"), "products")
    )
    return cooccurrence(
        materialize(buckets.distinct()), [PairAggregate("bands", "band")]
    ).select(*PAIR_KEY)
