"""Assortment planning: find gaps in each store's range and select a core range."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.functions.relations import is_substitute
from basketkin.kernels.graphs import links_from_survivors
from basketkin.operators.counts import BY_MODEL, PAIR_KEY
from basketkin.operators.relational import join_both_sides, rank_rows, union_all
from basketkin.settings import Cutoffs
from basketkin.sources.scratch import materialize, materialize_with_metrics

# Number of products resolved in one task, which caps the edges among them at about two million.
PRODUCTS_PER_WAVE = 2048


def delisted_products(catalog: DataFrame) -> DataFrame:
    """Return the IDs of products planned for delisting."""
    return catalog.filter("delist_planned").select("product_id")


def _rank_by_popularity(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    counts = products.select(*by, "product_id", "customer_count")
    return rank_rows(
        counts, by, [F.desc("customer_count"), F.asc("product_id")], "place"
    )


def range_gaps(
    lines: DataFrame,
    products: DataFrame,
    scores: DataFrame,
    k: int = 20,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Return the `k` most popular products that each store neither sells nor has a substitute for.

    Avoids a store-product cross join by collecting the popularity ranks that each store's range
    covers, then taking the first `k` ranks missing from that set.
    """
    substitutes = materialize(scores.filter(is_substitute(cutoffs)).select(*PAIR_KEY))
    ranked = materialize(_rank_by_popularity(products))
    coverage = substitutes.toDF("product_id", "covered_by").join(ranked, "product_id")
    coverage = coverage.select(F.col("covered_by").alias("product_id"), "place")
    store_coverage = (
        lines.select("store_id", "product_id")
        .distinct()
        .join(
            materialize(coverage.union(ranked.select("product_id", "place"))),
            "product_id",
        )
        .groupBy("store_id")
        .agg(F.collect_set("place").alias("places"))
    )
    candidate_ranks = F.sequence(F.lit(1), F.size("places").cast("bigint") + k)
    missing_ranks = F.slice(F.array_except(candidate_ranks, "places"), 1, k)
    substitute_counts = substitutes.groupBy(
        F.col("product_a").alias("product_id")
    ).count()
    return (
        store_coverage.select(
            "store_id", F.posexplode(missing_ranks).alias("position", "place")
        )
        .join(ranked, "place")
        .join(substitute_counts, "product_id", "left")
        .select(
            "store_id",
            "product_id",
            (F.col("position") + 1).alias("rank"),
            "customer_count",
            F.coalesce("count", F.lit(0)).alias("n_substitutes"),
        )
    )


def core_range(
    products: DataFrame,
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    cutoffs: Cutoffs = Cutoffs(),
    wave_size: int = PRODUCTS_PER_WAVE,
) -> DataFrame:
    """Greedily keep products with sales, most popular first, unless a substitute is already kept.

    Each decision depends on the earlier ones, so products are processed in sequential batches
    (waves) of `wave_size`. One task per model resolves the substitute edges within a wave,
    regardless of chain length. Joins then propagate the kept products' coverage to later waves.
    """
    by = list(by)
    ranked = materialize(
        _rank_by_popularity(products.filter(F.col("customer_count") > 0), by)
    )
    substitutes = scores.filter(is_substitute(cutoffs)).select(*by, *PAIR_KEY)
    edges, metrics = materialize_with_metrics(
        join_both_sides(substitutes, ranked, ["place"], by).filter("place_a < place_b"),
        last=F.max("place_a"),
    )

    def resolve_wave(wave: pa.Table) -> pa.Table:
        src_ranks = wave["place_a"].to_numpy()
        dst_ranks = wave["place_b"].to_numpy()
        return wave.filter(links_from_survivors(src_ranks, dst_ranks))

    def drop_covered_sources(candidates: DataFrame, coverage: DataFrame) -> DataFrame:
        covered_ranks = coverage.select(*by, F.col("place_b").alias("place_a"))
        return candidates.join(covered_ranks, [*by, "place_a"], "left_anti").select(
            edges.columns
        )

    coverage = edges.limit(0)
    for start in range(1, (metrics["last"] or 0) + 1, wave_size):
        end = start + wave_size - 1
        pending = drop_covered_sources(
            edges.filter(F.col("place_a").between(start, end)), coverage
        )
        wave_edges = pending.filter(F.col("place_b") <= end)
        resolved = wave_edges.groupBy(*by).applyInArrow(resolve_wave, edges.schema)
        coverage = union_all(
            [coverage, materialize(drop_covered_sources(pending, resolved))]
        )

    covered_products = coverage.groupBy(
        *by, F.col("product_b").alias("product_id")
    ).agg(F.min_by("product_a", "place_a").alias("covered_by"))
    return ranked.join(covered_products, [*by, "product_id"], "left").select(
        *by, "product_id", F.col("covered_by").isNull().alias("kept"), "covered_by"
    )
