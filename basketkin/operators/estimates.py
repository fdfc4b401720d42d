"""Approximate aggregations for cases where exact counts are too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketkin.functions.indexes import corrected_customers
from basketkin.functions.sampling import bucket, uniform
from basketkin.operators.cooccurrence import cooccurrence
from basketkin.operators.counts import (
    CUSTOMERS_BOTH,
    PAIR_KEY,
    STORES_BOTH,
    holders_per_product,
)
from basketkin.operators.grains import map_products_to_entities
from basketkin.operators.relational import join_both_sides, union_all
from basketkin.operators.sets import collect_product_sets
from basketkin.operators.tiling import Workload
from basketkin.sources.scratch import materialize, materialize_with_metrics

# 2^13 registers give a standard error of about 1.2%.
SKETCH_SIZE_LOG2 = 13
# Z-score for error bounds. About one estimate in 700 falls outside the bound.
_BOUND = 3.2


def rolling_reach(sales: DataFrame, weeks: int = 13) -> DataFrame:
    """Estimate each product's distinct customers over a rolling window of `weeks` weeks.

    Returns one row per product and week with an identified customer. Weekly distinct counts are
    not additive, but HyperLogLog sketches can be merged, so sales are scanned only once.
    """
    window = (
        Window.partitionBy("product_id").orderBy("week_id").rangeBetween(1 - weeks, 0)
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(window))
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("product_id", "week_id")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE_LOG2).alias("buyers"))
        .select("product_id", "week_id", reach.alias(f"customers_{weeks}_weeks"))
    )


def _customers_both_estimate() -> Column:
    """Scale the sampled customer overlap by the more popular product's inverse sampling rate."""
    count_a = F.col("customer_count_a")
    count_b = F.col("customer_count_b")
    sample_size = F.when(count_a >= count_b, F.col("sampled_a")).otherwise(
        F.col("sampled_b")
    )
    scaled = F.col("customers_both") * F.try_divide(
        F.greatest(count_a, count_b), sample_size
    )
    return F.least(F.zeroifnull(scaled), count_a, count_b)


def estimate_similarity(
    lines: DataFrame, min_percent: int = 1, error: float = 0.05, seed: int = 0
) -> DataFrame:
    """Estimate similarity between products bought by at least `min_percent` percent of customers.

    With C common customers and M customers of the more popular product, the estimate of C is within
    `error * sqrt(C * M)`. This needs a sample of `(3.2 / error) ** 2` customers per product,
    regardless of popularity. Sampling is coordinated: each customer gets one random value for all
    products, and each product keeps its lowest-valued customers. A customer sampled for a popular
    product is therefore also sampled for every less popular product they bought.
    """
    keys = F.expr("stack(2, 'customer', customer_id, NULL, 'store', NULL, store_id)")
    sets = lines.select("product_id", keys.alias("kind", "customer_id", "store_id"))
    sets = sets.groupBy("kind", "customer_id", "store_id").agg(
        F.collect_set("product_id")
    )
    is_customer = F.col("kind") == "customer"
    sets, totals = materialize_with_metrics(
        sets.toDF(*sets.columns[:-1], "products"), customers=F.count_if(is_customer)
    )
    counts = holders_per_product(sets).select(
        "product_id", "customer_count", "store_count"
    )
    is_popular = 100 * F.col("customer_count") >= min_percent * totals["customers"]
    popular, product_stats = materialize_with_metrics(
        counts.filter(is_popular), products=F.count("*")
    )

    is_sampled = (
        uniform(F.col("customer_id"), seed) * F.col("customer_count")
        < (_BOUND / error) ** 2
    )
    items = sets.withColumn("product_id", F.explode("products")).join(
        popular, "product_id"
    )
    sample = items.filter(~is_customer | is_sampled).groupBy(
        "kind", "customer_id", "store_id"
    )
    sample, sample_stats = materialize_with_metrics(
        sample.agg(F.collect_list("product_id").alias("products")),
        items=F.zeroifnull(F.sum(F.size("products"))),
    )
    sample_sizes = holders_per_product(sample).selectExpr(
        "product_id", "customer_count AS sampled"
    )
    products = materialize(popular.join(sample_sizes, "product_id"))
    pairs = cooccurrence(
        sample,
        [STORES_BOTH, CUSTOMERS_BOTH],
        plan=Workload(**product_stats, **sample_stats),
    )
    pairs = pairs.withColumn("total_customers", F.lit(totals["customers"]))
    expected = corrected_customers().as_double()
    observed = _customers_both_estimate()
    return join_both_sides(pairs, products, products.columns[1:]).select(
        *PAIR_KEY,
        expected.alias("expected_customers"),
        observed.alias("customers_both_estimate"),
        (100 * observed / expected).alias("similarity_estimate"),
    )


def pair_sampling_rate(min_pairs: int, error: float) -> int:
    """Return m so that 1-in-m sampling estimates counts >= `min_pairs` within relative `error`."""
    return 1 + math.floor(min_pairs * (error / _BOUND) ** 2)


def pair_workload(
    lines: DataFrame, catalog: DataFrame, levels: Mapping[str, str], error: float = 0.03
) -> DataFrame:
    """Count entities and customer-pair rows, and estimate distinct pairs, at each grain.

    The grains are product and each of `levels`. Entities are hashed into m buckets (colours) and
    only pairs within a bucket are counted. This samples each pair with probability 1/m, at 1/m of
    the cost (Pagh and Tsourakakis, 2012). m is derived from the relative `error` and a lower bound
    on the pair count: an entity pairs with at least all others in its largest customer history.
    """
    grains = {"product": "product_id", **levels}
    sets = collect_product_sets(lines, ["customer_id"])
    purchases = materialize(
        sets.select("customer_id", F.explode("products").alias("product_id"))
    )
    sold_products = (
        purchases.select("product_id").distinct().join(catalog, "product_id", "left")
    )
    histories = (
        purchases.join(
            materialize(map_products_to_entities(sold_products, grains)), "product_id"
        )
        .groupBy("customer_id")
        .agg(*[F.collect_set(grain).alias(grain) for grain in grains])
    )
    histories = materialize(
        histories.unpivot("customer_id", list(grains), "grain", "products")
    )
    n_others = (F.size("products") - 1).alias("others")
    entities = (
        histories.select("grain", n_others, F.explode("products").alias("entity"))
        .groupBy("grain", "entity")
        .agg(
            *map(
                F.expr,
                ("count(*) AS items", "sum(others) AS met", "max(others) AS most"),
            )
        )
    )
    stats = entities.groupBy("grain").agg(
        F.count("*"), *map(F.sum, ("items", "met", "most"))
    )
    stats_by_grain = {grain: values for grain, *values in stats.collect()}

    def estimate_workload(grain: str) -> DataFrame:
        n_entities, n_items, n_cooccurrences, min_partners = stats_by_grain.get(
            grain, (0, 0, 0, 0)
        )
        n_buckets = pair_sampling_rate(min_partners // 2, error)
        items = histories.filter(F.col("grain") == grain).withColumn(
            "entity", F.explode("products")
        )
        holders = (
            items.groupBy(
                "customer_id", bucket(F.col("entity"), n_buckets).alias("colour")
            )
            .agg(
                F.lit("customer").alias("kind"),
                F.collect_list("entity").alias("products"),
            )
            .filter(F.size("products") > 1)
        )
        per_bucket = math.ceil(n_cooccurrences / n_buckets**2 + n_items / n_buckets)
        workload = Workload(
            math.ceil(n_entities / n_buckets), n_items, per_bucket, 1 / n_buckets
        )
        return cooccurrence(holders, [CUSTOMERS_BOTH], ["colour"], plan=workload).agg(
            F.lit(grain).alias("grain"),
            F.lit(n_entities).cast("bigint").alias("n_entities"),
            F.lit(n_cooccurrences // 2).cast("bigint").alias("customer_pair_rows"),
            (F.count("*") * n_buckets).alias("distinct_pairs_estimate"),
        )

    return union_all(map(estimate_workload, grains))


def index_quantiles(
    pairs: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate the percentiles of both indexes, with relative rank error <= 1 / `accuracy`."""
    indexes = pairs.select(
        *by,
        F.col("similarity_index").alias("similarity"),
        F.col("role_index").alias("role"),
    )
    quantiles = F.percentile_approx(
        "score", [percent / 100 for percent in percentiles], accuracy
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        indexes.unpivot(list(by), ["similarity", "role"], "index_name", "score")
        .filter(F.col("score") >= 0)
        .groupBy(*by, "index_name")
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select("*", F.explode(by_percentile).alias("percent", "index_value"))
        .select(*by, "index_name", "percent", "n_values", "index_value")
    )
