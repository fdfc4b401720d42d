"""Drill-down queries for pair scores: matching baskets and customers, and pairs with no overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.functions.indexes import corrected_customers
from basketkin.kernels.tiles import PairAggregate
from basketkin.operators.cooccurrence import cooccurrence
from basketkin.operators.counts import (
    BASKETS_BOTH,
    CUSTOMERS_BOTH,
    HOLDER_KEYS,
    PAIR_KEY,
    STORES_BOTH,
    basket_items,
    customer_holders,
    customer_profile,
    product_sets,
)
from basketkin.operators.reach import Reach, product_reach
from basketkin.operators.relational import (
    join_both_sides,
    shuffle_partitions,
    union_all,
)
from basketkin.sources.scratch import materialize

MAX_CUSTOMER_COOCCURRENCES = 1_000_000
PRODUCTS_PER_STRIP = 256
PARTNERS_PER_SLOT = 8


def bought_together(
    lines: DataFrame, max_cooccurrences: int = MAX_CUSTOMER_COOCCURRENCES
) -> DataFrame:
    """Count the baskets containing each pair, and the distinct customers of those baskets.

    Counting a customer once requires collecting all their baskets into one row. To limit skew,
    this is only done for customers with at most `max_cooccurrences` in-basket co-occurrences. Each
    larger customer is counted as a separate group across many tasks, then adds 1 to each pair found.
    """
    baskets = materialize(basket_items(lines).filter(F.size("products") > 1))
    n_pairs = F.sum(F.pow(F.size("products"), 2)).alias("meetings")
    hot_keys = (
        baskets.groupBy("customer_id")
        .agg(n_pairs)
        .filter(F.col("meetings") > max_cooccurrences)
    )
    hot_keys = materialize(
        hot_keys.select("customer_id", F.col("customer_id").alias("large_customer"))
    )
    regular = (
        baskets.join(hot_keys, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(F.collect_list("products").alias("products"))
    )
    skewed = baskets.join(hot_keys, "customer_id").withColumn(
        "products", F.array("products")
    )
    holders = union_all([regular, skewed]).select(
        "large_customer", F.lit("basket").alias("kind"), "products"
    )
    aggregates = [BASKETS_BOTH, PairAggregate("customers", "basket", adds="once")]
    counts = cooccurrence(materialize(holders), aggregates, by=["large_customer"])
    n_customers = F.when(
        F.col("large_customer").isNull(), F.col("customers")
    ).otherwise(1)
    return counts.groupBy(*PAIR_KEY).agg(
        F.sum("baskets_both").alias("baskets_both"),
        F.sum(n_customers).alias("customers_together"),
    )


def _hash_slot(product: Column, n_slots: Column) -> Column:
    return F.pmod(F.hash(product), n_slots)


def _partner_slots(pairs: DataFrame) -> DataFrame:
    """Build a hash table (`slots`) of each `product_a`'s distinct partners, a few per slot."""
    adjacency = pairs.groupBy("product_a").agg(
        F.collect_set("product_b").alias("partners")
    )
    n_required = F.ceil(F.size("partners") / PARTNERS_PER_SLOT).cast("int")
    n_slots = F.col("slots")
    adjacency = materialize(
        adjacency.withColumn("slots", n_required).filter(n_slots > 0)
    )
    exploded = adjacency.select(
        "product_a", n_slots, F.explode("partners").alias("product_b")
    )
    hashed = exploded.select(
        *PAIR_KEY, _hash_slot(F.col("product_b"), n_slots).alias("slot")
    )
    empty_slots = adjacency.select(
        "product_a", F.explode(F.sequence(F.lit(0), n_slots - 1)).alias("slot")
    )
    return (
        union_all([hashed, empty_slots])
        .groupBy("product_a", "slot")
        .agg(F.collect_list("product_b").alias("partners"))
        .groupBy("product_a")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "partners")))[
                "partners"
            ].alias("slots")
        )
    )


def _match_holder_pairs(
    holders: DataFrame, keys: Sequence[str], pairs: DataFrame, strip: int
) -> DataFrame:
    """Join each row of `holders` to the given pairs contained in its `products`.

    Each product joins to a single row containing all its partners. If they outnumber the holder's
    products, those products probe the partner hash table, so the cost does not grow with the number
    of pairs. Holders with more than `strip` products are first chunked and repartitioned.
    """
    holders = materialize(holders)
    size = F.size("products")
    chunk_starts = F.explode(F.sequence(F.lit(1), size, F.lit(strip)))
    large_holders = holders.filter(size > strip).withColumn("start", chunk_starts)
    large_holders = large_holders.repartition(
        shuffle_partitions(holders), *keys, "start"
    )
    chunks = (
        holders.filter(size <= strip)
        .withColumn("start", F.lit(1))
        .unionByName(large_holders)
    )
    n_slots = F.size("slots")
    overlap = F.array_intersect(F.flatten("slots"), "products")
    candidates = F.when(
        size < n_slots * PARTNERS_PER_SLOT, F.col("products")
    ).otherwise(overlap)
    probe_key = F.col("product_b").try_cast(pairs.schema["product_b"].dataType)
    return (
        chunks.withColumn("product_a", F.explode(F.slice("products", "start", strip)))
        .join(materialize(_partner_slots(pairs)), "product_a")
        .withColumn("product_b", F.explode(candidates))
        .filter(
            F.array_contains(
                F.get("slots", _hash_slot(probe_key, n_slots)), F.col("product_b")
            )
        )
    )


def basket_pairs(
    lines: DataFrame, pairs: DataFrame, strip: int = PRODUCTS_PER_STRIP
) -> DataFrame:
    """Return the baskets that contain both products of each given pair."""
    keys = HOLDER_KEYS["basket"]
    return _match_holder_pairs(basket_items(lines), keys, pairs, strip).select(
        *keys, *PAIR_KEY
    )


def customer_pairs(
    lines: DataFrame, pairs: DataFrame, strip: int = PRODUCTS_PER_STRIP
) -> DataFrame:
    """Return each given pair's common customers and their contributions to its basket counts."""
    customers = customer_holders(customer_profile(basket_items(lines))).drop("kind")
    count_sql = (
        "element_at(weights, INT(array_position(products, product_{0}))) AS baskets_{0}"
    )
    matched = _match_holder_pairs(customers, HOLDER_KEYS["customer"], pairs, strip)
    return matched.selectExpr(
        "customer_id", *PAIR_KEY, "weight AS baskets_any", *map(count_sql.format, "ab")
    )


def _pairs_without_common_customers(
    lines: DataFrame, reach: Reach, products: DataFrame
) -> DataFrame:
    """Return the pairs of `products` that share a store but have no common customers.

    The result includes the columns needed to compute the expected customer count.
    """
    assortments = lines.select("store_id", "product_id").join(
        products, "product_id", "left_semi"
    )
    assortments = materialize(assortments.distinct())
    purchases = reach.purchases.join(products, "product_id", "left_semi")
    sources = {"store": assortments, "customer": purchases}
    holders = union_all(
        product_sets(df, [f"{kind}_id"], kind) for kind, df in sources.items()
    )
    aggregates = [STORES_BOTH, CUSTOMERS_BOTH]
    pairs = cooccurrence(materialize(holders), aggregates, lacking=CUSTOMERS_BOTH.name)
    store_counts = assortments.groupBy("product_id").agg(
        F.count("*").alias("store_count")
    )
    counts = materialize(reach.products.join(store_counts, "product_id"))
    pairs = pairs.withColumn("total_customers", F.lit(reach.customers))
    return join_both_sides(pairs, counts, ["customer_count", "store_count"])


def absent_pairs(lines: DataFrame, expected_over: int = 5) -> DataFrame:
    """Return pairs with no common customers where more than `expected_over` were expected."""
    reach = product_reach(lines)
    # Prune products too rare to exceed the threshold even when paired with the most popular one.
    count_cutoff = expected_over * reach.customers // max(reach.largest, 1)
    candidates = reach.products.filter(F.col("customer_count") > count_cutoff)
    expected = corrected_customers()
    return (
        _pairs_without_common_customers(lines, reach, candidates)
        .filter(~expected.at_most(expected_over))
        .select(
            *PAIR_KEY,
            F.col("customer_count_a").alias("customers_a"),
            F.col("customer_count_b").alias("customers_b"),
            "stores_both",
            expected.as_double().alias("expected_customers"),
        )
    )
