"""Stage 2: aggregate purchase lines into exact counts overall, per product and per pair.

Purchases are deduplicated: a product counts once per basket, customer, store and week, however
often it is scanned. Lines are first grouped into those four kinds of *holder*, each with its
distinct products, and all three count tables are then aggregated from the holders.

`by` lists the grouping columns, with one independent model per group. Keys must not be null.
`count_model` scans the lines once. The single-table functions scan them once per holder kind, so
pass those a materialized table to avoid recomputing an expensive plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.kernels.tiles import PairAggregate
from basketkin.operators.cooccurrence import cooccurrence, product_workloads
from basketkin.operators.prepare import basket_lines
from basketkin.operators.relational import union_all
from basketkin.operators.sets import collect_product_sets, collect_product_sets_by_kind
from basketkin.operators.tiling import Tiling, Workload
from basketkin.settings import ModelTag
from basketkin.sources.scratch import (
    ScratchChain,
    materialize,
    materialize_with_metrics,
)

PAIR_KEY = ("product_a", "product_b")
BY_MODEL = ("model_id",)

# Key columns for each holder kind. Basket ids are not necessarily unique across customers.
HOLDER_KEYS = {
    "customer": ("customer_id",),
    "basket": ("customer_id", "basket_id"),
    "week": ("week_id",),
    "store": ("store_id",),
}

CUSTOMERS_BOTH = PairAggregate("customers_both", "customer")
BASKETS_ANY = PairAggregate("baskets_any", "customer", adds="weight")
BASKETS_EACH = PairAggregate("baskets", "customer", adds="weights")
BASKETS_BOTH = PairAggregate("baskets_both", "basket")
STORES_BOTH = PairAggregate("stores_both", "store")
WEEKS_BOTH = PairAggregate("weeks_both", "week")
PAIR_TALLIES = (
    CUSTOMERS_BOTH,
    BASKETS_ANY,
    BASKETS_EACH,
    BASKETS_BOTH,
    STORES_BOTH,
    WEEKS_BOTH,
)

TOTAL_COUNTS = tuple(f"total_{kind}s" for kind in HOLDER_KEYS)
PRODUCT_COUNTS = tuple(f"{kind}_count" for kind in HOLDER_KEYS)
PAIR_COUNTS = tuple(column for agg in PAIR_TALLIES for column in agg.columns)


@dataclass(frozen=True)
class CountModel:
    """The three count tables of one model, or of one model per value of the `by` columns."""

    totals: DataFrame
    products: DataFrame
    pairs: DataFrame
    by: tuple[str, ...] = ()

    def tables(self) -> dict[str, DataFrame]:
        return {"totals": self.totals, "products": self.products, "pairs": self.pairs}

    def transform(
        self, func: Callable[[DataFrame], DataFrame], by: Sequence[str]
    ) -> CountModel:
        """Apply `func` to all three tables and return a model with `by` as its grouping columns."""
        return CountModel(*map(func, self.tables().values()), by=tuple(by))


def with_model_tag(table: DataFrame, tag: ModelTag) -> DataFrame:
    """Prepend the model id and description columns to a table."""
    model_id = F.lit(tag.model_id).cast("bigint")
    description = F.lit(tag.model_desc).cast("string")
    return table.select(
        model_id.alias("model_id"), description.alias("model_desc"), "*"
    )


def tag_model(model: CountModel, tag: ModelTag) -> CountModel:
    """Prepend the model id and description columns to each table of a single model."""
    return model.transform(lambda table: with_model_tag(table, tag), BY_MODEL)


def basket_items(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each basket's distinct `products` in ascending order."""
    return collect_product_sets(lines, [*by, *HOLDER_KEYS["basket"]])


def customer_profile(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each customer's baskets from `basket_items`, in total and per product, sorted by id."""
    sums = collect_product_sets(
        baskets, [*by, "customer_id"], "products", weighted=True
    )
    entries = F.arrays_zip(
        sums["products"].alias("product_id"), sums["weights"].alias("n_baskets")
    )
    total = F.col("weight").alias("n_baskets")
    return sums.select(*by, "customer_id", total, entries.alias("products"))


def aggregate_profiles(partial_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum `n_baskets` into customer profiles. Rows with a null `product_id` add to the total.

    Pre-aggregating by product limits skew: even a house account with a third of all baskets sends
    at most one row per product to the task that builds its profile.
    """
    is_total = F.col("product_id").isNull()
    per_product = F.collect_list(F.when(~is_total, F.struct("product_id", "n_baskets")))
    return (
        partial_counts.groupBy(*by, "customer_id", "product_id")
        .agg(F.sum("n_baskets").alias("n_baskets"))
        .groupBy(*by, "customer_id")
        .agg(
            F.max(F.when(is_total, F.col("n_baskets"))).alias("n_baskets"),
            F.sort_array(per_product).alias("products"),
        )
    )


def product_sets(df: DataFrame, keys: Sequence[str], kind: str) -> DataFrame:
    """Build one holder of distinct `products` per key. Suits coarse keys such as store or week."""
    return collect_product_sets(df, keys).withColumn("kind", F.lit(kind))


def customer_holders(profiles: DataFrame) -> DataFrame:
    """Convert customer profiles to holders weighted by total and per-product basket counts."""
    return profiles.withColumnRenamed("n_baskets", "weight").withColumns(
        {
            "kind": F.lit("customer"),
            "weights": F.col("products.n_baskets"),
            "products": F.col("products.product_id"),
        }
    )


def purchase_holders(
    lines: DataFrame, by: Sequence[str] = (), kinds: Iterable[str] = tuple(HOLDER_KEYS)
) -> DataFrame:
    """Build one table of holders of the given kinds. Keys that do not apply to a kind are null."""
    return _holders(lines, basket_items(lines, by), by, kinds)


def aggregate_holders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like `purchase_holders`, but collect the basket, week and store sets in a single scan."""
    kinds = {
        kind: [*keys, *by] for kind, keys in HOLDER_KEYS.items() if kind != "customer"
    }
    sets = materialize(collect_product_sets_by_kind(lines, kinds))
    is_basket = F.col("kind") == "basket"
    baskets = sets.filter(is_basket)
    customers = customer_holders(customer_profile(baskets, by))
    # Tiles aggregate weeks and stores in bulk, so colocate them instead of mixing them with baskets.
    return union_all([customers, baskets, sets.filter(~is_basket).hint("rebalance")])


def _holders(
    lines: DataFrame, baskets: DataFrame, by: Sequence[str], kinds: Iterable[str]
) -> DataFrame:
    def build_holders(kind: str) -> DataFrame:
        if kind == "customer":
            return customer_holders(customer_profile(baskets, by))
        if kind == "basket":
            return baskets.withColumn("kind", F.lit(kind))
        return product_sets(lines, [*by, *HOLDER_KEYS[kind]], kind)

    return union_all(map(build_holders, kinds))


def _count_by_kind(names: Sequence[str]) -> dict[str, Column]:
    kinds = zip(names, HOLDER_KEYS)
    return {name: F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds}


def _product_metrics(holders: DataFrame, by: Sequence[str]) -> DataFrame:
    count_exprs = _count_by_kind(PRODUCT_COUNTS).values()
    return product_workloads(holders, CUSTOMERS_BOTH.kind, by, *count_exprs)


def holder_totals(holders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the holders of each kind."""
    return holders.groupBy(*by).agg(*_count_by_kind(TOTAL_COUNTS).values())


def holders_per_product(holders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the holders of each kind that contain each product."""
    return _product_metrics(holders, by).select(*by, "product_id", *PRODUCT_COUNTS)


def compute_product_stats(
    holders: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, Workload]:
    """Return the materialized product counts and the `Workload` for counting pairs."""
    sum_exprs = {name: F.zeroifnull(F.sum(name)) for name in ("items", "partners")}
    stats = _product_metrics(holders, by)
    products, metrics = materialize_with_metrics(
        stats, products=F.count("*"), **sum_exprs
    )
    return products.drop(*sum_exprs), (
        Workload.measure(products, by) if by else Workload(**metrics)
    )


def count_holders(
    holders: DataFrame,
    by: Sequence[str] = (),
    min_customers: int = 1,
    tiling: Tiling | None = None,
) -> CountModel:
    """Compute the three count tables from materialized `purchase_holders` output.

    The tables later joined to the pairs are materialized eagerly. Spark then knows at planning
    time that they are small enough to broadcast, and scores the pairs without shuffling them.
    """
    products, workload = compute_product_stats(holders, by)
    totals = holder_totals(holders, by)
    return CountModel(
        totals=materialize(totals) if by else totals,
        products=products,
        pairs=cooccurrence(
            holders, PAIR_TALLIES, by, min_customers, tiling or workload
        ),
        by=tuple(by),
    )


def count_model(
    lines: DataFrame,
    by: Sequence[str] = (),
    min_customers: int = 1,
    tiling: Tiling | None = None,
) -> CountModel:
    """Run all of stage 2, keeping pairs with at least `min_customers` common customers.

    The lines are scanned once to build one product set per basket, week and store.
    """
    scratch = ScratchChain()
    count_exprs = _count_by_kind(TOTAL_COUNTS)
    with scratch.step():
        holders, metrics = scratch.keep_measured(
            aggregate_holders(lines, by), **count_exprs
        )
    model = count_holders(holders, by, min_customers, tiling)
    return model if by else _with_totals(model, metrics)


def count_baskets(baskets: DataFrame, min_customers: int = 1) -> CountModel:
    """Like `count_model`, for materialized `gather_baskets` output, which needs no regrouping."""
    products = F.array_except("sold.product_id", F.array(F.lit(None))).alias("products")
    items = baskets.select(*HOLDER_KEYS["basket"], products)
    holders = _holders(basket_lines(baskets), items, (), HOLDER_KEYS)
    holders, metrics = materialize_with_metrics(holders, **_count_by_kind(TOTAL_COUNTS))
    return _with_totals(count_holders(holders, (), min_customers), metrics)


def _with_totals(model: CountModel, metrics: Mapping[str, int]) -> CountModel:
    """Replace a single model's totals with the metrics observed while writing its holders."""
    row = ", ".join(f"{metrics[name]:d}L" for name in TOTAL_COUNTS)
    totals = model.pairs.sparkSession.sql(f"VALUES ({row})").toDF(*TOTAL_COUNTS)
    return replace(model, totals=totals)


def total_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute only the totals table: distinct customers, baskets, weeks and stores."""
    visits = lines.select(
        *by, "customer_id", "basket_id", "week_id", "store_id"
    ).distinct()
    visits = materialize(visits)
    holders = union_all(
        visits.select(*by, *keys).distinct().select(*by, F.lit(kind).alias("kind"))
        for kind, keys in HOLDER_KEYS.items()
    )
    return holder_totals(holders, by)


def product_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute only the product table: distinct customers, baskets, weeks and stores per product."""
    return holders_per_product(purchase_holders(lines, by), by)


def pair_counts(
    lines: DataFrame,
    aggregates: Sequence[PairAggregate] = PAIR_TALLIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `aggregates` per pair, keeping pairs whose first aggregate is nonzero."""
    kinds = dict.fromkeys(agg.kind for agg in aggregates)
    return cooccurrence(materialize(purchase_holders(lines, by, kinds)), aggregates, by)


def product_presence(lines: DataFrame) -> DataFrame:
    """Collect the `weeks` and `stores` in which each product sold, in ascending order."""

    def collect_distinct(key: str, name: str) -> DataFrame:
        distinct = lines.select("product_id", key).distinct()
        return distinct.groupBy("product_id").agg(
            F.sort_array(F.collect_list(key)).alias(name)
        )

    return collect_distinct("week_id", "weeks").join(
        collect_distinct("store_id", "stores"), "product_id"
    )


def add_unsold_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add zero-count rows for unsold catalogue products to a single model's product counts."""
    catalog_products = catalog.select("product_id", F.lit(True).alias("in_catalog"))
    return catalog_products.join(products, "product_id", "full").fillna(
        {"in_catalog": False, **dict.fromkeys(PRODUCT_COUNTS, 0)}
    )
