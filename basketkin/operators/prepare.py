"""Stage 1: transform raw point-of-sale lines into purchase lines for known customers.

Source keys can be missing or inconsistent: a loyalty card may be scanned on only one line of a
basket, and a basket may reference two stores. Each basket is therefore resolved to the maximum
customer and store ID across its dated lines before lines are filtered to the model's week window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from basketkin.functions.weeks import in_window, week_of
from basketkin.operators.relational import (
    with_join_hint,
    shuffle_partitions,
    enable_skew_join,
)
from basketkin.settings import WEEKS_PER_YEAR, SalesColumns, WeekWindow
from basketkin.sources.scratch import materialize_with_metrics

LINE_COLUMNS = ("store_id", "product_id", "customer_id", "basket_id", "week_id")
LINE_ORDER = ("customer_id", "basket_id", "product_id")
RESOLVED_KEYS = ("customer_id", "store_id")
LATE_AFTER_DAYS = 2


def scan_sales(
    sales: DataFrame, columns: SalesColumns = SalesColumns(), keep: Sequence[str] = ()
) -> DataFrame:
    """Select the sales keys under their canonical names, plus the source columns in `keep`."""
    keys = {
        "store_id": columns.store,
        "product_id": columns.product,
        "customer_id": columns.customer,
        "basket_id": columns.basket,
        "date_key": columns.date,
    }
    renamed = [F.col(source).alias(name) for name, source in keys.items()]
    return sales.select(*renamed, *[name for name in keep if name not in keys])


def attach_week(
    sales: DataFrame,
    calendar: DataFrame | None = None,
    columns: SalesColumns = SalesColumns(),
    keep_undated: bool = False,
) -> DataFrame:
    """Add `week_id` to scanned sales, from the calendar if given, otherwise from the date.

    Lines without a known date are dropped, or get a null week with `keep_undated`.
    """
    if calendar is None:
        dated_sales = sales.withColumn("week_id", week_of(F.col("date_key")))
    else:
        weeks = calendar.select(
            F.col(columns.calendar_key).alias("date_key"),
            F.col(columns.calendar_week).alias("week_id"),
        )
        dated_sales = sales.join(weeks, "date_key", "left")
    return (
        dated_sales
        if keep_undated
        else dated_sales.filter(F.col("week_id").isNotNull())
    )


def attach_load_delay(
    sales: DataFrame, calendar: DataFrame, columns: SalesColumns = SalesColumns()
) -> DataFrame:
    """Add `load_date` and `delay_days` (days from sale to load, null if undated) to raw sales."""
    days = calendar.select(
        F.col(columns.calendar_key).alias(columns.date),
        F.col(columns.calendar_day).alias("_day"),
    )
    load_date = F.col(columns.loaded_at).cast("date")
    delay_cols = {"load_date": load_date, "delay_days": F.datediff(load_date, "_day")}
    return sales.join(days, columns.date, "left").withColumns(delay_cols).drop("_day")


def week_span(dated_sales: DataFrame) -> WeekWindow:
    """Return the window from the first to the last week in the data."""
    return WeekWindow(*dated_sales.agg(F.min("week_id"), F.max("week_id")).first())


def week_window(
    dated_sales: DataFrame, skip: int = 1, weeks: int = WEEKS_PER_YEAR
) -> WeekWindow:
    """Return the model window of length `weeks`, starting after the data's first `skip` weeks."""
    return week_span(dated_sales).opening(skip, weeks)


def filter_week_window(df: DataFrame, window: WeekWindow) -> DataFrame:
    """Keep the rows whose `week_id` falls within the window."""
    return df.filter(in_window(F.col("week_id"), window))


def resolve_basket_keys(
    dated_sales: DataFrame, keys: Sequence[str] = RESOLVED_KEYS
) -> DataFrame:
    """Return each basket's maximum non-null value per key, first and last week, and line count."""
    return dated_sales.groupBy("basket_id").agg(
        *[F.max(key).alias(key) for key in keys],
        F.min("week_id").alias("first_week"),
        F.max("week_id").alias("last_week"),
        F.count("*").alias("n_lines"),
    )


def fill_from_baskets(
    dated_sales: DataFrame, baskets: DataFrame, keys: Sequence[str] = RESOLVED_KEYS
) -> DataFrame:
    """Replace each line's keys with its basket's resolved keys; drop baskets with a null key.

    Pass a materialized `baskets` table: Spark can split a skewed basket across tasks only if
    neither side of the join comes directly from an aggregation.
    """
    return dated_sales.drop(*keys).join(
        baskets.select("basket_id", *keys).dropna(), "basket_id"
    )


@dataclass(frozen=True)
class ResolvedSales:
    """Purchase lines for all weeks, and the week range of the dated sales."""

    lines: DataFrame
    span: WeekWindow
    measured: Any = None

    def within(self, window: WeekWindow) -> DataFrame:
        return filter_week_window(self.lines, window)


def resolve_sales(
    dated_sales: DataFrame,
    customers: DataFrame | None = None,
    measure: Column | None = None,
) -> ResolvedSales:
    """Resolve basket keys. `customers` (basket_id, customer_id) overrides the source customer IDs.

    An aggregate given as `measure` is evaluated over the dated lines, if any, in the same pass.
    """
    observation = Observation()
    baskets = resolve_basket_keys(
        dated_sales
        if measure is None
        else dated_sales.observe(observation, measure.alias("it"))
    )
    if customers is not None:
        baskets = baskets.drop("customer_id").join(customers, "basket_id", "left")
    baskets, metrics = materialize_with_metrics(
        baskets,
        start=F.min("first_week"),
        end=F.max("last_week"),
        largest=F.max("n_lines"),
        baskets=F.count("*"),
    )
    resolved = fill_from_baskets(
        dated_sales, with_join_hint(baskets, metrics["baskets"])
    )
    lines = enable_skew_join(resolved.select(*LINE_COLUMNS), metrics["largest"])
    measure_value = (
        observation.get["it"] if measure is not None and metrics["largest"] else None
    )
    return ResolvedSales(
        lines, WeekWindow(metrics["start"], metrics["end"]), measure_value
    )


@dataclass(frozen=True)
class AggregatedBaskets:
    """One row per resolved basket, with its distinct (week, product) items in `sold`.

    `only_week` is the basket's week if it falls in a single week, as nearly all baskets do.
    """

    baskets: DataFrame
    span: WeekWindow

    def within(self, window: WeekWindow) -> DataFrame:
        """Filter each basket's items to the window, dropping baskets that have none left."""
        week = F.col("only_week")
        window_items = F.filter("sold", lambda item: in_window(item["week_id"], window))
        has_items = F.when(week.isNull(), F.size(window_items) > 0).otherwise(
            in_window(week, window)
        )
        items = F.when(week.isNull(), window_items).otherwise(F.col("sold"))
        return (
            self.baskets.filter(has_items).withColumn("sold", items).drop("only_week")
        )


def gather_baskets(dated_sales: DataFrame) -> AggregatedBaskets:
    """Resolve and aggregate baskets in one shuffle, for workloads that ignore duplicate lines.

    Lines are deduplicated map-side, and even a huge basket is bounded by weeks times products.
    """
    baskets = dated_sales.groupBy("basket_id").agg(
        *[F.max(key).alias(key) for key in RESOLVED_KEYS],
        F.collect_set(F.struct("week_id", "product_id")).alias("sold"),
    )
    weeks = F.col("sold.week_id")
    only_week = F.when(F.size(F.array_remove(weeks, weeks[0])) == 0, weeks[0])
    baskets, span = materialize_with_metrics(
        baskets.withColumn("only_week", only_week),
        start=F.min(F.array_min(weeks)),
        end=F.max(F.array_max(weeks)),
    )
    return AggregatedBaskets(
        baskets.dropna(subset=["basket_id", *RESOLVED_KEYS]), WeekWindow(**span)
    )


def basket_lines(baskets: DataFrame) -> DataFrame:
    """Explode aggregated baskets into distinct purchase lines."""
    return baskets.select("basket_id", *RESOLVED_KEYS, F.inline_outer("sold")).select(
        *LINE_COLUMNS
    )


def prepare_lines(
    sales: DataFrame,
    calendar: DataFrame | None = None,
    columns: SalesColumns = SalesColumns(),
    skip: int = 1,
    weeks: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Run stage 1, returning one purchase line per retained sales line, including duplicates."""
    resolved = resolve_sales(attach_week(scan_sales(sales, columns), calendar, columns))
    return resolved.within(resolved.span.opening(skip, weeks))


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    order_key: str,
    columns: SalesColumns,
    skip: int = 1,
    weeks: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Run stage 1 on order data, where `orders` has one row per basket with its customer and date.

    Orders are resolved and filtered to the window before line items are joined to them.
    """
    items = items.withColumn("basket_id", F.col(columns.basket))
    stores = items.groupBy("basket_id").agg(F.max(columns.store).alias("store_id"))
    dated_orders = orders.select(
        order_key, columns.customer, week_of(F.col(columns.date))
    )
    baskets, span = materialize_with_metrics(
        dated_orders.toDF("basket_id", "customer_id", "week_id").join(
            stores, "basket_id"
        ),
        start=F.min("week_id"),
        end=F.max("week_id"),
    )
    valid_baskets = filter_week_window(
        baskets, WeekWindow(**span).opening(skip, weeks)
    ).dropna()
    products = items.select("basket_id", F.col(columns.product).alias("product_id"))
    return products.join(valid_baskets, "basket_id").select(*LINE_COLUMNS)


def at_grain(
    lines: DataFrame, catalog: DataFrame, level: str, key: str = "product_id"
) -> DataFrame:
    """Replace each product with its brand, section or other `level`; drop lines that have none.

    This must run before counting, because distinct counts are not additive from product to
    brand level.
    """
    entities = catalog.select(
        F.col(key).alias("product_id"), F.col(level).alias("entity")
    )
    mapped = lines.join(entities.dropna(), "product_id").withColumn(
        "product_id", F.col("entity")
    )
    return mapped.select(*lines.columns)


def with_scope(
    lines: DataFrame, dimension: DataFrame, key: str, scope: str
) -> DataFrame:
    """Add a product or store attribute to group counts by; drop lines that have none."""
    return lines.join(dimension.select(key, scope).dropna(), key)


def sort_lines(lines: DataFrame, max_partitions: int | None = None) -> DataFrame:
    """Sort ascending by customer, basket and product. Range partitioning reads the input twice."""
    # Breaking ties by source partition ID spreads a heavily repeated key over several tasks.
    tagged = lines.withColumn("_origin", F.spark_partition_id())
    sort_keys = [*LINE_ORDER, "_origin"]
    if max_partitions and shuffle_partitions(lines) > max_partitions:
        partitioned = tagged.repartitionByRange(max_partitions, *sort_keys)
    else:
        partitioned = tagged.repartitionByRange(*sort_keys)
    return partitioned.drop("_origin").sortWithinPartitions(*LINE_ORDER)
