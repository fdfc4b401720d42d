"""Customer reach per product, for jobs that need customer-level but not basket-level data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketkin.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Reach:
    """Deduplicated purchases and customer counts per product.

    Attributes:
        purchases: Distinct (`customer_id`, `product_id`) pairs.
        products: The `customer_count` of each product.
        largest: The maximum `customer_count`, or 0 if there are no purchases.
    """

    purchases: DataFrame
    products: DataFrame
    largest: int

    @cached_property
    def customers(self) -> int:
        return self.purchases.select("customer_id").distinct().count()


def product_reach(lines: DataFrame) -> Reach:
    purchases = materialize(lines.select("customer_id", "product_id").distinct())
    products, metrics = materialize_with_metrics(
        purchases.groupBy("product_id").agg(F.count("*").alias("customer_count")),
        largest=F.max("customer_count"),
    )
    return Reach(purchases, products, metrics["largest"] or 0)
