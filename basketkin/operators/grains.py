"""Build the model at several catalogue levels at once, such as brand, section and category.

`levels` maps the name of each grain to its column in the catalogue.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketkin.operators.counts import (
    HOLDER_KEYS,
    count_holders,
    customer_holders,
    customer_profile,
    product_sets,
)
from basketkin.operators.relational import join_both_sides, union_all
from basketkin.operators.scoring import MEASURES, score_model
from basketkin.settings import Limits
from basketkin.sources.scratch import materialize


def map_products_to_entities(
    catalog: DataFrame, levels: Mapping[str, str]
) -> DataFrame:
    """Map each product to its entity at each grain, keyed by the entity's minimum product ID."""

    def get_entity_id(level: str) -> Column:
        min_product_id = F.min("product_id").over(Window.partitionBy(level))
        return F.when(F.col(level).isNotNull(), min_product_id)

    return catalog.select(
        "product_id", *[get_entity_id(level).alias(g) for g, level in levels.items()]
    )


def score_grains(
    lines: DataFrame,
    catalog: DataFrame,
    levels: Mapping[str, str],
    limits: Limits = Limits(),
) -> DataFrame:
    """Score the entity pairs of each `grain`, equivalent to using `at_grain` on each level in turn.

    Lines are aggregated once into baskets and product presence by week and store. Only those
    aggregates are replicated per grain.
    """
    by = ["grain"]
    grains = list(levels)
    basket_key = list(HOLDER_KEYS["basket"])
    entities = materialize(map_products_to_entities(catalog, levels))
    baskets = (
        lines.join(entities, "product_id")
        .groupBy(*basket_key)
        .agg(*[F.collect_set(grain).alias(grain) for grain in grains])
        .unpivot(basket_key, grains, "grain", "products")
    )
    baskets = materialize(
        baskets.filter(F.size("products") > 0).withColumn("kind", F.lit("basket"))
    )

    def build_presence(kind: str) -> DataFrame:
        key = list(HOLDER_KEYS[kind])
        presence = (
            lines.select(*key, "product_id").distinct().join(entities, "product_id")
        )
        return product_sets(
            presence.unpivot(key, grains, "grain", "product_id"), [*by, *key], kind
        )

    other_holders = [
        customer_holders(customer_profile(baskets, by)),
        build_presence("week"),
        build_presence("store"),
    ]
    model = count_holders(
        union_all([materialize(union_all(other_holders)), baskets]), by
    )
    names = [F.col(level).alias(grain) for grain, level in levels.items()]
    names = catalog.unpivot(["product_id"], names, "grain", "name")
    named_scores = join_both_sides(score_model(model, limits), names, ["name"], by)
    return named_scores.select("grain", "name_a", "name_b", *MEASURES)
