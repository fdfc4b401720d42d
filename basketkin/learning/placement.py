"""Persist a product space and project new products into it, keeping existing coordinates fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.learning.space import ProductSpace, fit_space
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import materialize_with_metrics, scratch_scope


def publish_space(
    scores: DataFrame, products: DataFrame, path: str, dims: int = 10
) -> None:
    """Fit a product space to `products` and write the `space` and `coordinates` tables."""
    folder = OutputFolder(scores.sparkSession, path)
    with scratch_scope(), folder.update(dims=dims, placements=0) as update:
        space = fit_space(scores, products, dims)
        update.replace("space", space.axes)
        update.replace(
            "coordinates",
            _project_products(space, scores, products, is_new=False),
            bucket_by="0",
        )


def load_space(spark: SparkSession, path: str) -> ProductSpace:
    folder = OutputFolder(spark, path)
    return ProductSpace(folder.read("space"), folder.notes["dims"])


def append_new_products(scores: DataFrame, products: DataFrame, path: str) -> int:
    """Append products missing from `coordinates` and return their count. No files are rewritten.

    `scores` may come from a later year than the one the space was fitted on.
    """
    folder = OutputFolder(scores.sparkSession, path).recover()
    with scratch_scope():
        new_products = products.join(folder.read("coordinates"), "product_id", "anti")
        new_products, metrics = materialize_with_metrics(
            new_products, products=F.count("*")
        )
        if metrics["products"]:
            projected = _project_products(
                load_space(folder.spark, path), scores, new_products, is_new=True
            )
            batch_id = folder.notes["placements"] + 1
            with folder.update(placements=batch_id) as update:
                update.append("coordinates", projected, batch_id)
    return metrics["products"]


def _project_products(
    space: ProductSpace, scores: DataFrame, products: DataFrame, is_new: bool
) -> DataFrame:
    points = space.place(scores, products)
    return points.select("product_id", F.lit(is_new).alias("is_new"), "coords")
