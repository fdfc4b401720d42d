"""Machine learning jobs built on product pair scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.functions.indexes import INSUFFICIENT_DATA
from basketkin.learning.categories import category_accuracy, infer_categories
from basketkin.learning.completion import fit_similarity
from basketkin.learning.hierarchy import build_hierarchy
from basketkin.learning.lineage import republish_hierarchy
from basketkin.learning.placement import append_new_products, publish_space
from basketkin.learning.space import distance_matrix, principal_coordinates
from basketkin.operators.counts import PAIR_KEY
from basketkin.operators.scoring import mirror_pairs
from basketkin.plans.inputs import Retailer
from basketkin.settings import ModelSettings
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

FOLDS = 5


def product_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full product distance matrix for each stored model."""
    return distance_matrix(Retailer(spark, data_dir).stored_scores())


def product_coordinates(
    spark: SparkSession,
    data_dir: str,
    dims: int = 10,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Embed products in `dims` dimensions using the principal components of their distances."""
    pairs = Retailer(spark, data_dir, settings).year_pairs()
    return principal_coordinates(mirror_pairs(pairs), dims)


def product_hierarchy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Build and save a three-level product hierarchy by clustering the product coordinates."""
    folder = OutputFolder(spark, Retailer(spark, data_dir, settings).output(output))
    with scratch_scope():
        coordinates = product_coordinates(spark, data_dir, settings=settings)
        return folder.save("hierarchy", build_hierarchy(coordinates))


def refresh_product_hierarchy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
    keep_published: bool = False,
) -> DataFrame:
    """Rebuild the hierarchy from the latest year, preserving group IDs where possible.

    Publishes the first year's hierarchy as a baseline, or uses the one already in `output` if
    `keep_published` is set. Writes `hierarchy`, `splits_and_merges` and `moves`; returns `moves`.
    """
    retailer = Retailer(spark, data_dir, settings)
    output = retailer.output(output)

    def fit_hierarchy(pairs: DataFrame) -> DataFrame:
        return build_hierarchy(principal_coordinates(mirror_pairs(pairs)))

    with scratch_scope():
        if not keep_published:
            OutputFolder(spark, output).save(
                "hierarchy", fit_hierarchy(retailer.year_pairs())
            )
        return republish_hierarchy(fit_hierarchy(retailer.latest_pairs()), output)


def place_new_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dims: int = 10,
    margin_weeks: int = 8,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Save the embedding space of established products and project new products into it.

    A product is new if its first sale is at least `margin_weeks` after the start of the year.
    """
    retailer = Retailer(spark, data_dir, settings)
    output = retailer.output(output)
    with scratch_scope():
        scored_pairs = retailer.year_pairs().filter(F.col("similarity_index") >= 0)
        scores = materialize(mirror_pairs(scored_pairs, measures=["similarity_index"]))
        is_new = F.min("week_id") - F.lit(retailer.window.start) >= margin_weeks
        products = retailer.purchases.groupBy("product_id").agg(is_new.alias("is_new"))
        scored_products = scores.select(
            F.col("product_a").alias("product_id")
        ).distinct()
        products = materialize(products.join(scored_products, "product_id"))
        publish_space(scores, products.filter(~F.col("is_new")), output, dims)
        append_new_products(scores, products.filter("is_new"), output)
    return OutputFolder(spark, output).read("coordinates")


def infer_product_category(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict product categories from purchase behaviour to fill missing labels and flag errors.

    Accuracy is logged and saved with the predictions under `report` in the folder's metadata.
    """
    retailer = Retailer(spark, data_dir, settings)
    folder = OutputFolder(spark, retailer.output(output))
    with scratch_scope():
        scores = mirror_pairs(retailer.year_pairs())
        predictions = folder.save(
            "categories", infer_categories(scores, retailer.catalog())
        )
    folder.note(report=category_accuracy(predictions))
    logger.info("Category predictions: %s", folder.notes["report"])
    return predictions


def predict_thin_similarity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict similarity for pairs with insufficient data and for a 20% holdout of scored pairs.

    Holdout error is logged and saved with the predictions under `report` in the folder's metadata.
    """
    retailer = Retailer(spark, data_dir, settings)
    similarity = F.col("similarity_index")
    fold = sum(F.col(key_col) % FOLDS for key_col in PAIR_KEY) % FOLDS
    split_label = (
        F.when(similarity == INSUFFICIENT_DATA, "thin")
        .when((similarity >= 0) & (fold == 0), "held_out")
        .when(similarity >= 0, "training")
    )
    folder = OutputFolder(spark, retailer.output(output))
    with scratch_scope():
        pairs = materialize(
            retailer.year_pairs().select(
                *PAIR_KEY, split_label.alias("kind"), similarity
            )
        )
        model = fit_similarity(pairs.filter(F.col("kind") == "training"))
        predictions = folder.save(
            "predictions", model.predict(pairs.filter(F.col("kind") != "training"))
        )
        folder.note(
            report=model.errors(predictions.filter(F.col("kind") == "held_out"))
        )
    logger.info("Similarity predictions: %s", folder.notes["report"])
    return predictions
