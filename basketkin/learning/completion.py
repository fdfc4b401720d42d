"""Estimate pair similarities by matrix factorization of the observed scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.operators.counts import PAIR_KEY
from basketkin.operators.relational import join_both_sides, rank_rows
from basketkin.operators.scoring import mirror_pairs
from basketkin.sources.scratch import materialize, materialize_with_metrics

# Shrink each product's bias by adding this many pseudo-observations at the global mean.
PRIOR_PAIRS = 5
CHANCE_SIMILARITY = 100


def _log_similarity() -> Column:
    return F.log1p("similarity_index")


@dataclass(frozen=True)
class SimilarityModel:
    """Models ln(1 + similarity) as global mean + product biases + a latent factor dot product.

    The model is trained only on pairs with enough data to be scored. For rare products these are
    mostly their nearest neighbours, so treat predictions for low-support pairs as a ranking
    rather than as calibrated values.
    """

    mean: float
    products: DataFrame
    rank: int

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_similarity`. Unseen products get zero bias and interaction terms."""
        features = join_both_sides(
            pairs, self.products, ["level", "left", "right"], how="left"
        )

        def dot(left: str, right: str) -> Column:
            return sum(F.get(left, i) * F.get(right, i) for i in range(self.rank))

        interaction = (dot("left_a", "right_b") + dot("left_b", "right_a")) / 2
        terms = [
            F.coalesce(term, F.lit(0.0)) for term in ("level_a", "level_b", interaction)
        ]
        predicted = F.greatest(F.expm1(self.mean + sum(terms)), F.lit(0.0))
        return features.select(*pairs.columns, predicted.alias("predicted_similarity"))

    def errors(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the RMSLE on scored pairs for the model and for a training-mean baseline."""

        def compute_rmsle(log_estimate: Column) -> Column:
            return F.sqrt(F.avg(F.pow(log_estimate - _log_similarity(), 2)))

        metrics = predictions.agg(
            compute_rmsle(F.log1p("predicted_similarity")).alias("error"),
            compute_rmsle(F.lit(self.mean)).alias("training_mean_error"),
        )
        return metrics.first().asDict()


def fit_similarity(
    training: DataFrame,
    rank: int = 12,
    reg_param: float = 0.03,
    iterations: int = 6,
    seed: int = 0,
) -> SimilarityModel:
    """Fit a similarity model with alternating least squares (ALS).

    `training` must hold scores from a single scoring model, with one row per unordered pair.
    """
    pairs, stats = materialize_with_metrics(
        training.select(*PAIR_KEY, _log_similarity().alias("value")),
        mean=F.coalesce(F.avg("value"), F.log1p(F.lit(CHANCE_SIMILARITY))),
        pairs=F.count("*"),
    )
    symmetric_pairs = mirror_pairs(pairs, measures=["value"])
    deviation = F.col("value") - stats["mean"]
    biases = symmetric_pairs.groupBy(F.col("product_a").alias("product_id")).agg(
        (F.sum(deviation) / (F.count("*") + PRIOR_PAIRS)).alias("level")
    )
    if not stats["pairs"]:
        empty_factors = dict.fromkeys(("left", "right"), F.array().cast("array<float>"))
        return SimilarityModel(stats["mean"], biases.withColumns(empty_factors), rank)

    # ALS only supports 32-bit integer ids.
    products = materialize(rank_rows(biases, (), [F.asc("product_id")], "id"))
    residuals = join_both_sides(symmetric_pairs, products, ["id", "level"]).select(
        F.col("id_a").cast("int").alias("user"),
        F.col("id_b").cast("int").alias("item"),
        (deviation - F.col("level_a") - F.col("level_b")).alias("rating"),
    )
    als = ALS(rank=rank, regParam=reg_param, maxIter=iterations, seed=seed)
    als.setNumBlocks(training.sparkSession.sparkContext.defaultParallelism)
    als_model = als.fit(residuals)
    left = als_model.userFactors.toDF("id", "left")
    right = als_model.itemFactors.toDF("id", "right")
    products = materialize(products.join(left, "id").join(right, "id"))
    return SimilarityModel(stats["mean"], products, rank)
