"""Pairwise product distances and low-dimensional product embeddings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketkin.functions.relations import distance
from basketkin.functions.sampling import uniform
from basketkin.operators.counts import BY_MODEL, PAIR_KEY
from basketkin.operators.relational import union_all
from basketkin.sources.scratch import (
    ScratchChain,
    materialize,
    materialize_with_metrics,
)

PRODUCTS_PER_STRIP = 1024
CELLS_PER_TASK = 2_000_000
# Subspace iteration settings: extra dimensions beyond those requested, and the iteration count.
OVERSAMPLING_DIMS = 22
POWER_ITERATIONS = 2
_NEGLIGIBLE_VARIANCE = 1e-12


def distance_matrix(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    strip_size: int = PRODUCTS_PER_STRIP,
) -> DataFrame:
    """Return each model's dense distance matrix, for tools that do not accept sparse input.

    The output is quadratic in a model's product count, but no shuffle is that large: each matrix
    row is split into strips of columns, and each strip fills in the pairs missing from `scores`.
    """
    by = list(by)
    scored_pairs = materialize(
        scores.select(*by, *PAIR_KEY, distance().alias("distance"))
    )
    position = F.row_number().over(Window.partitionBy(*by).orderBy("product_b"))
    products, metrics = materialize_with_metrics(
        scored_pairs.select(*by, "product_b").distinct().withColumn("place", position),
        cells=F.zeroifnull(F.sum(2 * F.col("place") - 1)),
    )
    products = products.withColumn("strip", F.ceil(F.col("place") / strip_size))
    strips = materialize(
        products.groupBy(*by, "strip").agg(F.collect_list("product_b").alias("members"))
    )
    scored_partners = (
        scored_pairs.join(products, [*by, "product_b"])
        .groupBy(*by, "product_a", "strip")
        .agg(F.collect_list("product_b").alias("partners"))
    )
    unscored_partners = F.array_except("members", F.coalesce("partners", F.array()))
    missing_pairs = (
        products.select(*by, F.col("product_b").alias("product_a"))
        .join(strips.select(*by, "strip"), by)
        .repartition(metrics["cells"] // CELLS_PER_TASK + 1, *by, "product_a", "strip")
        .join(scored_partners, [*by, "product_a", "strip"], "left")
        .join(strips, [*by, "strip"])
        .select(*by, "product_a", F.explode(unscored_partners).alias("product_b"))
        .withColumn(
            "distance", (F.col("product_a") != F.col("product_b")).cast("double")
        )
    )
    return union_all([scored_pairs, missing_pairs])


def principal_coordinates(
    scores: DataFrame, dims: int = 10, seed: int = 0
) -> DataFrame:
    """Project each scored product onto the top `dims` principal components of the distance matrix.

    The distance matrix is dense, but it equals 1 minus a sparse, symmetric closeness matrix, and
    centring removes the constant. Randomized subspace iteration (Halko et al., 2011) therefore only
    joins the scored pairs with one short vector per product. The driver collects only square
    matrices of that vector's length. `scores` must hold one model, with pairs in both directions.
    """
    closeness = materialize(_build_closeness_matrix(scores))
    width = dims + OVERSAMPLING_DIMS
    _, points = _approximate_subspace(
        closeness, closeness.select("product_id").distinct(), width, seed
    )
    mean, _, axes = _compute_principal_axes(points, width, centre=True)
    return points.select("product_id", _project(mean, axes[:, :dims]).alias("coords"))


@dataclass(frozen=True)
class ProductSpace:
    """An embedding space defined by the principal axes of the distances to landmark products.

    `axes` has one row per landmark: its `product_id`, the `mean` distance from the landmarks to it,
    and its loading on each of the `dims` components in `directions`.
    """

    axes: DataFrame
    dims: int

    def place(self, scores: DataFrame, products: DataFrame) -> DataFrame:
        """Compute `coords` for each product using only its own distances to the landmarks.

        This is the Nystrom extension. An unscored product is at distance 1 from every landmark,
        and each score adds an offset to that baseline, so only the scored pairs are joined.
        """
        baseline_exprs = (
            f"zeroifnull(sum((1 - mean) * directions[{n}]))" for n in range(self.dims)
        )
        baseline = self.axes.selectExpr(*baseline_exprs).first()
        products = products.select("product_id")
        closeness = _build_closeness_matrix(scores).join(
            products.toDF("product_a"), "product_a", "semi"
        )
        vectors = self.axes.select("product_id", F.col("directions").alias("vector"))
        offsets = products.join(
            _multiply_closeness(closeness, vectors, self.dims), "product_id", "left"
        )
        coords = (
            value - F.zeroifnull(F.get("vector", n)) for n, value in enumerate(baseline)
        )
        return offsets.select("product_id", F.array(*coords).alias("coords"))


def fit_space(
    scores: DataFrame, products: DataFrame, dims: int = 10, seed: int = 0
) -> ProductSpace:
    """Fit the `principal_coordinates` space with `products` as landmarks. They must be distinct."""
    products = products.select("product_id")
    width = dims + OVERSAMPLING_DIMS
    closeness = _build_closeness_matrix(scores).join(
        products.toDF("product_a"), "product_a", "semi"
    )
    closeness = materialize(closeness.join(products, "product_id", "semi"))
    basis, points = _approximate_subspace(closeness, products, width, seed)
    _, _, axes = _compute_principal_axes(points, width, centre=True)
    closeness_sums = closeness.groupBy("product_id").agg(F.sum("weight").alias("near"))
    mean = 1 - (1 + F.zeroifnull("near")) / max(points.count(), 1)
    loadings = _project(np.zeros(width), axes[:, :dims]).alias("directions")
    landmarks = basis.join(closeness_sums, "product_id", "left")
    return ProductSpace(
        materialize(landmarks.select("product_id", mean.alias("mean"), loadings)), dims
    )


def _build_closeness_matrix(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("similarity_index") >= 0).select(
        "product_a",
        F.col("product_b").alias("product_id"),
        (1 - distance()).alias("weight"),
    )


def _approximate_subspace(
    closeness: DataFrame, products: DataFrame, width: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return an orthonormal basis approximating the top components, and the projected points."""
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda axis: uniform(F.col("product_id"), seed * width + axis) - 0.5,
    )
    points = materialize(products.withColumn("vector", random_vector))
    scratch = ScratchChain()
    for _ in range(POWER_ITERATIONS):
        with scratch.step():
            basis = _multiply_closeness(
                closeness, _orthonormalize(points, width, centre=True), width
            )
            basis = _orthonormalize(scratch.keep(basis), width, centre=False)
            points = scratch.keep(_multiply_closeness(closeness, basis, width))
    return basis, points


def _multiply_closeness(
    closeness: DataFrame, vectors: DataFrame, width: int
) -> DataFrame:
    """Multiply the closeness matrix, with an implicit unit diagonal, by per-product row vectors."""
    diagonal = vectors.withColumns(
        {"product_a": F.col("product_id"), "weight": F.lit(1.0)}
    )
    terms = union_all([closeness.join(vectors, "product_id"), diagonal])
    sums = ", ".join(f"sum(weight * vector[{axis}])" for axis in range(width))
    by_product = terms.groupBy(F.col("product_a").alias("product_id"))
    return by_product.agg(F.expr(f"array({sums})").alias("vector"))


def _orthonormalize(vectors: DataFrame, width: int, centre: bool) -> DataFrame:
    mean, singular_values, axes = _compute_principal_axes(vectors, width, centre)
    return vectors.withColumn("vector", _project(mean, axes / singular_values))


def _compute_principal_axes(
    vectors: DataFrame, width: int, centre: bool
) -> tuple[np.ndarray, ...]:
    """Return the mean (zeros unless `centre`), singular values and axes, by descending variance.

    Axes with negligible variance are zeroed, and their singular values are set to 1.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["vector"].flatten().to_numpy().reshape(-1, width)
            rows = np.column_stack([np.ones(len(rows)), rows])
            moments = (rows.T @ rows).ravel()
            yield pa.record_batch({"cell": np.arange(len(moments)), "value": moments})

    partials = vectors.select("vector").mapInArrow(
        compute_moments, "cell bigint, value double"
    )
    moments = np.zeros((width + 1, width + 1))
    for cell, value in partials.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value
    count = moments[0, 0]
    sums = moments[0, 1:]
    gram_matrix = moments[1:, 1:]
    mean = sums / count if centre and count else np.zeros(width)
    variances, axes = np.linalg.eigh(gram_matrix - count * np.outer(mean, mean))
    variances, axes = variances[::-1], axes[:, ::-1]
    has_variance = variances > _NEGLIGIBLE_VARIANCE * gram_matrix.trace()
    # Eigenvector signs are arbitrary; normalize them so results are reproducible.
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(width)])
    return (
        mean,
        np.sqrt(np.where(has_variance, variances, 1)),
        axes * signs * has_variance,
    )


def _project(mean: np.ndarray, matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        rows = (vectors.flatten().to_numpy().reshape(-1, len(mean)) - mean) @ matrix
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
        )

    return project("vector")
