"""PCA whitening of embeddings, with the covariance computed exactly from variances.

Vectors are first quantized to an integer grid. By the polarisation identity,

    Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2

so it is enough to sum the squared centred values of each dimension and of each pairwise sum. In
floating point this subtraction would suffer catastrophic cancellation. In integers it is exact and
therefore independent of partitioning. The matrix is rounded once, just before eigendecomposition.

Tasks centre the points on the floor of the mean, which keeps the squares small at any row count;
each variance is then corrected exactly for the fractional part. Vectors are shuffled only once, to
deduplicate them. The size of all collected data depends only on the number of dimensions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    floor,
    forall,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
)

from shelfline.llm.frames import limit_arrow_batch_size, unwrap_rows, wrap_rows
from shelfline.sources.scratch import stage_as_parquet

# Beyond this, a double cannot distinguish adjacent grid points.
_MAX_GRID_STEP = float(1 << 53)
# Eigenvalues below this fraction of the largest are indistinguishable from rounding error.
_VARIANCE_TOLERANCE = 1e-11
_ROW_BATCH_SIZE = 1024
# To avoid overflow, a sum of squares is split into two decimals: divmod by this base.
_LIMB_BASE = 1 << 80


class QuantizationGrid(NamedTuple):
    """Quantizes each element c to the integer ``floor(steps * c) + origin``."""

    steps: int = 1 << 20
    origin: int = 0

    def holds(self) -> Column:
        """True for rows whose ``embedding`` is non-empty, with all elements finite and in range."""
        in_range = forall(
            "embedding", lambda c: F.abs(self._in_steps(c)) < _MAX_GRID_STEP
        )
        return in_range & (size("embedding") > 0)

    def point(self) -> Column:
        return transform("embedding", lambda c: floor(self._in_steps(c)) + self.origin)

    def _in_steps(self, element: Column) -> Column:
        return element.cast("double") * self.steps


class WhiteningModel(NamedTuple):
    """The ``count`` and ``sums`` of the fitted points, and their principal ``axes`` as columns.

    ``variances`` holds the eigenvalue of each axis, and ``explained`` its explained variance ratio.
    ``identity_error`` is the maximum absolute deviation of the whitened covariance from identity.
    """

    grid: QuantizationGrid
    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, points: np.ndarray) -> np.ndarray:
        mean_floor = np.array([total // self.count for total in self.sums], np.int64)
        mean_fraction = np.array(
            [total % self.count / self.count for total in self.sums]
        )
        return (
            ((points - mean_floor) - mean_fraction)
            @ self.axes
            / np.sqrt(self.variances)
        )


def fit_whitening(
    vectors: DataFrame,
    grid: QuantizationGrid = QuantizationGrid(),
    num_components: int | None = None,
) -> WhiteningModel:
    """Fit the top ``num_components`` (default: all) to the distinct quantized ``embedding`` values.

    Points are deduplicated so that repeats cannot skew the axes. Vectors are excluded if they are
    null or empty, contain an element that is null, non-finite or beyond 2^53 steps, or do not have
    the most common length (ties go to the greatest length).

    Zero-variance directions are dropped, so an empty table or a single point yields no components.
    Repeated eigenvalues get an arbitrary orthogonal basis of their eigenspace. Each axis is signed
    so that its largest-magnitude element is positive.
    """
    if num_components is not None and num_components < 1:
        raise ValueError("whitening needs a component")
    limit_arrow_batch_size(vectors.sparkSession)
    points = stage_as_parquet(
        vectors.where(grid.holds()).select(grid.point().alias("point")).distinct()
    )
    count, sums = _sum_points_of_modal_dimension(points)
    if count < 2:
        return WhiteningModel(
            grid, count, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0)
        )
    points = points.where(size("point") == len(sums))

    covariance = compute_covariance(points, count, sums)
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _VARIANCE_TOLERANCE * variances[-1])[::-1][
        :num_components
    ]
    variances = variances[top_indices]
    axes = axes[:, top_indices]
    axes = axes * np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(0, keepdims=True), 0)
    )
    model = WhiteningModel(
        grid, count, sums, axes, variances, variances / covariance.trace()
    )
    return model._replace(identity_error=_compute_whitening_error(points, model))


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add each row's quantized ``point`` and its ``whitened`` coordinates, one per component.

    Rows with vectors that :func:`fit_whitening` would exclude are dropped. All others are kept,
    including duplicates and rows without an id. No shuffle is needed.
    """
    limit_arrow_batch_size(vectors.sparkSession)

    def project(points: pa.Array) -> pa.Array:
        whitened = model.apply(_to_matrix(points, len(model.sums)))
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(model.variances)
        return pa.ListArray.from_arrays(offsets, whitened.ravel())

    valid_vectors = vectors.where(
        model.grid.holds() & (size("embedding") == len(model.sums))
    )
    whitened = arrow_udf(project, "array<double>")("point")
    wrapped_rows = wrap_rows(valid_vectors, model.grid.point().alias("point"))
    return unwrap_rows(wrapped_rows, {"point": col("point"), "whitened": whitened})


def deviation(model: WhiteningModel) -> Column:
    """Return the sum of (count * x - sum)^2 over a row's ``point``, or null on 64-bit overflow."""
    mean_floor, remainders = (
        lit([divmod(total, model.count)[part] for total in model.sums]).cast(
            "array<long>"
        )
        for part in range(2)
    )

    def centre_and_scale(x: Column, index: Column) -> Column:
        return try_subtract(
            try_multiply(x - mean_floor[index], lit(model.count)), remainders[index]
        )

    deltas = transform("point", centre_and_scale)
    zero = lit(0).cast("long")
    return aggregate(
        deltas, zero, lambda acc, delta: try_add(acc, try_multiply(delta, delta))
    )


def compute_covariance(points: DataFrame, count: int, sums: list[int]) -> np.ndarray:
    """Compute the population covariance (divisor ``count``) of the integer arrays in ``point``."""
    dimensions = len(sums)
    mean_floor = np.array([total // count for total in sums], np.int64)
    upper_indices = np.triu_indices(dimensions)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centred = (
            _to_matrix(batch["point"], dimensions) - mean_floor for batch in batches
        )
        totals = sum(map(_compute_sums_of_squares, centred))
        if np.ndim(totals):
            limbs = (
                pa.array(limb, pa.decimal128(38))
                for limb in (totals // _LIMB_BASE, totals % _LIMB_BASE)
            )
            yield pa.record_batch(
                [np.arange(len(totals)), *limbs], ["pair", "high", "low"]
            )

    partial_sums = points.mapInArrow(
        aggregate_partition, "pair long, high decimal(38), low decimal(38)"
    )
    totals = sorted(partial_sums.groupBy("pair").sum("high", "low").collect())
    sums_of_squares = np.zeros((dimensions, dimensions), object)
    sums_of_squares[upper_indices] = sums_of_squares.T[upper_indices] = [
        int(high) * _LIMB_BASE + int(low) for _, high, low in totals
    ]

    # Entry (a, b) refers to the sum of dimensions a and b; entry (a, a) to dimension a alone.
    remainders = np.array([total % count for total in sums], object)
    centred_sums = np.add.outer(remainders, remainders) - np.diag(remainders)
    scaled_variances = count * sums_of_squares - centred_sums**2
    diagonal = scaled_variances.diagonal()
    scaled_covariance = scaled_variances - np.add.outer(diagonal, diagonal)
    np.fill_diagonal(scaled_covariance, 2 * diagonal)
    return (scaled_covariance / (2 * count**2)).astype(np.float64)


def _sum_points_of_modal_dimension(points: DataFrame) -> tuple[int, list[int]]:
    length_counts = points.groupBy(size("point").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    if most_common is None:
        return 0, []
    elements = points.where(size("point") == most_common["length"]).select(
        posexplode("point")
    )
    totals = (
        elements.groupBy("pos").agg(F.sum(col("col").cast("decimal(20)"))).collect()
    )
    return most_common["count"], [int(total) for _, total in sorted(totals)]


def _compute_sums_of_squares(centred: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each dimension and pairwise sum, in upper-triangular order."""
    fits_int64 = len(centred) * (2 * int(np.abs(centred).max(initial=0))) ** 2 < 1 << 63
    totals = 0
    for start in range(0, len(centred), _ROW_BATCH_SIZE):
        batch = centred[start : start + _ROW_BATCH_SIZE]
        columns = batch.T.astype(np.int64 if fits_int64 else object, order="C")
        sums_of_squares = []
        for index, column in enumerate(columns):
            pair_sums = columns[index:] + column
            pair_sums[0] = column
            sums_of_squares.append((pair_sums * pair_sums).sum(axis=1))
        totals = totals + np.concatenate(sums_of_squares)
    return np.asarray(totals).astype(object)


def _compute_whitening_error(points: DataFrame, model: WhiteningModel) -> float:
    """Compute ``identity_error`` from the whitened points, which validates the fit end to end."""

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = model.apply(_to_matrix(batch["point"], len(model.sums)))
            augmented = np.column_stack([np.ones(len(whitened)), whitened])
            products = (augmented.T @ augmented).ravel()
            yield pa.record_batch(
                {"entry": np.arange(len(products)), "product": products}
            )

    grouped_products = points.mapInArrow(
        compute_gram_matrices, "entry long, product double"
    ).groupBy("entry")
    num_components = len(model.variances)
    moments = (
        np.array(sorted(grouped_products.sum("product").collect()))[:, 1] / model.count
    )
    moments = moments.reshape(num_components + 1, num_components + 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(num_components)).max())


def _to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), dimensions)
