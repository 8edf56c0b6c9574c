"""Test whitening against a reference covariance computed with exact rational arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from shelfline.llm import jobs, whitening
from tests.llm.corpus import assert_input_columns_preserved, add_conflicting_columns
from tests.support.compare import collect_sorted_column, collect_rows

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1e300] * 3,
]


def embeddings(spark, vectors):
    rows = list(enumerate(vectors))
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).checkpoint()


def quantize(vector):
    return tuple(math.floor(64 * entry) + 1_000_000 for entry in vector)


def exact_covariance(points):
    centred = len(points) * np.array(points, object) - np.array(points, object).sum(
        axis=0
    )
    return (centred.T @ centred * Fraction(1, len(points) ** 3)).astype(float)


@pytest.mark.parametrize("spread", [50, 1 << 52])
def test_covariance_from_variances_of_sums_is_bit_exact(spark, spread):
    rng = np.random.default_rng(1)
    # With one very large-scale dimension, floating-point cancellation would erase small covariances.
    points = rng.integers(-3, 4, (300, 5)) @ rng.integers(-2, 3, (5, 5)) + 10**15
    points[:, 0] = rng.integers(-spread, spread, 300)
    points_df = spark.createDataFrame(
        [(point,) for point in points.tolist()], "point array<long>"
    )
    sums = points.astype(object).sum(axis=0).tolist()
    actual = whitening.compute_covariance(points_df, 300, sums)
    assert np.array_equal(actual, exact_covariance(points.tolist()))


def test_fit_ignores_duplicate_and_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    valid_vectors = (rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3))).tolist()
    input_df = add_conflicting_columns(
        embeddings(
            spark,
            valid_vectors + valid_vectors[:1] * 30 + INVALID_VECTORS + [[1.0, 2.0]],
        )
    )
    input_df = input_df.union(input_df.where("vec_id = 1").replace(1, None, "vec_id"))
    model = whitening.fit_whitening(input_df)
    whitened_df = whitening.whiten(input_df, model).checkpoint()
    assert collect_sorted_column(whitened_df, "vec_id") == [*range(90), None]
    assert_input_columns_preserved(whitened_df, [])

    distinct = np.array(
        collect_sorted_column(whitened_df.where("vec_id < 60"), "whitened")
    )
    assert model.count == 60 and model.identity_error < 1e-9
    assert np.allclose(distinct.mean(axis=0), 0)
    assert np.allclose(distinct.T @ distinct / 60, np.eye(3))


def test_drops_zero_variance_components_and_splits_tied_variance_evenly(spark):
    corners = [[a, b, 0.5, a, b] for a in (0.0, 1.0) for b in (0.0, 1.0)]
    model = whitening.fit_whitening(embeddings(spark, corners), jobs.QUANTIZATION_GRID)
    assert model.explained == pytest.approx([0.5, 0.5]) and model.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[0.5, 0.5], [0.501, 0.501]]])
def test_job_returns_no_rows_with_fewer_than_two_distinct_points(
    spark, tmp_path, vectors
):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_deviation_is_null_on_int64_overflow(spark):
    vectors = embeddings(spark, [[-1e9], [0.0], [1e9]])
    model = whitening.fit_whitening(vectors, jobs.QUANTIZATION_GRID)
    result_df = whitening.whiten(vectors, model).select(
        whitening.deviation(model).alias("deviation")
    )
    assert collect_sorted_column(result_df, "deviation") == [0, None, None]


def test_job_matches_numpy_reference(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in sample["embeddings"]
        if row["embedding"]
    }
    points = {
        n: quantize(v)
        for n, v in vectors.items()
        if np.isfinite(np.array(v, float)).all()
    }
    distinct_points = sorted(set(points.values()))
    count = len(distinct_points)
    sums = np.sum(distinct_points, axis=0)
    covariance = exact_covariance(distinct_points)
    eigenvalues, eigenvectors = (
        array[..., :-17:-1] for array in np.linalg.eigh(covariance)
    )
    scaled = count * np.array([points[vec_id] for vec_id in sorted(points)]) - sums
    expected = scaled / count @ eigenvectors / np.sqrt(eigenvalues)

    result_df = jobs.whitened_embeddings(spark, sample.dir)
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_dtypes
    rows = sorted(
        collect_rows(result_df), key=lambda row: (row["vec_id"], row["component"])
    )
    actual = {
        name: np.reshape([row[name] for row in rows], (-1, 16))
        for name in result_df.columns
    }
    assert actual["vec_id"][:, 0].tolist() == sorted(points)
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == count
    ).all()
    assert (actual["deviation"] == (scaled**2).sum(axis=1, keepdims=True)).all()
    assert np.allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]), expected
    )
    assert np.allclose(actual["explained"], eigenvalues / covariance.trace())
    assert 0 < actual["identity_error"].max() < 1e-9
