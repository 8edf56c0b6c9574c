"""Tests for near-duplicate vector detection against the full cosine similarity matrix."""

import numpy as np
import pytest

from shelfline.llm.embedding_dedup import find_similar_vectors
from tests.llm import brute_force
from tests.llm.corpus import assert_input_columns_preserved, add_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows


def make_clustered_vectors(dimensions):
    """Generate loose clusters near the cosine threshold, a tight cluster and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((60, dimensions))
    loose = centroids[rng.integers(60, size=700)] + rng.normal(
        0, 0.23, (700, dimensions)
    )
    tight = centroids[0] + rng.normal(0, 0.02, (300, dimensions))
    vectors = np.concatenate([loose, tight, loose[:40], 1e20 * loose[:10], -loose[:10]])
    return rng.permutation(vectors).astype(np.float32)


def brute_force_dedup(vectors):
    normalized = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    for n, root in brute_force.components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    ).items():
        yield dict(
            vec_id=n, n_links=int(adjacency[n].sum()), component_id=root, kept=n == root
        )


@pytest.mark.parametrize("dimensions, tile", [(64, 16_384), (21, 60)])
def test_counts_each_similar_pair_exactly_once(spark, settings, dimensions, tile):
    settings({"spark.shelfline.vectors.tileRows": str(tile)})
    vectors = make_clustered_vectors(dimensions)
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    assert_same_rows(
        find_similar_vectors(df.checkpoint()).drop("embedding"),
        brute_force_dedup(vectors),
    )


def test_similarities_near_threshold_are_resolved_at_full_precision(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in 0.95 + np.outer([-1, 1], np.logspace(-12, -2, 60)).ravel():
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        vectors += [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    vectors = np.array(vectors)
    df = spark.createDataFrame(enumerate(vectors.tolist()), ["vec_id", "embedding"])
    result = find_similar_vectors(df.checkpoint()).drop("embedding")
    assert (
        sum(
            row["n_links"]
            for row in assert_same_rows(result, brute_force_dedup(vectors))
        )
        == 120
    )


def test_invalid_vectors_never_match_even_when_duplicated(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    cases = [
        (n, vector, 0, n) for n, vector in enumerate(invalid_vectors * 2, start=10)
    ]
    cases += [
        (1, [1.0, 1.0], 3, 1),
        (2, [1e300, 1e300], 3, 1),
        *[(3, [1e-300, 1e-300], 3, 1)] * 2,
    ]
    cases += [(4, [1.0, 1.0, 0.0], 0, 4), (None, [1.0, 1.0], 0, None)]
    schema = "vec_id long, embedding array<double>, links long, first long"
    rows = add_conflicting_columns(spark.createDataFrame(cases, schema).checkpoint())
    result = find_similar_vectors(rows).checkpoint()
    assert len(rows := collect_rows(result)) == len(cases)
    for row in rows:
        assert (row["n_links"], row["component_id"]) == (row["links"], row["first"])
        assert row["kept"] == (row["vec_id"] == row["first"])
    assert_input_columns_preserved(result, ["KEPT"])


def test_empty_input_returns_empty_output(spark):
    empty_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert find_similar_vectors(empty_df.checkpoint()).isEmpty()
