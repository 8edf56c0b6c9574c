"""Tests for source mixing: sampling rates, copy count distribution and shuffle order."""

import math
from collections import Counter

import numpy as np
import pytest

from shelfline.llm.mixing import mix_sources, plan_mix, poisson_cdf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support.compare import collect_rows


@pytest.fixture
def docs(spark):
    source = "CASE WHEN id < 8000 THEN 'web' WHEN id < 9000 THEN '' WHEN id < 9900 THEN 'spam' END"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'é1234567' AS text", f"{source} source"
    )


def test_mix_matches_target_weights_with_poisson_counts_in_random_order(docs):
    plan = plan_mix(docs, {"web": 6, "": 3, None: 1, "absent": 5})
    rates = {row["source"]: row["rate"] for row in collect_rows(plan)}
    assert rates == pytest.approx({"web": 0.75, "": 3, None: 10, "spam": 0})

    rows = collect_rows(mix_sources(docs, plan))
    source_counts = Counter(row["source"] for row in rows)
    assert source_counts == pytest.approx({"web": 6000, "": 3000, None: 1000}, rel=0.1)
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert {(row["doc_id"], row["copy"], row["n_copies"]) for row in rows} == {
        (doc_id, copy, count)
        for doc_id, count in copy_counts.items()
        for copy in range(count)
    }
    histogram = Counter(copy_counts[doc_id] for doc_id in range(8000))
    for count in range(4):
        expected = 8000 * math.exp(-0.75) * 0.75**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)

    keys = [row["shuffle_key"] for row in rows]
    assert keys == sorted(keys)
    assert abs(np.corrcoef(keys, [row["doc_id"] for row in rows])[0, 1]) < 0.05


def test_sampling_is_deterministic_per_seed_and_monotonic_in_rate(docs):
    def sample_copies(df, epochs, seed=0):
        mixed_df = mix_sources(df, plan_mix(df, epochs=epochs), seed)
        return [(row["doc_id"], row["copy"]) for row in collect_rows(mixed_df)]

    one_epoch = sample_copies(docs, 1)
    assert (
        one_epoch
        == sample_copies(docs.repartition(7), 1)
        != sample_copies(docs, 1, seed=1)
    )
    assert set(one_epoch) < set(sample_copies(docs, 2))


@pytest.mark.parametrize("mean", [1e-9, 0.3, 40, 1e7])
def test_poisson_cdf_has_expected_mean_and_variance(mean):
    min_count, cdf = poisson_cdf(mean)
    counts = min_count + np.arange(len(cdf))
    pmf = np.diff(cdf, prepend=0)
    assert (pmf @ counts, pmf @ (counts - mean) ** 2) == pytest.approx(
        (mean, mean), rel=1e-5
    )


def test_edge_case_rows_are_sampled_like_other_rows(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS[:-1])] + [
        (None, "no id", "a")
    ] * 2
    docs = add_conflicting_columns(documents(spark, rows, "source string"))
    mixed_df = mix_sources(docs, plan_mix(docs, smoothing=1, epochs=20)).checkpoint()
    counts = Counter(
        (row["doc_id"], row["text"], row["n_copies"]) for row in collect_rows(mixed_df)
    )
    assert {key[:2] for key in counts} == {row[:2] for row in rows}
    assert all(
        count == n * (2 if doc_id is None else 1)
        for (doc_id, _, n), count in counts.items()
    )
    assert_input_columns_preserved(mixed_df, ["copy"])


def test_empty_input_returns_empty_output(spark):
    empty_df = documents(spark, [], "source string")
    assert mix_sources(empty_df, plan_mix(empty_df)).isEmpty()


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError):
        plan_mix(docs, {"web": -1})
