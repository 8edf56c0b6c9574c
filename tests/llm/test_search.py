"""Test ranked search against exhaustive scoring and check the score bounds used for block pruning."""

import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from shelfline.jobs import get_reference_sql
from shelfline.llm import jobs, search
from shelfline.llm.posting_blocks import Query, SegmentSearcher, build_segment
from shelfline.llm.words import Ragged, offsets_from_sizes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_zipf_words,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_column


def count_terms(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(token.encode().lower() for token in tokens)


def brute_force_search(docs, queries, top):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    num_docs = len(doc_terms)
    total_length = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)

    def compute_bm25(query_terms, terms):
        norm = 75 + 25 * terms.total() * num_docs // total_length
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + 12 * norm))
            for term in query_terms.keys() & terms.keys()
        )

    for item_id, text in queries:
        query_terms = count_terms(text)
        hits = [
            (doc_score, doc_id)
            for doc_id, terms in doc_terms
            if (doc_score := compute_bm25(query_terms, terms))
        ]
        hits.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        for rank, (doc_score, doc_id) in enumerate(hits[:top], start=1):
            yield dict(item_id=item_id, rank=rank, doc_id=doc_id, score=doc_score)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def assert_ranking_matches(spark, docs, queries, top):
    tables = add_conflicting_columns(documents(spark, docs)), add_conflicting_columns(
        items(spark, queries)
    )
    ranked_df = search.rank_documents(*tables, top)
    expected = brute_force_search(docs, queries, top)
    assert assert_same_rows(
        ranked_df.select("item_id", "rank", "doc_id", "score"), expected
    )
    return ranked_df


def test_ranking_matches_brute_force_across_segments_and_query_groups(spark, settings):
    settings({search.SEGMENT_CELLS.key: "6000", search.QUERY_BYTES.key: "900"})
    rng = random.Random(1)
    texts = [
        " ".join(generate_zipf_words(rng, rng.randint(1, 150))) for _ in range(600)
    ]
    # A third of the documents share the same text, so scores tie across segments.
    docs = list(zip(rng.sample(range(-50, 5000), 900), texts + texts[:1] * 300))
    rng.shuffle(docs)
    queries = [
        " ".join(generate_zipf_words(rng, rng.randint(1, 20))) for _ in range(30)
    ] + texts[:1]
    assert_ranking_matches(spark, docs, list(enumerate(queries)), top=7)


@pytest.mark.parametrize("groups_per_scan, scans", [(64, 1), (2, 2)])
def test_query_groups_share_a_scan(
    spark, settings, monkeypatch, groups_per_scan, scans
):
    settings(
        {
            search.QUERY_BYTES.key: "400",
            search.GROUPS_PER_SCAN.key: str(groups_per_scan),
        }
    )
    monkeypatch.setattr(search, "_count_terms", Mock(wraps=search._count_terms))
    rng = random.Random(2)
    docs = [
        (n, " ".join(generate_zipf_words(rng, rng.randint(1, 40)))) for n in range(100)
    ]
    # Pad each query to the byte limit so it forms its own group.
    queries = [text.ljust(400) for text in (docs[3][1], "", "unknown", docs[7][1])]
    assert_ranking_matches(spark, docs, list(enumerate(queries)), top=5)
    assert search._count_terms.call_count == scans


def test_handles_edge_cases_in_documents_and_queries(spark):
    texts = [*EDGE_CASE_TEXTS, "ONE one_one é,É", "w1 w4 Ω-ω 12.5", "unasked"]
    docs = [*enumerate(texts), (3, "one"), (None, "one"), (None, None)]
    queries = [*enumerate(texts[:-1]), (3, "one"), (None, "É w4"), (50, "unknown")]
    assert_input_columns_preserved(
        assert_ranking_matches(spark, docs, queries, top=20), ["score"]
    )


def test_term_in_nearly_all_documents_scores_zero(spark):
    docs = documents(spark, [(n, "the" if n else "the end") for n in range(600)])
    ranked_df = search.rank_documents(docs, items(spark, [(1, "the"), (2, "The end")]))
    assert (
        collect_sorted_column(ranked_df, "item_id"),
        collect_sorted_column(ranked_df, "doc_id"),
    ) == ([2], [0])


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "...")])]
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, queries):
    assert search.rank_documents(
        documents(spark, docs), items(spark, queries)
    ).isEmpty()


def build_test_segment(vectors, summary_terms):
    rows = [np.arange(term + 1)[-summary_terms:] for term in range(len(vectors))]
    coordinates = Ragged(
        np.concatenate(rows), offsets_from_sizes([len(row) for row in rows])
    )
    doc_ids = np.arange(vectors.shape[1])
    weights = np.ones(len(vectors), np.int64)
    return (
        build_segment(doc_ids, vectors.astype(np.int32), weights, coordinates),
        coordinates,
    )


def test_blocks_contain_all_postings_and_summaries_are_exact_maxima():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 99, (9, 200)) * (rng.random((9, 200)) < 0.3)
    segment, _ = build_test_segment(vectors, summary_terms=9)
    blocks = list(Ragged(segment.members, segment.block_bounds).rows())
    expected = []
    for term, impacts in enumerate(vectors):
        term_blocks = blocks[segment.term_bounds[term] : segment.term_bounds[term + 1]]
        assert (
            len(term_blocks) > 1
            and sorted(np.concatenate(term_blocks)) == np.flatnonzero(impacts).tolist()
        )
        expected += [
            vectors[other_term, block].max()
            for other_term in range(term + 1)
            for block in term_blocks
        ]
    assert segment.summaries.tolist() == expected


@pytest.mark.parametrize("summary_terms", [1, 3, 12])
def test_pruning_preserves_top_k_for_any_summary_size(summary_terms):
    rng = np.random.default_rng(summary_terms)
    vectors = rng.integers(1, 4, (12, 300)) * (rng.random((12, 300)) < 0.25)
    searcher = SegmentSearcher(*build_test_segment(vectors, summary_terms))
    for _ in range(200):
        terms = np.unique(rng.integers(12, size=rng.integers(1, 9)))
        query = Query(terms, rng.integers(1, 3, len(terms)))
        expected = np.argsort(-(query.weights @ vectors[terms]), kind="stable")[:5]
        assert searcher.best(query, 5)[0].tolist() == expected.tolist()


def test_off_topic_blocks_are_pruned():
    rng = np.random.default_rng(1)
    # Every document has the last term and one of eight topics. Topics are independent of document order.
    vectors = np.vstack([np.eye(8)[:, rng.integers(8, size=2000)], np.ones(2000)])
    searcher = SegmentSearcher(
        *build_test_segment(vectors * rng.integers(90, 100, vectors.shape), 9)
    )
    hits, _ = searcher.best(Query(np.array([3, 8]), np.array([1, 1])), 10, floor=150)
    assert len(hits) == 10 and searcher.scored == vectors[3].sum()


def test_job_matches_reference_sql(spark, sample):
    result_df = jobs.benchmark_search(spark, sample.dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert assert_same_rows(
        result_df, sample.sql(get_reference_sql(jobs.benchmark_search)).to_pylist()
    )
