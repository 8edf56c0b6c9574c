"""Tests for the corpus jobs, run on the sample tables with production settings."""

import math
import pickle
import subprocess
import sys
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfline.llm import jobs, tokens, words
from shelfline.llm.frames import uniform_hash
from shelfline.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.test_embedding_dedup import brute_force_dedup, make_clustered_vectors
from tests.llm.test_packing import assert_no_gaps
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import InputTables


def assert_columns(result, expected):
    assert ", ".join(map(" ".join, result.dtypes)).startswith(expected)


def test_rules_compute_exact_stats_and_keep_high_quality_documents(spark, sample):
    result = jobs.risk_controlled_rules(spark, sample.dir)
    expected = [
        row | brute_force.compute_text_stats(row["text"]) for row in sample["documents"]
    ]
    assert_same_rows(
        result.select("doc_id", *brute_force.compute_text_stats("")), expected
    )
    rows_by_id = {row["doc_id"]: row for row in collect_rows(result)}
    high_quality = [
        rows_by_id[row["doc_id"]] for row in sample["labels"] if row["quality"] == 1
    ]
    assert sum(
        not row["kept"] and not row["base_failed"] for row in high_quality
    ) <= 0.05 * len(high_quality)


@pytest.mark.parametrize(
    "job, label, folds, fold",
    [(jobs.toxicity_scores, "toxic", 3, 1), (jobs.quality_scores, "quality", 4, 2)],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, sample, job, label, folds, fold
):
    result = job(spark, sample.dir)
    assert_columns(
        result, "doc_id bigint, held_out boolean, score double, predicted int"
    )
    scored = {row["doc_id"]: row for row in collect_rows(result)}
    assert len(scored) == len(sample["documents"])
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert row["predicted"] == (row["score"] >= 0.7)
    labelled = [
        scored[row["doc_id"]] | row
        for row in sample["labels"]
        if row[label] is not None
    ]
    is_correct = [row["predicted"] == row[label] for row in labelled if row["held_out"]]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_pii_counts_and_digests_match_brute_force(spark, sample):
    def summarize_spans(row):
        spans = brute_force.base_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        digest = {
            "listed": serialized,
            "base_sha256": sha256(serialized.encode()).hexdigest(),
        }
        return (
            row
            | digest
            | {f"n_{k}": counts[k] for k in ("email", "ip", "card", "phone")}
        )

    result = jobs.personal_data_spans(spark, sample.dir)
    assert_columns(
        result, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone"
    )
    expected = {row["doc_id"]: summarize_spans(row) for row in sample["documents"]}
    assert_same_rows(result.drop("spans"), expected.values())
    for row in collect_rows(result):
        assert row["spans"].startswith(expected[row["doc_id"]]["listed"])


def test_shards_cover_all_documents_and_differ_by_at_most_one_row(spark, sample):
    result = jobs.ring_shards(spark, sample.dir, shards=37).checkpoint()
    assert_columns(
        result, "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int"
    )
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in sample["documents"]}
    expected = [
        dict(doc_id=n, size=len(t) + 16, text_crc32=zlib.crc32(t))
        for n, t in texts.items()
    ]
    assert_same_rows(result.select(*expected[0]), expected)
    counts = Counter(row["shard"] for row in collect_rows(result))
    assert (
        set(counts) == set(range(37))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_packed_sequence_count_is_near_optimal(spark, sample):
    result = jobs.packed_sequences(spark, sample.dir)
    assert_columns(
        result, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32"
    )
    pieces = collect_rows(result)
    assert (
        assert_no_gaps(pieces, 4096)
        <= 1.01 * sum(row["length"] for row in pieces) / 4096 + 1
    )
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(jobs.TOKENIZER_FILENAME)
    )
    expected = []
    for row in sample["documents"]:
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        starts = range(0, len(ids), 4096)
        expected += [
            row | {"start": n, "ids_crc32": zlib.crc32(ids[n : n + 4096])}
            for n in starts
        ]
    assert_same_rows(result.select("doc_id", "start", "ids_crc32"), expected)


def test_text_dedup_jobs_match_brute_force(spark, sample):
    small_sample = InputTables(Path(sample.dir).with_name("sf0.001"))
    rows = [(row["doc_id"], row["text"]) for row in small_sample["documents"]]
    cleaned = jobs.similar_line_removal(spark, small_sample.dir)
    cleaned = assert_same_rows(cleaned, brute_force.remove_similar_lines(rows, "4/5"))
    clustered = jobs.near_duplicate_documents(spark, small_sample.dir)
    clustered = assert_same_rows(clustered, brute_force.find_near_duplicates(rows, 2))
    assert any(row["n_removed"] for row in cleaned) and not all(
        row["kept"] for row in clustered
    )


def test_vector_dedup_job_matches_brute_force(spark, tmp_path):
    vectors = make_clustered_vectors(16)
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_same_rows(
        jobs.near_duplicate_vectors(spark, str(tmp_path)), brute_force_dedup(vectors)
    )


def test_source_mix_copy_counts_match_poisson_draws(spark, sample):
    sizes = Counter()
    for row in sample["documents"]:
        sizes[row["source"]] += len((row["text"] or "").encode()) + 1
    scale = sizes.total() / sum(map(math.sqrt, sizes.values()))
    docs = read_table(spark, sample.dir, "documents")
    draws = dict(docs.select("doc_id", uniform_hash(lit(0), "doc_id")).collect())
    expected = [
        row | {"copy": copy, "rate": rate}
        for row in sample["documents"]
        for rate in [scale / math.sqrt(sizes[row["source"]])]
        for copy in range(brute_force.poisson_count(rate, draws[row["doc_id"]]))
    ]
    assert assert_same_rows(
        jobs.source_mix(spark, sample.dir).select(*expected[0]), expected
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['shelfline'] = None; "
    script += "print(pickle.load(sys.stdin.buffer)([b'a b a b'], 2).sizes[0])"
    task = cloudpickle.dumps(words.shingle_sets)
    command = [sys.executable, "-c", script]
    assert subprocess.check_output(command, input=task, cwd=tmp_path).strip() == b"2"


@pytest.mark.parametrize("job", [jobs.benchmark_search, jobs.personal_data_spans])
def test_broadcast_unpickles_without_package_installed(spark, sample, monkeypatch, job):
    captured = []
    broadcast = spark.sparkContext.broadcast

    def capture_broadcast(value):
        captured.append(value)
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", capture_broadcast)
    job(spark, sample.dir)
    script = "import pickle, sys; sys.modules['shelfline'] = None; pickle.load(sys.stdin.buffer)[0]"
    subprocess.run(
        [sys.executable, "-c", script], input=pickle.dumps(captured), check=True
    )
