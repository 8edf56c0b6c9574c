"""Per-stage and end-to-end tests of the corpus pipeline on synthetic data with known cases."""

import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shelfline.llm import jobs, tokens
from shelfline.sources.scratch import stage_as_parquet
from tests.brute_force.common import get_fields
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_zipf_words,
    add_conflicting_columns,
)
from tests.llm.test_packing import assert_no_gaps
from tests.support.compare import collect_rows

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"


def lines(words, words_per_line=30):
    return "\n".join(
        " ".join(words[n : n + words_per_line])
        for n in range(0, len(words), words_per_line)
    )


def test_pipeline_chains_stages_and_writes_token_ids(spark, tmp_path):
    rng = random.Random(1)
    originals = [generate_zipf_words(rng, 150) for _ in range(150)]
    footer = lines(generate_zipf_words(rng, 30))
    texts = {n: lines(words) for n, words in enumerate(originals)}
    # "blorgle" is a made-up toxic term. The last few toxic documents are unlabeled.
    toxic = {
        n: lines([*generate_zipf_words(rng, 90), "blorgle"]) for n in range(200, 240)
    }
    duplicate_id, rewrapped_id, shared_footer_id, repost_id = range(300, 304)
    texts |= toxic | dict(enumerate(EDGE_CASE_TEXTS, start=400))
    texts |= {
        0: f"{texts[0]}\n{footer}",
        duplicate_id: texts[1],
        rewrapped_id: lines(originals[2], 75),
    }
    texts |= {
        shared_footer_id: f"words of its own\n{footer} indeed",
        repost_id: f"{texts[3]}\nposted again",
    }
    rows = [
        (n, text, "en", f"source {n % 5 // 4}", len(text or ""))
        for n, text in texts.items()
    ]
    docs = documents(spark, rows, EXTRA_COLUMNS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.where("doc_id < 235").selectExpr(
        "doc_id", "int(doc_id >= 200) AS toxic"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    pieces = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    outputs = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == docs.dtypes
        outputs[name] = collect_rows(stage_df)
    ids = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert ids["toxicity"].keys() == texts.keys() - toxic.keys()
    assert ids["toxicity"] - ids["line_dedup"] == {duplicate_id: 1, repost_id: 1}
    assert ids["line_dedup"] - ids["near_dedup"] == {rewrapped_id: 1}
    (shortened,) = (
        row for row in outputs["near_dedup"] if row["text"] != texts[row["doc_id"]]
    )
    assert (shortened["text"], shortened["n_chars"]) == ("words of its own", 16)
    assert (
        ids["mixing"].keys() < ids["near_dedup"].keys()
        and max(ids["mixing"].values()) > 1
    )
    assert Counter(row["doc_id"] for row in pieces if not row["piece"]) == ids["mixing"]
    assert len({get_fields(row, "doc_id", "copy", "piece") for row in pieces}) == len(
        pieces
    )

    sequences = spark.read.parquet(str(tmp_path / "out" / "sequences"))
    sequence_tokens = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_rows(sequences)
    }
    assert assert_no_gaps(pieces, 4096) == len(sequence_tokens)
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(jobs.TOKENIZER_FILENAME)
    )
    expected_tokens = {
        row["doc_id"]: [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for row in outputs["near_dedup"]
    }
    for piece in pieces:
        piece_tokens = sequence_tokens[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        assert zlib.crc32(piece_tokens) == piece["ids_crc32"]
        assert (
            piece_tokens.tolist()
            == expected_tokens[piece["doc_id"]][piece["start"] :][:4096]
        )


def test_stages_handle_duplicate_rows_null_ids_and_conflicting_columns(spark, tmp_path):
    rng = random.Random(2)
    duplicate_text, null_id_text = (
        lines(generate_zipf_words(rng, 60)) for _ in range(2)
    )
    texts = [(1, duplicate_text)] * 3 + [
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (2, None),
    ]
    texts += [(n, lines(generate_zipf_words(rng, 60))) for n in range(10, 20)]
    rows = [(*doc, None, None, None) for doc in texts]
    docs = add_conflicting_columns(documents(spark, rows, EXTRA_COLUMNS_SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "int(NULL) AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    outputs = {}
    for name, stage in cleaning_stages:
        docs = stage_as_parquet(stage(spark, docs, str(tmp_path)))
        assert_input_columns_preserved(docs, [])
        outputs[name] = Counter(
            get_fields(row, "doc_id", "text") for row in collect_rows(docs)
        )
    assert outputs["toxicity"] == Counter(texts)
    assert (
        outputs["line_dedup"]
        == outputs["near_dedup"]
        == Counter(texts) - Counter([(None, duplicate_text)])
    )
    assert outputs["mixing"].keys() <= outputs["near_dedup"].keys()
    assert outputs["mixing"][1, duplicate_text] % 3 == 0
    keys = pack(spark, docs, str(tmp_path)).select("doc_id", "copy", "piece").collect()
    assert len(set(keys)) == len(keys) == outputs["mixing"].total()


def test_empty_input_returns_no_pieces(spark, tmp_path):
    empty_df = documents(spark, [], f"{EXTRA_COLUMNS_SCHEMA}, toxic int, kept int")
    for name in ("documents", "labels"):
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
