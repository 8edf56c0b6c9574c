"""Tests for online packing: agreement with a reference implementation and exact round trips."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfline.llm import jobs, packing, tokens
from shelfline.llm.online_packing import PackingLimits, WindowPacker, Piece, pack_online
from tests.brute_force.common import group_by
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_zipf_words,
    add_conflicting_columns,
)
from tests.llm.test_packing import assert_no_gaps
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def path():
    return tokens.resolve_tokenizer_path(jobs.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def bounded_best_fit(lengths, capacity, max_open):
    """Return the item indices of the emitted and open windows, using a linear scan per item."""

    def total_length(window):
        return sum(lengths[item] for item in window)

    emitted, open_windows = [], []
    for item, length in enumerate(lengths):
        candidates = [
            window
            for window in open_windows
            if total_length(window) + length <= capacity
        ]
        if not candidates and len(open_windows) == max_open:
            emitted.append(max(open_windows, key=total_length))
            open_windows.remove(emitted[-1])
        if candidates:
            max(candidates, key=total_length).append(item)
        else:
            open_windows.append([item])
        emitted += [
            window for window in open_windows if total_length(window) == capacity
        ]
        open_windows = [
            window for window in open_windows if total_length(window) < capacity
        ]
    return emitted, open_windows


def get_padding_sizes(pieces, capacity):
    sequences = group_by(pieces, "sequence_id").values()
    return sorted(
        capacity - sum(piece["length"] for piece in sequence) for sequence in sequences
    )


@pytest.mark.parametrize("most_open", [1, 3, 20])
def test_matches_bounded_best_fit_when_padding_is_unlimited(most_open):
    rng = random.Random(most_open)
    lengths = [rng.randint(1, 99) for _ in range(500)]
    packer = WindowPacker(PackingLimits(100, most_open, max_padding=100))
    for item, length in enumerate(lengths):
        packer.place(Piece(item, 0, length, b"", length), most_open)
        assert len(packer.open) <= most_open
    emitted, open_windows = (
        [[piece.doc_id for piece in window.pieces] for window in windows]
        for windows in (packer.emitted, packer.open)
    )
    assert (emitted, sorted(open_windows)) == bounded_best_fit(lengths, 100, most_open)


def test_documents_round_trip_after_multilevel_merge(spark, path, ids_of):
    rng = random.Random(1)
    texts = [" ".join(generate_zipf_words(rng, rng.randrange(120))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, *("a " * count for count in (254, 255, 256, 511))]
    docs = add_conflicting_columns(
        documents(spark, list(enumerate(texts)))
    ).repartition(7, "doc_id")
    packed_df = pack_online(
        docs, path, 2, PackingLimits(256, open_windows=4, max_padding=3, fan_in=2)
    )
    assert_no_gaps(pieces := collect_rows(packed_df.drop("ids")), 256)
    assert get_padding_sizes(pieces, 256)[-2] <= 3

    parts = []
    for sequence in collect_rows(packing.assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], tokens.TOKEN_ID_DTYPE).tolist()
        for piece in sequence["pieces"]:
            parts.append(piece | {"ids": ids[piece["offset"] :][: piece["length"]]})
    ids_by_doc = {}
    for part in sorted(parts, key=lambda part: part["start"]):
        assert part["start"] == len(ids_by_doc.setdefault(part["doc_id"], []))
        ids_by_doc[part["doc_id"]] += part["ids"]
    assert ids_by_doc == dict(enumerate(map(ids_of, texts)))
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )


@pytest.mark.parametrize("open_windows", [2, 500])
def test_duplicate_rows_over_half_capacity_are_split_to_fill_windows(
    spark, path, open_windows
):
    docs = documents(spark, [(7, "a " * 50), (None, "a " * 50)] * 100)
    pieces = collect_rows(
        pack_online(docs, path, 2, PackingLimits(100, open_windows, max_padding=0))
    )
    assert assert_no_gaps(pieces, 100) == 102
    assert sum(piece["length"] for piece in pieces if piece["doc_id"] is None) == 5100


def test_empty_input_returns_empty_output(spark, path):
    assert pack_online(documents(spark, []), path, 2, PackingLimits(8)).isEmpty()


def test_job_checksums_every_token_once_and_splits_few_documents(spark, sample, ids_of):
    result = jobs.packed_windows(spark, sample.dir)
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    assert result.dtypes == [(name, "bigint") for name in columns]
    assert_no_gaps(pieces := collect_rows(result), 4096)
    assert get_padding_sizes(pieces, 4096)[-2] <= 16

    expected = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in sample["documents"]
    }
    token_counts = dict.fromkeys(expected, 0)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = expected[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            token_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]]
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    num_short_docs = sum(length <= 4096 for length in token_counts.values())
    assert (
        sum(piece["length"] == piece["doc_tokens"] for piece in pieces)
        >= 0.95 * num_short_docs
    )
