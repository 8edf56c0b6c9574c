"""Tests that pieces match the reference tokenizer and that packing round-trips exactly."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfline.llm import packing, tokens
from tests.brute_force.common import group_by
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_zipf_words,
    add_conflicting_columns,
)
from tests.support.compare import collect_rows

WORD_TOKENIZER = "word_bpe_49k.json"


def assert_no_gaps(rows, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = group_by(rows, "sequence_id")
    for pieces in sequences.values():
        end = 0
        for piece in sorted(pieces, key=lambda piece: piece["offset"]):
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "_CACHED_ID_BYTES", 20_000)
    path = tokens.resolve_tokenizer_path(name)
    rng = random.Random(1)
    encoder = tokens.CachingEncoder(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85 ́~'Σİ7.😀",
        "the",
        "It's",
        "<|endoftext|>",
        "  ",
    ]
    for _ in range(60):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3)]
        actual = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [row.tolist() for row in actual.rows()] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    path = tokens.resolve_tokenizer_path(WORD_TOKENIZER)
    texts = [" ".join(generate_zipf_words(rng, rng.randrange(120))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, *("a " * count for count in (254, 255, 256, 511))]
    docs = add_conflicting_columns(documents(spark, list(enumerate(texts))))
    packed_df = packing.pack_pieces(
        tokens.tokenize_into_pieces(docs, path, 256, end_id=1), 256
    )
    assert_no_gaps(pieces := collect_rows(packed_df.drop("ids")), 256)
    assert all(piece["start"] == 256 * piece["piece"] for piece in pieces)

    actual = {}
    for sequence in collect_rows(packing.assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], tokens.TOKEN_ID_DTYPE).tolist()
        for piece in sequence["pieces"]:
            actual[piece["doc_id"], piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]
    tokenizer = Tokenizer.from_file(path)
    expected = {}
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected |= {
            (doc_id, n // 256): ids[n : n + 256] for n in range(0, len(ids), 256)
        }
    assert actual == expected


def test_multilevel_merge_of_underfull_bins_is_near_optimal(spark):
    pieces_df = spark.range(3000, numPartitions=12).selectExpr(
        "id", "1 + abs(hash(id)) % 20 length"
    )
    rows = collect_rows(packing.pack_pieces(pieces_df, 1000, node_items=16))
    assert sorted(row["id"] for row in rows) == list(range(3000))
    # Without merging there would be one bin for every sixteen pieces, about six times as many.
    assert assert_no_gaps(rows, 1000) <= 1.1 * math.ceil(
        sum(row["length"] for row in rows) / 1000
    )


def test_pieces_that_cannot_share_a_bin_do_not_accumulate_at_merge_root(spark):
    duplicates_df = add_conflicting_columns(
        spark.range(300).selectExpr("bigint(NULL) AS doc_id", "6 AS length")
    )
    packed_df = packing.pack_pieces(duplicates_df, 10, node_items=16)
    assert assert_no_gaps(collect_rows(packed_df), 10) == 300
    assert_input_columns_preserved(packed_df, [])


@pytest.mark.parametrize("node_items", [65_536, 40])
def test_underfull_bins_propagate_up_merge_tree_until_nothing_fits(spark, node_items):
    long_df = spark.range(160, numPartitions=1).selectExpr("2100 AS length")
    short_df = spark.range(160, numPartitions=160).selectExpr("1900 AS length")
    packed_df = packing.pack_pieces(
        long_df.union(short_df), 4096, node_items=node_items
    )
    # A small merge node may run out of long pieces and pack two short pieces together.
    assert assert_no_gaps(collect_rows(packed_df), 4096) <= (
        160 if node_items > 320 else 176
    )


def test_sequence_lengths_match_two_level_reference_packing(spark):
    pieces_df = spark.range(600, numPartitions=6).selectExpr(
        "id", "1 + abs(hash(id)) % 700 AS length"
    )
    rows = sorted(
        collect_rows(packing.pack_pieces(pieces_df, 1000)), key=lambda row: row["id"]
    )
    partitions = (
        [[row["length"]] for row in rows[n : n + 100]] for n in range(0, 600, 100)
    )
    leaf_bins = [
        bin_
        for items in partitions
        for bin_ in brute_force.best_fit_decreasing(items, 1000)
    ]
    merged_bins = brute_force.best_fit_decreasing(
        [bin_ for bin_ in leaf_bins if sum(bin_) < 995], 1000
    )
    lengths = [
        sum(row["length"] for row in sequence)
        for sequence in group_by(rows, "sequence_id").values()
    ]
    assert sorted(lengths) == sorted(
        map(sum, merged_bins + [bin_ for bin_ in leaf_bins if sum(bin_) >= 995])
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = packing.best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 5, 0, 0])


@pytest.mark.parametrize("length", ["11", "bigint(NULL)"])
def test_rejects_oversized_or_null_piece_length(spark, length):
    with pytest.raises(Exception, match="every length must lie from 1 to 10"):
        packing.pack_pieces(spark.sql(f"SELECT {length} AS length"), 10)


def test_empty_input_returns_empty_output(spark):
    path = tokens.resolve_tokenizer_path(WORD_TOKENIZER)
    pieces_df = tokens.tokenize_into_pieces(documents(spark, []), path, 8, end_id=1)
    assert packing.pack_pieces(pieces_df, 8).isEmpty()
