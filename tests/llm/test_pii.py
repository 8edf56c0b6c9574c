"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import mentions, pii, sieve
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_zipf_words,
    add_conflicting_columns,
)
from tests.support.compare import collect_rows

TEXT_FRAGMENTS = [
    *"a1 .-@+_(é\n",
    "a@b.c",
    "1.2.3",
    "255",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "+1 555",
]


def base_spans(text):
    return list(mentions.find_base_spans(text))


def redacted(spans_df):
    rows = collect_rows(spans_df.withColumn("redacted", pii.redact("text", "spans")))
    return {row["text"]: row["redacted"] for row in rows}


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert base_spans(text) == brute_force.base_spans(text)


def test_long_non_matching_runs_are_scanned_in_linear_time():
    for fragment in ("a", "1", "1-", "a.", "+1", "1_"):
        text = f"{fragment * 200_000} @ 😀 a@b.c"
        assert base_spans(text) == [("email", len(text) - 5, len(text))]


def test_bootstraps_patterns_from_seeds_over_multiple_rounds(spark):
    texts = [f"Reach me at user{n}@mail.example today" for n in range(300)]
    texts += [f"Reach me at {n:06}" for n in range(20)]
    texts += [f"signed {n:06}" for n in range(20)] + [
        "signed zz-90210",
        "so zz-90210 wrote",
    ]
    # A single distinct seed is not enough to learn a pattern, however often it occurs.
    texts += [f"order {n}-ABC-77" for n in range(30)] + [
        "order user1@mail.example"
    ] * 500
    docs = documents(spark, list(enumerate(texts)))

    redactions = redacted(pii.detect_pii(docs))
    assert redactions["Reach me at 000007"] == "Reach me at [IDENTIFIER]"
    assert redactions["so zz-90210 wrote"] == "so [IDENTIFIER] wrote"
    assert redactions["order 7-ABC-77"] == "order 7-ABC-77"
    assert redactions["order user1@mail.example"] == "order [EMAIL]"

    seeds_df = spark.sql("SELECT '7-ABC-77' AS value")
    one_round_redactions = redacted(pii.detect_pii(docs, seeds_df, rounds=1))
    assert one_round_redactions["signed 000007"] == "signed [IDENTIFIER]"
    assert one_round_redactions["signed zz-90210"] == "signed zz-90210"
    assert one_round_redactions["order 7-ABC-77"] == "order [IDENTIFIER]"


def test_pattern_matches_any_slot_value_except_common_words(spark):
    identifiers = [
        "jane_doe",
        "@janedoe",
        "ab123",
        "555 0123 4567",
        "(555) 123-4567",
        "Zoë van Dam",
    ]
    texts = [f"Reach me at user{n}@mail.example today" for n in range(300)]
    texts += [f"😀 Reach me at {value}, today!" for value in [*identifiers, "home"]]
    texts += ["ask “jane_doe”."] + ["there is no place like home"] * 40
    result = pii.detect_pii(documents(spark, list(enumerate(texts))))
    spans = [
        (row["text"], span) for row in collect_rows(result) for span in row["spans"]
    ]
    values = [
        text[span["start"] : span["end"]]
        for text, span in spans
        if span["kind"] != "email"
    ]
    assert sorted(values) == sorted([*identifiers, "jane_doe"])


def test_bootstrapping_matches_brute_force_scoring_of_full_slot_graph(
    spark, monkeypatch
):
    # A prefilter this small passes nearly every slot; false positives must not change the result.
    monkeypatch.setattr(sieve, "_MOST_WORD_BITS", 0)
    rng = random.Random(4)
    handles = [f"nick_{'xyz'[n % 3]}{n}" for n in range(23)]
    texts = []
    addresses = [f"user{n}@mail.example" for n in range(500)]
    for template, values in (
        ("write to {} please", [*addresses, *handles[:20], "Ann Lee", "aoa"]),
        ("posted by {}", handles[:21]),
        (
            "order {} shipped",
            [*addresses[:10], *handles[21:], *generate_zipf_words(rng, 9)],
        ),
    ):
        sentences = map(template.format, values)
        texts += [
            " ".join(
                [*generate_zipf_words(rng, 3), sentence, *generate_zipf_words(rng, 2)]
            )
            for sentence in sentences
        ]
    rows = collect_rows(pii.detect_pii(documents(spark, list(enumerate(texts)))))
    values = {
        row["text"][span["start"] : span["end"]]
        for row in rows
        for span in row["spans"]
    }
    expected = brute_force.bootstrap_values(texts, rounds=3)
    # "Ann" and "Lee" are reported only as the enclosing span "Ann Lee".
    assert (
        values - set(addresses)
        == expected - {"Ann", "Lee"}
        == {*handles[:21], "Ann Lee"}
    )


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    text = "😀 +10.20.30.40 or b@c.de, a@c.de"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (50, text),
        (50, text),
        (50, "clean"),
    ]
    result = pii.detect_pii(
        add_conflicting_columns(documents(spark, rows))
    ).checkpoint()
    spans = [("email", 18, 24), ("email", 26, 32), ("ip", 3, 14), ("phone", 2, 14)]
    assert len(result_rows := collect_rows(result)) == len(rows)
    for row in result_rows:
        assert [tuple(s.values()) for s in row["spans"]] == (
            spans if row["text"] == text else []
        )
    assert redacted(result)[text] == "😀 [PHONE] or [EMAIL], [EMAIL]"
    assert_input_columns_preserved(result, ["spans"])


def test_empty_input_returns_empty_output(spark):
    assert pii.detect_pii(documents(spark, [])).isEmpty()
