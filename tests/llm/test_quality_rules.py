"""Test text statistics against a brute-force reference and check the false rejection rate bound."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from shelfline.llm import quality_rules
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_zipf_words,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def fit_and_apply_rules(spark, docs, labels):
    stats_df = quality_rules.add_text_stats(docs).checkpoint()
    cutoffs = quality_rules.calibrate_cutoffs(
        stats_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).checkpoint()
    return quality_rules.apply_rules(stats_df, cutoffs).checkpoint(), collect_rows(
        cutoffs
    )


def test_only_base_rules_apply_without_labels(spark):
    def build_repeated_ngram_text(num_fillers):
        return (
            "a b c d e " + " ".join(f"w{n}" for n in range(num_fillers)) + "\na b c d e"
        )

    texts = [
        *EDGE_CASE_TEXTS,
        build_repeated_ngram_text(40),
        build_repeated_ngram_text(39),
        "a " * 6,
        "x\n\nx\r\nx\n \n \n#<é>|",
    ]
    texts += [" ".join("abcdefghij"[:count]) for count in (9, 10)]
    rows = [(n, text, None) for n, text in enumerate(texts)]
    rows += [rows[-1], (None, texts[-1], "en")]
    result_df, cutoffs = fit_and_apply_rules(
        spark, add_conflicting_columns(documents(spark, rows, "lang string")), []
    )
    expected = [
        {"doc_id": n, **brute_force.compute_text_stats(text)} for n, text, _ in rows
    ]
    expected = [row | {"kept": not row["base_failed"]} for row in expected]
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert cutoffs == []
    assert_input_columns_preserved(result_df, ["KEPT"])


def test_cutoffs_are_calibrated_per_stratum(spark):
    rng, rows, labels = random.Random(1), [], []

    def add_documents(count, lang, num_symbols, label):
        for _ in range(count):
            labels.append((len(rows), label))
            rows.append(
                (
                    len(rows),
                    " ".join(generate_zipf_words(rng, 50)) + "#" * num_symbols,
                    lang,
                )
            )

    # The same symbol count indicates low quality in one language but is normal in another.
    # The third language has too few labels to calibrate a cutoff.
    for lang, num_good, good_symbols, bad_symbols in (
        (None, 150, 0, 25),
        ("code", 150, 25, 150),
        ("rare", 9, 0, 25),
    ):
        add_documents(num_good, lang, good_symbols, 1)
        add_documents(10, lang, bad_symbols, 0)
        add_documents(1, lang, bad_symbols, None)
    result_df, cutoffs = fit_and_apply_rules(
        spark, documents(spark, rows, "lang string"), labels + labels[:9]
    )
    symbol_cutoffs = {
        row["stratum"]: row["cutoff"] for row in cutoffs if row["rule"] == "symbols"
    }
    assert (
        symbol_cutoffs.keys() == {None, "code"}
        and symbol_cutoffs[None] < 0.5 < symbol_cutoffs["code"] < 3
    )
    bad_symbols = [n for n, label in labels if label != 1 and rows[n][2] != "rare"]
    assert collect_sorted_column(result_df.where("NOT kept"), "doc_id") == bad_symbols


def test_cutoffs_match_brute_force_fixed_sequence_testing(spark):
    rng, rows = random.Random(2), []
    for n in range(1200):
        is_good = rng.random() < 0.8
        words = generate_zipf_words(rng, 40)
        for _ in range(int(rng.expovariate(1 if is_good else 0.15))):
            words[rng.randrange(40)] = rng.choice(["###", "LOUD"])
        rows.append((n, " ".join(words), "ab"[n % 2], int(is_good)))
    docs = documents(spark, rows, "lang string, truth int")
    result_df, cutoffs = fit_and_apply_rules(
        spark, docs, [(n, label) for n, _, _, label in rows]
    )
    rules = quality_rules.QUALITY_RULES
    expected = set()
    passing_df = result_df.where("NOT base_failed")
    signals = passing_df.selectExpr("lang", "truth", *(rule.signal for rule in rules))
    for lang in "ab":
        stratum = np.array(
            [row[1:] for row in signals.collect() if row.lang == lang], float
        )
        good, bad = stratum[stratum[:, 0] == 1, 1:], stratum[stratum[:, 0] == 0, 1:]
        detectable_counts = [
            int((bad[:, n] > rule.ladder[-1]).sum()) for n, rule in enumerate(rules)
        ]
        for n, rule in enumerate(rules):
            risk, best = 0.05 * detectable_counts[n] / sum(detectable_counts), (0, None)
            for cutoff in rule.ladder:
                false_rejects, true_rejects = (
                    int((subset[:, n] > cutoff).sum()) for subset in (good, bad)
                )
                probabilities = (
                    math.comb(len(good), k) * risk**k * (1 - risk) ** (len(good) - k)
                    for k in range(false_rejects + 1)
                )
                if sum(probabilities) > 0.05 / 2 / np.count_nonzero(detectable_counts):
                    break
                best = max(
                    best,
                    (true_rejects - false_rejects, cutoff),
                    key=lambda pair: pair[0],
                )
            expected |= {(lang, rule.name, best[1])} if best[0] else set()
    assert (
        {(row["stratum"], row["rule"], row["cutoff"]) for row in cutoffs}
        == expected
        != set()
    )


def test_empty_input_returns_no_cutoffs(spark):
    result_df, cutoffs = fit_and_apply_rules(
        spark, documents(spark, [], "lang string"), [(1, 1)]
    )
    assert result_df.isEmpty() and not cutoffs


@pytest.mark.parametrize(
    "errors, trials, rate", [(0, 90, 0.05), (3, 200, 0.05), (40, 900, 0.06)]
)
def test_p_values_are_exact(errors, trials, rate):
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(errors + 1)
    )
    assert quality_rules.binomial_p_value(errors, trials, rate) == pytest.approx(
        sum(terms)
    )


def test_false_rejection_rate_rarely_exceeds_risk_bound():
    """Each stricter cutoff rejects more bad documents, so only the binomial test limits the cutoff."""
    rule = quality_rules.QUALITY_RULES[0]
    steps = len(rule.ladder)
    rng = np.random.default_rng(0)
    step_probs = [0.004] * steps + [1 - 0.004 * steps]
    rates = []
    for _ in range(300):
        counts = dict(
            step=range(steps + 1), good=rng.multinomial(600, step_probs), bad=100
        )
        holdout = pd.DataFrame(counts | {"stratum": "en", "rule": 0})
        cutoffs = quality_rules._choose_cutoffs(holdout, (rule,), risk=0.05, error=0.05)
        rates.append(0.004 * (rule.ladder.index(cutoffs.iloc[0, 2]) + 1))
    assert np.mean(np.array(rates) > 0.05) <= 0.05
    assert np.median(rates) > 0.025
