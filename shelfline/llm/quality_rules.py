"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Cutoffs are chosen per stratum on a labelled holdout, following Angelopoulos et al., "Learn then
Test" (2021). With probability ``confidence`` over the holdout sample, the combined rules reject
at most a fraction ``risk`` of the good documents, in all strata simultaneously:

* A stratum's risk budget is split among the rules in proportion to the bad documents each can
  detect. The split uses no good documents, so it does not bias the tests.
* Each rule tests a fixed grid of cutoffs from lenient to strict, and stops at the first that an
  exact binomial test cannot certify. Fixed-sequence testing needs no multiplicity correction.
* A Bonferroni correction is applied across strata and rules.
* Each rule selects the certified cutoff that does best on the holdout; ties go to the most lenient.

The guarantee covers only documents that pass the two fixed base rules.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    when,
)

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.llm.frames import (
    null_safe_join_key,
    apply_text_udf,
    unwrap_rows,
    wrap_rows,
)
from shelfline.llm.training import clean_binary_labels
from shelfline.llm.words import Ragged, windows, hash_words
from shelfline.operators.joins import Lookup
from shelfline.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 5
_NUM_CUTOFF_STEPS = 48


class QualityRule(NamedTuple):
    """Rejects a document when ``signal``, a SQL expression over its counts, exceeds the cutoff."""

    name: str
    signal: str
    most_lenient: float
    strictest: float

    @property
    def ladder(self) -> list[float]:
        return np.geomspace(
            self.most_lenient, self.strictest, _NUM_CUTOFF_STEPS
        ).tolist()


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 4.0, 0.02),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.95, 0.2),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.25),
    QualityRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.2, 0.1),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 100.0, 9.0),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 0.95, 0.3),
)


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over each full text. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only non-blank
    lines are counted, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts the words covered by any 5-gram that occurs more than once in the text.
    """
    counts = apply_text_udf(
        docs.sparkSession,
        _compute_text_stats,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    return with_columns_no_pushdown(
        docs.drop(*COUNT_COLUMNS), **{name: counts[name] for name in COUNT_COLUMNS}
    )


def calibrate_cutoffs(
    docs_with_stats: DataFrame,
    holdout: DataFrame,
    stratum: str = "lang",
    label: str = "quality",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: tuple[QualityRule, ...] = QUALITY_RULES,
) -> DataFrame:
    """Return certified cutoffs and their test statistics, at most one row per stratum and rule.

    ``docs_with_stats`` comes from :func:`add_text_stats`, and ``holdout`` labels some of its ids as
    good (1) or bad (0); every labelled row is used. Null is treated as its own stratum. A stratum
    with too few good labels to certify a cutoff, or with no bad labels, gets no cutoffs.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    rejection_steps = array(*map(_first_rejecting_step, rules))
    histogram = materialize(
        docs_with_stats.where(f"NOT ({BASE_FAILURE_CONDITION})")
        .select("doc_id", col(stratum).cast("string").alias("stratum"), *COUNT_COLUMNS)
        .join(clean_binary_labels(holdout, label), "doc_id")
        .distinct()
        .select("stratum", "label", posexplode(rejection_steps).alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad"))
    )
    alpha_per_stratum = (1 - confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    def calibrate_stratum(counts: pd.DataFrame) -> pd.DataFrame:
        return _choose_cutoffs(counts, rules, risk, alpha_per_stratum)

    return histogram.groupBy("stratum").applyInPandas(
        calibrate_stratum,
        "stratum string, rule string, cutoff double, risk double, p_value double, "
        "n_good long, good_rejected long, bad_rejected long",
    )


def apply_rules(
    docs_with_stats: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: tuple[QualityRule, ...] = QUALITY_RULES,
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags, and ``failed_rules``, an array of rule names.

    A text fails the base rules if it has fewer than ten words (including null text) or more than
    20% of its words are in repeated phrases. A signal equal to its cutoff passes. Duplicate rows
    get the same result, and empty input produces empty output.
    """
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    stratum_counts = docs_with_stats.groupBy(
        null_safe_join_key(stratum).alias("stratum")
    ).count()
    stratum_cutoffs = cutoffs.groupBy(
        null_safe_join_key("stratum").alias("stratum")
    ).agg(cutoff_map)
    wrapped = wrap_rows(
        docs_with_stats, null_safe_join_key(stratum).alias("stratum"), *COUNT_COLUMNS
    )
    docs_with_cutoffs = Lookup(
        stratum_cutoffs.join(stratum_counts, "stratum"), ["stratum"], "count"
    ).join(wrapped, "left")
    violations = [
        when(expr(rule.signal) > docs_with_cutoffs.cutoffs[rule.name], rule.name)
        for rule in rules
    ]
    base_failed = expr(BASE_FAILURE_CONDITION)
    failed_rules = array_compact(array(*violations))
    passes_all_rules = ~base_failed & (size(failed_rules) == 0)
    return unwrap_rows(
        docs_with_cutoffs,
        {
            "base_failed": base_failed,
            "kept": passes_all_rules,
            "failed_rules": failed_rules,
        },
    )


def binomial_p_value(errors: int, trials: int, rate: float) -> float:
    """Return the exact P(X <= errors) for X ~ Binomial(trials, rate), or 1 at or above the mean."""
    if errors >= trials * rate:
        return 1.0
    log_binomial_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(errors + 1)
        - math.lgamma(trials - errors + 1)
    )
    term = math.exp(
        log_binomial_coeff
        + errors * math.log(rate)
        + (trials - errors) * math.log1p(-rate)
    )
    total = 0.0
    while total + term > total:
        total += term
        term *= errors * (1 - rate) / ((trials - errors + 1) * rate)
        errors -= 1
    return total


def _first_rejecting_step(rule: QualityRule) -> Column:
    """Return the index of the first cutoff that rejects a document, or the grid size if none does."""
    return size(
        F.filter(lit(np.array(rule.ladder)), lambda cutoff: expr(rule.signal) <= cutoff)
    )


def _choose_cutoffs(
    counts: pd.DataFrame, rules: tuple[QualityRule, ...], risk: float, error: float
) -> pd.DataFrame:
    """Select one stratum's cutoffs from its histogram, which has at most one row per rule and step."""
    step_counts = np.zeros((len(rules), _NUM_CUTOFF_STEPS + 1, 2), np.int64)
    step_counts[counts["rule"], counts["step"]] = counts[["good", "bad"]]
    good_rejected, bad_rejected = np.moveaxis(step_counts.cumsum(axis=1), 2, 0)
    n_good = int(good_rejected[0, -1])
    max_bad_rejected = bad_rejected[:, -2]
    cutoff_rows = []
    for index in np.flatnonzero(max_bad_rejected):
        rule, risk_budget = (
            rules[index],
            risk * max_bad_rejected[index] / max_bad_rejected.sum(),
        )
        p_values = np.array(
            [
                binomial_p_value(int(n), n_good, risk_budget)
                for n in good_rejected[index, :-1]
            ]
        )
        is_certified = np.logical_and.accumulate(
            p_values <= error / np.count_nonzero(max_bad_rejected)
        )
        gain = np.where(
            is_certified, bad_rejected[index, :-1] - good_rejected[index, :-1], 0
        )
        if gain[step := gain.argmax()] > 0:
            test_stats = (
                risk_budget,
                p_values[step],
                n_good,
                good_rejected[index, step],
                bad_rejected[index, step],
            )
            cutoff_rows.append(
                (counts["stratum"].iloc[0], rule.name, rule.ladder[step], *test_stats)
            )
    return pd.DataFrame(cutoff_rows)


def _compute_text_stats(texts: list[bytes]) -> list:
    words = hash_words(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return [
        words.sizes,
        [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_per_text],
        [len(text) - len(text.translate(None, _CAPITALS)) for text in texts],
    ]


def _count_repeated_words(words: Ragged) -> np.ndarray:
    hashes, is_full_ngram = windows(words, _REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(is_full_ngram)
    ngram_keys = (hashes + words.owners().view(np.uint64))[starts]
    order = ngram_keys.argsort()
    duplicate_indices = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    repeat_mask = np.zeros(len(hashes), np.int64)
    for offset in range(_REPEAT_NGRAM_SIZE):
        repeat_mask[duplicate_starts + offset] = 1
    return words.holding(repeat_mask).reduce(np.add)
