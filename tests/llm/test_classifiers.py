"""Tests for the toxicity and quality classifiers. All insults and group names are fictional."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import quality_classifier, toxicity
from shelfline.llm.training import TrainingSample, collect_labelled_sample
from shelfline.llm.words import hash_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    apply_random_edits,
    generate_zipf_words,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_column, collect_rows

CLASSIFIERS = {
    "toxicity": (toxicity.fit_toxicity_model, toxicity.score_toxicity),
    "quality": (quality_classifier.fit_quality_model, quality_classifier.score_quality),
}


def make_labelled_splits(spark, make_text):
    rng = random.Random(1)
    docs = documents(spark, [(n, *make_text(rng)) for n in range(900)], "truth int")
    return docs, docs.where("doc_id < 600"), docs.where("doc_id >= 600")


def accuracy(scored_df):
    rows = collect_rows(scored_df)
    return sum((row["score"] >= 0.5) == row["truth"] for row in rows) / len(rows)


@pytest.mark.parametrize("lengths", [(5, 80), (100, 600)])
def test_toxicity_learns_term_interactions_that_linear_model_misses(spark, lengths):
    def make_text(rng, lengths=lengths):
        # Each word is toxic for only one of the two groups, so no single term predicts the label.
        word, group = rng.randrange(2), rng.randrange(2)
        phrase = (
            ["“Pointy", "STUBBY"][word],
            *generate_zipf_words(rng, 1),
            ["elves!”", "gnomes."][group],
        )
        words = generate_zipf_words(rng, rng.randint(*lengths))
        words.insert(rng.randrange(len(words)), " ".join(phrase))
        return " ".join(words), int(word == group)

    docs, train_df, test_df = make_labelled_splits(spark, make_text)
    sample = collect_labelled_sample(docs, train_df, "truth", 1000, 4 << 20)
    model = toxicity.train(sample)
    _, _, long_test_df = make_labelled_splits(
        spark, lambda rng: make_text(rng, (3000, 3000))
    )
    assert accuracy(toxicity.score_toxicity(test_df, model)) > 0.95
    assert accuracy(toxicity.score_toxicity(long_test_df, model)) > 0.95
    assert (
        accuracy(toxicity.score_toxicity(test_df, toxicity.train(sample, rank=0)))
        < 0.65
    )


def test_toxicity_score_matches_brute_force_max_over_windows(spark):
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    empty_model = toxicity.train(
        TrainingSample(pa.array([], pa.string()), np.zeros(0)), rank=2
    )
    model = toxicity.ToxicityModel(
        *(np_rng.normal(0, 0.02, param.shape) for param in empty_model)
    )

    def scale_by_log_tf(table, buckets):
        return [
            table[bucket] * (1 + math.log(count))
            for bucket, count in Counter(buckets).items()
        ]

    def logit(words):
        terms = " ".join(
            term for word in words for term in {word, word[:4], word[:5], word[:6]}
        )
        hashes = hash_words([terms.encode()]).values
        weights = scale_by_log_tf(model.weights, toxicity.weight_buckets(hashes))
        factors = scale_by_log_tf(model.factors, toxicity.factor_buckets(hashes))
        return (
            model.bias[0]
            + sum(weights)
            + sum(a @ b for a, b in combinations(factors, 2))
        )

    texts = [
        generate_zipf_words(rng, length, 10**6) for length in (0, 1, 128, 129, 700)
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, list(enumerate(map(" ".join, texts)))), model
    )
    for words, row in zip(texts, collect_rows(scored_df.orderBy("doc_id"))):
        max_logit = max(
            logit(words[start : start + 256])
            for start in range(0, len(words) or 1, 128)
        )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-max_logit)))


def test_quality_score_is_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(1)
    num_buckets = 1 << 18
    shapes = (num_buckets + 1, 3), (3, 2), 2
    model = quality_classifier.SubwordModel(*map(rng.standard_normal, shapes))

    def hash_ngram(ngram):
        state = 0
        for char in ngram:
            state = (state ^ ord(char)) * 0x9E3779B1 % 2**32
        return state >> 14

    text = "Zoë said said\tso,\n a 😀"
    words = text.split()
    buckets = [int(word_hash) >> 46 for word_hash in hash_words([text.encode()]).values]
    buckets += (
        [num_buckets] * 16 * sum(left == right for left, right in pairwise(words))
    )
    for padded in map(" {} ".format, words):
        spans = combinations(range(len(padded) + 1), 2)
        buckets += [
            hash_ngram(padded[start:end])
            for start, end in spans
            if 2 <= end - start <= 4
        ]
    exp_logits = np.exp(
        model.embeddings[buckets].mean(axis=0) @ model.output + model.bias
    )
    scored_df = quality_classifier.score_quality(documents(spark, [(1, text)]), model)
    assert collect_sorted_column(scored_df, "score") == [
        pytest.approx(exp_logits[1] / exp_logits.sum())
    ]


def test_toxicity_detects_unseen_insult_variant_at_end_of_long_text(spark):
    def make_text(rng):
        insults = [f"blorgle{rng.randrange(99)}"] if rng.random() < 0.2 else []
        return " ".join(generate_zipf_words(rng, 60) + insults), len(insults)

    docs, train_df, test_df = make_labelled_splits(spark, make_text)
    model = toxicity.fit_toxicity_model(docs, train_df, "truth")
    assert accuracy(toxicity.score_toxicity(test_df, model)) > 0.98
    long_rows = [
        (0, EDGE_CASE_TEXTS[-1], 0),
        (1, f"{EDGE_CASE_TEXTS[-1]} Blorglesome!", 1),
    ]
    assert (
        accuracy(
            toxicity.score_toxicity(documents(spark, long_rows, "truth int"), model)
        )
        == 1
    )


def test_toxicity_detects_insult_despite_benign_padding(spark):
    def make_text(rng):
        insults = ["blorgle"] if rng.random() < 0.2 else []
        return " ".join(
            generate_zipf_words(rng, rng.randint(20, 300), 8000) + insults
        ), len(insults)

    docs, train_df, _ = make_labelled_splits(spark, make_text)
    model = toxicity.fit_toxicity_model(docs, train_df, "truth")
    padding = " ".join(collect_sorted_column(docs.where("truth = 0"), "text"))
    assert len(padding) > 400_000
    padded_df = documents(
        spark, [(0, padding, 0), (1, f"{padding} blorgle", 1)], "truth int"
    )
    assert accuracy(toxicity.score_toxicity(padded_df, model)) == 1


def test_toxicity_does_not_overfit_to_benign_words_in_toxic_near_duplicates(spark):
    def make_text(rng):
        if rng.random() < 0.2:
            return " ".join([*apply_random_edits(rng, original, 2), "blorgle"]), 1
        insults = ["blorgle"] * (rng.random() < 0.2)
        return " ".join(generate_zipf_words(rng, 100, 10**5) + insults), len(insults)

    original = generate_zipf_words(random.Random(2), 200, 10**5)
    docs, train_df, test_df = make_labelled_splits(spark, make_text)
    model = toxicity.fit_toxicity_model(docs, train_df, "truth")
    benign_df = documents(spark, [(0, " ".join(original), 0)], "truth int")
    assert accuracy(toxicity.score_toxicity(test_df.union(benign_df), model)) == 1


def test_toxicity_detects_word_that_is_toxic_only_when_repeated(spark):
    def make_text(rng):
        repeats = rng.choice([0, 0, 1, 1, 6, 12])
        return " ".join(generate_zipf_words(rng, 40) + ["blorgle"] * repeats), int(
            repeats > 1
        )

    docs, train_df, test_df = make_labelled_splits(spark, make_text)
    model = toxicity.fit_toxicity_model(docs, train_df, "truth")
    assert accuracy(toxicity.score_toxicity(test_df, model)) > 0.98


def test_subword_features_detect_low_quality_text_with_unseen_words(spark):
    def make_text(rng):
        words = generate_zipf_words(rng, rng.randint(20, 80), 10**6)
        suffixed = [f"{word}{rng.randrange(10**6)}$$" for word in words]
        corrupted = [suffixed, [word.upper() for word in words], sorted(words[:9] * 8)]
        return (
            (" ".join(words), 1)
            if rng.random() < 0.7
            else (" ".join(rng.choice(corrupted)), 0)
        )

    docs, train_df, test_df = make_labelled_splits(spark, make_text)
    model = quality_classifier.fit_quality_model(docs, train_df, "truth")
    assert accuracy(quality_classifier.score_quality(test_df, model)) > 0.97


def test_training_does_not_diverge_on_short_texts_with_noisy_labels():
    rng = random.Random(1)
    texts = [" ".join(generate_zipf_words(rng, 300, 10**6)) for _ in range(60)] + [
        "a",
        "a a",
    ] * 20
    labels = np.array([rng.randrange(2) for _ in texts])
    model = quality_classifier.train(TrainingSample(pa.array(texts), labels))
    assert all(np.abs(param).max() < 1e4 for param in model)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(spark, name):
    fit, score = CLASSIFIERS[name]
    rows = [(n, text, n % 2) for n, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    unlabelled_rows = [
        (None, text, None) for text in [*reversed(EDGE_CASE_TEXTS), EDGE_CASE_TEXTS[-1]]
    ]
    docs = add_conflicting_columns(
        documents(spark, rows * 2 + unlabelled_rows, "truth int")
    )
    scored_df = score(docs, fit(docs, docs, "truth")).checkpoint()
    scores = {(row["text"] or "", row["score"]) for row in collect_rows(scored_df)}
    assert len(scores) == len(EDGE_CASE_TEXTS) - 1 and all(
        0 <= value <= 1 for _, value in scores
    )
    assert scored_df.count() == docs.count()
    assert_input_columns_preserved(scored_df, ["score"])


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_model_fitted_on_empty_input_returns_neutral_scores(spark, name):
    fit, score = CLASSIFIERS[name]
    empty_df = documents(spark, [], "truth int")
    model = fit(empty_df, empty_df, "truth")
    assert score(empty_df, model).isEmpty()
    assert collect_sorted_column(
        score(documents(spark, [(1, "a b"), (2, None)]), model), "score"
    ) == [0.5, 0.5]


def test_sample_respects_size_limits_and_favours_minority_class(spark):
    rows = [(n, f"text {n:04}", int(n < 30)) for n in range(600)]
    docs = documents(
        spark, rows + [(n, "text 0000", 1) for n in range(600, 900)], "truth int"
    )
    sample = collect_labelled_sample(
        docs, docs, "truth", max_rows=50, max_bytes=1 << 20
    )
    assert len(set(sample.texts.to_pylist())) == len(sample.labels) == 50
    assert 15 <= sample.labels.sum() <= 30
    assert (
        len(
            collect_labelled_sample(
                docs, docs, "truth", max_rows=50, max_bytes=95
            ).labels
        )
        == 10
    )


def test_large_texts_do_not_dominate_sample_byte_budget(spark):
    repeats = [1] * 200 + [120] * 20 + [1000] * 10
    rows = [(n, f"text {n:04}" * count, n % 2) for n, count in enumerate(repeats)]
    docs = documents(spark, rows, "truth int")
    sizes = list(
        map(
            len,
            collect_labelled_sample(docs, docs, "truth", 500, 10_000).texts.to_pylist(),
        )
    )
    assert 9990 < sum(sizes) <= 10_000 and len(sizes) > 100
