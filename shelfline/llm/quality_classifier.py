"""A fastText-style quality classifier using supervised subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words and their
character n-grams are hashed into an embedding table. A document is the mean of its embeddings,
and a softmax layer maps that to class probabilities. Both are trained jointly by stochastic
gradient descent on a bounded sample; scoring uses each full text and requires no shuffle.

Case and punctuation are preserved because they often signal low-quality text. A word that repeats
the previous word also adds a repeat marker, a feature shared by all such words.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.llm.frames import apply_text_udf
from shelfline.llm.training import TrainingSample, collect_labelled_sample
from shelfline.llm.words import (
    Ragged,
    offsets_from_sizes,
    is_space,
    iter_text_chunks,
    hash_words,
)

_HASH_BITS = 18
_NGRAM_LENGTHS = (2, 3, 4)
_REPEAT_BUCKET = 1 << _HASH_BITS
# Give a repeat marker as much weight as a word plus all its n-grams.
_REPEAT_WEIGHT = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NUM_CLASSES = 2
# Learning rate of a document's mean embedding, relative to the output layer.
_MEAN_LEARNING_RATE_SCALE = 10


class SubwordModel(NamedTuple):
    """One embedding per hash bucket, plus the softmax layer. Size is independent of the corpus."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> SubwordModel:
    """Train on at most ``max_rows`` labelled texts totalling at most ``max_bytes``.

    ``labels`` maps document ids to 0 or 1; null and conflicting labels are ignored. With no usable
    labels, the model scores every text 0.5.
    """
    return train(collect_labelled_sample(docs, labels, label, max_rows, max_bytes))


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the text alone.

    Null text or text without words is scored from the bias, and long text is not truncated.
    Identical texts get identical scores, regardless of id. Empty input produces empty output.
    """
    spark = docs.sparkSession
    # Mean pooling and the output layer are both linear, so only per-bucket logits need broadcasting.
    bucket_logits = model.embeddings @ model.output.astype(np.float64)
    broadcast_params = spark.sparkContext.broadcast((bucket_logits, model.bias))
    predictions = apply_text_udf(
        spark,
        lambda texts: [_predict_scores(texts, *broadcast_params.value)],
        "score double",
    )
    return with_columns_no_pushdown(docs.drop("score"), score=predictions["score"])


def train(
    sample: TrainingSample,
    embedding_dim: int = 16,
    min_steps: int = 8000,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> SubwordModel:
    """Run full SGD epochs for at least ``min_steps`` documents, with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_REPEAT_BUCKET + 1, embedding_dim), np.float32)
    output_weights = rng.normal(
        0, embedding_dim**-0.5, (embedding_dim, _NUM_CLASSES)
    ).astype(np.float32)
    bias = np.zeros(_NUM_CLASSES, np.float32)
    bags = [
        bag
        for _, texts in iter_text_chunks(sample.texts)
        for bag in _build_feature_bags(texts)
    ]
    if not bags:
        return SubwordModel(embeddings, output_weights, bias)
    # Averaging thousands of embeddings dilutes each update, so scale up the embedding step size.
    # Cap each text's effective learning rate at that of a typical text, or short ones would diverge.
    squared_norms = np.array([weights @ weights for _, weights in bags])
    step_scales = _MEAN_LEARNING_RATE_SCALE / squared_norms.clip(
        max(np.median(squared_norms), 1e-4)
    )
    order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(-(-min_steps // len(bags)))]
    )
    step_sizes = np.linspace(
        learning_rate, 0, len(order), endpoint=False, dtype=np.float32
    )
    for doc_index, step_size in zip(order, step_sizes):
        buckets, weights = bags[doc_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logit_grad = _softmax(hidden @ output_weights + bias)
        logit_grad[sample.labels[doc_index]] -= 1
        embeddings[buckets] = vectors - np.outer(
            weights, step_size * step_scales[doc_index] * (output_weights @ logit_grad)
        )
        output_weights -= np.outer(hidden, step_size * logit_grad)
        bias -= step_size * logit_grad
    return SubwordModel(embeddings, output_weights, bias)


def _extract_features(texts: list[bytes]) -> list[Ragged]:
    """Return the hash buckets of each text's words, repeat markers and n-grams of each length."""
    words = hash_words(texts)
    repeats = words.where(
        (words.values == np.roll(words.values, 1)) & (words.places() > 0)
    )
    markers = np.full(len(repeats.values) * _REPEAT_WEIGHT, _REPEAT_BUCKET)
    features = [
        words.holding((words.values >> 64 - _HASH_BITS).view(np.int64)),
        Ragged(markers, repeats.bounds * _REPEAT_WEIGHT),
    ]
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer(
        ("".join(padded) + " " * max(_NGRAM_LENGTHS)).encode("utf-32-le"), "<u4"
    )
    in_word = ~is_space(code_points)
    offsets = offsets_from_sizes([len(text) for text in padded])
    code_points = np.where(in_word, code_points, np.uint32(32))
    num_chars = offsets[-1]
    # An n-gram stays within one word, with the surrounding spaces as boundary markers.
    ngram_hashes = code_points[:num_chars] * _HASH_MULTIPLIER
    in_one_word = in_word[:num_chars] | in_word[1 : num_chars + 1]
    for shift in range(1, max(_NGRAM_LENGTHS)):
        ngram_hashes = (
            ngram_hashes ^ code_points[shift : num_chars + shift]
        ) * _HASH_MULTIPLIER
        if shift + 1 in _NGRAM_LENGTHS:
            features.append(
                Ragged(ngram_hashes >> 32 - _HASH_BITS, offsets).where(in_one_word)
            )
        in_one_word = in_one_word & in_word[shift : num_chars + shift]
    return features


def _build_feature_bags(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct hash buckets and their relative frequencies."""
    bags = []
    for text_features in zip(*(feature.rows() for feature in _extract_features(texts))):
        buckets, counts = np.unique(
            np.concatenate(text_features).astype(np.int32), return_counts=True
        )
        bags.append((buckets, (counts / max(counts.sum(), 1)).astype(np.float32)))
    return bags


def _predict_scores(
    texts: list[bytes], bucket_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    logit_sums = np.zeros((len(texts), _NUM_CLASSES))
    feature_counts = np.zeros((len(texts), 1))
    for feature in _extract_features(texts):
        logit_sums += feature.holding(
            bucket_logits.take(feature.values, axis=0)
        ).reduce(np.add)
        feature_counts += feature.sizes[:, None]
    return _softmax(logit_sums / feature_counts.clip(1) + bias)[:, 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
