"""Toxicity scoring with a factorization machine over hashed terms.

Based on Rendle, "Factorization Machines" (2010). A text's terms are its lowercased words and their
stems. Each term is hashed to a signed weight w and a short latent factor vector v. The text is
split into overlapping windows. A term that occurs n times in a window has the feature value
x = 1 + log n (sublinear term frequency), so repeating an insult has diminishing effect, and

    logit = bias + sum of w x + sum over pairs of terms of <v, v'> x x'

Pairwise interactions capture words that are only toxic in combination, such as an insult and the
name of a group. Their sum is computed in linear time, as a square of sums minus a sum of squares.
Both training and scoring max-pool the logits over a text's windows, so text length is not a signal
and padding cannot dilute toxic content.

Informative terms are rare, and informative pairs rarer still. Each parameter's learning rate is
therefore scaled by its evidence score, and parameters without evidence stay zero. The model is
fitted on a bounded sample; scoring covers every text in full and needs no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.llm import evidence
from shelfline.llm.frames import apply_text_udf
from shelfline.llm.training import (
    TrainingSample,
    collect_labelled_sample,
    sigmoid,
    deduplicate_sample,
)
from shelfline.llm.words import (
    Ragged,
    offsets_from_sizes,
    hash_spans,
    concat_text_bytes,
    find_alnum_runs,
    iter_text_chunks,
)

# Words per block. Each sliding window spans two blocks, with a stride of one block.
BLOCK_WORDS = 128

_WEIGHT_BITS, _FACTOR_BITS = 22, 18
_STEM_LENGTHS = (4, 5, 6)
_WEIGHT_RATE, _FACTOR_RATE = 0.2, 0.1
# Each parameter has a Gaussian prior whose variance is this value times its learning rate scale.
_PRIOR_VARIANCE = 20
# Log-likelihood ratios at which a parameter gets half the learning rate. About one term in 5,000
# reaches the first by chance, and one pair in 60 million reaches the second.
_EVEN_TERM_EVIDENCE = 7.0
_EVEN_PAIR_EVIDENCE = 16.0
# The learning rate drops to zero this far below those midpoints.
_SIGMOID_SCALE = 4.6
# Training assumes this fraction of extra empty, non-toxic texts, so featureless windows score low.
_EMPTY_SHARE = 0.02


class ToxicityModel(NamedTuple):
    """Fixed-size parameter tables, indexed by :func:`weight_buckets` and :func:`factor_buckets`."""

    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray


class _SparseMatrix(NamedTuple):
    """A sparse matrix in COO format: the feature value of each (hash bucket, window) pair."""

    slots: np.ndarray
    windows: np.ndarray
    strengths: np.ndarray


class _WindowFeatures(NamedTuple):
    """Model input for a batch of texts. Text i has the windows ``bounds[i]:bounds[i + 1]``."""

    weighted: _SparseMatrix
    factored: _SparseMatrix
    bounds: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled texts totalling at most ``max_bytes``.

    ``labels`` maps ids to 0 or 1; null and conflicting labels are ignored. With no valid labels,
    as with an empty table, the model scores every text 0.5.
    """
    model = train(collect_labelled_sample(docs, labels, label, max_rows, max_bytes))
    # Arrow would otherwise retain the sample's memory for the rest of the application.
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher means more likely to be toxic.

    A null or empty text is scored from the bias alone, and a long text gets its highest window
    score. Scores depend only on the text, not on the id. Empty input gives empty output.
    """
    return with_columns_no_pushdown(
        docs.drop("score"), score=toxicity_score(docs.sparkSession, model)
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Score the ``text`` column. The broadcast model has a fixed size of 24 MB, mostly zeros."""
    broadcast_model = spark.sparkContext.broadcast(
        (*model, model.weights != 0, model.factors.any(axis=1))
    )

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        *params, has_weight, has_factors = broadcast_model.value
        features = _build_sparse_features(hash_terms(texts), has_weight, has_factors)
        logits, _ = _compute_window_logits(ToxicityModel(*params), features)
        return [sigmoid(logits.reduce(np.maximum))]

    return apply_text_udf(spark, score_batch, "score double")["score"]


def train(
    sample: TrainingSample, rank: int = 8, steps: int = 150, seed: int = 0
) -> ToxicityModel:
    """Minimize logistic loss on max-pooled window logits. A ``rank`` of 0 disables interactions."""
    shapes = 1 << _WEIGHT_BITS, (1 << _FACTOR_BITS, rank), 1
    model = ToxicityModel(*(np.zeros(shape, np.float32) for shape in shapes))
    if not len(sample.labels):
        return model
    sample = deduplicate_sample(sample)

    def iter_hashed_chunks():
        return (hash_terms(texts) for _, texts in iter_text_chunks(sample.texts))

    terms = (
        _flatten_buckets(words.holding(weight_buckets(words.values)))
        for words in iter_hashed_chunks()
    )
    weight_lr_scales = _evidence_to_learning_rate(
        evidence.score_terms(terms, sample.labels, _WEIGHT_BITS), _EVEN_TERM_EVIDENCE
    )
    stems = (
        words.holding(factor_buckets(_select_longest_stems(words.values)))
        for words in iter_hashed_chunks()
    )
    pair_scores = evidence.score_word_pairs(
        stems, sample.labels, _FACTOR_BITS, _EVEN_PAIR_EVIDENCE - _SIGMOID_SCALE
    )
    factor_lr_scales = _evidence_to_learning_rate(pair_scores, _EVEN_PAIR_EVIDENCE)

    features = _concat_features(
        [
            _build_sparse_features(words, weight_lr_scales > 0, factor_lr_scales > 0)
            for words in iter_hashed_chunks()
        ]
    )
    weight_indices = np.flatnonzero(weight_lr_scales)
    factor_indices = np.flatnonzero(factor_lr_scales)
    features.weighted.slots[:] = np.searchsorted(
        weight_indices, features.weighted.slots
    )
    features.factored.slots[:] = np.searchsorted(
        factor_indices, features.factored.slots
    )
    lr_scales = weight_lr_scales[weight_indices], factor_lr_scales[factor_indices, None]
    factors = (
        np.random.default_rng(seed).normal(0, 0.05, (len(factor_indices), rank))
        * lr_scales[1]
    )
    compact_model = ToxicityModel(np.zeros(len(weight_indices)), factors, np.zeros(1))
    _run_adam(compact_model, features, sample.labels, lr_scales, steps)
    model.weights[weight_indices], model.factors[factor_indices], model.bias[:] = (
        compact_model
    )
    return model


def hash_terms(texts: list[bytes]) -> Ragged:
    """Return one row per word of each text: its hash and its stem hashes (0 for a missing stem)."""
    lowercased = pc.utf8_lower(
        pa.array([text.decode(errors="replace") for text in texts])
    )
    data, offsets = concat_text_bytes(lowercased.cast(pa.binary()).to_pylist())
    starts, ends = find_alnum_runs(data)
    hashes = np.zeros((len(starts), 1 + len(_STEM_LENGTHS)), np.uint64)
    hashes[:, 0] = hash_spans(data, starts, ends)
    for column, length in enumerate(_STEM_LENGTHS, start=1):
        longer_words = np.flatnonzero(ends - starts > length)
        hashes[longer_words, column] = hash_spans(
            data, starts[longer_words], starts[longer_words] + length
        )
    return Ragged(hashes, np.searchsorted(starts, offsets))


def weight_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each term to two buckets whose weights are summed, halving the impact of a collision."""
    buckets = hashes.view(np.uint32) >> 32 - _WEIGHT_BITS
    return buckets.view(np.int32)


def factor_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _FACTOR_BITS).astype(np.int32)


def _flatten_buckets(words: Ragged) -> Ragged:
    """Flatten each text's buckets into one row, dropping bucket 0, which marks a missing stem."""
    buckets = Ragged(words.values.ravel(), words.bounds * words.values.shape[1])
    return buckets.where(buckets.values != 0)


def _select_longest_stems(hashes: np.ndarray) -> np.ndarray:
    return np.where(hashes[:, -1] == 0, hashes[:, 0], hashes[:, -1])


def _evidence_to_learning_rate(scores: np.ndarray, midpoint: float) -> np.ndarray:
    """Apply a sigmoid centred on ``midpoint``, shifted down so that low scores give exactly 0."""
    lr_scales = np.zeros_like(scores)
    active_indices = np.flatnonzero(scores > midpoint - _SIGMOID_SCALE)
    lr_scales[active_indices] = (
        sigmoid(scores[active_indices] - midpoint) - sigmoid(-_SIGMOID_SCALE)
    ).clip(0)
    return lr_scales


def _build_sparse_features(
    words: Ragged, has_weight: np.ndarray, has_factors: np.ndarray
) -> _WindowFeatures:
    """Build per-window features, skipping buckets whose parameters are zero and have no effect."""
    window_offsets = offsets_from_sizes(np.maximum(-(-words.sizes // BLOCK_WORDS), 1))
    block_indices = words.places() // BLOCK_WORDS
    window_indices = np.repeat(window_offsets[:-1], words.sizes) + block_indices

    def build_matrix(buckets: np.ndarray, is_active: np.ndarray) -> _SparseMatrix:
        active_indices = np.flatnonzero(is_active.take(buckets) & (buckets != 0))
        word_indices = active_indices // buckets.shape[1]
        keys = window_indices[word_indices] << 32 | buckets.take(active_indices)
        previous_window_keys = keys[block_indices[word_indices] > 0] - (1 << 32)
        keys, counts = np.unique(
            np.append(keys, previous_window_keys), return_counts=True
        )
        return _SparseMatrix(keys & 0xFFFFFFFF, keys >> 32, 1 + np.log(counts))

    weight_features = build_matrix(weight_buckets(words.values), has_weight)
    return _WindowFeatures(
        weight_features,
        build_matrix(factor_buckets(words.values), has_factors),
        window_offsets,
    )


def _concat_features(batches: list[_WindowFeatures]) -> _WindowFeatures:
    batch_offsets = offsets_from_sizes([batch.bounds[-1] for batch in batches])

    def concat_matrices(matrices: tuple[_SparseMatrix, ...]) -> _SparseMatrix:
        shifted = (
            matrix._replace(windows=matrix.windows + offset)
            for matrix, offset in zip(matrices, batch_offsets)
        )
        return _SparseMatrix(*map(np.concatenate, zip(*shifted)))

    weight_features, factor_features, window_offsets = zip(*batches)
    sizes = np.concatenate([np.diff(offsets) for offsets in window_offsets])
    return _WindowFeatures(
        concat_matrices(weight_features),
        concat_matrices(factor_features),
        offsets_from_sizes(sizes),
    )


def _compute_window_logits(
    model: ToxicityModel, features: _WindowFeatures
) -> tuple[Ragged, np.ndarray]:
    """Return each text's window logits and the per-window sum of each latent factor."""
    weight_features = features.weighted
    factor_features = features.factored
    num_windows = features.bounds[-1]
    linear_terms = model.weights[weight_features.slots] * weight_features.strengths
    linear_sums = np.bincount(weight_features.windows, linear_terms, num_windows)
    scaled_factors = np.multiply(
        model.factors[factor_features.slots].T, factor_features.strengths, order="C"
    )
    factor_sums = np.reshape(
        [
            np.bincount(factor_features.windows, factor, num_windows)
            for factor in scaled_factors
        ],
        (-1, num_windows),
    )
    self_interactions = np.bincount(
        factor_features.windows, (scaled_factors**2).sum(axis=0), num_windows
    )
    interactions = ((factor_sums**2).sum(axis=0) - self_interactions) / 2
    return Ragged(model.bias + linear_sums + interactions, features.bounds), factor_sums


def _compute_gradients(
    model: ToxicityModel, features: _WindowFeatures, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients, spreading each text's error by softmax so non-max windows also train."""
    logits, factor_sums = _compute_window_logits(model, features)
    max_logits = logits.reduce(np.maximum)
    text_indices = logits.owners()
    exp_logits = logits.holding(np.exp(logits.values - max_logits[text_indices]))
    error_scales = (
        (sigmoid(max_logits) - labels) / exp_logits.reduce(np.add) / len(labels)
    )
    errors = exp_logits.values * error_scales[text_indices]

    def sum_by_bucket(
        matrix: _SparseMatrix,
        window_values: np.ndarray,
        num_buckets: int,
        power: int = 1,
    ) -> np.ndarray:
        return np.bincount(
            matrix.slots,
            window_values[matrix.windows] * matrix.strengths**power,
            num_buckets,
        )

    weight_gradients = sum_by_bucket(features.weighted, errors, len(model.weights))
    self_interactions = sum_by_bucket(
        features.factored, errors, len(model.factors), power=2
    )
    factor_gradients = -self_interactions[:, None] * model.factors
    for column, factor_sum in zip(factor_gradients.T, factor_sums):
        column += sum_by_bucket(features.factored, errors * factor_sum, len(column))
    return [
        weight_gradients,
        factor_gradients,
        errors.sum() + _EMPTY_SHARE * sigmoid(model.bias),
    ]


def _run_adam(
    model: ToxicityModel,
    features: _WindowFeatures,
    labels: np.ndarray,
    lr_scales: tuple[np.ndarray, ...],
    steps: int,
) -> None:
    """Optimize the model in place with Adam, decaying the learning rates linearly to zero."""
    learning_rates = (
        _WEIGHT_RATE * lr_scales[0],
        _FACTOR_RATE * lr_scales[1],
        _WEIGHT_RATE,
    )
    weight_decays = (
        *(1 / (_PRIOR_VARIANCE * scale * len(labels)) for scale in lr_scales),
        0,
    )
    moments = [np.zeros((2, *params.shape)) for params in model]
    for step in range(steps):
        gradients = _compute_gradients(model, features, labels)
        gradients = [
            grad + decay * params
            for grad, decay, params in zip(gradients, weight_decays, model)
        ]
        for params, gradient, (first_moment, second_moment), lr in zip(
            model, gradients, moments, learning_rates
        ):
            first_moment += (gradient - first_moment) / min(step + 1, 10)
            second_moment += (gradient**2 - second_moment) / min(step + 1, 1000)
            params -= (
                lr * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
