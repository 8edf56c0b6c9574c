"""Score how strongly terms and term pairs are associated with the label in a labelled sample.

Scores are log-likelihood ratios over document frequencies, so repeats within a document have no
effect. Terms are integer ids of ``bits`` bits, supplied in chunks with one row per document.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from shelfline.llm.words import Ragged

# Two words form a pair if they are at most this many positions apart.
_MAX_PAIR_DISTANCE = 4
# Terms and pairs are scored in this many partitions to keep intermediate arrays small.
_NUM_PARTS = 32


def score_terms(chunks: Iterable[Ragged], labels: np.ndarray, bits: int) -> np.ndarray:
    """Return each term's log-likelihood ratio, comparing labels of documents with and without it."""
    doc_freqs = _count_document_frequencies(chunks, labels, bits)
    scores = np.zeros(1 << bits, np.float32)
    for term_ids in np.array_split(np.flatnonzero(doc_freqs.any(axis=0)), _NUM_PARTS):
        scores[term_ids] = _log_likelihood_ratio(
            doc_freqs[:, term_ids], np.bincount(labels, minlength=2)[:, None]
        )
    return scores


def score_word_pairs(
    chunks: Iterable[Ragged], labels: np.ndarray, bits: int, min_score: float
) -> np.ndarray:
    """For each word, return the best log-likelihood gain of any of its pairs over either word alone.

    Scores below ``min_score`` may be underestimated. A pair's gain is bounded by each word's
    negative log-likelihood, so pairs containing rare or already predictive words are skipped.
    """
    chunks, scores = list(chunks), np.zeros(1 << bits, np.float32)
    word_freqs = _count_document_frequencies(chunks, labels, bits)
    is_candidate = -_log_likelihood(word_freqs) >= min_score
    pairs = (_extract_nearby_pairs(words, is_candidate, bits) for words in chunks)
    labelled_pairs = [
        np.sort(pair_ids << 1 | label)
        for pair_ids, label in _iter_labelled_values(pairs, labels)
    ]
    bounds = np.linspace(0, 2 << 2 * bits, _NUM_PARTS + 1).astype(np.int64)
    for partition in zip(
        *(
            np.split(chunk, np.searchsorted(chunk, bounds[1:-1]))
            for chunk in labelled_pairs
        )
    ):
        codes, doc_counts = np.unique(np.concatenate(partition), return_counts=True)
        is_new_pair = np.diff(codes >> 1, prepend=-1) != 0
        pair_freqs = np.zeros((2, is_new_pair.sum()), np.int32)
        pair_freqs[codes & 1, is_new_pair.cumsum() - 1] = doc_counts
        is_repeated = pair_freqs.sum(axis=0) > 1
        words = np.divmod(codes[is_new_pair][is_repeated] >> 1, 1 << bits)
        gains = [
            _log_likelihood_ratio(pair_freqs[:, is_repeated], word_freqs[:, word])
            for word in words
        ]
        for word in words:
            np.maximum.at(scores, word, np.minimum(*gains).astype(np.float32))
    return scores


def _extract_nearby_pairs(words: Ragged, is_candidate: np.ndarray, bits: int) -> Ragged:
    word_ids = np.where(is_candidate[words.values], words.values, np.int64(-1))
    positions = words.places()
    pairs = np.empty((len(word_ids), _MAX_PAIR_DISTANCE), np.int64)
    for distance, column in enumerate(pairs.T, start=1):
        lagged_ids = np.where(positions >= distance, np.roll(word_ids, distance), -1)
        column[:] = np.minimum(word_ids, lagged_ids) << bits | np.maximum(
            word_ids, lagged_ids
        )
    flat_pairs = Ragged(pairs.ravel(), words.bounds * _MAX_PAIR_DISTANCE)
    return flat_pairs.where(flat_pairs.values >= 0)


def _iter_labelled_values(
    chunks: Iterable[Ragged], labels: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk, yield the distinct values per document and each value's document label."""
    for chunk in chunks:
        distinct = chunk.distinct()
        yield distinct.values, np.repeat(labels[: len(distinct.sizes)], distinct.sizes)
        labels = labels[len(distinct.sizes) :]


def _count_document_frequencies(
    chunks: Iterable[Ragged], labels: np.ndarray, bits: int
) -> np.ndarray:
    counts = np.zeros((2, 1 << bits), np.int32)
    for values, label in _iter_labelled_values(chunks, labels):
        np.add.at(counts.ravel(), label << bits | values, np.int32(1))
    return counts


def _log_likelihood_ratio(
    subset_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain from fitting a separate rate to a subset. Rows are labels."""
    return (
        _log_likelihood(subset_counts)
        + _log_likelihood(total_counts - subset_counts)
        - _log_likelihood(total_counts)
    )


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    def xlogx(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    return xlogx(counts).sum(axis=0) - xlogx(counts.sum(axis=0))
