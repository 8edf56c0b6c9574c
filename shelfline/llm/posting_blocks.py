"""Inverted index segments with posting lists split into summarized blocks of similar documents.

Based on Bruch et al., "Efficient Inverted Indexes for Approximate Retrieval over Learned Sparse
Representations" (2024), but exact: posting lists are not truncated and summaries are not pruned.

Term ids run from most to least frequent. A document is retrieved through the rarest query term it
contains, so a posting list's summaries only need to cover its own term and more frequent ones.
"""

import math
from typing import NamedTuple

import numpy as np

from shelfline.llm.words import Ragged, offsets_from_sizes, ragged_arange


class Query(NamedTuple):
    """Distinct ``terms`` in ascending order. A score is the dot product of ``weights`` and impacts."""

    terms: np.ndarray
    weights: np.ndarray


class IndexSegment(NamedTuple):
    """Blocked posting lists stored as flat arrays.

    Term t's blocks run from ``term_bounds[t]`` to the next offset, and block b's postings from
    ``block_bounds[b]`` to the next offset. A posting is an index into ``doc_ids``, stored in
    ``members``, plus the term's impact in that document. ``summaries`` holds one matrix per term,
    with the maximum impact for each coordinate and block."""

    doc_ids: np.ndarray
    members: np.ndarray
    impacts: np.ndarray
    block_bounds: np.ndarray
    term_bounds: np.ndarray
    summaries: np.ndarray


SEGMENT_SCHEMA = (
    "doc_ids array<long>, members array<int>, impacts array<int>, "
    "block_bounds array<long>, term_bounds array<long>, summaries array<int>"
)


def build_segment(
    doc_ids: np.ndarray, vectors: np.ndarray, weights: np.ndarray, coordinates: Ragged
) -> IndexSegment:
    """Index ``vectors``, a term-document impact matrix, summarizing each term over its ``coordinates``."""
    members, impacts, block_sizes, summaries = [], [], [], []
    blocks_per_term = np.zeros(len(vectors), np.int64)
    for term, term_coordinates in enumerate(coordinates.rows()):
        doc_indices = np.flatnonzero(vectors[term] != 0)
        if not len(doc_indices):
            continue
        points = _take_submatrix(vectors, term_coordinates, doc_indices)
        clusters = _assign_nearest_centroids(
            (points * weights[term_coordinates, None]).astype(np.float32)
        )
        order = np.argsort(clusters, kind="stable")
        sizes = np.bincount(clusters)
        sizes = sizes[sizes > 0]
        members.append(doc_indices[order])
        impacts.append(vectors[term, doc_indices[order]])
        block_sizes.append(sizes)
        summaries.append(
            np.maximum.reduceat(points[:, order], sizes.cumsum() - sizes, 1).ravel()
        )
        blocks_per_term[term] = len(sizes)
    members, impacts, block_sizes, summaries = (
        np.concatenate([[], *parts], dtype=np.int32, casting="unsafe")
        for parts in (members, impacts, block_sizes, summaries)
    )
    return IndexSegment(
        doc_ids,
        members,
        impacts,
        offsets_from_sizes(block_sizes),
        offsets_from_sizes(blocks_per_term),
        summaries,
    )


class SegmentSearcher:
    """Runs top-k queries against one segment and tracks the number of documents scored."""

    def __init__(self, segment: IndexSegment, coordinates: Ragged):
        self.scored = 0
        self._segment = segment
        self._coordinates = coordinates
        postings = Ragged(segment.members, segment.block_bounds[segment.term_bounds])
        self._vectors = np.zeros((len(postings.sizes), len(segment.doc_ids)), np.int32)
        self._vectors[postings.owners(), postings.values] = segment.impacts
        self._ceilings = postings.holding(segment.impacts).reduce(np.maximum)
        self._summary_bounds = offsets_from_sizes(
            np.diff(segment.term_bounds) * coordinates.sizes
        )

    def best(
        self, query: Query, top_k: int, floor: int = 1, is_probe: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the ``top_k`` documents scoring at least ``floor``.

        Ties go to the lower id. A block is skipped only if its upper bound is below the score
        threshold, which rises as results are found. A probe stops once it has ``top_k`` results.
        """
        doc_ids = self._segment.doc_ids
        weights = np.zeros(len(self._ceilings), np.int64)
        weights[query.terms] = query.weights
        list_bounds = np.cumsum(query.weights * self._ceilings[query.terms])
        is_scored = np.zeros(len(doc_ids), bool)
        result_ids = scores = np.zeros(0, np.int64)
        for term, list_bound in zip(
            query.terms[::-1].tolist(), list_bounds[::-1].tolist()
        ):
            if list_bound < floor or (is_probe and len(result_ids) == top_k):
                break
            if not self._ceilings[term]:
                continue
            doc_indices = self._members_of(
                term, self._bounds(term, weights, list_bound) >= floor
            )
            doc_indices = doc_indices[~is_scored[doc_indices]]
            if not len(doc_indices):
                continue
            is_scored[doc_indices] = True
            result_ids = np.append(result_ids, doc_ids[doc_indices])
            scores = np.append(
                scores,
                query.weights
                @ _take_submatrix(self._vectors, query.terms, doc_indices),
            )
            top_indices = np.lexsort((result_ids, -scores))[
                : min(top_k, np.count_nonzero(scores >= floor))
            ]
            result_ids = result_ids[top_indices]
            scores = scores[top_indices]
            floor = scores[-1] if len(result_ids) == top_k else floor
        self.scored += np.count_nonzero(is_scored)
        return result_ids, scores

    def _bounds(self, term: int, weights: np.ndarray, list_bound: int) -> np.ndarray:
        """Return per-block upper bounds: ``list_bound`` with block maxima in place of segment maxima."""
        term_coordinates = self._coordinates.values[
            slice(*self._coordinates.bounds[term : term + 2])
        ]
        summaries = self._segment.summaries[
            slice(*self._summary_bounds[term : term + 2])
        ]
        impact_gaps = self._ceilings[term_coordinates, None] - summaries.reshape(
            len(term_coordinates), -1
        )
        return list_bound - weights[term_coordinates] @ impact_gaps

    def _members_of(self, term: int, block_mask: np.ndarray) -> np.ndarray:
        blocks = self._segment.term_bounds[term] + np.flatnonzero(block_mask)
        starts = self._segment.block_bounds[blocks]
        ends = self._segment.block_bounds[blocks + 1]
        return self._segment.members[ragged_arange(starts, ends - starts).values]


def _take_submatrix(
    matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return matrix.take(np.add.outer(rows * matrix.shape[1], columns))


def _assign_nearest_centroids(points: np.ndarray) -> np.ndarray:
    """Run one k-means assignment step over the n columns, using about sqrt(n) of them as centroids."""
    centroids = points[:, :: math.isqrt(points.shape[1]) + 1]
    return (points.T @ centroids - (centroids**2).sum(axis=0) / 2).argmax(axis=1)
