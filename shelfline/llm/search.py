"""Exact top-k BM25 search over posting lists clustered into blocks of similar documents.

Queries are processed in size-bounded groups. Multiple groups share the first two steps, and thus a
single corpus scan; the last two steps run once per group:

1. Convert each document to a sparse vector over the query terms. Other terms cannot add to a score.
2. Aggregate the vectors to compute corpus-wide statistics.
3. Index each partition's vectors in size-bounded segments and materialize the index. Within a
   segment, each posting list is clustered into blocks summarized by their element-wise maximum.
4. Probe the rarest terms' posting lists in all segments to get a lower bound on each query's k-th
   best score. The full search then prunes blocks whose summaries cannot reach that threshold.

Segments are partitioned by document, so high-frequency terms do not cause task skew. Texts and
postings are never shuffled; only counts and each task's top hits per query are.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
)

from shelfline.llm.frames import (
    MAX_ID,
    broadcast_with_classes,
    limit_arrow_batch_size,
    unwrap_rows,
    wrap_rows,
)
from shelfline.llm.posting_blocks import (
    SEGMENT_SCHEMA,
    Query,
    SegmentSearcher,
    IndexSegment,
    build_segment,
)
from shelfline.llm.words import (
    Ragged,
    offsets_from_sizes,
    concat_text_bytes,
    runs,
    iter_text_chunks,
)
from shelfline.operators.dedupe import top_n_per_key
from shelfline.operators.ordering import running_total
from shelfline.sources.scratch import materialize, stage_as_parquet
from shelfline.tuning import IntSetting

# Maximum bytes of text per query group, not counting the group's last query.
QUERY_BYTES = IntSetting("spark.shelfline.search.queryBytes", 128 << 10)
# Number of query groups per corpus scan. This bounds the vocabulary size in each scan task.
GROUPS_PER_SCAN = IntSetting("spark.shelfline.search.groupsPerScan", 64)
# Size limit of a segment's 32-bit impact matrix (documents x group terms), held in task memory.
SEGMENT_CELLS = IntSetting("spark.shelfline.search.segmentCells", 1 << 24)

# Maximum terms per block summary. Other terms use their segment-wide maximum as an upper bound.
_SUMMARY_TERMS = 64
_MAX_SEGMENT_POSTINGS = 1 << 20
_BYTES_PER_QUERY = 16
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_HIT_SCHEMA = "query long, id long, score long"


class Bm25(NamedTuple):
    """BM25 scoring in integer arithmetic, so rankings do not depend on summation order."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, documents: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency, scaled by 1,000."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def damping(self, documents: int, total_length: int) -> Column:
        """Compute the length normalization factor from the ``length`` column, scaled by 1,000.

        This is the term frequency at which a term reaches half its maximum impact.
        """
        scaled_length = f"CAST(length AS decimal(12)) * {self.b_percent * documents}"
        return (
            100 - self.b_percent + expr(f"({scaled_length}) div {total_length}")
        ) * self.k1_tenths

    @staticmethod
    def impacts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, scaled by 1,000,000."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + damping)


class _VectorizedCorpus(NamedTuple):
    """Document ``vectors`` over a ``vocabulary``, with each term's document frequency and IDF."""

    vocabulary: pa.Array
    vectors: DataFrame
    holders: np.ndarray
    weights: np.ndarray


class _QueryPlan(NamedTuple):
    """Search plan for one query group, with ``queries`` keyed by query ID.

    ``ranks`` reindexes the group's terms by descending document frequency; other terms map to -1.
    """

    queries: dict[int, Query]
    ranks: np.ndarray
    weights: np.ndarray
    coordinates: Ragged


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int = 20, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return one row for each query's ``top`` hits, adding ``rank``, ``doc_id`` and ``score``.

    Both inputs need a ``text`` column. Terms are ASCII-lowercased runs of ASCII alphanumeric and
    non-ASCII characters. Repeated query terms count once per occurrence, and texts are never
    truncated. Only positive scores are ranked; ties are broken by ascending ID, nulls last.

    Null text has no terms: a null query has no hits, and a null document is excluded from corpus
    statistics. If either input is empty, so is the result. Inputs are not deduplicated: each
    duplicate document is counted and ranked, and each duplicate query gets its own results.
    """
    if top < 1:
        raise ValueError("a search must ask for a document")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    text_col = (
        coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")
    )
    texts_df = docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id"), text_col
    )
    grouped_queries_df = _assign_query_groups(
        wrap_rows(queries, text_col), QUERY_BYTES.of(spark)
    )

    hit_dfs = [spark.createDataFrame([], f"{_HIT_SCHEMA}, place int").limit(0)]
    scan_col = expr(f"`group` div {GROUPS_PER_SCAN.of(spark)}")
    for (scan_id,) in grouped_queries_df.select(scan_col).distinct().collect():
        scan_queries = (
            grouped_queries_df.where(scan_col == scan_id)
            .select("group", "query", "text")
            .toArrow()
        )
        corpus = _vectorize_corpus(
            texts_df, _tokenize(scan_queries["text"].to_pylist())[0].unique(), scoring
        )
        for group_id in scan_queries["group"].unique():
            group_queries = scan_queries.filter(
                pc.equal(scan_queries["group"], group_id)
            )
            hit_dfs.append(stage_as_parquet(_search_group(corpus, group_queries, top)))
    output_cols = {
        "rank": col("place"),
        "doc_id": nullif("id", lit(MAX_ID)),
        "score": col("score"),
    }
    return unwrap_rows(
        grouped_queries_df.join(reduce(DataFrame.union, hit_dfs), "query"), output_cols
    )


def _assign_query_groups(queries: DataFrame, group_bytes: int) -> DataFrame:
    """Assign each query a unique ID and a ``group`` based on cumulative byte size."""
    with_ids_df = queries.withColumns(
        {
            "query": monotonically_increasing_id(),
            "bytes": octet_length("text") + _BYTES_PER_QUERY,
            "all": lit(True),
        }
    )
    cumulative_df = running_total(with_ids_df, ["all"], "query", "bytes")
    group_col = expr(f"(running_total - bytes) div {group_bytes}")
    return materialize(
        cumulative_df.select("row", "query", "text", group_col.alias("group"))
    )


def _vectorize_corpus(
    texts: DataFrame, vocabulary: pa.Array, scoring: Bm25
) -> _VectorizedCorpus:
    vectors_df = stage_as_parquet(_count_terms(texts, vocabulary))
    num_docs, total_length = vectors_df.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freq_table = (
        vectors_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    weights = np.array(
        [scoring.weight(num_docs, doc_freq) for doc_freq in doc_freqs.tolist()],
        np.int64,
    )
    damping_col = scoring.damping(num_docs, total_length or 1).alias("damping")
    return _VectorizedCorpus(
        vocabulary,
        vectors_df.select("id", damping_col, "terms", "counts"),
        doc_freqs,
        weights,
    )


def _search_group(corpus: _VectorizedCorpus, queries: pa.Table, top: int) -> DataFrame:
    tokens, offsets = _tokenize(queries["text"].to_pylist())
    query_terms = Ragged(pc.index_in(tokens, corpus.vocabulary).to_numpy(), offsets)
    plan = _build_query_plan(
        queries["query"].to_pylist(), query_terms, corpus.holders, corpus.weights
    )
    plan_broadcast = broadcast_with_classes(corpus.vectors.sparkSession, plan)
    index_df = materialize(_build_index(corpus.vectors, plan_broadcast))
    thresholds_df = _find_top_hits(index_df, plan_broadcast, top, floors=None).where(
        col("place") == top
    )
    return _find_top_hits(
        index_df,
        plan_broadcast,
        top,
        dict(thresholds_df.select("query", "score").collect()),
    )


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in the texts, and each text's offsets into it."""
    data, text_offsets = concat_text_bytes([text.lower() for text in texts])
    term_mask = _IS_TERM_BYTE.take(data)
    starts, ends = runs(term_mask)
    buffers = [
        None,
        pa.py_buffer(offsets_from_sizes(ends - starts)),
        pa.py_buffer(data[term_mask]),
    ]
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return terms, np.searchsorted(starts, text_offsets)


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute each text's ``length`` in terms and the ``counts`` of its in-vocabulary ``terms``."""

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["text"]):
                tokens, offsets = _tokenize(chunk)
                term_ids = Ragged(
                    pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy(), offsets
                )
                terms, counts = term_ids.where(term_ids.values >= 0).tally()
                vectors = {
                    "id": batch["id"][row_slice],
                    "length": term_ids.sizes,
                    "terms": terms.to_arrow(),
                    "counts": terms.holding(counts.astype(np.int32)).to_arrow(),
                }
                yield pa.record_batch(vectors)

    return texts.mapInArrow(
        vectorize_partition, "id long, length long, terms array<int>, counts array<int>"
    )


def _build_query_plan(
    query_ids: list[int], asked: Ragged, doc_freqs: np.ndarray, weights: np.ndarray
) -> _QueryPlan:
    """Build a group's search plan from the per-query term IDs in ``asked``.

    A term's summary coordinates are the term itself and the nearest more frequent terms that
    co-occur with it in a query.
    """
    unique_terms = np.unique(asked.values)
    terms_by_rank = unique_terms[np.argsort(-doc_freqs[unique_terms], kind="stable")]
    ranks = np.full(len(doc_freqs), -1)
    ranks[terms_by_rank] = np.arange(len(unique_terms))
    weights = weights[terms_by_rank]
    terms, term_freqs = asked.holding(ranks[asked.values]).tally()
    queries = map(
        Query, terms.rows(), terms.holding(weights[terms.values] * term_freqs).rows()
    )

    cooccurring = defaultdict(list)
    for query_terms in terms.rows():
        for end, term in enumerate(query_terms.tolist(), start=1):
            cooccurring[term].append(query_terms[:end][-_SUMMARY_TERMS:])
    candidate_terms = (
        np.unique(np.concatenate(cooccurring[term]))
        for term in range(len(unique_terms))
    )
    summary_terms = [row[-_SUMMARY_TERMS:] for row in candidate_terms]
    flat_terms = np.concatenate([np.zeros(0, np.int64), *summary_terms])
    coordinates = Ragged(
        flat_terms, offsets_from_sizes([len(row) for row in summary_terms])
    )
    return _QueryPlan(dict(zip(query_ids, queries)), ranks, weights, coordinates)


def _build_index(vectors: DataFrame, shared: Broadcast) -> DataFrame:
    """Build the inverted index for the broadcast query plan, with one row per segment."""
    num_terms = len(shared.value.weights)
    max_docs = max(SEGMENT_CELLS.of(vectors.sparkSession) // max(num_terms, 1), 1)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, ranks, weights, coordinates = shared.value
        for docs in _split_into_segments(
            (_filter_to_query_terms(batch, ranks) for batch in batches), max_docs
        ):
            doc_indices = pc.list_parent_indices(docs["terms"]).to_numpy()
            terms, counts = (
                docs[name].flatten().to_numpy() for name in ("terms", "counts")
            )
            impacts = np.zeros((num_terms, len(docs)), np.int32)
            impacts[terms, doc_indices] = Bm25.impacts(
                counts, docs["damping"].to_numpy()[doc_indices]
            )
            segment = build_segment(
                docs["id"].to_numpy(), impacts, weights, coordinates
            )
            columns = [
                Ragged(values, offsets_from_sizes([len(values)])).to_arrow()
                for values in segment
            ]
            yield pa.record_batch(columns, IndexSegment._fields)

    return vectors.mapInArrow(index_partition, SEGMENT_SCHEMA)


def _filter_to_query_terms(
    vectors: pa.RecordBatch, ranks: np.ndarray
) -> pa.RecordBatch:
    """Restrict vectors to the group's query terms, map those to ranks, and drop empty vectors."""
    offsets = offsets_from_sizes(vectors["terms"].value_lengths().to_numpy())
    terms, counts = (vectors[name].flatten().to_numpy() for name in ("terms", "counts"))
    term_ranks = ranks[terms]
    terms, counts = (
        Ragged(values, offsets).where(term_ranks >= 0)
        for values in (term_ranks, counts)
    )
    columns = [vectors["id"], vectors["damping"], terms.to_arrow(), counts.to_arrow()]
    return pa.record_batch(columns, vectors.schema.names).filter(terms.sizes > 0)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], max_docs: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's vectors into segments with bounded document and posting counts."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while True:
            cumulative_postings = np.cumsum(buffer["terms"].value_lengths().to_numpy())
            segment_size = min(
                max_docs,
                np.searchsorted(cumulative_postings, _MAX_SEGMENT_POSTINGS) + 1,
            )
            if segment_size > len(buffer):
                break
            yield buffer[:segment_size]
            buffer = buffer[segment_size:]
    if buffer is not None and len(buffer):
        yield buffer


def _find_top_hits(
    index: DataFrame, shared: Broadcast, top: int, floors: dict[int, int] | None
) -> DataFrame:
    """Return each query's top hits, with their rank in ``place``.

    ``floors`` maps query IDs to score thresholds. If it is None, only the probe pass runs.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, _, _, coordinates = shared.value
        for row in (row for batch in batches for row in zip(*batch.columns)):
            searcher = SegmentSearcher(
                IndexSegment(*(cell.values.to_numpy() for cell in row)), coordinates
            )
            results = [
                searcher.best(
                    query, top, (floors or {}).get(query_id, 1), is_probe=floors is None
                )
                for query_id, query in queries.items()
            ]
            query_ids = np.repeat(
                list(queries), [len(doc_ids) for doc_ids, _ in results]
            )
            doc_ids, scores = map(np.concatenate, zip(*results))
            yield pa.record_batch({"query": query_ids, "id": doc_ids, "score": scores})

    hits_df = index.mapInArrow(search_partition, _HIT_SCHEMA)
    return top_n_per_key(hits_df, ["query"], [desc("score"), "id"], top)
