"""Job entry points that run each operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    transform,
)

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.llm import (
    embedding_dedup,
    line_dedup,
    minhash,
    mixing,
    online_packing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    search,
    sharding,
    tokens,
    toxicity,
    whitening,
)
from shelfline.llm.frames import MAX_ID
from shelfline.llm.mentions import BASE_PII_TYPES
from shelfline.llm.tables import read_documents, read_table
from shelfline.operators.ordering import number_rows
from shelfline.sources.scratch import stage_as_parquet

SCORE_CUTOFF = 0.7
SEQUENCE_TOKENS = 4096
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
WINDOW_EOS_TOKEN_ID = 2
NUM_SHARDS = 40
QUANTIZATION_GRID = whitening.QuantizationGrid(steps=64, origin=1_000_000)


def risk_controlled_rules(
    spark: SparkSession, data_dir: str, risk: float = 0.05
) -> DataFrame:
    """Apply quality rules to every document, with risk-controlled cutoffs calibrated per language.

    Returns each document's word, symbol and repetition counts, pass/fail status and failed rules.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    stats_df = stage_as_parquet(quality_rules.add_text_stats(docs).drop("text"))
    cutoffs = quality_rules.calibrate_cutoffs(
        stats_df, read_table(spark, data_dir, "labels"), risk=risk
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = quality_rules.apply_rules(stats_df, cutoffs)
    return evaluated_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "failed_rules"
    )


def similar_line_removal(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line from every document."""
    cleaned_df = line_dedup.remove_similar_lines(
        read_documents(spark, data_dir), threshold
    )
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels are held out of training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = toxicity.fit_toxicity_model(docs, train_labels_df)
    return _select_predictions(toxicity.score_toxicity(docs, model), is_held_out)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences; see :func:`pack_documents`."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_dir)


def source_mix(
    spark: SparkSession, data_dir: str, smoothing: float = 0.5, epochs: float = 1.0
) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by a power of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.plan_mix(docs, smoothing=smoothing, epochs=epochs)
    )


def ring_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign all documents to shards whose row counts differ by at most one.

    Returns each document's shard assignment, stored size and text checksum. ``law`` names the
    balance guarantee. ``grown_shard`` is null because, with bounded loads, an id alone does not
    determine its shard.
    """
    digests_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "ifnull(octet_length(text), 0) + 16L AS size",
        "crc32(binary(ifnull(text, ''))) AS text_crc32",
    )
    return sharding.assign_shards(stage_as_parquet(digests_df), shards).selectExpr(
        *digests_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 2,
    threshold: float = 0.8,
    halves: int = minhash.BandingConfig().halves,
    hashes_per_half: int = minhash.BandingConfig().hashes_per_half,
) -> DataFrame:
    """Cluster near-duplicate documents by shingle similarity and mark each cluster's first as kept.

    Raising ``hashes_per_half`` reduces false candidates but needs more ``halves`` for equal recall.
    """
    docs = read_documents(spark, data_dir)
    banding = minhash.BandingConfig(halves, hashes_per_half)
    clustered_df = minhash.find_near_duplicates(docs, shingle_words, threshold, banding)
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, formatted as ``kind:start:end``.

    Also returns a count for each base PII type and a SHA-256 digest of those spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A quarter of the labels are held out of training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = quality_classifier.fit_quality_model(docs, train_labels_df)
    return _select_predictions(
        quality_classifier.score_quality(docs, model), is_held_out
    )


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and mark each cluster's first as kept."""
    vectors = read_table(spark, data_dir, "embeddings")
    clustered_df = embedding_dedup.find_similar_vectors(vectors, threshold)
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


def benchmark_search(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Rank all documents for each benchmark item by BM25 to find possible contamination."""
    items_df = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    ranked_df = search.rank_documents(read_documents(spark, data_dir), items_df, top)
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def packed_windows(
    spark: SparkSession,
    data_dir: str,
    open_windows: int = 128,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences in a single pass.

    Returns each piece's placement and a checksum of its token ids.
    """
    return online_packing.pack_online(
        read_documents(spark, data_dir),
        tokens.resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        WINDOW_EOS_TOKEN_ID,
        online_packing.PackingLimits(SEQUENCE_TOKENS, open_windows),
        content=crc32("ids").alias("ids_crc32"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Whiten every valid embedding and return one row for each of its leading components.

    ``n`` is the number of distinct points used in the fit. ``deviation`` is n^2 times the point's
    squared distance from their mean; it is exact, or null on 64-bit overflow. ``explained`` is the
    component's explained variance ratio, and ``identity_error`` measures how far the whitened
    covariance is from the identity matrix.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, QUANTIZATION_GRID, components)
    whitened_df = with_columns_no_pushdown(
        whitening.whiten(vectors, model), deviation=whitening.deviation(model)
    )
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(variance_ratios, "pos").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece's placement and token id checksum."""
    pieces_df = _tokenize_with_checksums(docs, tokenizer_dir)
    # Stage the small digests so each core needs only one Python worker, which keeps its word cache.
    digests_df = stage_as_parquet(pieces_df.drop("ids", "doc_tokens"))
    return packing.pack_pieces(digests_df, SEQUENCE_TOKENS)


def add_copy_index(placements_df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index per document id and piece to :func:`pack_documents` output."""
    keyed_df = placements_df.withColumn("id", coalesce("doc_id", lit(MAX_ID)))
    numbered_df = number_rows(keyed_df, ["id", "piece"], ["sequence_id", "offset"])
    return numbered_df.select(*placements_df.columns, col("pos").alias("copy"))


def materialize_sequences(
    placements_df: DataFrame, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build token id sequences from the placements returned by :func:`pack_documents`.

    ``docs`` only needs one copy of each packed document; pieces are matched by checksum.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    token_ids_df = (
        _tokenize_with_checksums(docs, tokenizer_dir)
        .select(join_key, "ids")
        .dropDuplicates(["key"])
    )
    joined_df = (
        placements_df.select("*", join_key)
        .join(stage_as_parquet(token_ids_df), "key")
        .drop("key")
    )
    return packing.assemble_sequences(joined_df)


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = tokens.resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    pieces_df = tokens.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_CUTOFF).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
