"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and
read back as the next stage's input. All stages but the last preserve their input columns, including
extra columns of any name. Every stage processes texts without truncation and returns an empty
DataFrame for empty input.

Order matters: toxicity filtering runs first so that clean documents are not deduplicated against
toxic ones, and mixing runs after deduplication, which would otherwise undo the resampling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from shelfline.llm import jobs, line_dedup, minhash, mixing, toxicity
from shelfline.llm.tables import read_documents, read_table
from shelfline.llm.words import WORD_PATTERN
from shelfline.operators.joins import Lookup
from shelfline.sources.scratch import new_scratch_path


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    The score depends only on the text, so duplicate rows and null ids need no special handling. Null
    text is scored as an empty string. If there are no labels, all documents are kept.
    """
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity_model(*tables)
    return docs.where(toxicity.toxicity_score(spark, model) < jobs.SCORE_CUTOFF)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents reduced to fragments.

    A document that loses a line is dropped if it has no words left or was originally a near-duplicate,
    which the next stage could no longer detect. Texts that are null or have no words are unchanged.
    Rows with the same id and text get the same result, and null ids are ordered last.
    """
    metadata = struct("*").withField("text", lit("")).alias("document")
    cleaned = line_dedup.remove_similar_lines(docs.select("doc_id", "text", metadata))
    duplicates = (
        _find_near_duplicates(docs)
        .where("NOT kept")
        .selectExpr("doc_id", "true AS was_copy")
    )
    flagged = Lookup(duplicates.distinct(), ["doc_id"]).join(cleaned, "left")
    has_original_content = col("was_copy").isNull() & flagged.text.rlike(WORD_PATTERN)
    n_chars = expr("if(n_removed > 0, length(text), document.n_chars)")
    document = flagged.document.withField("text", flagged.text).withField(
        "n_chars", n_chars
    )
    retained = flagged.where((flagged.n_removed == 0) | has_original_content)
    return retained.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by five-word shingle similarity, keeping the first document in each cluster.

    Rows with a null id, null text or no words are always kept. Rows that share an id are treated as
    one document and are kept or dropped together.
    """
    return _find_near_duplicates(docs).where("kept").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to weight each source by the square root of its size. Upsampled rows keep their id.

    A null source forms its own group, and null text is weighted as an empty string. Rows that share
    an id are sampled the same number of times; rows with a null id use their text as the sampling key.
    """
    df = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    return mixing.mix_sources(df, mixing.plan_mix(docs)).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null text yields only the end token.

    ``copy`` indexes rows with a duplicate or null id, so (doc_id, copy, piece) is a unique key.
    """
    return jobs.add_copy_index(jobs.pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the chunk-to-sequence assignments.

    ``out_dir`` must be a new directory. Each stage's output is written there under the stage name
    (the cleaned corpus is ``near_dedup``), followed by the token ids under ``sequences``. If omitted,
    stage outputs go to the session's shared scratch directory and token ids are not written.
    """
    base_dir = out_dir or new_scratch_path(spark, "corpus")

    def materialize(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{base_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base_dir}/{name}")

    results, docs = {}, read_documents(spark, sf_dir)
    for name, stage in STAGES:
        results[name] = docs = materialize(name, stage(spark, docs, sf_dir))
    if out_dir:
        materialize(
            "sequences", jobs.materialize_sequences(docs, results["near_dedup"])
        )
    return docs


def _find_near_duplicates(docs: DataFrame) -> DataFrame:
    df = docs.select("doc_id", "text", struct("*").alias("document"))
    return minhash.find_near_duplicates(df, shingle_words=5, threshold=0.8)
