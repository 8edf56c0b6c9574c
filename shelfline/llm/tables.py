"""Readers for the tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, ``embeddings`` (vec_id, embedding) and ``benchmark``
(item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.files import FileSystem
from shelfline.sources.tables import table_path

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if its files are too small to split across all cores."""
    path = table_path(data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    total_bytes, num_files = FileSystem(spark, path).usage(path)
    docs = read_table(spark, data_dir, "documents")
    is_small = (
        num_files < num_cores and total_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    )
    return docs.repartition(num_cores, "doc_id") if is_small else docs
