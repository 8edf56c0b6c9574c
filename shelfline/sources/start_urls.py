"""Readers for start URL lists: CSV files with a header and one URL per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from shelfline.functions.text import strip_whitespace
from shelfline.session import task_count
from shelfline.sources.files import (
    decode_folder_name,
    source_file_path,
    encode_folder_name,
)

# The whole line is the URL, including commas and quotes, so use a delimiter that no URL contains.
_CSV_OPTIONS = {
    "header": True,
    "sep": "\x1f",
    "quote": "",
    "escape": "",
    "lineSep": "\n",
}
_PART_BITS = 18


def read_start_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``url`` from CSV files, with its ``file_path`` and the sort key ``place``."""
    lines = spark.read.options(**_CSV_OPTIONS).csv(path, "url string")
    return _select_urls(lines, source_file_path(), lit(0))


def parse_start_url_lines(start_url_lines: DataFrame) -> DataFrame:
    """Parse URLs like :func:`read_start_urls`, but from a DataFrame of file lines."""
    return (
        start_url_lines.where("line_no != 1")
        .select(
            strip_whitespace("line").alias("url"),
            "file_path",
            col("line_no").alias("place"),
        )
        .where("url != ''")
    )


def stage_start_urls(start_url_lines: DataFrame, staging_dir: str) -> DataFrame:
    """Write a DataFrame of lines as CSV files, and read them back like :func:`read_start_urls`.

    Large files are split into numbered parts, each with a header, to parallelize the write.
    """
    urls = parse_start_url_lines(start_url_lines).select(
        encode_folder_name("file_path").alias("file"),
        shiftright("place", _PART_BITS).alias("part"),
        "place",
        "url",
    )
    headers = urls.selectExpr(
        "file", "part", "NULL AS place", "'url' AS url"
    ).distinct()
    (
        headers.unionByName(urls)
        .repartition(task_count(urls.sparkSession), "file", "part")
        .sortWithinPartitions("file", "part", "place")
        .drop("place")
        .write.partitionBy("file", "part")
        .text(staging_dir, lineSep="\n")
    )
    reader = start_url_lines.sparkSession.read.options(**_CSV_OPTIONS)
    lines = reader.csv(staging_dir, "url string, file string, part bigint")
    return _select_urls(lines, decode_folder_name("file"), col("part"))


def _select_urls(lines: DataFrame, file_path: Column, part: Column) -> DataFrame:
    # A task reads each file block sequentially, so increasing ids preserve line order.
    sort_key = struct(part, "_metadata.file_block_start", monotonically_increasing_id())
    return lines.select(
        strip_whitespace("url").alias("url"),
        file_path.alias("file_path"),
        sort_key.alias("place"),
    ).where("url != ''")
