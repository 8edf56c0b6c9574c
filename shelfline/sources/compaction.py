"""Compact the small files that loads and streams leave in a :class:`RunPartitionedTable`.

Runs are selected from the file listing alone. A run is rewritten once it has at least twice as many
files as its size requires. A late-arriving file therefore never triggers a rewrite of a large run,
and an already compacted table costs only one listing.

Rewritten rows are range-partitioned and sorted within each file. Files then cover disjoint key
ranges, so a filter on the leading sort column can skip files using Parquet footer statistics.

Decoded rows are many times larger than they are on disk. If a range is too large for one task, it
is split into slices that are sorted and staged separately, then concatenated in order.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    spark_partition_id,
)

from shelfline.operators.joins import estimate_row_bytes
from shelfline.session import MAX_FILE_WRITERS_KEY, with_settings
from shelfline.sources.run_table import RunPartitionedTable
from shelfline.sources.scratch import stage_as_parquet
from shelfline.tuning import IntSetting

# Runs are rewritten in batches up to this size, bounding the shuffle and the work lost on failure.
REWRITE_BYTES = IntSetting("spark.shelfline.compaction.rewriteBytes", 1 << 40)
# Approximate limit on the bytes sorted per task, measured on the decoded rows.
SORT_BYTES = IntSetting("spark.shelfline.compaction.sortBytes", 256 << 20)

_EXCESS_FILES_FACTOR = 2
# Each slice adds a scan to the query plan, so limit the output files per core in a single write.
_FILES_PER_CORE = 2
# A slice is read back in sort order only if it was written, in that order, to a single file.
_UNSPLIT_WRITE_SETTINGS = {
    MAX_FILE_WRITERS_KEY: "0",
    "spark.sql.files.maxRecordsPerFile": "0",
}
# Without these, Spark re-sorts each file's rows by run and assigns all files to one task.
_UNSORTED_COPY_SETTINGS = {
    MAX_FILE_WRITERS_KEY: "2",
    "spark.sql.unionOutputPartitioning": "false",
}


def describe_run_layout(table: RunPartitionedTable) -> DataFrame:
    """Return the number of ``writes``, ``files`` and ``bytes`` for each ``run``.

    ``is_compacted`` is true if the run was compacted and has not changed since.
    """
    compactions = [commit.number for commit in table.rewrites() if not commit.label]
    return (
        table.live_files()
        .groupBy("run")
        .agg(
            count_distinct("write").alias("writes"),
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            bool_and(col("write").isin(compactions)).alias("is_compacted"),
        )
    )


def compact(table: RunPartitionedTable, file_bytes: int, order: Sequence[str]) -> None:
    """Rewrite fragmented runs into files of about ``file_bytes`` without reading other runs.

    A bucketed table keeps its own sort order and needs one file per bucket. After an interruption,
    the same call resumes with the remaining runs.
    """
    if file_bytes < 1:
        raise ValueError(f"a file must be allowed a byte: {file_bytes}")
    min_files = greatest(ceil(col("bytes") / file_bytes), lit(table.buckets or 1))
    is_fragmented = ~col("is_compacted") & (
        col("files") >= _EXCESS_FILES_FACTOR * min_files
    )
    # Safe to collect: there is one row per crawl run, regardless of its size.
    fragmented = (
        describe_run_layout(table).where(is_fragmented).select("run", "bytes").collect()
    )
    for run_sizes in _batch_runs_by_size(fragmented, REWRITE_BYTES.of(table.spark)):
        num_files = -(-sum(run_sizes.values()) // file_bytes)
        table.rewrite(
            run_sizes.keys(), partial(_range_partition, files=num_files, order=order)
        )


def _range_partition(
    rows: DataFrame, files: int, order: Sequence[str]
) -> Iterable[DataFrame]:
    """Range-partition the rows into ``files`` ranges, sorted by run and ``order``."""
    total_bytes = rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0
    slices_per_file = -(-total_bytes // (files * SORT_BYTES.of(rows.sparkSession)))
    if slices_per_file <= 1:
        return [
            rows.repartitionByRange(files, "run", *order).sortWithinPartitions(
                "run", *order
            )
        ]
    sliced = (
        with_settings(rows, _UNSPLIT_WRITE_SETTINGS)
        .repartitionByRange(files * slices_per_file, "run", *order)
        .withColumn("slice", spark_partition_id())
        .sortWithinPartitions("run", "slice", *order)
    )
    return _concatenate_slices(
        stage_as_parquet(sliced, "run", "slice"), slices_per_file
    )


def _concatenate_slices(staged: DataFrame, slices_per_file: int) -> Iterator[DataFrame]:
    """Yield batches whose tasks each read one output file's slices in order, without buffering."""
    staged = with_settings(staged, _UNSORTED_COPY_SETTINGS)
    slices = staged.select("run", "slice").distinct().orderBy("run", "slice").collect()
    groups = [
        list(g)
        for _, g in groupby(slices, lambda s: (s.run, s.slice // slices_per_file))
    ]

    def read_slices(group: Sequence[Row]) -> DataFrame:
        filters = (
            col("run").eqNullSafe(run) & (col("slice") == index) for run, index in group
        )
        return (
            reduce(DataFrame.union, map(staged.where, filters))
            .drop("slice")
            .coalesce(1)
        )

    batch_size = _FILES_PER_CORE * staged.sparkSession.sparkContext.defaultParallelism
    for start in range(0, len(groups), batch_size):
        yield reduce(
            DataFrame.union, map(read_slices, groups[start : start + batch_size])
        )


def _batch_runs_by_size(
    runs: Iterable[Row], max_bytes: int
) -> Iterator[dict[int | None, int]]:
    """Yield ``{run: size}`` batches of up to ``max_bytes``; an oversized run gets its own batch."""
    batch: dict[int | None, int] = {}
    for run, size in runs:
        if batch and sum(batch.values()) + size > max_bytes:
            yield batch
            batch = {}
        batch[run] = size
    if batch:
        yield batch
