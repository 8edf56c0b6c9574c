"""Streaming readers for input tables and the library's own queues and tables."""

import math
import time
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from shelfline.session import task_count
from shelfline.sources.files import JSON_TIMESTAMP_FORMAT, FileSystem
from shelfline.sources.store import Table
from shelfline.sources.tables import read_table, repartition_if_small, table_path
from shelfline.sources.workspace import Workspace
from shelfline.streaming.runner import Follow
from shelfline.tuning import BATCH_BYTES_PER_TASK

_MIN_ROWS_PER_CORE = 1_000
# By default Spark skips files a week older than the newest, which could drop a copied backlog.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_stream(
    workspace: Workspace,
    data_dir: str,
    name: str,
    batches: int,
    columns: Sequence[str] = (),
    follow: Follow | None = None,
) -> DataFrame:
    """Read an input table as a stream, optionally selecting only ``columns``.

    Existing data is read in about ``batches`` micro-batches, or more if they would be too large for
    the cluster. A directory is streamed in place, and files may be added between restarts. A single
    file cannot be streamed, so it is first split into files in the workspace and must not change
    afterwards.

    ``follow`` requires a directory. The total input size is then unknown, so each batch reads all
    new files up to a byte limit based on the cluster size.
    """
    spark = workspace.spark
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name).select(*columns or "*")
    reader = spark.readStream.schema(df.schema).options(**_NO_FILE_AGE_LIMIT_OPTIONS)
    if not FileSystem(spark, path).is_folder(path):
        if follow:
            raise ValueError(
                f"only a folder can gain files while it is followed: {path}"
            )
        staging_dir = f"{workspace.root}/inbox/{'-'.join([name, *columns])}"
        path = _split_into_batch_files(df, staging_dir, _validate_batch_count(batches))
    if follow:
        reader = reader.option("maxBytesPerTrigger", _max_batch_bytes(spark))
    else:
        reader = reader.option(
            "maxFilesPerTrigger", _files_per_batch(spark, [path], batches)
        )
    return reader.parquet(path).select(df.columns)


def read_stream_for_parsing(
    workspace: Workspace,
    data_dir: str,
    name: str,
    batches: int,
    follow: Follow | None = None,
) -> DataFrame:
    """:func:`read_stream` for parsing bodies or lines; repartitions small inputs unless polling."""
    stream = read_stream(workspace, data_dir, name, batches, follow=follow)
    return (
        stream if follow else repartition_if_small(stream, table_path(data_dir, name))
    )


def read_committed(table: Table, batches: int) -> DataFrame:
    """Stream the current contents of a stored queue or table in about ``batches`` micro-batches.

    Uses Spark's file source over committed writes only, so files from aborted or in-progress
    writes are neither read nor marked as processed. A restart picks up any new commits. An
    overwrite arrives as new rows, and old rows that were still unread are dropped.
    """
    spark = table.spark
    folders = [commit.folder for commit in table.live_commits()]
    folder_names = (
        ",".join(folder.rpartition("/")[2] for folder in folders) or "nothing"
    )
    return (
        spark.readStream.format(table.file_format)
        .schema(table.schema)
        .options(
            **_NO_FILE_AGE_LIMIT_OPTIONS,
            maxFilesPerTrigger=_files_per_batch(spark, folders, batches),
        )
        .load(f"{table.path}/{{{folder_names}}}")
    )


def follow_committed(
    table: Table, batches: int, follow: Follow | None
) -> Iterator[DataFrame]:
    """Yield a :func:`read_committed` stream and, with ``follow``, another when new commits appear.

    The caller must drain each stream, using the same checkpoint, before requesting the next.
    """
    commits, idle_since = None, time.monotonic()
    while True:
        if commits != (commits := table.commits()):
            yield read_committed(table, batches)
            idle_since = time.monotonic()
        elif follow is None or follow.has_waited_enough(time.monotonic() - idle_since):
            return
        else:
            time.sleep(follow.poll_seconds)


def _validate_batch_count(batches: int) -> int:
    if batches < 1:
        raise ValueError(f"there must be at least one batch: {batches}")
    return batches


def _max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_TASK.of(spark) * task_count(spark)


def _files_per_batch(spark: SparkSession, folders: Sequence[str], batches: int) -> int:
    usages = [FileSystem(spark, folder).usage(folder) for folder in folders]
    num_bytes, num_files = (sum(usage[i] for usage in usages) for i in range(2))
    return max(
        num_files
        // max(
            _validate_batch_count(batches),
            math.ceil(num_bytes / _max_batch_bytes(spark)),
        ),
        1,
    )


def _split_into_batch_files(table: DataFrame, folder: str, batches: int) -> str:
    """Stage a table as one file per batch, or one per batch and core if it has enough rows.

    On restart, compares the table's checksum with the staged copy and raises if it has changed.
    """
    spark = table.sparkSession
    row_count = table.count()
    rows_per_batch = math.ceil(row_count / batches)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = (
        rows_per_core if rows_per_core >= _MIN_ROWS_PER_CORE else rows_per_batch
    )
    staging_table = Table(spark, folder, table.schema, rows_per_file=rows_per_file)
    if not staging_table.exists():
        staging_table.replace(table)
    elif _compute_checksum(staging_table.read()) != _compute_checksum(table):
        raise ValueError(
            "the file has changed since it was first streamed; use a folder of files"
        )
    return staging_table.commits()[0].folder


def _compute_checksum(rows: DataFrame) -> Row:
    row_hash = xxhash64(
        to_json(struct("*"), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    )
    return rows.agg(count("*"), F.sum(row_hash.cast("decimal(20)"))).first()
