"""Tables and queues with atomic writes.

Every write goes to a new numbered folder, and is committed once Spark creates its ``_SUCCESS``
marker there::

    <table>/00000001.replace.initial.5f0c2a91/
    <table>/00000002.append.batch-0.c41b77e0/

A table consists of its latest ``replace`` and all later appends. An interrupted write leaves a
folder without a marker, which readers ignore. Nothing is renamed or deleted, so this is as safe on
an object store as on HDFS. Concurrent writers to a table are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfline.sources.files import JSON_TIMESTAMP_FORMAT, FileSystem

_LABEL_PATTERN = r"[\w-]*"
_SUCCESS_MARKER_PATTERN = re.compile(
    rf"(.*/(\d+)\.(append|replace|rewrite)\.({_LABEL_PATTERN})\.\w+)/_SUCCESS"
)
_WRITE_OPTIONS = {"parquet": {}, "json": {"timestampFormat": JSON_TIMESTAMP_FORMAT}}


class Commit(NamedTuple):
    """A successfully completed write."""

    folder: str
    number: int
    mode: str
    label: str


class Table:
    """A file-based table with atomic ``append`` and ``replace``.

    A write's optional label acts as an idempotency key: writing with an already committed label
    is a no-op, so a restarted job or stream does not write duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.schema = None if schema is None else _as_struct_type(schema)
        self.file_format = file_format
        self._partition_by = list(partition_by)
        self._rows_per_file = rows_per_file
        self._files = FileSystem(spark, path)
        self._sizes: dict[Commit, int] = {}
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """List all commits, oldest first.

        Commit numbers are consecutive, so after the initial listing only the next one is probed.
        """
        commits = self._known or self._finished("*")
        while self._known and (
            new_commits := self._finished(f"{commits[-1].number + 1:08d}.*")
        ):
            commits = commits + new_commits
        self._known = commits
        return list(commits)

    def live_commits(self) -> list[Commit]:
        """List the commits that make up the current table. Earlier ones may be expired."""
        commits = self.commits()
        start = max(
            (i for i, c in enumerate(commits) if c.mode == "replace"), default=0
        )
        return commits[start:]

    def size_of(self, commit: Commit) -> int:
        """Return the size of a commit in bytes."""
        if commit not in self._sizes:
            self._sizes[commit], _ = self._files.usage(commit.folder)
        return self._sizes[commit]

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return bool(self.commits())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not change the result."""
        return self.read_commits(self.live_commits())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        if not commits and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = self.spark.read.format(self.file_format)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        folders = [commit.folder for commit in commits]
        if self._partition_by and folders:
            return self._conform(
                reduce(DataFrame.unionByName, map(reader.load, folders))
            )
        return reader.load(folders)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table."""
        self._write(df, "append", label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, "replace", label)

    def _finished(self, pattern: str) -> list[Commit]:
        matches = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            self._files.glob(f"{self.path}/{pattern}/_SUCCESS"),
        )
        return [Commit(m[1], int(m[2]), m[3], m[4]) for m in matches if m]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df if self.schema is None else df.select(*self.schema.names)

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-': {label!r}"
            )
        self.schema = self.schema or df.schema
        if label and any(commit.label == label for commit in self.commits()):
            return
        self._save(self._conform(df), self._next_folder(mode, label))

    def _next_folder(self, mode: str, label: str = "") -> str:
        commits = self.commits()
        commit_number = commits[-1].number + 1 if commits else 1
        return f"{self.path}/{commit_number:08d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"

    def _save(self, df: DataFrame, folder: str) -> None:
        self._writer(df).partitionBy(*self._partition_by).save(folder)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .options(**_WRITE_OPTIONS[self.file_format])
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .option("maxRecordsPerFile", self._rows_per_file)
        )


class MergeTable:
    """A merge-on-read table whose upsert cost scales with the change, not the table size.

    ``merge_fn`` reduces any mix of existing and new rows to the current rows, with the same
    columns. Changes are appended as deltas and merged on read. They are compacted into a new
    snapshot once there are ``min_pending`` of them and their total size reaches that of the last
    snapshot, so compaction writes at most twice the size of the changes overall.
    """

    def __init__(
        self,
        table: Table,
        merge_fn: Callable[[DataFrame], DataFrame],
        min_pending: int = 8,
    ):
        self.table = table
        self._combine = merge_fn
        self._min_pending = min_pending

    def start_from(self, df: DataFrame) -> None:
        """Seed a new table with already merged rows. This is a no-op if the table exists."""
        if not self.table.exists():
            self.upsert(df)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert a batch of rows, which must already be merged within the batch."""
        if self._is_worth_folding():
            self.table.replace(self._combine(self.table.read().unionByName(df)), label)
        else:
            self.table.append(df, label)

    def read(self) -> DataFrame:
        """Read the current rows, merging any pending deltas."""
        commits = self.table.live_commits()
        df = self.table.read_commits(commits)
        return self._combine(df) if len(commits) > 1 else df

    def _is_worth_folding(self) -> bool:
        commits = self.table.live_commits()
        if len(commits) <= self._min_pending:
            return False
        snapshot_size, *delta_sizes = map(self.table.size_of, commits)
        return sum(delta_sizes) >= snapshot_size


class KeyedTable(MergeTable):
    """A merge table in which an upsert replaces all earlier rows for the keys it contains.

    Each upsert must contain only a few rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        storage_schema = StructType(
            [*_as_struct_type(schema), StructField("_revision", IntegerType())]
        )
        super().__init__(Table(spark, path, storage_schema), self._latest_write)
        self._keys = list(keys)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        revision = max((commit.number for commit in self.table.commits()), default=0)
        super().upsert(df.withColumn("_revision", lit(revision)), label)

    def read(self) -> DataFrame:
        return super().read().drop("_revision")

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for only the keys in ``keys_df``."""
        distinct_keys_df = keys_df.select(*self._keys).distinct()
        matched_df = self.table.read().join(distinct_keys_df, self._keys, "left_semi")
        return self._latest_write(matched_df).drop("_revision")

    def _latest_write(self, df: DataFrame) -> DataFrame:
        latest_revision = F.max("_revision").over(Window.partitionBy(*self._keys))
        return (
            df.withColumn("_latest", latest_revision)
            .where("_revision = _latest")
            .drop("_latest")
        )


def _as_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
