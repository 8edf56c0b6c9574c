"""A table of crawl rows, partitioned by run and optionally bucketed by url.

Each commit has one partition per run, keyed by the run's start time in epoch microseconds::

    <table>/00000002.append.monday.c41b77e0/run=1740277807000000/

Reading selected runs therefore prunes all other partitions. In a bucketed table, every commit also
hashes its rows by url into the same number of buckets. This costs one shuffle at write time and
avoids a shuffle in every later aggregation by url.

A ``rewrite`` is a commit that contains all rows of selected runs and supersedes their earlier
partitions. Each row records its original commit number, so those partitions are never needed again.
Marker files under ``_rewritten`` list the runs, since a run left with no rows gets no partition.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, regexp_extract, unix_micros
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfline.sources.store import Commit, Table

BUCKET_KEY = "url"

_BUCKETS_METADATA_KEY = "buckets"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_NULL_RUN_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REWRITE = "rewrite"
_FIRST_WRITE = "first_write"
_COMMIT_AND_RUN_PATTERN = r"/(\d+)\.[^/]*/run=([^/]*)/[^/]*$"


class RunPartition(NamedTuple):
    """The location of one run's partition within a commit."""

    commit: Commit
    run: int | None
    path: str


def run_partition_value() -> Column:
    """Return ``run_ts`` in epoch microseconds, independent of the session time zone."""
    return unix_micros("run_ts")


def collect_distinct_runs(df: DataFrame) -> set[int | None]:
    """Collect each distinct :func:`run_partition_value`: one per crawl, regardless of its size."""
    return {run for (run,) in df.select(run_partition_value()).distinct().collect()}


class RunPartitionedTable(Table):
    """A Parquet :class:`Table` partitioned by ``run_ts``. Nulls get their own partition.

    ``buckets`` is fixed by the first write. Later writers may omit it but cannot change it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, buckets: int | None = None
    ):
        super().__init__(spark, path, schema)
        if buckets is not None and buckets < 1:
            raise ValueError(f"there must be at least one bucket: {buckets}")
        stored_buckets = self._files.read_note(path, _BUCKETS_METADATA_KEY)
        if buckets and buckets != stored_buckets and (stored_buckets or self.exists()):
            raise ValueError(
                f"{path} is stored in {stored_buckets or 'no'} buckets, not in {buckets}"
            )
        self.buckets = buckets or stored_buckets
        self._listed: dict[str, dict[int | None, str]] = {}

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        if self.last_rewrite():
            return self.read_runs(commits, None)
        return self._read_folders([commit.folder for commit in commits])

    def read_runs(
        self, commits: Sequence[Commit], runs: Collection[int | None] | None
    ) -> DataFrame:
        """Read the rows ``commits`` wrote to ``runs`` (all if ``None``), even after a rewrite."""
        commit_numbers = {commit.number for commit in commits}
        partitions = [
            p for p in self.live_folders(commits) if runs is None or p.run in runs
        ]
        is_subset = len(commit_numbers) < len(self.commits())
        rewritten_paths = [
            p.path for p in partitions if is_subset and p.commit.mode == _REWRITE
        ]
        unfiltered_df = self._read_folders(
            [p.path for p in partitions if p.path not in rewritten_paths]
        )
        if not rewritten_paths:
            return unfiltered_df
        rewritten_df = self._read_traced(rewritten_paths).where(
            col(_FIRST_WRITE).isin(commit_numbers)
        )
        return unfiltered_df.union(rewritten_df.drop(_FIRST_WRITE))

    def run_folders(self, commit: Commit) -> list[RunPartition]:
        """List the run partitions in a commit."""
        return [
            RunPartition(commit, *item)
            for item in self._runs_under(commit.folder).items()
        ]

    def live_folders(
        self, commits: Sequence[Commit] | None = None
    ) -> list[RunPartition]:
        """List the active partitions of the table, or only those holding rows from ``commits``."""
        selected_commits = set(self.live_commits() if commits is None else commits)
        partitions_by_run: dict[int | None, list[RunPartition]] = {}
        seen_selected_commit = False
        for commit in self.commits():
            seen_selected_commit |= commit in selected_commits
            supersedes_earlier = seen_selected_commit and commit.mode == _REWRITE
            if supersedes_earlier:
                partitions_by_run |= {
                    run: [] for run in self._runs_under(self._scope_of(commit.folder))
                }
            if supersedes_earlier or commit in selected_commits:
                for partition in self.run_folders(commit):
                    partitions_by_run.setdefault(partition.run, []).append(partition)
        return [
            partition
            for partitions in partitions_by_run.values()
            for partition in partitions
        ]

    def live_files(self) -> DataFrame:
        """List active files (``path``, ``length``, ``write``, ``run``) without opening them."""
        paths = [partition.path for partition in self.live_folders()]
        files = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        commit_number, run = (
            regexp_extract("path", _COMMIT_AND_RUN_PATTERN, n).try_cast("long")
            for n in (1, 2)
        )
        return files.select(
            "path", "length", commit_number.alias("write"), run.alias("run")
        )

    def rewrites(self) -> list[Commit]:
        """List the rewrite commits, oldest first. Those made by :meth:`exchange` have a label."""
        return [commit for commit in self.commits() if commit.mode == _REWRITE]

    def last_rewrite(self) -> int:
        """Return the commit number of the latest rewrite, or 0 if there is none."""
        return max((commit.number for commit in self.rewrites()), default=0)

    def rewrite(
        self,
        runs: Collection[int | None],
        layout_fn: Callable[[DataFrame], Iterable[DataFrame]],
    ) -> None:
        """Atomically rewrite ``runs``. ``layout_fn`` may redistribute rows but not modify them.

        It returns batches, which are written sequentially and committed only once all succeed.
        A bucketed table ignores ``layout_fn`` and uses its bucket layout.
        """
        df = self._traced_runs(runs).withColumn("run", run_partition_value())
        folder = self._begin_rewrite(runs)
        if self.buckets:
            self._save(df, folder)
            return
        for batch_df in layout_fn(df):
            self._writer(batch_df).options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                "run"
            ).save(folder, mode="append")
        self._files.touch(f"{folder}/_SUCCESS")

    def exchange(
        self,
        commits: Sequence[Commit],
        runs: Collection[int | None],
        filter_fn: Callable[[DataFrame], DataFrame],
        new_df: DataFrame,
        label: str,
    ) -> None:
        """Atomically filter the rows that ``commits`` wrote to ``runs`` and insert ``new_df``.

        ``filter_fn`` returns the rows to retain. ``runs`` must include every run in ``new_df``.
        Rows from all other commits are preserved.
        """
        existing_df = self._traced_runs(runs)
        in_commits = col(_FIRST_WRITE).isin([commit.number for commit in commits])
        new_df = self._conform(new_df).withColumn(
            _FIRST_WRITE, lit(self.commits()[-1].number + 1)
        )
        merged_df = (
            existing_df.where(~in_commits)
            .unionByName(filter_fn(existing_df.where(in_commits)))
            .unionByName(new_df)
        )
        self._save(merged_df, self._begin_rewrite(runs, label))

    def _begin_rewrite(self, runs: Collection[int | None], label: str = "") -> str:
        """Write a marker for each run in the next rewrite, and return its commit folder."""
        folder = self._next_folder(_REWRITE, label)
        for run in runs:
            self._files.touch(
                f"{self._scope_of(folder)}/run={_NULL_RUN_PARTITION if run is None else run}"
            )
        return folder

    def _scope_of(self, folder: str) -> str:
        return f"{self.path}/_rewritten/{folder.rpartition('/')[2]}"

    def _runs_under(self, folder: str) -> dict[int | None, str]:
        """Map each run to its path in a folder of a completed commit. The listing is cached."""
        if folder not in self._listed:
            paths_by_run = {
                path.rpartition("=")[2]: path
                for path in self._files.glob(f"{folder}/run=*")
            }
            self._listed[folder] = {
                None if run == _NULL_RUN_PARTITION else int(run): path
                for run, path in paths_by_run.items()
            }
        return self._listed[folder]

    def _traced_runs(self, runs: Collection[int | None]) -> DataFrame:
        """Read all rows of ``runs``, each with the number of the commit that first wrote it."""
        df = self._read_traced([p.path for p in self.live_folders() if p.run in runs])
        file_commit_number = regexp_extract(
            "_metadata.file_path", _COMMIT_AND_RUN_PATTERN, 1
        ).cast("int")
        return df.withColumn(_FIRST_WRITE, coalesce(_FIRST_WRITE, file_commit_number))

    def _read_folders(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _read_traced(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_FIRST_WRITE, IntegerType())])
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        if "run" not in df.columns:
            df = df.withColumn("run", run_partition_value())
        if not self.buckets:
            self._writer(df).partitionBy("run").save(folder)
            return
        self._files.write_note(self.path, _BUCKETS_METADATA_KEY, self.buckets)
        # Rebalancing yields one file per bucket and run, or several if a hot url skews the bucket.
        bucket = pmod(F.hash(BUCKET_KEY), lit(self.buckets))
        rebalanced_df = (
            df.withColumn("bucket", bucket)
            .hint("rebalance", "run", "bucket")
            .drop("bucket")
        )
        writer = (
            self._writer(rebalanced_df)
            .partitionBy("run")
            .bucketBy(self.buckets, BUCKET_KEY)
        )
        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        temp_table = f"shelfline_write_{uuid.uuid4().hex}"
        try:
            writer.sortBy(BUCKET_KEY).saveAsTable(temp_table, path=folder)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
