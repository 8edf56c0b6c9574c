"""Discover feed files that have not been loaded yet, without opening them.

A source lists the available files and a ledger tracks the loaded ones. The two are compared before
any data is read, so the cost of a load scales with the new files rather than the full history.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    lit,
    regexp_replace,
    replace,
    substr,
    xxhash64,
)

from shelfline.functions.stamps import run_of_path, run_stamp
from shelfline.operators.joins import Lookup
from shelfline.sources.feeds import Feed, extract_edition_id, is_published
from shelfline.sources.files import (
    FileSystem,
    decode_folder_name,
    escape_glob,
    source_file_path,
    encode_folder_name,
)
from shelfline.sources.run_table import run_partition_value, collect_distinct_runs
from shelfline.sources.scratch import new_scratch_path, stage_as_parquet
from shelfline.sources.warehouse import Warehouse
from shelfline.sources.workspace import Workspace
from shelfline.tuning import FILES_PER_LOAD

LEDGER_SCHEMA = "file_path string, run_ts timestamp, lines bigint, version bigint"


class FeedSource(Protocol):
    def files(self) -> DataFrame:
        """List each ``file_path``, with a ``version`` if changes are detectable. Reads no lines."""

    def lines(self, file_paths: Sequence[str]) -> DataFrame:
        """Read only the given files, as rows of ``file_path`` and raw ``line``."""


class FeedFolder:
    """Feed source that lists ``root``/feeds recursively, with paths relative to ``root``.

    Excludes empty files and files from unpublished or superseded editions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    def files(self) -> DataFrame:
        """List published files, versioned by a hash of their size and modification time."""
        listing = self._listing()
        return listing.where(
            is_published(self._spark, "file_path", self._feeds_in(listing))
        )

    def replaced_editions(self) -> set[str]:
        """Return the ids of superseded editions. A missing file does not count as superseded."""
        feeds = (
            Feed(self._spark, folder) for folder in self._feeds_in(self._listing())
        )
        return {edition for feed in feeds for edition in feed.replaced_editions()}

    def lines(self, file_paths: Sequence[str]) -> DataFrame:
        paths = [escape_glob(f"{self._root}/{path}") for path in file_paths]
        lines = self._spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        return lines.select(self._file_path(), col("value").alias("line"))

    def _listing(self) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        version = xxhash64("length", "modificationTime").alias("version")
        return reader.load(escape_glob(f"{self._root}/feeds")).select(
            self._file_path(), version
        )

    def _feeds_in(self, listing: DataFrame) -> list[str]:
        edition_files = listing.where(extract_edition_id("file_path") != "")
        folders = edition_files.select(
            regexp_replace("file_path", "/[^/]*$", "")
        ).distinct()
        return [f"{self._root}/{folder}" for (folder,) in folders.collect()]

    def _file_path(self) -> Column:
        path = regexp_replace(source_file_path(), "^[^/]*:(//[^/]*)?", "")
        prefix = (
            FileSystem(self._spark, self._root).absolute(self._root).rstrip("/") + "/"
        )
        return substr(path, lit(len(prefix) + 1)).alias("file_path")


class FeedLineSource:
    """Feed source backed by a table of lines. Requested files are staged as text files."""

    def __init__(self, feed_lines: DataFrame):
        self._spark = feed_lines.sparkSession
        self._lines = feed_lines

    def files(self) -> DataFrame:
        return self._lines.selectExpr("file_path", "bigint(NULL) AS version").distinct()

    def lines(self, file_paths: Sequence[str]) -> DataFrame:
        """Stage and read each file as a folder of parts, so large files are written in parallel."""
        in_range = col("file_path").between(min(file_paths), max(file_paths))
        requested = broadcast(
            create_file_versions_df(self._spark, dict.fromkeys(file_paths))
        )
        # JSON treats both CR and LF as whitespace, but only LF is the line separator here.
        single_line = replace("line", lit("\n"), lit("\r"))
        lines = (
            self._lines.where(in_range)
            .join(requested, "file_path", "left_semi")
            .select(
                encode_folder_name("file_path").alias("file"),
                single_line.alias("value"),
            )
        )
        folder = new_scratch_path(self._spark, "feed-files")
        # Rebalance by file first; otherwise every task would write a small part of each file.
        lines.hint("rebalance", "file").write.partitionBy("file").text(
            folder, lineSep="\n"
        )
        staged = self._spark.read.schema("value string, file string").text(
            folder, lineSep="\n"
        )
        return staged.select(decode_folder_name("file"), "value").toDF(
            "file_path", "line"
        )


class FeedLoadLedger:
    """Tracks the files loaded into a warehouse, with each file's run and line count.

    An entry is written just before its rows, under the same label, and is visible only once they
    are committed. This keeps the ledger and the product table consistent if a job is interrupted.
    """

    def __init__(self, workspace: Workspace, warehouse: Warehouse):
        self._entries = workspace.table("feed_ledger", LEDGER_SCHEMA)
        self._warehouse = warehouse

    def read(self) -> DataFrame:
        """Return one row per loaded file, without scanning the product table."""
        labels = self._warehouse.labels()
        commits = [
            commit for commit in self._entries.commits() if commit.label in labels
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.mode == "replace"),
            default=0,
        )
        return self._entries.read_commits(commits[start:])

    def load(self, files: DataFrame, records: DataFrame) -> None:
        """Atomically append ``records`` to the warehouse and add their ``files`` to the ledger."""
        label = uuid.uuid4().hex
        self._entries.append(self._as_entries(files), label)
        self._warehouse.load(records, label=label)

    def waiting(
        self, source: FeedSource, split_by_run: bool = False
    ) -> Iterator[dict[str, int | None]]:
        """Yield the source's pending files as ``{path: version}`` batches of bounded size.

        Older runs come first. With ``split_by_run``, each batch contains files from a single run.
        """
        limit = FILES_PER_LOAD.of(self._entries.spark)
        run = coalesce(run_stamp(run_of_path("file_path")), lit(""))
        pending = self._unloaded(source.files()).withColumn("run", run)
        for page in _pages(
            pending.withColumn("turn", concat_ws("/", "run", "file_path")), limit
        ):
            for _, files in groupby(page, key=lambda file: split_by_run and file.run):
                yield {file.file_path: file.version for file in files}

    def _unloaded(self, files: DataFrame) -> DataFrame:
        return files.join(self.read(), "file_path", "left_anti")

    def _as_entries(self, files: DataFrame) -> DataFrame:
        with_runs = files.withColumn("run_ts", run_of_path("file_path"))
        return with_runs.select(self._entries.schema.names)


class ResyncLoadLedger(FeedLoadLedger):
    """A load ledger that also deletes the rows of outdated files from the warehouse.

    A modified file becomes pending again, and its old rows are deleted in the commit that adds the
    new ones. Rows from a superseded edition are deleted in the next write to their run. Such a write
    overwrites the whole ledger and, like any entry, is visible only once the rows are committed.
    """

    def __init__(
        self, workspace: Workspace, warehouse: Warehouse, replaced_editions: set[str]
    ):
        super().__init__(workspace, warehouse)
        self._is_replaced = extract_edition_id("file_path").isin(
            sorted(replaced_editions)
        )

    def load(self, files: DataFrame, records: DataFrame) -> None:
        entries = self._as_entries(files)
        loaded = self.read()
        replaced = loaded.where(
            self._is_replaced
            & run_partition_value().isin(list(collect_distinct_runs(entries)))
        )
        changed = loaded.join(files, "file_path", "left_semi")
        outdated = Lookup(replaced.unionByName(changed), ["file_path"], "lines")
        if outdated.is_empty:
            super().load(files, records)
        else:
            self._exchange(outdated, entries, records)

    def withdraw_replaced(self) -> None:
        """Delete superseded editions that are still loaded alongside their replacements."""
        outdated = Lookup(self.read().where(self._is_replaced), ["file_path"], "lines")
        if not outdated.is_empty:
            self._exchange(
                outdated, self.read().limit(0), self._warehouse.loaded(runs=())
            )

    def _exchange(
        self, outdated: Lookup, entries: DataFrame, records: DataFrame
    ) -> None:
        label = uuid.uuid4().hex
        self._entries.replace(
            outdated.join(self.read(), "left_anti").unionByName(entries), label
        )
        self._warehouse.exchange(outdated, records, label)

    def _unloaded(self, files: DataFrame) -> DataFrame:
        loaded = self.read().selectExpr(
            "file_path AS loaded_path", "version AS loaded_version"
        )
        is_unchanged = expr(
            "file_path = loaded_path AND ifnull(version = loaded_version, true)"
        )
        return files.join(loaded, is_unchanged, "left_anti")


def create_file_versions_df(
    spark: SparkSession, versions: Mapping[str, int | None]
) -> DataFrame:
    """Build rows of paths and versions. Unlike ``createDataFrame``, needs no Python workers."""
    mapping = from_json(lit(json.dumps(versions)), "map<string, bigint>")
    return spark.range(1, numPartitions=1).select(
        explode(mapping).alias("file_path", "version")
    )


def _pages(df: DataFrame, page_size: int) -> Iterator[list[Row]]:
    """Yield rows using keyset pagination on ``turn``, staging them if the first page is full."""
    page = df.orderBy("turn").limit(page_size).collect()
    if len(page) == page_size:
        df = stage_as_parquet(df)
    while len(page) == page_size:
        yield page
        page = (
            df.where(col("turn") > page[-1].turn)
            .orderBy("turn")
            .limit(page_size)
            .collect()
        )
    yield page
