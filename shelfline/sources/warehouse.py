"""The product table, partitioned by run and optionally registered in the catalog."""

import hashlib
import uuid
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from shelfline.operators.joins import Lookup
from shelfline.operators.records import conform_to_product_schema
from shelfline.schemas import PRODUCT_FIELDS, PRODUCT_SCHEMA
from shelfline.session import MAX_FILE_WRITERS_KEY, with_settings
from shelfline.sources.catalog import CatalogEntry
from shelfline.sources.compaction import compact
from shelfline.sources.files import FileSystem
from shelfline.sources.run_table import RunPartitionedTable, collect_distinct_runs
from shelfline.sources.store import Commit
from shelfline.sources.workspace import Workspace

# Loads assign row ids from this value upward. Lower ids are reserved for the table's seed rows.
FIRST_LOADED_ID = 1 << 62

# Row lineage: a line in a feed file, or a position in a captured response.
_LINEAGE_TYPES = {
    "file_path": "string",
    "line_no": "bigint",
    "capture_id": "bigint",
    "pos": "int",
    "variant_pos": "int",
}
_LINEAGE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _LINEAGE_TYPES.items())
_SCHEMA = f"row_id bigint, run_ts timestamp, {_LINEAGE_SCHEMA}, {PRODUCT_SCHEMA}"
_NAMED_TABLE_COLUMNS = ["row_id", "run_ts", "file_path", *PRODUCT_FIELDS]
# row_id is the last sort key so that even rows with the same url can be split across files.
_COMPACTION_SORT_KEYS = ["url", "row_id"]
# In the initial load, each task keeps one writer open per run to avoid sorting all decoded rows.
# Small row groups cap those writers at 128 MB in total. At the 16th run, Spark sorts the rest.
_UNSORTED_WRITE_OPTIONS = {
    MAX_FILE_WRITERS_KEY: "16",
    "parquet.block.size": str(8 << 20),
}
_INITIAL_LOAD_LABEL = "initial"
_LAST_ID_METADATA_KEY = "last_row_id"


class Warehouse:
    """A workspace's product table, accessed on behalf of one ``loader``.

    Several jobs may load into one table. Every commit records its loader and every row keeps its
    lineage, so the table also serves as each loader's load history.

    If ``name`` is given, each write is published to the catalog as soon as it commits. ``buckets``
    makes a new table bucketed by url; an existing table keeps its layout.
    """

    def __init__(
        self,
        workspace: Workspace,
        loader: str = "load",
        name: str | None = None,
        buckets: int | None = None,
    ):
        path = workspace.table("products").path
        self.table = RunPartitionedTable(workspace.spark, path, _SCHEMA, buckets)
        self._files = FileSystem(workspace.spark, path)
        self._signature = f"{loader}--"
        self._is_named = name is not None
        self._entry = CatalogEntry(
            self.table, name or default_table_name(workspace), _NAMED_TABLE_COLUMNS
        )
        # Fail fast on a table name conflict, before anything is loaded.
        self._publish()

    def start_from(self, products: DataFrame) -> None:
        """Seed the table with existing products. This is a no-op if it is already seeded.

        Row ids are preserved. If any of them collides with an id assigned by an earlier load,
        this raises ``ValueError`` and writes nothing.
        """
        commits = self.table.commits()
        if any(commit.label == _INITIAL_LOAD_LABEL for commit in commits):
            return
        has_id_conflict = col("row_id").between(FIRST_LOADED_ID, self._last_row_id())
        if commits and not products.where(has_id_conflict).isEmpty():
            raise ValueError(
                "the products have row ids that loads into this table have used"
            )
        if not self.table.buckets:
            products = with_settings(products, _UNSORTED_WRITE_OPTIONS)
        self._append(products, _INITIAL_LOAD_LABEL)

    def load(
        self, records: DataFrame, once_per: Sequence[str] = (), label: str = ""
    ) -> None:
        """Atomically append records, assigning ``row_id`` values above all existing ones.

        If ``once_per`` is given, records are deduplicated against this loader's rows by run and
        those columns, so a rerun after a failure, or with more input, adds only the missing
        records. This scans the records twice, and only the matching run partitions of the table.
        """
        if once_per and self._own_commits():
            dedup_key = struct(*dict.fromkeys(["run_ts", *once_per])).alias("_origin")
            loaded_keys_df = (
                self.loaded(collect_distinct_runs(records))
                .select(dedup_key)
                .distinct()
                .hint("rebalance")
            )
            records = records.select("*", dedup_key).join(
                loaded_keys_df, "_origin", "left_anti"
            )
        self._append(
            self._numbered(records), self._signature + (label or uuid.uuid4().hex)
        )

    def exchange(self, files: Lookup, records: DataFrame, label: str) -> None:
        """Atomically delete the rows this loader loaded from ``files`` and insert ``records``.

        The lookup holds each file's ``file_path`` and ``run_ts``. Only the affected runs are
        rewritten, and retained rows keep their ids.
        """
        runs = collect_distinct_runs(files.table) | collect_distinct_runs(records)
        filter_fn = partial(files.join, how="left_anti")
        new_df = _to_storage_schema(self._numbered(records))
        self.table.exchange(
            self._own_commits(), runs, filter_fn, new_df, self._signature + label
        )
        self._finish_write()

    def compact(self, target_file_bytes: int) -> None:
        """Compact runs that have too many small files, without changing any row or ``row_id``.

        Rows remain attributed to their loaders, so later loads are unaffected.
        """
        compact(self.table, target_file_bytes, _COMPACTION_SORT_KEYS)
        self._finish_write()

    def read(self) -> DataFrame:
        """Read all rows, with a schema accepted by every operator that takes ``products``.

        A bucketed table uses a bucketed scan, so grouping by url needs no shuffle. If a hot url
        has skewed a bucket, this falls back to a regular scan with evenly sized splits.
        """
        if self.table.buckets and not self._entry.has_hot_bucket():
            return self._entry.read().select(*_NAMED_TABLE_COLUMNS)
        return self.table.read().select(*_NAMED_TABLE_COLUMNS)

    def loaded(self, runs: Collection[int | None] | None = None) -> DataFrame:
        """Read this loader's rows with their lineage columns, optionally limited to ``runs``."""
        if runs is None:
            return self.table.read_commits(self._own_commits())
        return self.table.read_runs(self._own_commits(), runs)

    def labels(self) -> set[str]:
        """Return the labels of this loader's committed loads."""
        return {
            commit.label.removeprefix(self._signature) for commit in self._own_commits()
        }

    def _own_commits(self) -> list[Commit]:
        return [c for c in self.table.commits() if c.label.startswith(self._signature)]

    def _numbered(self, records: DataFrame) -> DataFrame:
        first_id = self._last_row_id() + 1
        return records.withColumn("row_id", monotonically_increasing_id() + first_id)

    def _append(self, df: DataFrame, label: str) -> None:
        self.table.append(_to_storage_schema(df), label)
        self._finish_write()

    def _finish_write(self) -> None:
        self._last_row_id()
        self._publish()

    def _publish(self) -> None:
        if self._is_named:
            self._entry.publish()

    def _last_row_id(self) -> int:
        """Return the row id high-water mark, saving it as commit metadata to avoid later scans."""
        max_id, commits_to_scan = FIRST_LOADED_ID - 1, []
        for commit in reversed(self.table.commits()):
            if (
                recorded_id := self._files.read_note(
                    commit.folder, _LAST_ID_METADATA_KEY
                )
            ) is not None:
                max_id = recorded_id
                break
            commits_to_scan.append(commit)
        if commits_to_scan:
            max_id = max(
                max_id,
                self.table.read_commits(commits_to_scan).agg(F.max("row_id")).first()[0]
                or 0,
            )
            self._files.write_note(
                commits_to_scan[0].folder, _LAST_ID_METADATA_KEY, max_id
            )
        return max_id


def default_table_name(workspace: Workspace) -> str:
    """Return a product table name unique to the workspace, based on a hash of its root path."""
    root = FileSystem(workspace.spark, workspace.root).qualified(workspace.root)
    return f"products_{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def _to_storage_schema(df: DataFrame) -> DataFrame:
    existing_columns = set(df.columns)
    lineage_exprs = [
        name if name in existing_columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _LINEAGE_TYPES.items()
    ]
    return conform_to_product_schema(df, "row_id", "run_ts", *lineage_exprs)
