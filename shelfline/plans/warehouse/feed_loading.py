"""Incrementally load feed files into the product table.

Each file is loaded in full, exactly once, and is not read again. These jobs share one loader and
ledger, so any of them can resume from another in the same output directory. Files are read from
``feed_root``/feeds if given, otherwise from the ``feed_lines`` table.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfline.functions.stamps import run_of_path
from shelfline.operators import feed_lines
from shelfline.operators.inventory import compute_run_inventory
from shelfline.operators.joins import Lookup
from shelfline.schemas import PRODUCT_FIELDS
from shelfline.sources.compaction import describe_run_layout
from shelfline.sources.feed_files import (
    FeedFolder,
    FeedLoadLedger,
    FeedLineSource,
    FeedSource,
    ResyncLoadLedger,
    create_file_versions_df,
)
from shelfline.sources.run_table import run_partition_value
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import Warehouse, default_table_name
from shelfline.sources.workspace import Workspace

_LOADER_NAME = "feed_files"
_REJECTED_FEEDS_REPORT = "rejected_feeds"


def feed_load_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_root: str | None = None,
) -> DataFrame:
    """Append each feed file with no invalid lines to a copy of the product table.

    Each file is either loaded once in full or listed with a reason in the ``rejected_feeds``
    report. Reruns read only new and rejected files. Returns all rows loaded from files.
    """
    workspace = Workspace(spark, out_dir)
    warehouse = Warehouse(workspace, _LOADER_NAME)
    warehouse.start_from(read_table(spark, data_dir, "products"))
    load_pending_files(
        workspace, warehouse, _get_feed_source(spark, data_dir, feed_root)
    )
    return warehouse.loaded().select("file_path", "run_ts", *PRODUCT_FIELDS)


def feed_ledger_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_root: str | None = None,
) -> DataFrame:
    """Load pending feed files and return every file's ``status`` and line counts.

    The status is ``loaded`` or ``rejected``. Blank lines are not counted. The result is built from
    the ledger and the report, without scanning loaded files or the product table.
    """
    workspace = Workspace(spark, out_dir)
    warehouse = Warehouse(workspace, _LOADER_NAME)
    load_pending_files(
        workspace, warehouse, _get_feed_source(spark, data_dir, feed_root)
    )
    loaded = FeedLoadLedger(workspace, warehouse).read()
    rejected = (
        workspace.report(_REJECTED_FEEDS_REPORT)
        .read()
        .withColumn("run_ts", run_of_path("file_path"))
    )
    return loaded.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "file_path",
        "run_ts",
        "if(bad_lines > 0, 'rejected', 'loaded') AS status",
        "lines",
        "ifnull(bad_lines, 0) AS bad_lines",
    )


def warehouse_table_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
    feed_root: str | None = None,
    buckets: int | None = None,
    resync: bool = False,
) -> DataFrame:
    """Maintain the products and all feeds in one catalog table and return its inventory by run.

    ``table`` is the table name, e.g. ``shop.products``; the default is derived from ``out_dir``.
    The table supports plain SQL, with partition pruning on ``run_ts``. Files are loaded as in
    :func:`feed_load_job`, one run at a time, and late-arriving files are added to their own run.
    Repeating the call in a new session re-registers the table without rewriting any rows.
    ``buckets`` buckets a new table by URL.

    ``resync`` applies corrections under ``feed_root``: rows from a modified file or a rewritten
    feed are replaced in a single write. A file that has become invalid is reported and keeps its
    existing rows, as does a missing or empty file.
    """
    if resync and not feed_root:
        raise ValueError("only files under a feed_root can be told to have changed")
    workspace = Workspace(spark, out_dir)
    table = table or default_table_name(workspace)
    warehouse = Warehouse(workspace, _LOADER_NAME, table, buckets)
    warehouse.start_from(read_table(spark, data_dir, "products"))
    source = _get_feed_source(spark, data_dir, feed_root)
    if resync:
        resync_files(workspace, warehouse, source)
    else:
        load_pending_files(workspace, warehouse, source, run_by_run=True)
    return compute_run_inventory(spark.table(table))


def warehouse_compact_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
    feed_root: str | None = None,
    file_mb: int = 256,
    no_load: bool = False,
) -> DataFrame:
    """Load the catalog table, compact fragmented runs and return the storage layout.

    Every load adds files and a partition to its runs. A run with twice as many files as needed at
    the target size ``file_mb`` is rewritten as one partition sorted by URL; other runs are not
    read. No rows change and no files are deleted. ``no_load`` skips the load and only compacts
    what other jobs have written to ``out_dir``.

    Returns each run's row count, queried through the catalog, and its partitions, files and bytes.
    """
    workspace = Workspace(spark, out_dir)
    table = table or default_table_name(workspace)
    warehouse = Warehouse(workspace, _LOADER_NAME, table)
    if not no_load:
        warehouse.start_from(read_table(spark, data_dir, "products"))
        load_pending_files(
            workspace, warehouse, _get_feed_source(spark, data_dir, feed_root)
        )
    warehouse.compact(file_mb << 20)
    counts = spark.table(table).groupBy("run_ts").agg(count("*").alias("row_count"))
    layout = counts.join(
        describe_run_layout(warehouse.table),
        run_partition_value().eqNullSafe(col("run")),
    )
    return layout.selectExpr(
        "run_ts", "row_count", "writes AS partitions", "files", "bytes", "is_compacted"
    )


def load_pending_files(
    workspace: Workspace,
    warehouse: Warehouse,
    source: FeedSource,
    run_by_run: bool = False,
) -> None:
    """Validate files not yet in the ledger, load the valid ones and report the rest."""
    _load_with_ledger(
        FeedLoadLedger(workspace, warehouse), workspace, source, run_by_run
    )


def resync_files(
    workspace: Workspace, warehouse: Warehouse, source: FeedFolder
) -> None:
    """Load one run at a time and remove stale rows that came from modified or replaced files."""
    ledger = ResyncLoadLedger(workspace, warehouse, source.replaced_editions())
    _load_with_ledger(ledger, workspace, source, run_by_run=True)
    ledger.withdraw_replaced()


def _load_with_ledger(
    ledger: FeedLoadLedger, workspace: Workspace, source: FeedSource, run_by_run: bool
) -> None:
    spark = workspace.spark
    version = F.max("version").alias("version")
    placeholder_columns = "0L AS lines", "0L AS bad_lines", "string(NULL) AS reason"
    rejected_dfs = [
        create_file_versions_df(spark, {}).selectExpr("file_path", *placeholder_columns)
    ]
    for files in ledger.waiting(source, run_by_run):
        checked_lines = materialize(feed_lines.check_lines(source.lines(list(files))))
        lines_and_versions = checked_lines.unionByName(
            create_file_versions_df(spark, files), allowMissingColumns=True
        )
        file_results = Lookup(
            feed_lines.file_verdicts(lines_and_versions, version),
            ["file_path"],
            "lines",
        )
        is_valid = col("bad_lines") == 0
        ledger.load(
            file_results.table.where(is_valid),
            file_results.join(checked_lines).where(is_valid),
        )
        rejected_dfs.append(file_results.table.where(~is_valid).drop("version"))
    workspace.report(_REJECTED_FEEDS_REPORT).replace(
        reduce(DataFrame.unionByName, rejected_dfs)
    )


def _get_feed_source(
    spark: SparkSession, data_dir: str, feed_root: str | None
) -> FeedSource:
    if feed_root:
        return FeedFolder(spark, feed_root)
    return FeedLineSource(read_table(spark, data_dir, "feed_lines"))
