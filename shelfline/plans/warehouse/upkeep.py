"""Jobs that derive tables from the product table and maintain them as feeds arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from shelfline.operators import feed_lines, merging
from shelfline.operators.dedupe import first_per_key, newest_first
from shelfline.operators.records import current_rows, observations
from shelfline.schemas import PRODUCT_FIELDS
from shelfline.session import run_together, task_count
from shelfline.sources.scratch import materialize
from shelfline.sources.store import MergeTable
from shelfline.sources.tables import read_for_parsing, read_table
from shelfline.sources.warehouse import Warehouse
from shelfline.sources.workspace import Workspace

_NULL_LINEAGE_EXPRS = ["string(NULL) AS file_path", "bigint(NULL) AS line_no"]


def dedupe_stored_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate products by url, keeping the first row loaded, and return the new table.

    The ``compaction`` report counts the dropped duplicates and the rows with a null url.
    """
    workspace = Workspace(spark, out_dir)
    products = read_table(spark, data_dir, "products")
    with_url = products.where("url IS NOT NULL")
    without_url = products.where("url IS NULL")
    deduplicated = first_per_key(with_url, ["url"], ["row_id"], copies=count("*"))
    table = workspace.table("compacted_products")
    table.replace(deduplicated.select("row_id", "run_ts", "copies", *PRODUCT_FIELDS))
    copy_counts = (
        table.read().select("copies").union(without_url.selectExpr("NULL AS copies"))
    )
    workspace.report("compaction").replace(
        copy_counts.selectExpr(
            "count(copies) AS kept",
            "coalesce(sum(copies - 1), 0) AS dropped_copies",
            "count_if(copies IS NULL) AS without_url",
        )
    )
    return table.read()


def bucketed_warehouse_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Initialize a warehouse bucketed by url; return each url's latest row and ``runs`` count.

    Most analyses first deduplicate the product table by url, or by url and run. Bucketing avoids
    that shuffle: use ``out_dir`` as their input folder, or query the catalog name ``table``. Later
    loads into ``out_dir`` keep the layout. Each bucket is read by one task, so choose ``buckets``
    for the table's expected size; a new table defaults to one bucket per task.
    """
    workspace = Workspace(spark, out_dir)
    buckets = buckets or Warehouse(workspace).table.buckets or task_count(spark)
    warehouse = Warehouse(workspace, name=table, buckets=buckets)
    warehouse.start_from(read_table(spark, data_dir, "products"))
    observed = observations(
        warehouse.read(), *[name for name in PRODUCT_FIELDS if name != "url"]
    )
    latest = first_per_key(observed, ["url"], [newest_first()], runs=count("*"))
    return latest.select("row_id", "run_ts", "runs", *PRODUCT_FIELDS)


def product_upsert_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid feed lines by url, one run at a time, and return the current products.

    The latest run takes precedence, so a late-arriving feed never overwrites newer data. ``action``
    records whether a url was ``inserted``, ``updated`` or ``kept`` unchanged. Invalid lines are
    quarantined. Each run is applied atomically, and a restart skips runs already committed.
    """
    workspace = Workspace(spark, out_dir)
    value_cols = [name for name in PRODUCT_FIELDS if name != "url"]
    existing = current_rows(
        read_table(spark, data_dir, "products"), *value_cols
    ).selectExpr("run_ts", *_NULL_LINEAGE_EXPRS, *PRODUCT_FIELDS, "true AS was_stored")
    table = MergeTable(
        workspace.table("current_products", existing.schema), merging.newest_per_url
    )

    def read_run_batches() -> list[tuple[str, DataFrame]]:
        lines = _read_valid_lines(workspace, data_dir).withColumn(
            "was_stored", lit(False)
        )
        return list(merging.iter_run_batches(lines, "file_path", "line_no"))

    batches, _ = run_together(
        spark, read_run_batches, lambda: table.start_from(existing)
    )
    for label, lines in batches:
        table.upsert(merging.newest_per_url(lines), label)
    action = """CASE WHEN NOT was_stored THEN 'inserted'
                     WHEN file_path IS NOT NULL THEN 'updated'
                     ELSE 'kept' END AS action"""
    return table.read().selectExpr("run_ts", action, *PRODUCT_FIELDS)


def price_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge valid feed lines into each url's price validity intervals and return the history.

    Only urls present in the feeds are rewritten. A late-arriving feed splits or extends the
    interval that its run falls into. The merge is idempotent.
    """
    workspace = Workspace(spark, out_dir)
    price_cols = ["url", "run_ts", "price", "strike_price"]
    existing = observations(
        read_table(spark, data_dir, "products"), "price", "strike_price"
    )
    initial = merging.build_price_intervals(
        existing.selectExpr(*price_cols, *_NULL_LINEAGE_EXPRS)
    )
    history = workspace.keyed_table("price_history", initial.schema, ["url"])
    lines, _ = run_together(
        spark,
        lambda: _read_valid_lines(workspace, data_dir),
        lambda: history.start_from(initial),
    )
    updates = lines.select(*price_cols, "file_path", "line_no")
    history.upsert(merging.merge_price_intervals(history.read_keys(updates), updates))
    observation_count = expr("bigint(size(members))")
    return history.read().withColumn("observations", observation_count).drop("members")


def _read_valid_lines(workspace: Workspace, data_dir: str) -> DataFrame:
    """Quarantine invalid feed lines and return those that can be merged."""
    lines = read_for_parsing(workspace.spark, data_dir, "feed_lines")
    checked = materialize(feed_lines.check_lines(lines))
    workspace.quarantine("feed_lines").replace(feed_lines.bad_lines(checked))
    return feed_lines.mergeable_lines(checked)
