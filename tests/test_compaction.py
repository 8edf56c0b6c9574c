"""Test that small-file compaction preserves rows for all readers and loaders, even on failure."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, expr

from shelfline.jobs import get_reference_sql
from shelfline.operators import records
from shelfline.plans.warehouse.feed_loading import (
    feed_load_job,
    warehouse_compact_job,
    warehouse_table_job,
)
from shelfline.session import MAX_FILE_WRITERS_KEY
from shelfline.sources.catalog import CatalogEntry
from shelfline.sources.compaction import describe_run_layout
from shelfline.sources.run_table import RunPartitionedTable
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import Warehouse
from tests.support import builders as build
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_column,
    get_executed_plan,
    collect_rows,
)
from tests.support.faults import stopping, unreadable

LARGE_SIZE = 1 << 28


@pytest.fixture
def name():
    return f"shop.products_{uuid.uuid4().hex}"


@pytest.fixture
def products(spark, make_tables):
    """Return a factory for product DataFrames with the given URLs in each of the given runs."""

    def make_products(urls, runs=(0,)):
        rows = [
            build.product(0, url) | {"run_ts": None if run is None else build.RUNS[run]}
            for run in runs
            for url in urls
        ]
        return read_table(spark, make_tables(products=rows).dir, "products")

    return make_products


def live_files(warehouse):
    folders = (
        Path(folder.path.removeprefix("file:"))
        for folder in warehouse.table.live_folders()
    )
    return {file for folder in folders for file in folder.glob("*.parquet")}


@contextmanager
def task_memory(spark):
    """Yield a list that is filled on exit with the peak execution memory of each task in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    peaks = []
    sc.addJobTag(tag)
    try:
        yield peaks
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1000)
            task_metrics = (
                tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
            )
            peaks += [metrics.peakExecutionMemory() for metrics in task_metrics]


def make_products_with_long_descriptions(spark, products, num_rows, tasks):
    """Build ``num_rows`` products with synthetic 16 KB descriptions that compress well on disk."""
    ids_df = spark.range(num_rows, numPartitions=tasks)
    return ids_df.crossJoin(broadcast(products("a"))).withColumns(
        {
            "row_id": col("id"),
            "url": expr("md5(string(id))"),
            "description": expr("rpad(string(id), 16384, 'x')"),
        }
    )


def test_compaction_job_preserves_row_counts_per_run(spark, tables, out_dir, name):
    layout = collect_rows(warehouse_compact_job(spark, tables.dir, out_dir, name))
    assert any(row["is_compacted"] for row in layout)
    assert {(row["partitions"], row["files"]) for row in layout} == {(1, 1)}
    reference_sql = get_reference_sql(warehouse_table_job)
    counts = tables.sql(
        f"SELECT run_ts, sum(row_count)::BIGINT FROM ({reference_sql}) GROUP BY run_ts"
    )
    expected = dict(row.values() for row in counts.to_pylist())
    assert {row["run_ts"]: row["row_count"] for row in layout} == expected
    inventory_df = warehouse_table_job(spark, tables.dir, out_dir, name)
    assert assert_same_rows(inventory_df, tables.sql(reference_sql).to_pylist())


def test_loaders_find_own_rows_without_reading_superseded_files(
    spark, workspace, products, name
):
    warehouse_a, warehouse_b = (
        Warehouse(workspace, loader, name) for loader in ("one", "other")
    )
    superseded_files = set()
    for url_a, url_b in ("ab", "cd"):
        warehouse_a.load(products([url_a], [0, None]))
        warehouse_b.load(products([url_b], [0, None]))
        rows_before = collect_rows(warehouse_a.read())
        superseded_files |= live_files(warehouse_a)
        warehouse_a.compact(LARGE_SIZE)
    with unreadable(superseded_files):
        assert_same_rows(spark.table(name).drop("load"), rows_before)
        warehouse_b.load(products("abd"), once_per=["url"])
        assert collect_sorted_column(warehouse_a.loaded(), "url") == list("aacc")
        assert collect_sorted_column(warehouse_b.loaded([None]), "url") == list("bd")
        assert collect_sorted_column(spark.table(name), "url") == list("aaabbccdd")
        assert len(set(collect_sorted_column(warehouse_a.read(), "row_id"))) == 9


def test_compaction_reads_only_fragmented_runs_and_is_idempotent(workspace, products):
    warehouse = Warehouse(workspace)
    warehouse.load(products("ab", [0]))
    unfragmented_files = live_files(warehouse)
    for url in "cde":
        warehouse.load(products(url, [1]))
    with unreadable(unfragmented_files):
        warehouse.compact(LARGE_SIZE)
    compacted_files = live_files(warehouse)
    with unreadable(compacted_files):
        warehouse.compact(LARGE_SIZE)
    assert (
        unfragmented_files < compacted_files == live_files(warehouse)
        and len(compacted_files) == 2
    )


def test_compaction_range_partitions_by_url_and_splits_hot_key(workspace, products):
    warehouse = Warehouse(workspace)
    urls = ["hot"] * 4000 + [
        uuid.uuid5(uuid.NAMESPACE_URL, str(n)).hex for n in range(4000)
    ]
    warehouse.load(products(urls).repartition(12))
    target_file_bytes = describe_run_layout(warehouse.table).first()["bytes"] // 4 + 1
    warehouse.compact(target_file_bytes)
    urls_per_file = sorted(
        pq.ParquetFile(file).read()["url"].to_pylist() for file in live_files(warehouse)
    )
    assert len(urls_per_file) == 4 and max(map(len, urls_per_file)) < 3000
    assert [url for file_urls in urls_per_file for url in file_urls] == sorted(urls)

    warehouse.load(products(["late"]))
    warehouse.compact(target_file_bytes)
    assert len(warehouse.table.rewrites()) == 1


def test_compaction_limits_task_memory_for_large_file(
    spark, workspace, products, settings
):
    settings({"spark.shelfline.compaction.sortBytes": str(32 << 20)})
    warehouse = Warehouse(workspace)
    warehouse.load(
        make_products_with_long_descriptions(spark, products, 16_384, tasks=8)
    )
    with task_memory(spark) as peaks:
        warehouse.compact(LARGE_SIZE)
    assert 0 < max(peaks) < 160 << 20
    (file,) = live_files(warehouse)
    urls = pq.ParquetFile(file).read(["url"])["url"].to_pylist()
    assert urls == sorted(set(urls)) and len(urls) == 16_384


def test_initial_load_does_not_buffer_all_task_rows(spark, workspace, products):
    run_ts = expr("timestamp_seconds(nullif(id % 4, 0))")
    warehouse = Warehouse(workspace)
    with task_memory(spark) as peaks:
        warehouse.start_from(
            make_products_with_long_descriptions(
                spark, products, 16_384, tasks=1
            ).withColumn("run_ts", run_ts)
        )
    assert max(peaks) < 160 << 20 and len(live_files(warehouse)) == 4
    assert (
        collect_sorted_column(warehouse.read().groupBy("run_ts").count(), "count")
        == [4096] * 4
    )
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_files_merged_from_slices_are_sorted_and_committed_atomically(
    spark, workspace, products, name, settings, monkeypatch
):
    warehouse = Warehouse(workspace, name=name)
    urls = ["hot"] * 2000 + [
        uuid.uuid5(uuid.NAMESPACE_URL, str(n)).hex for n in range(2000)
    ]
    warehouse.load(products(urls, [0, None]).repartition(8))
    rows_before = sorted(
        collect_rows(warehouse.loaded()), key=lambda row: row["row_id"]
    )
    target_file_bytes = (
        sum(collect_sorted_column(describe_run_layout(warehouse.table), "bytes")) // 3
        + 1
    )
    settings({"spark.shelfline.compaction.sortBytes": "200000"})
    settings({"spark.sql.files.maxRecordsPerFile": "50"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with stopping(RunPartitionedTable, "_writer", 2):
        warehouse.compact(target_file_bytes)
    assert not Warehouse(workspace).table.rewrites()

    warehouse.compact(target_file_bytes)
    assert (
        sorted(collect_rows(warehouse.loaded()), key=lambda row: row["row_id"])
        == rows_before
    )
    assert spark.table(name).count() == 8000
    for folder in {file.parent for file in live_files(warehouse)}:
        urls_per_file = sorted(
            pq.ParquetFile(f).read()["url"].to_pylist() for f in folder.glob("part-*")
        )
        assert len(urls_per_file) == 2 and [
            url for file_urls in urls_per_file for url in file_urls
        ] == sorted(urls)


@pytest.mark.parametrize(
    "owner, step, call",
    [
        (RunPartitionedTable, "rewrite", 2),
        (CatalogEntry, "_add_partitions", 1),
        (CatalogEntry, "_take_name", 1),
    ],
)
def test_interrupted_compaction_does_not_duplicate_or_lose_rows(
    spark, workspace, products, name, settings, owner, step, call
):
    settings({"spark.shelfline.compaction.rewriteBytes": "1"})
    warehouse = Warehouse(workspace, name=name)
    for url in "ab":
        warehouse.load(products(url, [0, 1]))
    rows_before = collect_rows(warehouse.read())
    with stopping(owner, step, call):
        warehouse.compact(LARGE_SIZE)
    assert_same_rows(Warehouse(workspace).read(), rows_before)
    if step == "_take_name":
        assert not spark.catalog.tableExists(name)
    else:
        assert_same_rows(spark.table(name).drop("load"), rows_before)

    layout_df = warehouse_compact_job(
        spark, workspace.root, workspace.root, name, no_load=True
    )
    assert (
        collect_sorted_column(layout_df, "files") == [1, 1]
        and len(warehouse.table.rewrites()) == 2
    )
    assert_same_rows(spark.table(name).drop("load"), rows_before)
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2
    assert not spark.catalog.tableExists(f"{name}__next")


def test_bucketed_table_avoids_shuffle_after_compaction(workspace, products):
    warehouse = Warehouse(workspace, buckets=2)
    for _ in range(2):
        warehouse.load(products("abcdefgh"))
    rows_before = collect_rows(records.current_rows(warehouse.read(), "price"))
    warehouse.compact(LARGE_SIZE)
    current_df = records.current_rows(warehouse.read(), "price")
    assert len(live_files(warehouse)) == 2 and "Exchange" not in get_executed_plan(
        current_df
    )
    assert assert_same_rows(current_df, rows_before) and warehouse.read().count() == 16


def test_feed_files_are_not_reloaded_after_compaction(spark, make_tables, out_dir):
    lines = build.file_lines(build.feed_path(1), {"url": "late"})
    input_dir = make_tables(
        products=[build.product(8, "older", run=1)], feed_lines=lines
    ).dir
    assert collect_sorted_column(
        warehouse_compact_job(spark, input_dir, out_dir), "is_compacted"
    ) == [True]
    assert collect_sorted_column(feed_load_job(spark, input_dir, out_dir), "url") == [
        "late"
    ]
