"""Tests that resync applies corrected feeds to the catalog table atomically. The invalid line is synthetic."""

import json
import uuid
from pathlib import Path

import pytest

from shelfline.plans.warehouse.feed_loading import (
    feed_ledger_job,
    feed_load_job,
    warehouse_compact_job,
    warehouse_table_job,
)
from shelfline.sources.feeds import write_feeds
from shelfline.sources.run_table import RunPartitionedTable
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import Warehouse
from tests.support import builders as build
from tests.support.compare import collect_sorted_column
from tests.support.faults import stopping, unreadable


class FeedLoadHarness:
    """Test helper that writes feed files to a directory and loads them into a catalog table."""

    def __init__(self, spark, data_dir, out_dir, root):
        self.root = root
        self.name = f"products_{uuid.uuid4().hex}"
        self.options = dict(
            spark=spark, data_dir=data_dir, out_dir=out_dir, feed_root=str(root)
        )

    def write(self, run, file_number, *urls):
        path = self.root / build.feed_path(run, file_number)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(json.dumps({"url": url}) for url in urls))

    def load(self, resync=True):
        warehouse_table_job(**self.options, table=self.name, resync=resync)
        return self.options["spark"].table(self.name)


@pytest.fixture
def crawler(spark, make_tables, out_dir, tmp_path):
    input_tables = make_tables(products=[build.product(8, "old", run=1)])
    return FeedLoadHarness(spark, input_tables.dir, out_dir, tmp_path / "crawler")


def test_resync_replaces_only_rows_from_modified_file(crawler, workspace):
    crawler.write(1, 0, "a", "wrong")
    crawler.write(1, 1, "b")
    crawler.write(2, 0, "c")
    initial_df = crawler.load(resync=False)
    initial_ids = dict(initial_df.select("url", "row_id").collect())
    other_warehouse = Warehouse(workspace, "other")
    other_warehouse.load(initial_df.where("url = 'wrong'"))

    crawler.write(1, 0, "a", "right", "more")
    later_partition = f"run={int(build.RUNS[2].timestamp()) * 10**6}"
    with unreadable(Path(workspace.root).rglob(f"{later_partition}/*.parquet")):
        resynced_df = crawler.load()
    assert collect_sorted_column(resynced_df, "url") == [
        "a",
        "b",
        "c",
        "more",
        "old",
        "right",
        "wrong",
    ]
    current_ids = dict(resynced_df.select("url", "row_id").collect())
    assert [
        url for url in sorted(current_ids) if current_ids[url] in initial_ids.values()
    ] == ["b", "c", "old"]
    assert len(set(current_ids.values())) == 7

    assert collect_sorted_column(
        warehouse_compact_job(**crawler.options, no_load=True), "files"
    ) == [1, 1]
    assert collect_sorted_column(other_warehouse.loaded(), "url") == ["wrong"]
    assert collect_sorted_column(feed_load_job(**crawler.options), "url") == [
        "a",
        "b",
        "c",
        "more",
        "right",
    ]


def test_resync_keeps_rows_when_file_becomes_invalid_or_empty(crawler, workspace):
    crawler.write(1, 0, "a")
    crawler.write(1, 1, "b")
    crawler.load()
    crawler.write(1, 0, "a", ["no text"])
    crawler.write(1, 1)
    assert collect_sorted_column(crawler.load(), "url") == ["a", "b", "old"]
    rejected_df = workspace.report("rejected_feeds").read()
    assert collect_sorted_column(rejected_df, "file_path") == [build.feed_path(1, 0)]


def test_resync_can_delete_all_rows_of_a_run(crawler):
    crawler.write(2, 0, "a")
    crawler.load()
    (crawler.root / build.feed_path(2, 0)).write_text("\n")
    assert collect_sorted_column(crawler.load(), "url") == ["old"]


@pytest.mark.parametrize("loaded_beside", [False, True])
def test_republished_feed_replaces_previous_version(
    spark, crawler, make_tables, loaded_beside
):
    def publish(*urls):
        rows = [build.product(0, url, run=1) for url in urls]
        products_df = read_table(spark, make_tables(products=rows).dir, "products")
        write_feeds(products_df, str(crawler.root))

    publish("a", "b")
    crawler.load()
    publish("a", "c")
    if loaded_beside:
        assert collect_sorted_column(crawler.load(resync=False), "url") == [
            "a",
            "a",
            "b",
            "c",
            "old",
        ]
    assert collect_sorted_column(crawler.load(), "url") == ["a", "c", "old"]
    assert collect_sorted_column(feed_ledger_job(**crawler.options), "lines") == [2]


@pytest.mark.parametrize("after", [False, True])
def test_resync_is_atomic_on_failure(crawler, workspace, after):
    crawler.write(1, 0, "a")
    crawler.load()
    crawler.write(1, 0, "b", "c")
    with stopping(RunPartitionedTable, "exchange", after=after):
        crawler.load()
    warehouse = Warehouse(workspace)
    assert collect_sorted_column(warehouse.read(), "url") == [
        *("bc" if after else "a"),
        "old",
    ]
    assert collect_sorted_column(crawler.load(), "url") == ["b", "c", "old"]
    assert len(warehouse.table.rewrites()) == 1


def test_resync_requires_feed_root(spark, make_tables):
    with pytest.raises(ValueError, match="feed_root"):
        warehouse_table_job(spark, make_tables().dir, resync=True)
