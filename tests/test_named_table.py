"""Tests for the catalog-registered product table: partitioning, bucketing and crash recovery."""

import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from shelfline.jobs import get_all_jobs, get_reference_sql
from shelfline.operators import records
from shelfline.plans.crawl.catalogue import catalogue_run
from shelfline.plans.warehouse.feed_loading import feed_load_job, warehouse_table_job
from shelfline.plans.warehouse.upkeep import bucketed_warehouse_job
from shelfline.schemas import PRODUCT_FIELDS
from shelfline.sources.catalog import CatalogEntry
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import FIRST_LOADED_ID, Warehouse
from shelfline.sources.workspace import Workspace
from tests.support import builders as build
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_column,
    get_executed_plan,
    collect_rows,
)
from tests.support.faults import stopping, unreadable

STORED_PRODUCTS = [
    build.product(7, "old", run=0, price=4),
    build.product(8, "older", run=1),
]
LATE_LINES = build.file_lines(build.feed_path(1), {"url": "late", "marketplace": "T"})
NEW_LINES = build.file_lines(
    build.feed_path(2), {"url": "new"}, {"url": "new", "price": 3}
)


@pytest.fixture
def name():
    return f"shop.products_{uuid.uuid4().hex}"


def list_other_run_files(workspace, run):
    partition = f"run={int(build.RUNS[run].timestamp()) * 10**6}"
    files = Path(workspace.root, "tables/products").rglob("*.parquet")
    return [file for file in files if partition not in file.parts]


def test_table_is_queryable_with_sql_and_late_file_loads_into_its_run(
    spark, make_tables, out_dir, name
):
    for lines in (NEW_LINES, LATE_LINES + NEW_LINES, LATE_LINES + NEW_LINES):
        tables = make_tables(products=STORED_PRODUCTS, feed_lines=lines)
        inventory = warehouse_table_job(spark, tables.dir, out_dir, name)
        assert_same_rows(
            inventory, tables.sql(get_reference_sql(warehouse_table_job)).to_pylist()
        )
    table = spark.newSession().sql(f"SELECT * FROM {name}")
    assert set(table.columns) == {
        "row_id",
        "run_ts",
        "file_path",
        "load",
        *PRODUCT_FIELDS,
    }
    assert_same_rows(
        table.where("file_path IS NULL").drop("file_path", "load"), tables["products"]
    )
    assert collect_sorted_column(table.where(table.run_ts == build.RUNS[1]), "url") == [
        "late",
        "older",
    ]


def test_querying_or_loading_one_run_prunes_other_partitions(
    spark, make_tables, workspace, name
):
    on_time_dir = make_tables(products=STORED_PRODUCTS, feed_lines=NEW_LINES).dir
    warehouse_table_job(spark, on_time_dir, workspace.root, name)
    all_feeds_dir = make_tables(
        products=STORED_PRODUCTS, feed_lines=NEW_LINES + LATE_LINES
    ).dir
    replayed_df = read_table(
        spark, make_tables(products=[build.product(0, "u", run=1)]).dir, "products"
    )
    loader = Warehouse(workspace, "other", name)
    loader.load(read_table(spark, all_feeds_dir, "products"))
    with unreadable(list_other_run_files(workspace, 1)):
        warehouse_table_job(spark, all_feeds_dir, workspace.root, name)
        for _ in range(2):
            loader.load(replayed_df, once_per=["url"])
        run_df = spark.sql(
            f"SELECT url FROM {name} WHERE run_ts = '{build.RUNS[1].isoformat()}'"
        )
        assert collect_sorted_column(run_df, "url") == ["late", "older", "older", "u"]


def test_dropped_table_is_reregistered_without_rewriting_files(
    spark, make_tables, workspace, name
):
    def get_file_mtimes():
        files = Path(workspace.root, "tables/products").rglob("*.parquet")
        return {file: file.stat().st_mtime_ns for file in files}

    data_dir = make_tables(
        products=STORED_PRODUCTS, feed_lines=LATE_LINES + NEW_LINES
    ).dir
    inventory = collect_rows(warehouse_table_job(spark, data_dir, workspace.root, name))
    original_mtimes = get_file_mtimes()
    spark.sql(f"DROP TABLE {name}")
    assert_same_rows(
        warehouse_table_job(spark.newSession(), data_dir, workspace.root, name),
        inventory,
    )
    assert get_file_mtimes() == original_mtimes


def test_run_timestamp_is_independent_of_session_time_zone(
    spark, make_tables, workspace, name
):
    # The last two runs have the same local time in the test session because DST ends between them.
    ambiguous_ts = datetime(2025, 11, 2, 3, 45, 0, 1, tzinfo=timezone.utc)
    runs = [build.RUNS[2], ambiguous_ts, ambiguous_ts + timedelta(hours=1)]
    products = [build.product(n, "u") | {"run_ts": run} for n, run in enumerate(runs)]
    data_dir = make_tables(
        products=products, feed_lines=build.file_lines("no/stamp.jl", {})
    ).dir
    warehouse_table_job(spark, data_dir, workspace.root, name)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    for session in (spark, other_session):
        assert collect_sorted_column(session.table(name), "run_ts") == [*runs, None]


def test_readers_never_see_partial_load(spark, make_tables, workspace, name):
    data_dir = make_tables(
        products=STORED_PRODUCTS, feed_lines=LATE_LINES + NEW_LINES
    ).dir
    with stopping(CatalogEntry, "_add_partitions", call=2):
        warehouse_table_job(spark, data_dir, workspace.root, name)
    assert collect_sorted_column(spark.table(name), "url") == ["old", "older"]
    # Simulate a slightly earlier crash, with the rows written but not committed.
    Path(
        Warehouse(workspace).table.commits()[-1].folder.removeprefix("file:"),
        "_SUCCESS",
    ).unlink()
    with stopping(CatalogEntry, "_add_partitions", call=3):
        warehouse_table_job(spark, data_dir, workspace.root, name)
    assert collect_sorted_column(spark.table(name), "url") == ["late", "old", "older"]
    warehouse_table_job(spark, data_dir, workspace.root, name)
    assert collect_sorted_column(spark.table(name), "url") == [
        "late",
        "new",
        "new",
        "old",
        "older",
    ]


def test_rejects_conflicting_or_malformed_table_name(spark, workspace, tmp_path, name):
    Warehouse(Workspace(spark, str(tmp_path / "it's taken")), name=name)
    for invalid_name in (name, "a.b.c", "x; DROP TABLE y"):
        with pytest.raises(ValueError):
            Warehouse(workspace, name=invalid_name)
    Warehouse(Workspace(spark, str(tmp_path / "it's taken")), name=name)


def test_row_ids_stay_unique_when_crawl_loads_before_historical_rows(
    spark, make_tables, out_dir, name
):
    historical_rows = [build.product(n, "old") for n in range(5)]
    data_dir = make_tables(
        **build.t_crawl_tables(), products=historical_rows, feed_lines=NEW_LINES
    ).dir
    catalogue_run(spark, data_dir, out_dir, table=name)
    assert collect_sorted_column(spark.table(name), "name") == ["a", "b", "c"]
    inventory = warehouse_table_job(spark, data_dir, out_dir, name)
    assert (
        collect_sorted_column(inventory, "unique_ids")
        == collect_sorted_column(inventory, "row_count")
        == [2, 8]
    )


def test_historical_row_ids_never_collide_with_generated_ids(
    spark, make_tables, tmp_path
):
    products = make_tables(products=[build.product(FIRST_LOADED_ID, "u")]).dir
    products = read_table(spark, products, "products")
    seeded, unseeded = (
        Warehouse(Workspace(spark, str(tmp_path / subdir))) for subdir in "ab"
    )
    seeded.start_from(products)
    for warehouse in (seeded, unseeded):
        warehouse.load(products)
    assert len(set(collect_sorted_column(seeded.read(), "row_id"))) == 2
    with pytest.raises(ValueError, match="row ids"):
        unseeded.start_from(products)


def test_bucketed_table_deduplicates_by_url_without_shuffle(spark, awkward, out_dir):
    assert "Exchange" not in get_executed_plan(
        bucketed_warehouse_job(spark, awkward.dir, out_dir, buckets=5)
    )
    feed_load_job(spark, awkward.dir, out_dir)
    bucketed_df = read_table(spark, out_dir, "products")
    unbucketed_df = Warehouse(Workspace(spark, out_dir)).table.read()
    assert unbucketed_df.count() > len(awkward["products"])
    for transform in (records.observations, records.current_rows, records.first_rows):
        assert "Exchange" not in get_executed_plan(transform(bucketed_df, "price"))
        assert assert_same_rows(
            transform(bucketed_df, "price"),
            collect_rows(transform(unbucketed_df, "price")),
        )
    with pytest.raises(ValueError, match="5 buckets"):
        bucketed_warehouse_job(spark, awkward.dir, out_dir, buckets=6)


@pytest.mark.parametrize(
    "job", ["stockout_spells", "inflated_discounts", "top_sellers"]
)
def test_bucketing_reduces_shuffles_in_analytics_jobs(spark, awkward, out_dir, job):
    bucketed_warehouse_job(spark, awkward.dir, out_dir)
    job = get_all_jobs()[job]
    shuffles = [
        get_executed_plan(job(spark, data_dir)).count(" Exchange")
        for data_dir in (out_dir, awkward.dir)
    ]
    assert shuffles[0] < shuffles[1]
    assert assert_same_rows(
        job(spark, out_dir), awkward.sql(get_reference_sql(job)).to_pylist()
    )


def test_skewed_bucket_disables_bucketed_scan(spark, make_tables, out_dir, settings):
    settings({"spark.shelfline.skew.hotBucketBytes": "10000"})
    rows = [
        build.product(n, str(min(n, 41)), name=uuid.uuid4().hex) for n in range(5000)
    ]
    current_df = bucketed_warehouse_job(
        spark, make_tables(products=rows).dir, out_dir, buckets=8
    )
    assert "Bucketed: true" not in get_executed_plan(
        current_df
    ) and "partial_min_by" in get_executed_plan(current_df)
    assert current_df.count() == 42
