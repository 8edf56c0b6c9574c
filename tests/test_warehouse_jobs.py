"""Tests for load and merge reporting and idempotency. The invalid feed lines are synthetic."""

from pathlib import Path

import pytest

from shelfline.plans.warehouse import upkeep
from shelfline.sources import feeds
from shelfline.sources.store import MergeTable
from tests.brute_force import warehouse as brute_force
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_rows

STORED_PRODUCTS = [build.product(41, "old", price=1)]
INVALID_LINES = build.file_lines(
    build.feed_path(1, 1), {"url": "b"}, {"url": "c", "price": "9"}, "cut"
)


def test_read_feeds_fails_on_malformed_line_unless_permissive(spark, tmp_path):
    (tmp_path / "0.jl").write_text('{"url": "a", "price": "free"}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        feeds.read_feeds(spark, [str(tmp_path)]).collect()
    permissive_df = feeds.read_feeds(spark, [str(tmp_path)], mode="PERMISSIVE")
    assert collect_rows(permissive_df.select("url", "price")) == [
        {"url": "a", "price": None}
    ]


def test_compaction_reports_dropped_row_counts(spark, make_tables, workspace):
    products = [
        build.product(n, url) for n, url in enumerate(["a", "a", "a", "A", None])
    ]
    upkeep.dedupe_stored_products(
        spark, make_tables(products=products).dir, workspace.root
    )
    expected = [{"kept": 2, "dropped_copies": 2, "without_url": 1}]
    assert collect_rows(workspace.report("compaction").read()) == expected


def test_upsert_resumes_after_crash_between_runs(
    spark, make_tables, workspace, monkeypatch
):
    lines = build.file_lines(
        build.feed_path(2), dict(url="old", price=2), dict(url="b", price=3)
    )
    tables = make_tables(products=STORED_PRODUCTS, feed_lines=INVALID_LINES + lines)
    original_upsert = MergeTable.upsert

    def fail_after_first_run(table, df, label=""):
        if len(table.table.commits()) == 2:
            raise OSError("stopped")
        original_upsert(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MergeTable, "upsert", fail_after_first_run)
        upkeep.product_upsert_job(spark, tables.dir, workspace.root)
    current_df = upkeep.product_upsert_job(spark, tables.dir, workspace.root)
    assert_same_rows(current_df, brute_force.product_upsert_job(tables))
    assert len(workspace.table("current_products").commits()) == 3
    assert workspace.quarantine("feed_lines").read().count() == 2


def test_late_feed_splits_price_history_interval(spark, make_tables, out_dir):
    products = [
        build.product(1, "u", run=0, price=5),
        build.product(2, "other", run=0, price=1),
    ]
    on_time_lines = build.file_lines(build.feed_path(2), {"url": "u", "price": 5})
    late_lines = build.file_lines(build.feed_path(1), {"url": "u", "price": 4})
    for lines, expected_intervals in (
        (on_time_lines, 2),
        (late_lines, 4),
        (late_lines, 4),
    ):
        data_dir = make_tables(products=products, feed_lines=lines).dir
        history = upkeep.price_history_merge(spark, data_dir, out_dir)
        assert history.count() == expected_intervals
    combined_tables = make_tables(
        products=products, feed_lines=on_time_lines + late_lines
    )
    assert_same_rows(history, brute_force.price_history_merge(combined_tables))
