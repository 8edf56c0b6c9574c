"""Tests that streaming jobs match batch results regardless of input arrival or restarts."""

import pytest

from shelfline.jobs import get_all_jobs, get_reference_sql
from shelfline.plans.crawl.queues import dedupe_requests
from shelfline.streaming import crawl, monitoring, queues, runner, sources, warehouse
from tests.brute_force import details, listings
from tests.brute_force import warehouse as stored
from tests.brute_force.common import get_nested, distinct, firsts, load, get_fields
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows
from tests.support.tables import write_file

JOBS = get_all_jobs()


def discovered_urls(tables):
    for row in tables["queue_messages"]:
        text = (row["payload"] or "").strip(" \t\r\n")
        url = get_nested(load(text), "url") if text.startswith("{") else text
        if row["queue_name"][1:] == "_discovery:items" and url and isinstance(url, str):
            yield row | {"url": url}


def passing_requests(tables):
    bodies = {row["request_id"]: row["body"] or "" for row in tables["request_log"]}
    for row in tables.sql(get_reference_sql(dedupe_requests)).to_pylist():
        yield row | {"body": bodies[row["request_id"]]}


# Each stream's input tables and, if it has no reference SQL, its brute-force implementation.
STREAMS = {
    "stream_queue_intake": (["queue_messages"], None),
    "stream_url_dedupe": (
        ["queue_messages"],
        lambda tables: firsts(discovered_urls(tables), "queue_name", "url"),
    ),
    "stream_request_filter": (["request_log"], passing_requests),
    "stream_discovery": (["listing_pages"], listings.stream_discovery),
    "stream_products": (["detail_replies"], details.stream_products),
    "stream_feed_upsert": (["feed_lines"], stored.stream_feed_upsert),
    "stream_price_drops": (["products"], None),
    "stream_error_windows": (["detail_replies"], None),
    "stream_worker_spells": (["detail_replies"], None),
    "stream_fetch_lag": (["listing_pages", "detail_replies"], details.stream_fetch_lag),
}


@pytest.mark.parametrize("name", STREAMS)
def test_crash_after_batch_write_causes_no_data_loss_or_duplicates(
    spark, awkward, tmp_path, out_dir, monkeypatch, name
):
    inputs, brute_force = STREAMS[name]
    job, data_dir = JOBS[name], tmp_path / "data"

    def write_input_part(part):
        for table in inputs:
            rows = awkward[table][part::3]
            write_file(data_dir / f"{table}.parquet" / f"{part}.parquet", table, rows)

    written_batches = []

    def fail_after_second_batch(_, *writes):
        written_batches.append([write() for write in writes])
        if len(written_batches) >= 2:
            raise OSError("stopped")

    write_input_part(0)
    write_input_part(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(runner, "run_together", fail_after_second_batch)
        job(spark, str(data_dir), out_dir)
    write_input_part(2)
    expected = (
        brute_force(awkward)
        if brute_force
        else awkward.sql(get_reference_sql(job)).to_pylist()
    )
    result = job(spark, str(data_dir), out_dir)
    assert assert_same_rows(result.drop("message_id", "request_id"), expected)
    assert not spark.streams.active


def test_url_dedupe_emits_each_url_once_with_source_message_id(
    spark, sample, workspace
):
    source_keys = {
        get_fields(row, "queue_name", "url", "message_id")
        for row in discovered_urls(sample)
    }
    for _ in range(2):
        deduped_rows = collect_rows(
            queues.stream_url_dedupe(spark, sample.dir, workspace.root)
        )
        assert {tuple(row.values()) for row in deduped_rows} <= source_keys
        assert sorted(
            get_fields(row, "queue_name", "url") for row in deduped_rows
        ) == sorted({key[:2] for key in source_keys})
        assert (
            len(workspace.queue("discovery:distinct_items").commits())
            == runner.DEFAULT_BATCHES
        )


def test_request_filter_preserves_request_ids(spark, sample):
    filtered_df = queues.stream_request_filter(spark, sample.dir, batches=1)
    assert assert_same_rows(filtered_df, passing_requests(sample))


def test_intake_routes_each_message_exactly_once(spark, awkward, workspace):
    queues.stream_queue_intake(spark, awkward.dir, workspace.root, batches=2)
    valid_df = workspace.table("work").read()
    quarantined_df = workspace.quarantine("messages").read()
    assert set(collect_sorted_column(valid_df, "form")) == {"plain", "json"}
    assert set(collect_sorted_column(quarantined_df, "form")) == {"blank", "broken"}
    ids = [
        row["message_id"]
        for row in distinct(awkward["queue_messages"], key="message_id")
    ]
    assert (
        sorted(
            collect_sorted_column(valid_df, "message_id")
            + collect_sorted_column(quarantined_df, "message_id")
        )
        == ids
    )


def test_streams_quarantine_or_report_invalid_records(spark, make_tables, workspace):
    url = build.listing_url("B", "A-1")
    # Synthetic, truncated response bodies.
    statuses = enumerate((200, 422, 500))
    captures = [
        build.capture(n, "B", url, '{"da', status) for n, status in statuses
    ] * 2
    lines = build.file_lines(build.feed_path(0), {"url": "a"}, '{"ur')
    data_dir = make_tables(
        listing_pages=captures, detail_replies=captures, feed_lines=lines
    ).dir
    for job in (
        crawl.stream_discovery,
        crawl.stream_products,
        warehouse.stream_feed_upsert,
    ):
        job(spark, data_dir, workspace.root, batches=2)
    assert collect_sorted_column(
        workspace.report("discovery_failures").read(), "capture_id"
    ) == [0, 2]
    assert collect_sorted_column(
        workspace.quarantine("replies").read(), "capture_id"
    ) == [0, 2]
    assert collect_sorted_column(
        workspace.quarantine("streamed_feed_lines").read(), "line"
    ) == ['{"ur']


def test_late_capture_merges_sessions_at_exact_idle_limit(spark, make_tables):
    replies = [build.capture(second, "T", "u", None) for second in (0, 14, 22, 7)]
    data_dir = make_tables(detail_replies=replies).dir
    assert collect_sorted_column(
        monitoring.stream_worker_spells(spark, data_dir, batches=2), "responses"
    ) == [1, 3]


def test_late_row_can_retract_price_drop(spark, make_tables):
    rows = [(5, 0, 100), (6, 1, 80), (4, 1, 100)]
    products = [
        build.product(row_id, "u", run, price=price) for row_id, run, price in rows
    ]
    data_dir = make_tables(products=products).dir
    assert warehouse.stream_price_drops(spark, data_dir, batches=2).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("changed", ["abc", "cd"])
def test_rejects_modified_single_file_source(make_tables, workspace, changed):
    def open_stream(urls):
        products = [build.product(n, url) for n, url in enumerate(urls)]
        sources.read_stream(
            workspace, make_tables(products=products).dir, "products", 1
        )

    open_stream("ab")
    open_stream("ab")
    with pytest.raises(ValueError, match="changed"):
        open_stream(changed)
