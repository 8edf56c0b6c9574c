"""Tests for streaming from workspace queues and for the detail stage that drains a queue."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming import runner, sources
from shelfline.streaming.details import queue_drain_job
from tests.brute_force import details
from tests.brute_force.common import get_fields
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows
from tests.support.faults import stopping


def messages(spark, *urls):
    rows = [(build.RUNS[0], url, 0, 0, None) for url in urls]
    schema = "run_ts timestamp, url string, capture_id bigint, pos int, category string"
    return spark.createDataFrame(rows, schema).coalesce(1)


def success_marker_path(commit):
    return Path(commit.folder.removeprefix("file:"), "_SUCCESS")


def test_stream_reads_only_committed_writes(spark, workspace):
    queue = workspace.queue("t_discovery:items")
    sink = workspace.table("taken", "url string")

    def drain_queue():
        stream = sources.read_committed(workspace.queue("t_discovery:items"), batches=2)
        runner.run_until_drained(workspace, "take", stream, sink.append)
        return collect_sorted_column(sink.read(), "url")

    assert drain_queue() == []
    queue.append(messages(spark, "a"))
    queue.append(messages(spark, "b"))
    success_marker_path(queue.commits()[-1]).unlink()
    assert drain_queue() == drain_queue() == ["a"]
    success_marker_path(queue.commits()[-1]).touch()
    assert drain_queue() == ["a", "b"]
    queue.append(messages(spark, "never read"))
    queue.replace(messages(spark, "c"))
    assert drain_queue() == ["a", "b", "c"]


def test_restarted_drain_processes_each_message_exactly_once(spark, sample, workspace):
    with stopping(runner, "run_together", call=2, after=True):
        queue_drain_job(spark, sample.dir, workspace.root, queue="t_discovery:other")
    result = queue_drain_job(
        spark, sample.dir, workspace.root, queue="t_discovery:other"
    )
    outcomes = assert_same_rows(result, details.queue_drain_job(sample))

    def get_keys_with_outcome(*kinds):
        return sorted(
            get_fields(row, "run_ts", "url")
            for row in outcomes
            if row["outcome"] in kinds
        )

    def read_stored_keys(table):
        return sorted(
            get_fields(row, "run_ts", "url") for row in collect_rows(table.read())
        )

    assert read_stored_keys(
        workspace.quarantine("discovered_urls")
    ) == get_keys_with_outcome("unusable")
    assert read_stored_keys(
        workspace.report("unanswered_messages")
    ) == get_keys_with_outcome("unanswered")
    sent_queue = workspace.queue("t_products:sent")
    bodies = collect_rows(sent_queue.read())
    requested = sorted((body["run_ts"], url) for body in bodies for url in body["urls"])
    assert (
        requested == get_keys_with_outcome("product", "no_product", "unanswered")
        and len(sent_queue.commits()) >= 3
    )
    for body in bodies:
        keys = [
            request["variables"]["productKey"] for request in json.loads(body["body"])
        ]
        assert keys == body["product_keys"] and len(keys) <= 3

    response_keys = {get_fields(row, "capture_id", "pos") for row in outcomes}
    expected = [
        r
        for r in details.t_product_job(sample)
        if get_fields(r, "capture_id", "pos") in response_keys
    ]
    loaded_df = (
        Warehouse(workspace, "queue_drain")
        .loaded()
        .drop("row_id", "file_path", "line_no")
    )
    assert assert_same_rows(loaded_df, expected)


def test_polling_drain_consumes_new_messages_until_idle_timeout(
    spark, make_tables, workspace, monkeypatch
):
    arrivals = {2: "a", 8: "b", 16: "c"}
    clock = SimpleNamespace(now=0)

    def fake_sleep(seconds):
        clock.now += seconds
        if key := arrivals.get(clock.now):
            workspace.queue("t_discovery:items").append(messages(spark, f"shop/{key}"))

    monkeypatch.setattr(
        sources, "time", SimpleNamespace(sleep=fake_sleep, monotonic=lambda: clock.now)
    )
    data_dir = make_tables(**build.t_crawl_tables()).dir
    poll_options = dict(poll_seconds=1, idle_seconds=7)
    result = queue_drain_job(
        spark, data_dir, workspace.root, skip_discovery=True, **poll_options
    )
    assert collect_sorted_column(result.where("product_rows = 1"), "product_key") == [
        "a",
        "b",
    ]


def test_rejects_path_traversal_in_queue_name(workspace):
    with pytest.raises(ValueError):
        workspace.queue("../elsewhere", like="t_discovery:items")
