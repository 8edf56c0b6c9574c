"""Tests for long-running streaming queries and bounded deduplication state."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from shelfline.sources.warehouse import Warehouse
from shelfline.streaming import runner
from shelfline.streaming.crawl import stream_discovery, stream_products
from shelfline.streaming.queues import stream_url_dedupe
from tests.support import builders as build
from tests.support.compare import collect_sorted_column
from tests.support.faults import stopping
from tests.support.tables import write_file


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


def write_file_atomically(data_dir, table, file_index, rows):
    """Atomically add a file to a table's directory. Files are streamed in `file_index` order."""
    temp_path = data_dir / f"{table}.parquet" / f".{file_index}.parquet"
    write_file(temp_path, table, rows)
    os.utime(temp_path, (file_index, 1_700_000_000 + file_index))
    temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))


def wait_for(condition):
    deadline = time.monotonic() + 240
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def make_queue_message(message_id, url, minute):
    overrides = {"pushed_at": build.RUNS[0] + timedelta(minutes=minute)}
    return build.message(message_id, "t_discovery:items", url) | overrides


def test_running_query_processes_each_new_file_exactly_once(spark, data, workspace):
    def write_replies(file_index, *keys):
        rows = [
            build.capture(ord(key), "T", "u", build.t_element("shop", key))
            for key in keys
        ]
        write_file_atomically(data, "detail_replies", file_index, rows)

    def has_loaded(batches):
        return (
            lambda: future.done()
            or len(Warehouse(workspace).table.commits()) == batches
        )

    (data / "detail_replies.parquet").mkdir(parents=True)
    with ThreadPoolExecutor() as pool:
        options = dict(poll_seconds=0.1, table="streamed_products")
        future = pool.submit(
            stream_products, spark, str(data), workspace.root, **options
        )
        try:
            wait_for(lambda: future.done() or spark.streams.active)
            write_replies(1, "a")
            wait_for(has_loaded(1))
            write_replies(2, "a", "b")
            wait_for(has_loaded(2))
            assert not future.done()
            spark.streams.active[0].processAllAvailable()
            assert collect_sorted_column(spark.table("streamed_products"), "name") == [
                "a",
                "b",
            ]
        finally:
            for query in spark.streams.active:
                query.stop()
        assert collect_sorted_column(future.result(), "name") == ["a", "b"]

    write_replies(3, "b", "c")
    result = stream_products(
        spark, str(data), workspace.root, poll_seconds=0.1, idle_seconds=0.2
    )
    assert (
        collect_sorted_column(result, "name") == ["a", "b", "c"]
        and not spark.streams.active
    )
    write_replies(4, "d")
    assert collect_sorted_column(
        stream_products(spark, str(data), workspace.root), "name"
    ) == list("abcd")


def test_polling_jobs_stop_on_idle_timeout_even_without_input(spark, data, out_dir):
    poll_options = dict(poll_seconds=0.1, idle_seconds=0.2)
    (data / "listing_pages.parquet").mkdir(parents=True)
    assert stream_discovery(spark, str(data), out_dir, **poll_options).isEmpty()
    write_file_atomically(
        data, "queue_messages", 0, [make_queue_message(n, "u", n) for n in range(3)]
    )
    deduped_df = stream_url_dedupe(
        spark, str(data), out_dir, forget_seconds=600, **poll_options
    )
    assert (
        collect_sorted_column(deduped_df, "url") == ["u"] and not spark.streams.active
    )


def test_polling_requires_directory_and_idle_timeout_requires_polling(
    spark, make_tables
):
    with pytest.raises(ValueError, match="only a folder"):
        stream_products(spark, make_tables().dir, poll_seconds=1)
    with pytest.raises(ValueError, match="polls"):
        stream_products(spark, make_tables().dir, idle_seconds=1)


def test_dedupe_state_with_ttl_stays_bounded_over_forty_batches(
    spark, data, out_dir, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(runner, "task_count", lambda _: 1)
    for minute in range(40):
        # Ten new URLs per minute, plus duplicates of the previous minute's ten.
        url_ids = range(max(10 * minute - 10, 0), 10 * minute + 10)
        rows = [
            make_queue_message(1000 * minute + n, f"u{n:03}", minute) for n in url_ids
        ]
        write_file_atomically(data, "queue_messages", minute, rows)

    queries, original_start = [], runner.start

    def start_and_record(*args, **kwargs):
        queries.append(original_start(*args, **kwargs))
        return queries[0]

    monkeypatch.setattr(runner, "start", start_and_record)
    deduped_df = stream_url_dedupe(
        spark, str(data), out_dir, batches=40, forget_seconds=120
    )
    assert collect_sorted_column(deduped_df, "url") == [f"u{n:03}" for n in range(400)]
    batch_states = [
        batch.stateOperators
        for batch in queries[0].recentProgress
        if batch.numInputRows
    ]
    state_sizes = [
        sum(state.numRowsTotal for state in operators) for operators in batch_states
    ]
    assert len(state_sizes) == 40 and max(state_sizes[:10]) == max(state_sizes) == 150


def test_dedupe_with_ttl_does_not_drop_late_urls(spark, data, out_dir):
    batches = [
        [("a", 0), ("a", 0), ("b", 1)],
        [("a", 5), ("c", 60)],
        [("c", 65), ("d", 66)],
        [("late", 2), ("late", 3), ("d", 67)],
        [("a", 68), ("c", 68)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            make_queue_message(10 * batch_id + n, *message)
            for n, message in enumerate(batch)
        ]
        write_file_atomically(data, "queue_messages", batch_id, rows)
    with stopping(runner, "run_together", call=4, after=True):
        stream_url_dedupe(spark, str(data), out_dir, batches=5, forget_seconds=600)
    deduped_df = stream_url_dedupe(
        spark, str(data), out_dir, batches=5, forget_seconds=600
    )
    assert collect_sorted_column(deduped_df, "url") == ["a", "a", "b", "c", "d", "late"]
