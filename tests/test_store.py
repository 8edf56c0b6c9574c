"""Tests for table storage and the shared checkpoint directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfline.sources import scratch
from shelfline.sources.queues import QueueStore
from shelfline.sources.store import MergeTable
from shelfline.sources.workspace import Workspace
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows


def numbers(spark, *bounds):
    return spark.range(*bounds, numPartitions=2)


def test_read_returns_latest_replace_and_subsequent_appends(spark, workspace):
    table = workspace.table("numbers")
    table.append(numbers(spark, 2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(numbers(spark, 20, 21))
    assert collect_sorted_column(workspace.table("numbers").read(), "id") == [
        10,
        11,
        20,
    ]
    assert collect_sorted_column(snapshot_df, "id") == [0, 1]


def test_labelled_append_is_idempotent(spark, workspace):
    for _ in range(2):
        workspace.table("numbers").append(numbers(spark, 2), "first")
    assert collect_sorted_column(workspace.table("numbers").read(), "id") == [0, 1]
    with pytest.raises(ValueError):
        workspace.table("numbers").append(numbers(spark, 2), "../first")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, workspace):
    table = workspace.table("numbers")
    table.append(numbers(spark, 1))
    with pytest.raises(Exception, match="lost"):
        failing_df = numbers(spark, 4).selectExpr(
            "if(id < 3, id, raise_error('lost')) AS id"
        )
        table.replace(failing_df, "next")
    assert collect_sorted_column(table.read(), "id") == [0]
    table.replace(numbers(spark, 2, 4), "next")
    assert collect_sorted_column(table.read(), "id") == [2, 3]


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(workspace):
    assert workspace.queue("t_discovery:items").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        workspace.table("unknown").read()


def test_queue_preserves_microsecond_precision(spark, workspace):
    queue = workspace.queue("t_discovery:start_urls")
    message = spark.sql(
        "SELECT timestamp_micros(1741487407000001) run_ts, '' category_slug"
    )
    queue.replace(message)
    assert_same_rows(queue.read(), collect_rows(message))


def test_merge_table_compaction_has_bounded_write_amplification(spark, workspace):
    table = MergeTable(
        workspace.table("numbers"), lambda df: df.distinct(), min_pending=1
    )
    for batch in range(40):
        changes = spark.range(batch * 5000, batch * 5000 + 5001, numPartitions=1)
        table.upsert(changes.selectExpr("xxhash64(id) AS id"), f"batch-{batch}")
    table.upsert(numbers(spark, 90, 91), "batch-0")
    assert table.read().count() == 200_001
    commits = table.table.commits()
    assert 3 <= sum(commit.mode == "replace" for commit in commits) <= 6
    assert sum(map(table.table.size_of, commits)) < 3 * 40 * table.table.size_of(
        commits[0]
    )


def test_keyed_table_upsert_replaces_all_rows_for_key(spark, workspace):
    table = workspace.keyed_table("parity", "odd bigint, id bigint", ["odd"])
    for bounds in ((4,), (7, 8)):
        table.upsert(numbers(spark, *bounds).selectExpr("id % 2 AS odd", "id"))
    assert collect_sorted_column(table.read(), "id") == [0, 2, 7]
    assert collect_sorted_column(
        table.read_keys(spark.sql("SELECT 1L AS odd")), "id"
    ) == [7]


def test_replace_with_empty_dataframe_clears_queue(spark, workspace):
    store = QueueStore(workspace)
    rows = "('a', 1L, 'x'), ('a:old', 2L, 'y'), ('b', 3L, NULL)"
    messages = spark.sql(f"FROM VALUES {rows} AS m(queue_name, message_id, payload)")
    store.start_from(messages)
    store.replace("a", messages.where("false"))
    assert collect_rows(store.read()) == [
        {"queue_name": "b", "message_id": 3, "payload": None}
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(Workspace(spark).root).parent == checkpoint_dir
    assert all(
        str(checkpoint_dir) in file
        for file in scratch.stage_as_parquet(spark.range(1)).inputFiles()
    )
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()


def mock_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


def test_cluster_requires_explicit_checkpoint_dir():
    session, checkpoint_dirs = mock_session_without_checkpoint_dir("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
    assert not checkpoint_dirs


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session, checkpoint_dirs = mock_session_without_checkpoint_dir("local[2]")
    assert [scratch.get_checkpoint_dir(session)] == checkpoint_dirs
