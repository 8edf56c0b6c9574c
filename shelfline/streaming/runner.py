"""Run streaming queries, until drained or indefinitely, with exactly-once batch writes."""

import threading
import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfline.session import (
    SHUFFLE_PARTITIONS_KEY,
    run_together,
    task_count,
    unless_set,
)
from shelfline.sources.files import FileSystem
from shelfline.sources.workspace import Workspace

DEFAULT_BATCHES = 3
_POLL_INTERVAL_SECONDS = 0.2

# A sink takes a micro-batch and a label that is stable across replays of that batch.
Sink = Callable[[DataFrame, str], None]

# Most deduplication state never expires, so keep it on disk unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local or mounted disk, the default checkpoint manager spawns several processes per rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
# Starting a query temporarily changes the session config, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class Follow(NamedTuple):
    """Polling options: check for new files every ``poll_seconds`` and process each file once.

    The query stops after ``idle_seconds`` without new files or, if that is unset, runs until stopped.
    """

    poll_seconds: float
    idle_seconds: float | None = None

    @classmethod
    def of(
        cls, poll_seconds: float | None, idle_seconds: float | None
    ) -> "Follow | None":
        """Build the polling options, or return None if the job should stop once drained."""
        if poll_seconds is None and idle_seconds is not None:
            raise ValueError("only a query that polls can be idle")
        return None if poll_seconds is None else cls(poll_seconds, idle_seconds)

    def has_waited_enough(self, seconds: float) -> bool:
        return self.idle_seconds is not None and seconds >= self.idle_seconds


def start(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    *sinks: Sink,
    mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    follow: Follow | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to all sinks and stops when the input is drained.

    ``prepare`` transforms each batch once, before it is passed to the sinks. With ``follow`` the
    query keeps running. Both triggers share one checkpoint, so a restart may switch between them.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch) if prepare else batch
        # Materialize the whole batch so state advances even if every sink has already committed it.
        batch.persist().count()
        try:
            writes = [partial(sink, batch, f"{name}-{batch_id}") for sink in sinks]
            run_together(batch.sparkSession, *writes)
        finally:
            batch.unpersist()

    spark = workspace.spark
    defaults = {SHUFFLE_PARTITIONS_KEY: str(task_count(spark)), **_STATE_STORE_DEFAULTS}
    if FileSystem(spark, workspace.root).scheme == "file":
        defaults |= _MOUNTED_DISK_DEFAULTS
    trigger = {"availableNow": True}
    if follow:
        trigger = {
            "processingTime": f"{round(1000 * follow.poll_seconds)} milliseconds"
        }
    # A query copies the session config on start, so the original can be restored immediately.
    with _QUERY_START_LOCK, unless_set(spark, defaults):
        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{workspace.root}/checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


def run_until_drained(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    *sinks: Sink,
    follow: Follow | None = None,
    **options,
) -> None:
    """:func:`start` a query and block until it terminates or reaches its idle timeout."""
    query = start(workspace, name, stream, *sinks, follow=follow, **options)
    try:
        if follow:
            _wait_until_idle(query, follow)
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _wait_until_idle(query: StreamingQuery, follow: Follow) -> None:
    """Block until the idle timeout has elapsed and a final check finds no new data."""

    def get_end_offsets() -> list:
        progress = query.lastProgress
        return [source.endOffset for source in progress.sources] if progress else []

    offsets = get_end_offsets()
    last_active_at = time.monotonic()
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        if timed_out := follow.has_waited_enough(time.monotonic() - last_active_at):
            query.processAllAvailable()
        if offsets != (offsets := get_end_offsets()):
            last_active_at = time.monotonic()
        elif timed_out:
            return
