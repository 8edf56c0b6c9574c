"""Sessionize worker activity: a session ends when a worker is idle for longer than a timeout.

A worker's captures are never sorted in a single partition. They are first pre-aggregated into time
buckets the length of the timeout, which cannot contain a session gap. Each day's bounded number of
buckets is then merged, and only the partial sessions near midnight are merged across days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, pmod, unix_micros, when

from shelfline.functions.status import is_error

IDLE_SECONDS = 7
ACTIVITY_SESSION_SCHEMA = (
    "marketplace string, worker string, started_at timestamp, ended_at timestamp, "
    "responses bigint, errors bigint"
)

_WORKER_KEY = ["marketplace", "worker"]
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def daily_spells(captures: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Build sessions from deduplicated captures, split at midnight (UTC)."""
    buckets = captures.groupBy(
        *_WORKER_KEY,
        _time_bucket("captured_at", _MICROS_PER_DAY),
        _time_bucket("captured_at", idle_seconds * _MICROS_PER_SECOND),
    ).agg(
        F.min("captured_at").alias("started_at"),
        F.max("captured_at").alias("ended_at"),
        count("*").alias("responses"),
        count_if(is_error()).alias("errors"),
    )
    return merge_within_days(buckets, idle_seconds)


def merge_within_days(pieces: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Merge the :func:`daily_spells` sessions from different sets of captures within each day."""
    return _merge_sessions(
        pieces, _time_bucket("started_at", _MICROS_PER_DAY), idle_seconds
    )


def merge_sessions_across_days(
    pieces: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Build complete sessions from partial sessions that are already merged within each day."""
    idle_micros = idle_seconds * _MICROS_PER_SECOND
    earliest_day = _time_bucket("started_at", _MICROS_PER_DAY, -idle_micros)
    latest_day = _time_bucket("ended_at", _MICROS_PER_DAY, idle_micros)
    return _merge_sessions(
        pieces, when(earliest_day == latest_day, earliest_day), idle_seconds
    )


def _time_bucket(
    timestamp_col: str, bucket_micros: int, offset_micros: int = 0
) -> Column:
    micros = unix_micros(timestamp_col) + offset_micros
    return micros - pmod(micros, lit(bucket_micros))


def _merge_sessions(
    pieces: DataFrame, partition_key: Column, idle_seconds: int
) -> DataFrame:
    worker_window = Window.partitionBy(*_WORKER_KEY, "block").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        worker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("started_at") - unix_micros(previous_end)
    return (
        pieces.withColumn("block", partition_key)
        .withColumn("after_break", gap_micros > idle_seconds * _MICROS_PER_SECOND)
        .withColumn("spell", count_if("after_break").over(worker_window))
        .groupBy(*_WORKER_KEY, "block", "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("responses").alias("responses"),
            F.sum("errors").alias("errors"),
        )
        .drop("block", "spell")
    )
