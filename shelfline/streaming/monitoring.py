"""Streaming jobs that monitor a crawl's errors, worker activity and fetch lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfline.functions.status import is_ok
from shelfline.marketplaces import B
from shelfline.operators import activity, listings, responses
from shelfline.sources.store import MergeTable
from shelfline.sources.workspace import Workspace
from shelfline.streaming.runner import DEFAULT_BATCHES, run_until_drained
from shelfline.streaming.seen import deduplicate_stream
from shelfline.streaming.sources import read_stream, read_stream_for_parsing


def stream_error_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain and return per-minute detail reply, error and throttling counts by marketplace.

    Windows use event time, so a late reply still counts toward the minute it was captured in.
    """
    workspace = Workspace(spark, out_dir)
    captures = _stream_deduplicated_captures(workspace, data_dir, batches)
    target = workspace.table(
        "error_windows", responses.count_outcomes_per_minute(captures).schema
    )
    table = MergeTable(target, responses.merge_minutes)
    run_until_drained(
        workspace,
        "error_windows",
        captures,
        lambda batch, label: table.upsert(
            responses.count_outcomes_per_minute(batch), label
        ),
        mode="update",
    )
    return table.read()


def stream_worker_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Sessionize each detail worker's activity using a seven-second inactivity gap.

    Each batch is upserted into the stored daily sessions, where a late capture may merge two
    sessions. Once the input is drained, sessions are merged across midnight and written to
    ``worker_spells``, which is returned.
    """
    workspace = Workspace(spark, out_dir)
    daily_sessions = MergeTable(
        workspace.table("daily_spells", activity.ACTIVITY_SESSION_SCHEMA),
        activity.merge_within_days,
    )
    run_until_drained(
        workspace,
        "worker_spells",
        _stream_deduplicated_captures(workspace, data_dir, batches),
        lambda batch, label: daily_sessions.upsert(activity.daily_spells(batch), label),
        mode="update",
    )
    sessions = workspace.table("worker_spells")
    sessions.replace(activity.merge_sessions_across_days(daily_sessions.read()))
    return sessions.read()


def stream_fetch_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain and return the lag between discovery and detail fetch for each B product.

    The two streams are unioned into one aggregation that keeps two timestamps per URL in state.
    A stream-stream outer join would have to buffer rows and drop late data.
    """
    workspace = Workspace(spark, out_dir)
    pages = read_stream_for_parsing(
        workspace, data_dir, "listing_pages", batches
    ).where(B.owns_row())
    keys = ["run_ts", "url"]
    columns = [*keys, "marketplace", "captured_at", "status"]
    replies = read_stream(workspace, data_dir, "detail_replies", batches, columns)
    listed_products = listings.extract_product_sightings(listings.parse_listings(pages))
    discovered = listed_products.selectExpr(*keys, "captured_at AS discovered_at")
    fetched = replies.where(B.owns_row() & is_ok()).selectExpr(
        *keys, "captured_at AS fetched_at"
    )
    lag_seconds = expr("(unix_micros(fetched_at) - unix_micros(discovered_at)) / 1e6")
    fetch_lags = (
        discovered.unionByName(fetched, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[F.min(column).alias(column) for column in ("discovered_at", "fetched_at")]
        )
        .where("discovered_at IS NOT NULL")
        .withColumn("lag_seconds", lag_seconds)
    )
    table = workspace.keyed_table("fetch_lag", fetch_lags.schema, keys)
    run_until_drained(workspace, "fetch_lag", fetch_lags, table.upsert, mode="update")
    return table.read()


def _stream_deduplicated_captures(
    workspace: Workspace, data_dir: str, batches: int
) -> DataFrame:
    columns = ["capture_id", "marketplace", "worker", "captured_at", "status"]
    replies = read_stream(workspace, data_dir, "detail_replies", batches, columns)
    return deduplicate_stream(replies, columns)
