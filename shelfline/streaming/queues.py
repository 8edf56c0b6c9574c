"""Streaming validation and deduplication of queue messages and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shelfline.operators.messages import decode
from shelfline.operators.requests import REQUEST_DEDUP_KEY, with_request_dedup_key
from shelfline.session import run_together
from shelfline.sources.workspace import Workspace
from shelfline.streaming.runner import DEFAULT_BATCHES, Follow, run_until_drained, start
from shelfline.streaming.seen import WindowedDeduplicator, deduplicate_stream
from shelfline.streaming.sources import read_stream

_DISCOVERY_QUEUES = ["t_discovery:items", "b_discovery:items"]


def stream_queue_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Consume and deduplicate queue messages, and return counts per queue.

    Usable messages are appended to the ``work`` table, and the rest are quarantined.
    """
    workspace = Workspace(spark, out_dir)
    deliveries = read_stream(workspace, data_dir, "queue_messages", batches)
    messages = decode(deduplicate_stream(deliveries, deliveries.columns)).drop(
        "url", "category_slug"
    )
    work_table = workspace.table("work", messages.drop("payload").schema)
    quarantine = workspace.quarantine("messages", messages.drop("work_value").schema)

    def summarize_deliveries(df: DataFrame) -> DataFrame:
        return df.groupBy("queue_name").agg(
            count("*").alias("deliveries"),
            F.min("pushed_at").alias("first_pushed_at"),
            F.max("pushed_at").alias("last_pushed_at"),
        )

    delivery_stats = workspace.table(
        "deliveries", summarize_deliveries(deliveries).schema
    )
    queries = [
        start(
            workspace,
            "intake",
            messages,
            lambda batch, label: work_table.append(
                batch.where("work_value IS NOT NULL"), label
            ),
            lambda batch, label: quarantine.append(
                batch.where("work_value IS NULL"), label
            ),
            mode="update",
        ),
        start(
            workspace,
            "deliveries",
            deliveries.select("queue_name", "pushed_at"),
            lambda batch, label: delivery_stats.append(
                summarize_deliveries(batch), label
            ),
        ),
    ]
    run_together(spark, *[query.awaitTermination for query in queries])

    accepted = work_table.read().selectExpr("queue_name", "true AS usable")
    quarantined = quarantine.read().selectExpr("queue_name", "false AS usable")
    return (
        delivery_stats.read()
        .unionByName(accepted.union(quarantined), allowMissingColumns=True)
        .groupBy("queue_name")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("usable").alias("messages"),
            count_if("usable").alias("usable"),
            F.min("first_pushed_at").alias("first_pushed_at"),
            F.max("last_pushed_at").alias("last_pushed_at"),
        )
    )


def stream_url_dedupe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: float | None = None,
    idle_seconds: float | None = None,
    forget_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate discovered URLs over the lifetime of the stream and return the output queue.

    If ``poll_seconds`` is set, the job polls for new files until it has been idle for
    ``idle_seconds``. Setting ``forget_seconds`` bounds the state, so a URL pushed that much later
    may be emitted again; see :class:`WindowedDeduplicator`. The two deduplication modes share no
    state, so use only one of them per output directory.
    """
    workspace = Workspace(spark, out_dir)
    follow = Follow.of(poll_seconds, idle_seconds)
    messages = read_stream(
        workspace, data_dir, "queue_messages", batches, follow=follow
    )
    urls = decode(messages.where(col("queue_name").isin(_DISCOVERY_QUEUES)))
    urls = urls.where("url IS NOT NULL")
    keys = ["queue_name", "url"]
    queue = workspace.queue("discovery:distinct_items")
    if forget_seconds is None:
        new_urls = deduplicate_stream(urls, keys, "message_id")
        run_until_drained(
            workspace,
            "url_dedupe",
            new_urls,
            queue.append,
            mode="update",
            follow=follow,
        )
        return queue.read()

    deduplicator = WindowedDeduplicator(
        workspace, "recent_urls", keys, "message_id", "pushed_at", forget_seconds
    )

    def enqueue_urls(batch: DataFrame, label: str) -> None:
        queue.append(deduplicator.passing(batch, label), label)

    run_until_drained(
        workspace, "recent_urls", deduplicator.mark(urls), enqueue_urls, follow=follow
    )
    return queue.read()


def stream_request_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate non-exempt requests and return the scheduler queue.

    Exempt requests are always enqueued. They bypass deduplication, so they neither add to its
    state nor suppress other requests.
    """
    workspace = Workspace(spark, out_dir)
    requests = with_request_dedup_key(
        read_stream(workspace, data_dir, "request_log", batches)
    )
    non_exempt = requests.where("NOT exempt")
    deduplicated = deduplicate_stream(
        non_exempt, [*REQUEST_DEDUP_KEY, "exempt"], "request_id"
    )
    queue = workspace.queue("scheduler:requests")
    accepted = deduplicated.unionByName(requests.where("exempt"))
    run_until_drained(
        workspace, "request_filter", accepted, queue.append, mode="update"
    )
    return queue.read()
