"""Streaming jobs for URL discovery and product extraction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    explode,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
)

from shelfline.operators import details, listings
from shelfline.operators.t_products import RECORD_KEY
from shelfline.schemas import PRODUCT_FIELDS
from shelfline.sources.warehouse import Warehouse
from shelfline.sources.workspace import Workspace
from shelfline.streaming.runner import DEFAULT_BATCHES, Follow, run_until_drained
from shelfline.streaming.seen import deduplicate_stream
from shelfline.streaming.sources import read_stream_for_parsing


def stream_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: float | None = None,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Extract product and follow-up listing URLs from streamed listing pages, deduplicated per run.

    Returns the union of the ``discovery:products`` and ``discovery:listings`` queues. Failed pages
    are written to the ``discovery_failures`` report. If ``poll_seconds`` is set, the job polls for
    new files until it has been idle for ``idle_seconds``.
    """
    workspace = Workspace(spark, out_dir)
    follow = Follow.of(poll_seconds, idle_seconds)
    captures = read_stream_for_parsing(
        workspace, data_dir, "listing_pages", batches, follow
    )
    pages = listings.parse_listings(captures)
    is_failed = expr("outcome = 'failed'")

    def tag_urls(kind: str, urls: Column) -> Column:
        return struct(lit(kind).alias("kind"), urls.alias("urls"))

    url_groups = array(
        tag_urls("product", listings.listed_product_urls()),
        tag_urls("listing", listings.requests_to_follow()["url"]),
        tag_urls("failure", when(is_failed, array("url"))),
    )
    failure = when(is_failed, struct("capture_id", "status")).alias("failure")
    discovered_urls = (
        pages.select("run_ts", "marketplace", failure, inline(url_groups))
        .select(
            "run_ts", "marketplace", "failure", "kind", explode("urls").alias("url")
        )
        .where("url IS NOT NULL")
    )
    product_queue = workspace.queue("discovery:products")
    listing_queue = workspace.queue("discovery:listings")
    failure_report = workspace.report("discovery_failures")

    def report_failures(batch: DataFrame, label: str) -> None:
        failures = batch.where("kind = 'failure'")
        failures = failures.select("run_ts", "marketplace", "url", "failure.*")
        failure_report.append(failures, label)

    run_until_drained(
        workspace,
        "discovery",
        deduplicate_stream(discovered_urls, discovered_urls.columns),
        lambda batch, label: product_queue.append(
            batch.where("kind = 'product'"), label
        ),
        lambda batch, label: listing_queue.append(
            batch.where("kind = 'listing'"), label
        ),
        report_failures,
        mode="update",
        follow=follow,
    )
    return product_queue.read().unionByName(listing_queue.read())


def stream_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: float | None = None,
    idle_seconds: float | None = None,
    table: str | None = None,
) -> DataFrame:
    """Append records from streamed detail replies to the product table and return all loaded rows.

    Captures are deduplicated by ID, and only the ID is kept in state. Failed and unparseable
    replies are quarantined. Each body is parsed once and retained only for parsing.

    If ``poll_seconds`` is set, the job polls for new files until it has been idle for
    ``idle_seconds``. If ``table`` is set, each batch can be queried under that name once loaded.
    """
    workspace = Workspace(spark, out_dir)
    follow = Follow.of(poll_seconds, idle_seconds)
    warehouse = Warehouse(workspace, "stream", table)
    quarantine = workspace.quarantine("replies")
    replies = read_stream_for_parsing(
        workspace, data_dir, "detail_replies", batches, follow
    )
    parsed = details.parse_replies(replies).selectExpr(
        "capture_id", "struct(*) AS reply"
    )
    # Only IDs go through the state store. They are matched back to their replies in each batch.
    new_ids = deduplicate_stream(replies, ["capture_id"]).withColumn(
        "is_new", lit(True)
    )

    def select_new_replies(batch: DataFrame) -> DataFrame:
        merged = batch.groupBy("capture_id").agg(
            first("reply", ignorenulls=True).alias("reply"),
            bool_or("is_new").alias("is_new"),
        )
        return merged.where("is_new").select("reply.*")

    def quarantine_unusable(batch: DataFrame, label: str) -> None:
        quarantine.append(
            batch.where(details.is_unusable()).select(replies.columns), label
        )

    run_until_drained(
        workspace,
        "products",
        parsed.unionByName(new_ids, allowMissingColumns=True),
        lambda batch, label: warehouse.load(
            details.extract_product_records(batch), label=label
        ),
        quarantine_unusable,
        mode="update",
        prepare=select_new_replies,
        follow=follow,
    )
    return warehouse.loaded().select(*RECORD_KEY, "run_ts", *PRODUCT_FIELDS)
