"""Crawl stage three: build product feeds from detail replies, and audit the stage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from shelfline.marketplaces import MARKETPLACES, B, Marketplace, T
from shelfline.operators import b_products, details, listings, t_products
from shelfline.operators.dedupe import deduplicate_captures
from shelfline.session import run_together
from shelfline.sources.feeds import append_to_feeds, read_feeds, write_feeds
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_for_parsing
from shelfline.sources.workspace import Workspace


def publish_feeds(
    workspace: Workspace,
    site: Marketplace,
    records: DataFrame,
    parsed_replies: DataFrame,
    files: int | None = None,
    is_partial: bool = False,
) -> DataFrame:
    """Write records to feeds and concurrently report the site's failed and unparseable replies.

    Each line also identifies its source capture. Returns the records, read back with their declared
    schema in a mode that fails on any malformed line. A partial crawl appends only the missing
    records instead of overwriting the feeds.
    """
    spark = workspace.spark
    root = workspace.root
    key = t_products.RECORD_KEY

    def write_records() -> list[str]:
        if is_partial:
            return append_to_feeds(records, root, key, files)
        return write_feeds(records, root, records.columns, files)

    issues = details.find_reply_issues(parsed_replies)
    feed_dirs, _ = run_together(
        spark,
        write_records,
        lambda: workspace.report(site.stage("products")).replace(issues),
    )
    feeds = read_feeds(spark, feed_dirs, records.schema, editions_only=True).drop(
        "folder"
    )
    return feeds.join(records.select(key), key, "left_semi") if is_partial else feeds


def t_product_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Parse T's detail replies into one product record per variant and write each run's feed.

    Returns the feeds. A product that was fetched twice appears twice.
    """
    replies = materialize(
        deduplicate_captures(_read_parsed_replies(spark, data_dir, T))
    )
    records = t_products.build_t_records(t_products.explode_product_layouts(replies))
    return publish_feeds(Workspace(spark, out_dir), T, records, replies, files)


def b_product_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Parse B's summaries into one product record per URL and run, and write each run's feed.

    Returns the feeds. Also overwrites the ``b_products:items`` queue with the records.
    """
    workspace = Workspace(spark, out_dir)
    replies = materialize(_read_parsed_replies(spark, data_dir, B))
    records = materialize(b_products.build_deduplicated_b_records(replies))
    feeds, _ = run_together(
        spark,
        lambda: publish_feeds(workspace, B, records, replies, files),
        lambda: workspace.queue("b_products:items").replace(records),
    )
    return feeds


def unpack_batch_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each element of T's batched replies with the request at the same position.

    Unmatched requests and unmatched reply elements are also included.
    """
    replies = read_for_parsing(spark, data_dir, "detail_replies")
    pairs = t_products.pair_with_requests(replies, t_products.URL_ONLY_LAYOUT_SCHEMA)
    pairs = pairs.withColumn("product_url", col("layout.basicInfo.url"))
    return deduplicate_captures(pairs.drop("run_ts", "layout"), "pos")


def b_variant_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enqueue detail URLs for the other variants of B's listed products and return the queue."""
    queue = Workspace(spark, out_dir).queue("b_products:requests")
    queue.replace(
        b_products.build_variant_requests(_read_b_option_summaries(spark, data_dir))
    )
    return queue.read()


def b_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group B's variants into product families, even if no single reply lists every variant."""
    return b_products.group_variant_families(_read_b_option_summaries(spark, data_dir))


def detail_resume_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each marketplace's queue of discovered products whose details are still pending.

    Returns the union of both queues. The ``detail_resume`` report counts each run's discovered,
    answered and pending URLs.
    """
    workspace = Workspace(spark, out_dir)
    parsed = listings.parse_listings(read_for_parsing(spark, data_dir, "listing_pages"))
    replies = read_for_parsing(spark, data_dir, "detail_replies")
    urls = materialize(
        details.compute_fetch_status(
            listings.extract_product_sightings(parsed), replies
        )
    )
    counts = urls.groupBy("run_ts", "marketplace").agg(
        count("*").alias("discovered"),
        count_if("answered").alias("answered"),
        expr("count_if(NOT answered) AS pending"),
    )

    def queue_pending(site: Marketplace) -> DataFrame:
        queue = workspace.queue(site.stage("products:pending"))
        queue.replace(urls.where("NOT answered").where(site.owns_row()))
        return queue.read()

    t_pending, b_pending, _ = run_together(
        spark,
        *[partial(queue_pending, site) for site in MARKETPLACES],
        lambda: workspace.report("detail_resume").replace(counts),
    )
    return t_pending.unionByName(b_pending)


def _read_parsed_replies(
    spark: SparkSession, data_dir: str, site: Marketplace
) -> DataFrame:
    return details.parse_replies(
        read_for_parsing(spark, data_dir, "detail_replies"), site
    )


def _read_b_option_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = read_for_parsing(spark, data_dir, "detail_replies")
    return b_products.parse_product_summaries(
        replies, b_products.OPTIONS_ONLY_SUMMARY_SCHEMA
    )
