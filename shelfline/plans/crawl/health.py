"""Crawl health metrics across all stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from shelfline.operators import details, listings, reply_shapes, responses
from shelfline.operators.menus import extract_run_categories
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_captures, read_for_parsing
from shelfline.sources.workspace import Workspace


def route_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count ok, empty and failed responses by stage, run and marketplace.

    Failed responses are listed in the ``error_responses`` report.
    """
    captures = read_captures(spark, data_dir)
    Workspace(spark, out_dir).report("error_responses").replace(
        responses.error_responses(captures)
    )
    return responses.count_outcomes(captures)


def retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stage's requests that succeeded on the first attempt, on a retry, or never."""
    return responses.summarize_retry_outcomes(read_captures(spark, data_dir))


def worker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load and errors across workers to detect blocked or idle machines.

    ``relative_load`` is 1 for a worker with an even share of its stage's responses.
    """
    return responses.summarize_worker_outcomes(read_captures(spark, data_dir))


def reply_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by tracking every field path and JSON type in the detail replies.

    ``change`` marks each path and type as ``new``, ``kept`` or ``gone`` in a run.
    """
    replies = read_for_parsing(spark, data_dir, "detail_replies")
    return reply_shapes.detect_schema_drift(reply_shapes.count_shapes(replies))


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-stage funnel counts to show where products drop out of a crawl.

    Returns one row per run and marketplace, counting menu categories, categories with a usable
    listing page, discovered product URLs, and discovered URLs whose details were fetched.
    """
    menu_categories = extract_run_categories(
        read_for_parsing(spark, data_dir, "category_pages")
    )
    pages = materialize(
        listings.parse_listings(read_for_parsing(spark, data_dir, "listing_pages"))
    )
    listed_categories = pages.where(
        "outcome != 'failed' AND category IS NOT NULL"
    ).select(*menu_categories.columns)
    replies = read_for_parsing(spark, data_dir, "detail_replies")
    urls = details.compute_fetch_status(
        listings.extract_product_sightings(pages), replies
    )
    return (
        menu_categories.withColumn("shown", lit(True))
        .unionByName(
            listed_categories.distinct().withColumn("listed", lit(True)),
            allowMissingColumns=True,
        )
        .unionByName(urls, allowMissingColumns=True)
        .groupBy("run_ts", "marketplace")
        .agg(
            count("shown").alias("menu_categories"),
            count("listed").alias("listed_categories"),
            count("url").alias("discovered_urls"),
            count_if("answered").alias("answered_urls"),
        )
    )
