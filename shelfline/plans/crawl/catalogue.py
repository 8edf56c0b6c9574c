"""End-to-end crawl jobs for each marketplace: categories, discovery, products and warehouse load.

Each stage reads the queue written by the previous stage and processes only the captures requested
by that queue in the same run. The ``t_catalogue`` or ``b_catalogue`` report records each stage's
row count, or the stage at which the job failed.

Loads are idempotent, so a job can be rerun after an interruption or when late captures arrive:
only records it has not already loaded are appended. Rows loaded by other jobs are not affected.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, desc

from shelfline.functions.site_urls import (
    extract_b_category_code,
    extract_listing_category,
)
from shelfline.marketplaces import B, Marketplace, T
from shelfline.operators import b_products, category_tree, listings, reach, t_products
from shelfline.operators.dedupe import deduplicate_captures, top_n_per_key
from shelfline.operators.details import parse_replies
from shelfline.operators.joins import Lookup, build_key_lookup
from shelfline.operators.messages import (
    B_START_QUEUE,
    T_START_QUEUE,
    build_start_messages,
)
from shelfline.plans.crawl.categories import queue_b_categories, queue_t_categories
from shelfline.plans.crawl.details import publish_feeds
from shelfline.plans.crawl.discovery import queue_discoveries
from shelfline.plans.crawl.stages import Stages
from shelfline.schemas import PRODUCT_FIELDS
from shelfline.sources.scratch import materialize
from shelfline.sources.start_urls import parse_start_url_lines
from shelfline.sources.tables import read_for_parsing, read_table
from shelfline.sources.warehouse import Warehouse
from shelfline.sources.workspace import Workspace

DRY_RUN_SLUG_COUNT = 2

_RUN_CATEGORY_KEY = ["run_ts", "category"]


def catalogue_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workers: int | None = None,
    dry_run: bool = False,
    attempt: str | None = None,
    start_url: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run T's full crawl, from menu pages to the product table, and return the loaded rows.

    ``workers`` sets the number of files per feed; by default each Spark task writes one file.
    ``dry_run`` limits the crawl to the last two category slugs of each run, and ``start_url`` to
    the menu page at that URL. Either makes it a partial crawl, which returns only the rows it
    reaches and appends only missing records to each feed. Restarting with the same ``attempt``,
    input and options skips completed stages. No record is loaded twice. If ``table`` is set, the
    product table is registered in the catalog under that name.
    """
    workspace = Workspace(spark, out_dir)
    warehouse = _warehouse(workspace, T, table)
    scope = {"data_dir": data_dir, "dry_run": dry_run, "start_url": start_url}
    is_partial = dry_run or start_url is not None
    load_products = partial(
        _run_t_products, workspace, warehouse, data_dir, workers, is_partial
    )
    with Stages(workspace.report("t_catalogue"), attempt, **scope) as stages:
        stages.run(
            "categories", lambda: _run_t_categories(workspace, data_dir, start_url)
        )
        stages.run("handover", lambda: _run_slug_handover(workspace, dry_run))
        stages.run("discovery", lambda: _run_t_discovery(workspace, data_dir))
        stages.run("products", load_products)
    return _read_t_result(workspace, is_partial)


def catalogue_dry_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workers: int | None = None,
) -> DataFrame:
    """Run every stage of T's crawl on only the last two category slugs of each run."""
    return catalogue_run(spark, data_dir, out_dir, workers, dry_run=True)


def start_page_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the slugs, URLs and product rows reachable from each candidate T start page.

    Use this to choose a ``start_url`` for :func:`catalogue_run`. The ``start_pages`` report lists
    the pages that yield no categories.
    """
    menu_pages, listing_pages, replies = (
        read_for_parsing(spark, data_dir, name).where(T.owns_row())
        for name in ("category_pages", "listing_pages", "detail_replies")
    )
    menus = materialize(category_tree.traverse_menus(menu_pages))
    sightings = listings.extract_product_sightings(
        listings.parse_listings(listing_pages)
    )
    paired_replies = t_products.pair_with_requests(replies)
    reach_counts = materialize(
        reach.compute_start_page_reach(menus, sightings, paired_replies)
    )
    pages_without_slugs = reach_counts.where("slugs = 0").select("run_ts", "start_url")
    Workspace(spark, out_dir).report("start_pages").replace(pages_without_slugs)
    return reach_counts


def b_catalogue_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workers: int | None = None,
    attempt: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run B's full crawl, from start lists and menus to the product table; return the loaded rows.

    Variants of listed products are followed one level deep. ``workers`` sets the number of files
    per feed. Restarting with the same ``attempt`` skips completed stages. No record is loaded
    twice. If ``table`` is set, the product table is registered in the catalog under that name.
    """
    workspace = Workspace(spark, out_dir)
    warehouse = _warehouse(workspace, B, table)
    with Stages(workspace.report("b_catalogue"), attempt, data_dir=data_dir) as stages:
        stages.run("start_urls", lambda: _run_b_start_urls(workspace, data_dir))
        stages.run("categories", lambda: _run_b_categories(workspace, data_dir))
        stages.run("discovery", lambda: _run_b_discovery(workspace, data_dir))
        stages.run(
            "products", lambda: _run_b_products(workspace, warehouse, data_dir, workers)
        )
    return _read_loaded_products(workspace, B, "capture_id")


def _run_t_categories(
    workspace: Workspace, data_dir: str, start_url: str | None
) -> DataFrame:
    pages = read_for_parsing(workspace.spark, data_dir, "category_pages")
    if start_url is not None:
        pages = pages.where(col("url") == start_url)
    return queue_t_categories(workspace, pages).read()


def _run_slug_handover(workspace: Workspace, dry_run: bool) -> DataFrame:
    slugs = workspace.queue("t_categories:items").read()
    if dry_run:
        slugs = top_n_per_key(
            slugs, ["run_ts"], [desc("capture_id"), desc("pos")], DRY_RUN_SLUG_COUNT
        )
    queue = workspace.queue(T_START_QUEUE)
    queue.replace(slugs)
    return queue.read()


def _run_t_discovery(workspace: Workspace, data_dir: str) -> DataFrame:
    slugs = (
        workspace.queue(T_START_QUEUE)
        .read()
        .selectExpr("run_ts", "category_slug AS category")
    )
    lookup = build_key_lookup(
        _read_searched_categories(workspace, data_dir, T), slugs, _RUN_CATEGORY_KEY
    )
    pages = read_for_parsing(workspace.spark, data_dir, "listing_pages")
    return queue_discoveries(workspace, T, pages, lookup).read()


def _run_t_products(
    workspace: Workspace,
    warehouse: Warehouse,
    data_dir: str,
    workers: int | None,
    is_partial: bool,
) -> DataFrame:
    """Load discovered T products, selecting replies and ``positions`` by their requests alone."""
    key_columns = t_products.parse_shop_and_key("url")
    discovered = workspace.queue("t_discovery:items").read().withColumns(key_columns)
    requested = t_products.extract_requested_products(
        read_table(workspace.spark, data_dir, "detail_replies")
    )
    captures = (
        build_key_lookup(requested, discovered, ["run_ts", *key_columns])
        .join(requested, "left_semi")
        .groupBy("capture_id")
        .agg(collect_set("pos").alias("positions"), count("*").alias("load"))
    )
    lookup = Lookup(captures, ["capture_id"], "load")
    replies = read_for_parsing(workspace.spark, data_dir, "detail_replies")
    parsed = lookup.parse_matching(replies, partial(parse_replies, site=T), "inner")
    parsed = materialize(deduplicate_captures(parsed))
    layouts = t_products.explode_product_layouts(parsed)
    records = t_products.build_t_records(
        layouts.where("array_contains(positions, pos)")
    )

    feeds = publish_feeds(workspace, T, records, parsed, workers, is_partial)
    warehouse.load(feeds, once_per=t_products.RECORD_KEY)
    if is_partial:
        workspace.table("t_catalogue_reached").replace(
            feeds.select(t_products.RECORD_KEY)
        )
    return _read_t_result(workspace, is_partial)


def _read_t_result(workspace: Workspace, is_partial: bool) -> DataFrame:
    loaded = _read_loaded_products(workspace, T, *t_products.RECORD_KEY)
    if not is_partial:
        return loaded
    crawled_keys = workspace.table("t_catalogue_reached").read()
    return loaded.join(crawled_keys, t_products.RECORD_KEY, "left_semi")


def _run_b_start_urls(workspace: Workspace, data_dir: str) -> DataFrame:
    queue = workspace.queue(B_START_QUEUE)
    lines = read_table(workspace.spark, data_dir, "start_url_lines")
    queue.replace(build_start_messages(parse_start_url_lines(lines)))
    return queue.read()


def _run_b_categories(workspace: Workspace, data_dir: str) -> DataFrame:
    pages = read_for_parsing(workspace.spark, data_dir, "category_pages")
    return queue_b_categories(workspace, pages).read()


def _run_b_discovery(workspace: Workspace, data_dir: str) -> DataFrame:
    """Run B's discovery on the start-list categories in all runs, plus each run's menu ones."""
    start_categories = (
        workspace.queue(B_START_QUEUE).read().selectExpr("category_code AS category")
    )
    links = workspace.queue("b_categories:items").read()
    menu_keys = links.select("run_ts", extract_b_category_code("url").alias("category"))
    listing_keys = _read_searched_categories(workspace, data_dir, B)
    start_keys = listing_keys.distinct().join(start_categories, "category", "left_semi")
    lookup = build_key_lookup(
        listing_keys, menu_keys.unionByName(start_keys), _RUN_CATEGORY_KEY
    )
    pages = read_for_parsing(workspace.spark, data_dir, "listing_pages")
    return queue_discoveries(workspace, B, pages, lookup).read()


def _run_b_products(
    workspace: Workspace, warehouse: Warehouse, data_dir: str, workers: int | None
) -> DataFrame:
    replies = read_for_parsing(workspace.spark, data_dir, "detail_replies").where(
        B.owns_row()
    )

    def parse_queued_replies(level_filter: str, queue_name: str) -> DataFrame:
        candidates = replies.where(level_filter)
        lookup = build_key_lookup(
            candidates, workspace.queue(queue_name).read(), ["run_ts", "url"]
        )
        return materialize(
            lookup.parse_matching(candidates, partial(parse_replies, site=B))
        )

    first_level = parse_queued_replies("scrape_variants", "b_discovery:items")
    workspace.queue("b_products:requests").replace(
        b_products.build_variant_requests(first_level)
    )
    parsed = first_level.unionByName(
        parse_queued_replies("scrape_variants IS NOT TRUE", "b_products:requests")
    )
    feeds = publish_feeds(
        workspace, B, b_products.build_deduplicated_b_records(parsed), parsed, workers
    )
    warehouse.load(feeds, once_per=["run_ts", "url"])
    return _read_loaded_products(workspace, B)


def _read_searched_categories(
    workspace: Workspace, data_dir: str, site: Marketplace
) -> DataFrame:
    """Return the run and the category, parsed from the URL, of each of a site's listing pages."""
    pages = read_table(workspace.spark, data_dir, "listing_pages").where(
        site.owns_row()
    )
    return pages.select("run_ts", extract_listing_category().alias("category"))


def _warehouse(
    workspace: Workspace, site: Marketplace, table_name: str | None = None
) -> Warehouse:
    return Warehouse(workspace, site.stage("catalogue"), table_name)


def _read_loaded_products(
    workspace: Workspace, site: Marketplace, *lineage_columns: str
) -> DataFrame:
    return (
        _warehouse(workspace, site)
        .loaded()
        .select(*lineage_columns, "run_ts", *PRODUCT_FIELDS)
    )
