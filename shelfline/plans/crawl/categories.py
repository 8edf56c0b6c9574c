"""Crawl stage one: extract the categories to crawl from menu pages."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.urls import after_last_slash
from shelfline.marketplaces import B
from shelfline.operators import category_tree, menus
from shelfline.operators.category_links import extract_category_links
from shelfline.operators.issues import failed_request, list_issues
from shelfline.session import run_together
from shelfline.sources.scratch import materialize
from shelfline.sources.start_urls import parse_start_url_lines
from shelfline.sources.store import Table
from shelfline.sources.tables import read_for_parsing, read_table
from shelfline.sources.workspace import Workspace


def queue_t_categories(workspace: Workspace, category_pages: DataFrame) -> Table:
    """Replace ``t_categories:items`` with the leaf slugs, and report the pages with issues."""
    traversed_menus = materialize(category_tree.traverse_menus(category_pages))
    queue = workspace.queue("t_categories:items")
    run_together(
        workspace.spark,
        lambda: queue.replace(category_tree.extract_category_leaves(traversed_menus)),
        lambda: workspace.report("t_categories").replace(
            category_tree.find_menu_issues(traversed_menus)
        ),
    )
    return queue


def queue_b_categories(workspace: Workspace, category_pages: DataFrame) -> Table:
    """Overwrite ``b_categories:items`` with the leaf links, and report the failed pages."""
    queue = workspace.queue("b_categories:items")
    failures = list_issues(category_pages.where(B.owns_row()), failed_request())
    run_together(
        workspace.spark,
        lambda: queue.replace(extract_category_links(category_pages)),
        lambda: workspace.report("b_categories").replace(failures),
    )
    return queue


def t_category_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Traverse the category tree of each T menu page and enqueue every leaf slug.

    Returns the queue. Failed, unparseable and cyclic pages yield no slugs; they are listed in the
    ``t_categories`` report, along with the number of dangling links on each page.
    """
    pages = read_for_parsing(spark, data_dir, "category_pages")
    return queue_t_categories(Workspace(spark, out_dir), pages).read()


def b_category_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enqueue the absolute URL of every leaf category link in B's menus and return the queue."""
    pages = read_for_parsing(spark, data_dir, "category_pages")
    return queue_b_categories(Workspace(spark, out_dir), pages).read()


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return T's ancestor-descendant category pairs per run, for filtering at any level."""
    return category_tree.build_ancestor_pairs(
        read_for_parsing(spark, data_dir, "category_pages")
    )


def category_tree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List leaf categories added to or removed from a marketplace's menus since the previous run.

    A category whose only page failed counts as removed.
    """
    pages = read_for_parsing(spark, data_dir, "category_pages")
    return menus.detect_category_changes(menus.extract_run_categories(pages))


def start_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare B's manually maintained start list with the categories in its menus."""
    start_urls = parse_start_url_lines(read_table(spark, data_dir, "start_url_lines"))
    return menus.compare_start_list(
        start_urls.select(after_last_slash("url").alias("category_code")),
        extract_category_links(read_for_parsing(spark, data_dir, "category_pages")),
    )
