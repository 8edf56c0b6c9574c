"""Crawl planning based on each site's known offers.

Each category is covered by a closed price range up to ``max_price``, which can be bisected, and an
open range above it, which cannot. Increase the bound when an open range exceeds a site's result cap.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.marketplaces import MARKETPLACES, MAX_PRICE, Marketplace
from shelfline.operators import price_bounds, price_ranges
from shelfline.session import run_together
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table
from shelfline.sources.workspace import Workspace


def split_price_ranges(
    spark: SparkSession, data_dir: str, max_price: int = MAX_PRICE
) -> DataFrame:
    """Bisect each category's price range until every subrange fits within the site's result cap.

    Returns one row per non-empty final range. ``overflow`` flags a single price whose offer count
    exceeds the cap and which cannot be split further.
    """
    ranges = price_ranges.plan_closed_ranges(
        read_table(spark, data_dir, "offers"), max_price
    )
    return ranges.where("n > 0")


def widen_open_ranges(
    spark: SparkSession, data_dir: str, max_price: int = MAX_PRICE
) -> DataFrame:
    """Count the offers in each category's open price range and flag ranges that exceed the cap.

    On B, a flagged range is followed by one that starts at twice its lower bound.
    """
    return price_ranges.plan_open_ranges(
        read_table(spark, data_dir, "offers"), max_price
    )


def listing_page_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_price: int = MAX_PRICE,
) -> DataFrame:
    """Enqueue every page URL of every planned range, in one queue per marketplace.

    Pages past the site's result cap stay in the plan, flagged as ``beyond_cap``.
    """
    workspace = Workspace(spark, out_dir)
    ranges = materialize(
        split_price_ranges(spark, data_dir, max_price).unionByName(
            widen_open_ranges(spark, data_dir, max_price), allowMissingColumns=True
        )
    )

    def queue_pages(site: Marketplace) -> DataFrame:
        queue = workspace.queue(site.stage("discovery:requests"))
        queue.replace(price_ranges.expand_pages(ranges.where(site.owns_row())))
        return queue.read()

    t_pages, b_pages = run_together(
        spark, *[partial(queue_pages, site) for site in MARKETPLACES]
    )
    return t_pages.unionByName(b_pages)


def offer_range_assignment(
    spark: SparkSession, data_dir: str, max_price: int = MAX_PRICE
) -> DataFrame:
    """Assign each offer to the single planned price range that covers it.

    An offer is ``at_risk`` if that range exceeds the site's result cap.
    """
    return price_ranges.assign_offers_to_ranges(
        read_table(spark, data_dir, "offers"), max_price
    )


def crawl_budget(
    spark: SparkSession, data_dir: str, max_price: int = MAX_PRICE
) -> DataFrame:
    """Count the requests needed to crawl each category and the offers it would still miss."""
    return price_ranges.compute_request_budget(
        read_table(spark, data_dir, "offers"), max_price
    )


def price_bound_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Increase each marketplace's price bound until no open range exceeds the cap, then replan.

    Returns each category's required bound and its plan before and after. Overwrites the
    ``planned_ranges`` table with the closed and open ranges for the new bounds.
    """
    offers = read_table(spark, data_dir, "offers")
    required_bounds = materialize(price_bounds.compute_required_bounds(offers))
    bounds = price_bounds.get_marketplace_bounds(required_bounds)
    plan = Workspace(spark, out_dir).table("planned_ranges")
    plan.replace(price_bounds.plan_ranges_with_bounds(offers, bounds))
    bounds_changed = set(bounds.values()) != {MAX_PRICE}
    baseline_ranges = (
        split_price_ranges(spark, data_dir) if bounds_changed else plan.read()
    )
    return price_bounds.compare_plans(
        required_bounds, bounds, baseline_ranges, plan.read()
    )
