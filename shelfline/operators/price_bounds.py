"""Choose the price bound that separates a marketplace's closed ranges from its open ranges."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from shelfline.marketplaces import MARKETPLACES, MAX_PRICE, get_marketplace_setting
from shelfline.operators import price_ranges
from shelfline.operators.ordering import running_total
from shelfline.operators.price_ranges import CATEGORY_KEY, LARGEST_PRICE


def compute_required_bounds(offers: DataFrame) -> DataFrame:
    """Compute each category's lowest ``needed_bound`` whose open range fits the cap.

    The bound is one above the highest price at which the cumulative offer count, in descending
    price order, exceeds the cap. It is never below the default bound, ``MAX_PRICE``.
    ``open_before`` counts the offers in the default open range.
    """
    price = greatest("price", lit(MAX_PRICE - 1)).alias("price")
    price_counts = (
        price_ranges.filter_searchable_offers(offers)
        .groupBy(*CATEGORY_KEY, price)
        .count()
    )
    ranked = running_total(
        price_counts.withColumn("down", -col("price")), CATEGORY_KEY, "down", "count"
    )
    exceeds_cap = col("running_total") > get_marketplace_setting("cap")
    required_bound = F.max(
        when(exceeds_cap, least("price", lit(LARGEST_PRICE - 1)) + 1)
    )
    return ranked.groupBy(*CATEGORY_KEY).agg(
        coalesce(required_bound, lit(MAX_PRICE)).alias("needed_bound"),
        expr(f"sum(if(price >= {MAX_PRICE}, count, 0)) AS open_before"),
    )


def get_marketplace_bounds(required_bounds: DataFrame) -> dict[str, int]:
    """Return each marketplace's maximum bound from :func:`compute_required_bounds`."""
    max_bounds = dict(
        required_bounds.groupBy("marketplace").max("needed_bound").collect()
    )
    return {site.code: max_bounds.get(site.code, MAX_PRICE) for site in MARKETPLACES}


def plan_ranges_with_bounds(offers: DataFrame, bounds: Mapping[str, int]) -> DataFrame:
    """Plan the non-empty closed ranges and the open ranges using each marketplace's bound."""
    plans = []
    for bound in sorted(set(bounds.values())):
        site_offers = offers.where(
            offers.marketplace.isin([c for c in bounds if bounds[c] == bound])
        )
        closed_ranges = (
            price_ranges.plan_closed_ranges(site_offers, bound)
            .where("n > 0")
            .drop("depth")
        )
        open_ranges = price_ranges.plan_open_ranges(site_offers, bound).drop("step")
        plans.append(closed_ranges.unionByName(open_ranges, allowMissingColumns=True))
    return reduce(DataFrame.unionByName, plans)


def compare_plans(
    required_bounds: DataFrame,
    bounds: Mapping[str, int],
    old_plan: DataFrame,
    new_plan: DataFrame,
) -> DataFrame:
    """Return each category's bounds and its open-offer and closed-range counts in both plans."""
    hidden_count = when(
        isnotnull("hi") & col("overflow"), col("n") - get_marketplace_setting("cap")
    )
    old_stats = old_plan.groupBy(*CATEGORY_KEY).agg(count("hi").alias("ranges_before"))
    new_stats = new_plan.groupBy(*CATEGORY_KEY).agg(
        expr("max(if(hi IS NULL, n, 0)) AS open_after"),
        count("hi").alias("ranges_after"),
        F.sum(hidden_count).alias("still_hidden"),
    )
    bound = coalesce(
        *[when(col("marketplace") == code, price) for code, price in bounds.items()]
    )
    count_columns = [
        "open_before",
        "open_after",
        "ranges_before",
        "ranges_after",
        "still_hidden",
    ]
    return (
        required_bounds.join(old_stats, CATEGORY_KEY, "left")
        .join(new_stats, CATEGORY_KEY, "left")
        .select(
            *CATEGORY_KEY,
            "needed_bound",
            bound.cast("long").alias("price_bound"),
            *count_columns,
        )
        .fillna(0, count_columns)
    )
