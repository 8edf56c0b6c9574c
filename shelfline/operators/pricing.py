"""Analyze price levels, outliers and discounts. ``products`` is the warehouse table."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, log, try_divide, when

from shelfline.functions.measures import exceeds_multiple, discount_ratio
from shelfline.operators.joins import Lookup
from shelfline.operators.ordering import quantile, running_total
from shelfline.operators.records import observations
from shelfline.operators.runs import compare_consecutive_runs
from shelfline.sources.scratch import materialize

# A price that differs from its reference price by more than this factor is treated as an error.
OUTLIER_FACTOR = 10

_CATEGORY_RUN_KEY = ["marketplace", "category_breadcrumb", "run_ts"]


def compute_price_quartiles(products: DataFrame) -> DataFrame:
    """Compute exact quartiles of positive prices, and discount statistics, per category and run."""
    price = col("price")
    strike_price = col("strike_price")
    discount = when(strike_price > price, discount_ratio(strike_price, price))
    price_counts = (
        observations(
            products, "marketplace", "category_breadcrumb", "price", "strike_price"
        )
        .where("price > 0 AND category_breadcrumb IS NOT NULL")
        .groupBy(*_CATEGORY_RUN_KEY, "price")
        .agg(
            count("*").alias("n"),
            count(discount).alias("discounted"),
            F.sum(discount).alias("discounts"),
        )
    )
    return (
        running_total(price_counts, _CATEGORY_RUN_KEY, "price", "n")
        .groupBy(*_CATEGORY_RUN_KEY)
        .agg(
            F.sum("n").alias("n"),
            *[quantile("price", Fraction(p, 100)).alias(f"p{p}") for p in (25, 50, 75)],
            F.sum("discounted").alias("discounted"),
            try_divide(F.sum("discounts"), F.sum("discounted")).alias("mean_discount"),
        )
    )


def find_price_outliers(products: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find observations priced more than ``factor`` times above or below their category median."""
    priced = materialize(
        observations(products, "marketplace", "category_breadcrumb", "price").where(
            "price IS NOT NULL AND category_breadcrumb IS NOT NULL"
        )
    )
    price_counts = (
        priced.where("price > 0")
        .groupBy(*_CATEGORY_RUN_KEY, "price")
        .agg(count("*").alias("n"))
    )
    medians = (
        running_total(price_counts, _CATEGORY_RUN_KEY, "price", "n")
        .groupBy(*_CATEGORY_RUN_KEY)
        .agg(
            quantile("price", Fraction(1, 2)).alias("median_price"),
            F.sum("n").alias("n"),
        )
    )
    price = col("price")
    median = col("median_price")
    side = when(exceeds_multiple(price, factor, median), "high").when(
        exceeds_multiple(median, factor, price), "low"
    )
    return (
        Lookup(medians, _CATEGORY_RUN_KEY, "n")
        .join(priced)
        .select("row_id", "url", "run_ts", "price", "median_price", side.alias("side"))
        .where("side IS NOT NULL")
    )


def find_overstated_discounts(products: DataFrame) -> DataFrame:
    """Find discounted observations whose strikethrough price exceeds all of the earlier prices."""
    prior_runs_window = (
        Window.partitionBy("url")
        .orderBy("run_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    price = col("price")
    return (
        observations(products, "price", "strike_price")
        .where("price > 0")
        .withColumn("highest_before", F.max("price").over(prior_runs_window))
        .where("strike_price > price AND strike_price > highest_before")
        .withColumn("claimed_discount", discount_ratio(col("strike_price"), price))
        .withColumn("real_discount", discount_ratio(col("highest_before"), price))
        .drop("row_id")
    )


def compute_chained_price_index(products: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per top category from products shared by consecutive runs."""
    top_category = expr("get(categories, 0) AS top_category")
    prices = observations(products, "marketplace", "price", top_category).drop("row_id")
    old, new = col("old.price"), col("new.price")
    is_outlier = exceeds_multiple(new, OUTLIER_FACTOR, old) | exceeds_multiple(
        old, OUTLIER_FACTOR, new
    )
    cumulative_window = Window.partitionBy("marketplace", "top_category").orderBy(
        "run_ts"
    )
    return (
        compare_consecutive_runs(prices, "url", "price", "top_category")
        .where("old.price > 0 AND new.price > 0 AND new.top_category IS NOT NULL")
        .where(~is_outlier)
        .groupBy("marketplace", "new.top_category", "run_ts")
        .agg(count("*").alias("pairs"), avg(log(new / old)).alias("log_link"))
        .withColumn("link", exp("log_link"))
        .withColumn("price_index", 100 * exp(F.sum("log_link").over(cumulative_window)))
        .drop("log_link")
    )
