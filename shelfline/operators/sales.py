"""Sales and stockout metrics across crawl runs. ``products`` is the warehouse table.

``sale_count`` is a cumulative total where 0 can also mean unknown, so sales are computed as the
increase between positive totals.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    try_divide,
    unix_micros,
)

from shelfline.operators.dedupe import top_n_per_key
from shelfline.operators.records import observations
from shelfline.operators.runs import compare_consecutive_runs


def rank_fastest_sellers(products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's ``top_n`` products by units sold per day, with their rank."""
    category_key = ["marketplace", "category_breadcrumb"]
    days_sql = (
        "(unix_micros(latest.run_ts) - unix_micros(earliest.run_ts)) / 1e6 / 86400"
    )
    sales_rates = (
        observations(products, *category_key, "sale_count")
        .where("sale_count > 0")
        .groupBy("url")
        .agg(
            F.min(struct("run_ts", "sale_count")).alias("earliest"),
            F.max(struct("run_ts", "sale_count", *category_key)).alias("latest"),
        )
        .withColumn("units", expr("latest.sale_count - earliest.sale_count"))
        .where("units > 0 AND latest.category_breadcrumb IS NOT NULL")
        .selectExpr(
            "latest.*", "url", "units", f"units / ({days_sql}) AS units_per_day"
        )
    )
    ranked = top_n_per_key(
        sales_rates, category_key, [desc("units_per_day"), "url"], top_n
    )
    return ranked.select(*category_key, "place", "url", "units", "units_per_day")


def compute_shop_sales(products: DataFrame) -> DataFrame:
    """Compute units sold and turnover per shop and run.

    Variants repeat their parent product's totals, so a shop's observations are deduplicated by
    category and totals, using the minimum sales gain and price of each group.
    """
    shop_run_key = ["marketplace", "shop_domain", "run_ts"]
    dedupe_columns = ["category_breadcrumb", "sale_count", "review_count", "view_count"]
    return (
        observations(products, "marketplace", "shop_domain", "price", *dedupe_columns)
        .where("shop_domain IS NOT NULL AND price > 0 AND sale_count > 0")
        .withColumn(
            "gain",
            col("sale_count") - lag("sale_count").over(_product_history_window()),
        )
        .where("gain > 0")
        .groupBy(*shop_run_key, *dedupe_columns)
        .agg(F.min("gain").alias("gain"), F.min("price").alias("price"))
        .groupBy(*shop_run_key)
        .agg(
            count("*").alias("selling_products"),
            F.sum("gain").alias("units"),
            expr("sum(double(gain) * price) AS turnover"),
        )
    )


def compute_discount_lift(products: DataFrame) -> DataFrame:
    """Compute each category's ratio of discounted units to units expected at the regular rate.

    A period spans two consecutive observations and counts as discounted if the later one is. Only
    products with both discounted and regular periods are included, so each is its own baseline.
    """
    category_key = ["marketplace", "category_breadcrumb"]
    window = _product_history_window()
    run_micros = unix_micros("run_ts")
    sale_count = col("sale_count")
    period_predicates = {"discounted": "IS TRUE", "regular": "IS NOT TRUE"}
    sum_exprs = [
        f"sum({metric}) FILTER (WHERE units >= 0 AND (strike_price > price) {predicate}) AS {kind}_{metric}"
        for kind, predicate in period_predicates.items()
        for metric in ("units", "time")
    ]
    return (
        observations(products, *category_key, "price", "strike_price", "sale_count")
        .where("price > 0 AND sale_count > 0")
        .withColumn("units", sale_count - lag(sale_count).over(window))
        .withColumn("time", run_micros - lag(run_micros).over(window))
        .groupBy("url")
        .agg(
            max_by(struct(*category_key), "run_ts").alias("latest"),
            *map(expr, sum_exprs),
        )
        .where("discounted_time > 0 AND regular_time > 0")
        .where("latest.category_breadcrumb IS NOT NULL")
        .groupBy(*[f"latest.{name}" for name in category_key])
        .agg(
            count("*").alias("urls"),
            F.sum("discounted_units").alias("discounted_units"),
            expr(
                "sum(double(regular_units) * discounted_time / regular_time) AS expected_units"
            ),
        )
        .withColumn("lift", try_divide("discounted_units", "expected_units"))
    )


def find_stockout_periods(products: DataFrame) -> DataFrame:
    """Return each contiguous out-of-stock period, with the stock levels before and after it."""
    window = _product_history_window()
    return (
        observations(products, "stock")
        .where("stock IS NOT NULL")
        .withColumns(
            {
                "spell": count_if(col("stock") > 0).over(window),
                "stock_before": lag("stock").over(window),
                "next_run_ts": lead("run_ts").over(window),
                "next_stock": lead("stock").over(window),
            }
        )
        .where("stock <= 0")
        .groupBy("url", "spell")
        .agg(
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
            count("*").alias("observations"),
            min_by("stock_before", "run_ts").alias("stock_before"),
            max_by("next_run_ts", "run_ts").alias("restocked_at"),
            max_by("next_stock", "run_ts").alias("restocked_to"),
        )
        .drop("spell")
    )


def build_change_log(products: DataFrame) -> DataFrame:
    """List products ``added``, ``removed`` or ``changed`` (price or stock) since the prior run."""
    snapshots = observations(products, "marketplace", "price", "stock").drop("row_id")
    return (
        compare_consecutive_runs(snapshots, "url", "price", "stock")
        .selectExpr(
            "marketplace",
            "run_ts",
            "url",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN NOT (old.price <=> new.price AND old.stock <=> new.stock) THEN 'changed'
               END AS change""",
            "old.price AS old_price",
            "new.price AS new_price",
            "old.stock AS old_stock",
            "new.stock AS new_stock",
        )
        .where("change IS NOT NULL")
    )


def _product_history_window() -> WindowSpec:
    return Window.partitionBy("url").orderBy("run_ts")
