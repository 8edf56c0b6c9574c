"""Sales, stockout and change detection jobs across consecutive crawl runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import sales
from shelfline.sources.tables import read_table


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products added, removed, or changed in price or stock between consecutive runs."""
    return sales.build_change_log(read_table(spark, data_dir, "products"))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's ten fastest-selling products by the growth of their sales totals."""
    return sales.rank_fastest_sellers(read_table(spark, data_dir, "products"))


def shop_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's units sold and turnover per run."""
    return sales.compute_shop_sales(read_table(spark, data_dir, "products"))


def discount_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales lift from discounts per category, against each product's regular sales rate."""
    return sales.compute_discount_lift(read_table(spark, data_dir, "products"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a product was out of stock, and when it was restocked."""
    return sales.find_stockout_periods(read_table(spark, data_dir, "products"))
