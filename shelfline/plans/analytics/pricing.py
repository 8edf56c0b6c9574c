"""Price statistics, indices and anomaly detection jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import pricing
from shelfline.sources.tables import read_table


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and the discount level per category and run."""
    return pricing.compute_price_quartiles(read_table(spark, data_dir, "products"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices more than 10x above or below their category's median as likely errors."""
    return pricing.find_price_outliers(read_table(spark, data_dir, "products"))


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag discounts whose strikethrough price was never observed as the selling price."""
    return pricing.find_overstated_discounts(read_table(spark, data_dir, "products"))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per top-level category from products matched across runs."""
    return pricing.compute_chained_price_index(read_table(spark, data_dir, "products"))
