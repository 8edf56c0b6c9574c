"""Crawl recall and product survival, estimated from product presence across runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import lifetimes
from shelfline.sources.tables import read_table


def crawl_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of live products per category and the share each crawl captured."""
    return lifetimes.estimate_recall_by_category(
        read_table(spark, data_dir, "products")
    )


def product_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long new products stay listed, per top-level category."""
    return lifetimes.estimate_survival_by_category(
        read_table(spark, data_dir, "products")
    )
