"""Product assortment and data completeness jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import assortment
from shelfline.sources.tables import read_table


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current assortment at every level of each marketplace's category tree."""
    return assortment.roll_up_categories(read_table(spark, data_dir, "products"))


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shop: latest name, products, availability, main category and rating."""
    return assortment.score_shops(read_table(spark, data_dir, "products"))


def option_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each category's filter facets from the options of its current products."""
    return assortment.build_option_facets(read_table(spark, data_dir, "products"))


def brand_shelf_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank each brand's share of products per category and run."""
    return assortment.compute_brand_shares(read_table(spark, data_dir, "products"))


def product_weight_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both marketplaces' weight strings to grams and compute the price per kilogram."""
    return assortment.normalize_product_weights(read_table(spark, data_dir, "products"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product field's fill rate to detect site changes that break a parser."""
    return assortment.compute_field_fill_rates(read_table(spark, data_dir, "products"))
