"""Approximate analytics with stated error bounds, computed from compact sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline.operators import sketches
from shelfline.operators.feed_lines import count_urls
from shelfline.sources.tables import read_for_parsing, read_table
from shelfline.sources.workspace import Workspace


def approx_catalogue_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct product and shop counts, per run and cumulatively.

    Sketches are persisted in the ``run_summaries`` table. Processing is incremental: only rows
    loaded since the last call are read, regardless of which run they belong to.
    """
    sketch_table = Workspace(spark, out_dir).table("run_summaries")
    products = read_table(spark, data_dir, "products")
    high_watermark = None
    if sketch_table.exists():
        high_watermark = sketch_table.read().agg(F.max("last_row_id")).first()[0]
    if high_watermark is not None:
        products = products.where(col("row_id") > high_watermark)
    sketch_table.append(sketches.build_run_sketches(products))
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price deciles for categories above the cap, as split points that avoid bisection."""
    return sketches.estimate_price_deciles(read_table(spark, data_dir, "offers"))


def approx_heavy_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter shops in each marketplace's search results.

    Every shop with at least 0.5% of the offers is returned, and none with less than 0.4%.
    """
    return sketches.find_heavy_hitter_shops(read_table(spark, data_dir, "offers"))


def approx_seen_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test each URL in the feeds against a stored Bloom filter of all URLs ever loaded.

    ``maybe_seen`` is true for every known URL, with a false positive rate of about 0.1%.
    """
    bloom_table = Workspace(spark, out_dir).table("known_urls")
    bloom_table.replace(
        sketches.build_bloom_filter(read_table(spark, data_dir, "products"), "url")
    )
    incoming_urls = count_urls(read_for_parsing(spark, data_dir, "feed_lines"))
    return sketches.probe_bloom_filter(incoming_urls, "url", bloom_table.read())
