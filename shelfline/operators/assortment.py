"""Marketplace assortment metrics by category, shop, brand and option.

``products`` is the warehouse table, before deduplication.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lit,
    map_from_arrays,
    nullif,
    struct,
    transform,
)

from shelfline.functions.measures import weight_in_grams
from shelfline.functions.text import normalize_label, has_content
from shelfline.operators.joins import Lookup
from shelfline.operators.records import current_rows, observations
from shelfline.schemas import PRODUCT_FIELDS, PRODUCT_TYPES
from shelfline.sources.scratch import materialize

NO_BRAND = "no brand"

_IN_STOCK_COUNT_SQL = "count_if(stock > 0) AS in_stock"
_POSITIVE_PRICE_SQL = "if(price > 0, price, NULL) AS price"


def roll_up_categories(products: DataFrame) -> DataFrame:
    """Aggregate current products, shops, availability and prices at every category tree node."""
    category_names = expr("coalesce(array_compact(categories), array()) AS names")
    return (
        current_rows(
            products,
            "marketplace",
            "shop_domain",
            "stock",
            expr(_POSITIVE_PRICE_SQL),
            category_names,
        )
        .withColumn("depth", expr("explode(sequence(0, size(names)))"))
        .groupBy(
            "marketplace",
            "depth",
            expr("array_join(slice(names, 1, depth), ' > ') path"),
        )
        .agg(
            count("*").alias("product_count"),
            countDistinct("shop_domain").alias("shop_count"),
            expr(_IN_STOCK_COUNT_SQL),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg("price").alias("mean_price"),
        )
    )


def score_shops(products: DataFrame) -> DataFrame:
    """Return each shop's latest name, assortment, main category and review-weighted rating."""
    shop_key = ["marketplace", "shop_domain"]
    is_rated = "rating >= 1 AND rating <= 5 AND review_count > 0"
    category_stats = (
        current_rows(
            products,
            *shop_key,
            "shop_name",
            "category_breadcrumb",
            "stock",
            "rating",
            "review_count",
        )
        .where("shop_domain IS NOT NULL")
        .groupBy(*shop_key, col("category_breadcrumb").alias("category"))
        .agg(
            count("*").alias("products"),
            expr(_IN_STOCK_COUNT_SQL),
            expr(f"sum(rating * review_count) FILTER (WHERE {is_rated}) AS stars"),
            expr(f"sum(double(review_count)) FILTER (WHERE {is_rated}) AS reviews"),
            expr("""min(struct(-unix_micros(run_ts), row_id, shop_name))
                   FILTER (WHERE shop_name IS NOT NULL) AS latest"""),
        )
    )
    top_category = expr(
        "min(struct(-products, category)) FILTER (WHERE category IS NOT NULL)"
    )
    return category_stats.groupBy(*shop_key).agg(
        F.min("latest")["shop_name"].alias("shop_name"),
        F.sum("products").alias("product_count"),
        F.sum("in_stock").alias("in_stock"),
        count("category").alias("category_count"),
        top_category["category"].alias("main_category"),
        (F.sum("stars") / F.sum("reviews")).alias("rating"),
    )


def build_option_facets(products: DataFrame) -> DataFrame:
    """Aggregate current product counts, availability and minimum price by category and option."""
    normalized_options = transform(
        "options",
        lambda option: struct(
            normalize_label(option["key"]).alias("option_key"),
            normalize_label(option["value"]).alias("option_value"),
        ),
    )
    category_key = ["marketplace", "category_breadcrumb"]
    return (
        current_rows(
            products, *category_key, "options", "stock", expr(_POSITIVE_PRICE_SQL)
        )
        .where("category_breadcrumb IS NOT NULL")
        .select("*", inline(array_distinct(normalized_options)))
        .where("option_key IS NOT NULL AND option_value IS NOT NULL")
        .groupBy(*category_key, "option_key", "option_value")
        .agg(
            count("*").alias("product_count"),
            expr(_IN_STOCK_COUNT_SQL),
            F.min("price").alias("min_price"),
        )
    )


def compute_brand_shares(products: DataFrame) -> DataFrame:
    """Compute each brand's product count, shop count, share and rank per category and run.

    Brands with equal product counts share a rank, so the window ranks only the distinct counts
    rather than every brand. For n products there are fewer than sqrt(2n) distinct counts.
    """
    category_run_key = ["marketplace", "category_breadcrumb", "run_ts"]
    brand_counts = materialize(
        observations(
            products, "marketplace", "category_breadcrumb", "brand", "shop_domain"
        )
        .where("category_breadcrumb IS NOT NULL")
        .groupBy(
            *category_run_key,
            nullif(normalize_label("brand"), lit(NO_BRAND)).alias("brand_key"),
        )
        .agg(
            count("*").alias("product_count"),
            countDistinct("shop_domain").alias("shop_count"),
        )
    )
    category_window = Window.partitionBy(*category_run_key)
    cumulative_brands = F.sum("brands").over(
        category_window.orderBy(desc("product_count"))
    )
    ranks_by_count = (
        brand_counts.groupBy(*category_run_key, "product_count")
        .agg(
            count("brand_key").alias("brands"), F.sum("product_count").alias("products")
        )
        .withColumn(
            "share", col("product_count") / F.sum("products").over(category_window)
        )
        .withColumn("place", (cumulative_brands - col("brands") + 1).cast("int"))
    )
    return (
        Lookup(ranks_by_count, [*category_run_key, "product_count"], "brands")
        .join(brand_counts.where("brand_key IS NOT NULL"))
        .select(*brand_counts.columns, "share", "place")
    )


def normalize_product_weights(products: DataFrame) -> DataFrame:
    """Return each current product's weight in grams and its price per kilogram."""
    return (
        current_rows(products, "marketplace", "weight", "price")
        .withColumn("grams", weight_in_grams(col("weight")))
        .selectExpr(
            "url",
            "marketplace",
            "weight",
            "grams",
            "if(price > 0 AND grams > 0, price * 1000D / grams, NULL) AS price_per_kg",
        )
    )


def compute_field_fill_rates(products: DataFrame) -> DataFrame:
    """Compute the fill rate of each product field per marketplace and run, in a single pass."""

    def is_missing(name: str) -> Column:
        data_type = PRODUCT_TYPES[name]
        if data_type == "string":
            return ~has_content(name)
        if data_type.startswith("array"):
            return expr(f"coalesce(array_size({name}), 0) = 0")
        return isnull(name)

    run_key = ["marketplace", "run_ts"]
    history_window = Window.partitionBy("marketplace", "field_name").orderBy("run_ts")
    missing_counts = array(*[count_if(is_missing(name)) for name in PRODUCT_FIELDS])
    missing_by_field = map_from_arrays(lit(PRODUCT_FIELDS), "counts")
    return (
        products.groupBy(*run_key)
        .agg(count("*").alias("row_count"), missing_counts.alias("counts"))
        .select(
            *run_key,
            "row_count",
            explode(missing_by_field).alias("field_name", "missing"),
        )
        .select(*run_key, "field_name", "row_count", "missing")
        .withColumn("filled_share", expr("(row_count - missing) / row_count"))
        .withColumn("previous_share", lag("filled_share").over(history_window))
    )
