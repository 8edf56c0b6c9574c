"""Measure how much of T's catalogue a crawl reaches from each of its menu pages.

All start pages are processed together, without joining pages to URLs. Pages with the same set of
categories form an equivalence class, as do URLs and products listed in the same categories. Only
these pre-aggregated classes are joined, so processing many menus costs little more than one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, lit, struct, xxhash64

from shelfline.operators import t_products
from shelfline.operators.joins import Lookup, join_in_tiles
from shelfline.sources.scratch import materialize

_START_PAGE_KEY = ["run_ts", "start_url"]
_PRODUCT_KEY = ["run_ts", "shop_domain", "product_key"]


def compute_start_page_reach(
    menus: DataFrame, listings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the ``slugs``, ``urls`` and ``product_rows`` reachable from each start page, per run.

    ``exclusive_rows`` counts the rows reachable from no other page. The inputs are traversed
    menus, product listing entries, and responses paired with their requests.
    """
    page_categories = menus.selectExpr(
        "run_ts", "url AS owner", "explode(leaf_slugs) AS category"
    )
    pages, menu_classes = _build_equivalence_classes(
        page_categories, {"pages": count("*")}
    )
    menu_classes = menu_classes.withColumnRenamed("class", "menu")
    aggregations = {
        "urls": F.expr("count_if(records IS NULL)"),
        "records": F.sum("records"),
    }
    _, item_classes = _build_equivalence_classes(
        _collect_item_categories(listings, responses), aggregations
    )

    class_pairs = join_in_tiles(menu_classes, item_classes, ["run_ts", "category"])
    class_pairs = materialize(class_pairs.drop("category").distinct())
    reach_counts = class_pairs.groupBy("run_ts", "menu").agg(
        F.sum("urls").alias("urls"), F.sum("records").alias("product_rows")
    )
    exclusive_counts = (
        class_pairs.groupBy("run_ts", "class", "records")
        .agg(F.sum("pages").alias("pages"), F.min("menu").alias("menu"))
        .where("pages = 1")
        .groupBy("run_ts", "menu")
        .agg(F.sum("records").alias("exclusive_rows"))
    )
    totals = reach_counts.join(exclusive_counts, ["run_ts", "menu"], "left").hint(
        "rebalance"
    )
    start_pages = menus.selectExpr("run_ts", "url AS start_url").distinct()
    page_menus = pages.selectExpr(
        "run_ts", "owner AS start_url", "class AS menu", "class.size AS slugs"
    )
    page_counts = page_menus.join(totals, ["run_ts", "menu"], "left").drop("menu")
    return start_pages.join(page_counts, _START_PAGE_KEY, "left").fillna(0)


def _collect_item_categories(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the categories of each URL, and of each fetched product with its ``records`` count."""
    listed_urls = materialize(listings.select("run_ts", "category", "url").distinct())
    products = (
        listed_urls.withColumns(t_products.parse_shop_and_key("url"))
        .drop("url")
        .distinct()
    )
    record_counts = (
        responses.where("layout IS NOT NULL")
        .select(
            *_PRODUCT_KEY,
            "capture_id",
            "pos",
            t_products.record_count().alias("records")
        )
        .distinct()
        .groupBy(*_PRODUCT_KEY)
        .agg(F.sum("records").alias("records"))
    )
    by_product = products.hint("rebalance").join(
        record_counts.hint("rebalance"), _PRODUCT_KEY
    )
    by_url = listed_urls.selectExpr(
        "run_ts", "category", "array(url) AS owner", "NULL AS records"
    )
    return by_url.union(
        by_product.select("run_ts", "category", array(*_PRODUCT_KEY[1:]), "records")
    )


def _build_equivalence_classes(
    members: DataFrame, aggregations: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Group each run's owners into equivalence classes by their set of categories.

    Returns each ``owner`` with its ``class``, and each class's categories with its
    ``aggregations``. A class is identified by the size of its category set and a 128-bit XOR of
    the category hashes, which can be aggregated without collecting the set.
    """
    members = materialize(members.distinct())
    hash_parts = (
        bit_xor(xxhash64(lit(part), "category")).alias(part) for part in ("hi", "lo")
    )
    class_id = struct(count("*").alias("size"), *hash_parts).alias("class")
    owners = materialize(
        members.groupBy(members.drop("category").columns).agg(class_id)
    )
    classes = owners.groupBy("run_ts", "class").agg(
        F.min("owner").alias("owner"),
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    representatives = Lookup(
        classes.withColumn("size", col("class.size")), ["run_ts", "owner"], "size"
    )
    categories = representatives.join(members.select("run_ts", "owner", "category"))
    return owners, categories.drop("owner", "size")
