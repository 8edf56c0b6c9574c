"""Match products across URLs by name similarity or shared images."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, expr

from shelfline.functions.text import ascii_words
from shelfline.marketplaces import B, T, is_known_marketplace
from shelfline.operators.components import (
    build_edges_by_shared_value,
    with_connected_components,
)
from shelfline.operators.dedupe import first_per_key
from shelfline.operators.joins import Lookup
from shelfline.operators.records import current_rows
from shelfline.operators.similarity import (
    SET_COLUMNS,
    find_similar_pairs,
    build_word_sets,
)
from shelfline.sources.scratch import materialize

MATCH_THRESHOLD = Fraction(3, 5)


def find_best_name_matches(
    products: DataFrame, threshold: Fraction = MATCH_THRESHOLD
) -> DataFrame:
    """Match each current B product to the most similarly named T product that meets ``threshold``.

    ``b`` and ``t`` are structs of url, price and category, and ``candidates`` counts all T
    products that meet the threshold. Each distinct word set is matched only once, regardless of
    how many products share it.
    """
    tokenized = materialize(
        current_rows(products, "marketplace", "name", "price", "category_breadcrumb")
        .where(is_known_marketplace())
        .select(
            "marketplace",
            expr("struct(url, price, category_breadcrumb AS category) AS product"),
            ascii_words("name").alias("words"),
        )
    )
    word_rows = tokenized.selectExpr(
        "marketplace", "product", "size(words) AS size", "explode(words) AS word"
    )
    shared_words = (
        word_rows.groupBy("word")
        .agg(count("*").alias("frequency"), count_if(T.owns_row()).alias("on_t"))
        .where("on_t > 0 AND on_t < frequency")
    )
    product_sets = materialize(build_word_sets(word_rows, shared_words))
    distinct_sets = materialize(
        product_sets.groupBy("marketplace", *SET_COLUMNS).agg(
            F.min("product").alias("product"), count("*").alias("copies")
        )
    )
    b_sets = distinct_sets.where(B.owns_row()).select(*SET_COLUMNS, "copies")
    t_sets = distinct_sets.where(T.owns_row()).drop("marketplace")
    pairs = find_similar_pairs(b_sets, t_sets, threshold).selectExpr(
        "left.*",
        "right.product AS t",
        "similarity",
        "if(is_new, right.copies, 0) AS candidates",
    )

    def select_best_match(matches: DataFrame, *keys: str) -> DataFrame:
        order = [-col("similarity"), "t.url"]
        return first_per_key(matches, keys, order, candidates=F.sum("candidates"))

    matches = (
        Lookup(select_best_match(pairs, *SET_COLUMNS), SET_COLUMNS, "copies")
        .join(product_sets.where(B.owns_row()))
        .selectExpr("product AS b", "t", "similarity", "candidates")
    )
    return select_best_match(matches, "b")


def map_categories_by_majority(matches: DataFrame) -> DataFrame:
    """Map each B category to the most frequent T category in :func:`find_best_name_matches`."""
    votes = (
        matches.where("b.category IS NOT NULL AND t.category IS NOT NULL")
        .groupBy(expr("b.category AS b_category"), expr("t.category AS t_category"))
        .agg(count("*").alias("votes"))
    )
    mappings = first_per_key(
        votes, ["b_category"], [-col("votes"), "t_category"], all_votes=F.sum("votes")
    )
    return mappings.withColumn("confidence", expr("votes / all_votes"))


def group_by_shared_images(products: DataFrame) -> DataFrame:
    """Group current products into connected components linked by shared images."""
    current = materialize(
        current_rows(products, "marketplace", "shop_domain", "image_urls").drop(
            "run_ts", "row_id"
        )
    )
    product_images = current.selectExpr(
        "url", "explode(array_distinct(image_urls)) AS image"
    )
    edges = build_edges_by_shared_value(
        product_images.where("image != ''"), "url", "image"
    )
    members = materialize(
        with_connected_components(current.drop("image_urls"), "url", edges, "group_url")
    )
    groups = members.groupBy("group_url").agg(
        count("*").alias("group_size"),
        countDistinct("marketplace", "shop_domain").alias("shop_count"),
    )
    return (
        Lookup(groups, ["group_url"], "group_size")
        .join(members.select("url", "group_url"))
        .select("url", "group_url", "group_size", "shop_count")
    )
