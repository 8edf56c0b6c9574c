"""Parse B's product details. Each variant has one summary, which also lists some of its siblings."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, countDistinct, when

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.functions.json_text import parse_json_object, quote_numbers
from shelfline.functions.site_urls import build_b_variant_url
from shelfline.functions.status import is_ok
from shelfline.marketplaces import B
from shelfline.operators.components import with_connected_components
from shelfline.operators.dedupe import first_per_key
from shelfline.operators.joins import Lookup
from shelfline.operators.records import conform_to_product_schema
from shelfline.sources.scratch import materialize

# Fields to read from B's product summary. The parser skips all others.
OPTIONS_ONLY_SUMMARY_SCHEMA = (
    "struct<options: array<struct<id: string, selected: boolean>>>"
)
FULL_SUMMARY_SCHEMA = """struct<
    name: string, url: string, stock: bigint, weight: string,
    brand: struct<name: string>,
    options: array<struct<
        id: string, selected: boolean, attributes: array<struct<name: string, value: string>>
    >>,
    categories: array<struct<name: string, url: string>>,
    price: struct<offered: double, listed: double>,
    merchant: struct<name: string, url: string>,
    images: array<struct<full: string>>,
    review: struct<rating: double, count: bigint>,
    statistics: struct<seen: bigint, sold: bigint>
>"""

_RECORD_FIELD_EXPRS = {
    "name": "summary.name",
    "options": """coalesce(transform(
        flatten(array_compact(filter(summary.options, option -> option.selected).attributes)),
        attribute -> named_struct('key', attribute.name, 'value', attribute.value)
    ), array())""",
    "url": "summary.url",
    "marketplace": "marketplace",
    "category_breadcrumb": "try_element_at(summary.categories, -1).url",
    "price": "try_cast(summary.price.offered AS bigint)",
    "strike_price": "try_cast(summary.price.listed AS bigint)",
    "weight": "summary.weight",
    "brand": "nullif(summary.brand.name, 'no brand')",
    "stock": "summary.stock",
    "shop_name": "summary.merchant.name",
    "shop_domain": "replace(summary.merchant.url, '/merchant/')",
    "image_urls": "coalesce(summary.images.`full`, array())",
    "rating": "summary.review.rating",
    "review_count": "coalesce(summary.review.count, 0)",
    "view_count": "coalesce(summary.statistics.seen, 0)",
    "sale_count": "coalesce(summary.statistics.sold, 0)",
    "categories": "coalesce(summary.categories.name, array())",
}


@cache
def reply_summary(summary: str = FULL_SUMMARY_SCHEMA) -> Column:
    """Parse the ``data`` object from ``body``, returning null for unsuccessful or invalid replies."""
    body = col("body")
    if summary == FULL_SUMMARY_SCHEMA:
        body = quote_numbers(body, "weight")
    return when(is_ok(), parse_json_object(body, f"struct<data: {summary}>")["data"])


def parse_product_summaries(
    detail_replies: DataFrame, summary: str = FULL_SUMMARY_SCHEMA
) -> DataFrame:
    """Parse B's reply bodies into ``summary``, dropping rows without one. Supports streaming."""
    replies = detail_replies.where(B.owns_row() & is_ok())
    return (
        with_columns_no_pushdown(replies, summary=reply_summary(summary))
        .where("summary IS NOT NULL")
        .select(
            "capture_id", "run_ts", "marketplace", "url", "scrape_variants", "summary"
        )
    )


def build_b_records(summaries: DataFrame) -> DataFrame:
    """Build one product record for each summary's selected variant.

    Missing counts default to 0, missing lists to empty arrays, and other missing fields to null.
    """
    field_exprs = [f"{expr} AS {name}" for name, expr in _RECORD_FIELD_EXPRS.items()]
    lineage_cols = ["capture_id", "run_ts"]
    return conform_to_product_schema(
        summaries.where("summary IS NOT NULL").selectExpr(*lineage_cols, *field_exprs),
        *lineage_cols,
    )


def build_deduplicated_b_records(summaries: DataFrame) -> DataFrame:
    """Build product records deduplicated by run and URL, keeping the earliest capture."""
    return first_per_key(build_b_records(summaries), ["run_ts", "url"], ["capture_id"])


def build_variant_requests(summaries: DataFrame) -> DataFrame:
    """Build request URLs for the unselected options of first-level summaries, deduplicated per run.

    ``capture_id`` is the first capture to request a URL, and ``askers`` counts the captures that
    request it. Variant summaries do not generate further requests.
    """
    unselected_ids = "filter(summary.options, option -> option.selected IS NOT TRUE).id"
    return (
        summaries.where("scrape_variants")
        .selectExpr(
            "run_ts",
            "capture_id",
            f"explode(array_compact({unselected_ids})) AS option_id",
        )
        .groupBy("run_ts", "option_id")
        .agg(
            F.min("capture_id").alias("capture_id"),
            countDistinct("capture_id").alias("askers"),
        )
        .select(
            "run_ts",
            build_b_variant_url("option_id").alias("url"),
            "capture_id",
            "askers",
        )
    )


def group_variant_families(summaries: DataFrame) -> DataFrame:
    """Return one row per option ID with its variant family, inferred across all summaries.

    ``captured`` is true if the option is selected in any summary.
    """
    option_siblings = materialize(
        summaries.selectExpr(
            "array_min(summary.options.id) AS sibling", "inline(summary.options)"
        )
        .where("id IS NOT NULL")
        .groupBy(col("id").alias("option_id"), "sibling")
        .agg(F.expr("bool_or(selected IS TRUE) AS captured"))
    )
    options = option_siblings.groupBy("option_id").agg(
        bool_or("captured").alias("captured")
    )
    edges = option_siblings.select("option_id", "sibling")
    members = materialize(
        with_connected_components(options, "option_id", edges, "family_id")
    )
    family_sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return (
        Lookup(family_sizes, ["family_id"], "family_size")
        .join(members)
        .select("option_id", "family_id", "family_size", "captured")
    )
