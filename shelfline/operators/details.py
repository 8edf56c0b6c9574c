"""Parse both marketplaces' detail replies into product records, issues and fetch status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, countDistinct, expr, lit, when

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.functions.status import is_empty, is_error, is_ok
from shelfline.marketplaces import B, Marketplace, T
from shelfline.operators import b_products, t_products
from shelfline.operators.issues import Issue, failed_request, list_issues
from shelfline.operators.records import union_products


def parse_replies(
    detail_replies: DataFrame, site: Marketplace | None = None
) -> DataFrame:
    """Parse each reply body once for use in both records and reports. Supports streaming.

    Adds ``layouts`` for T and ``summary`` for B, or processes only ``site`` if given. ``unreadable``
    flags successful replies that do not match the site's JSON format. Bodies are retained only for
    unreadable and failed replies.
    """
    parsed_cols = {}
    if site in (None, T):
        layouts = t_products.reply_elements()["data"]["pdpGetLayout"]
        parsed_cols["layouts"] = when(T.owns_row(), layouts)
    if site in (None, B):
        parsed_cols["summary"] = when(B.owns_row(), b_products.reply_summary())
    replies = detail_replies.where(site.owns_row()) if site else detail_replies
    unreadable = is_ok() & expr(" AND ".join(f"{name} IS NULL" for name in parsed_cols))
    body_cols = {
        name: when(is_unusable(), col(name)) for name in ("body", "request_body")
    }
    return (
        with_columns_no_pushdown(replies, **parsed_cols)
        .withColumn("unreadable", unreadable)
        .withColumns(body_cols)
    )


def is_unusable() -> Column:
    """Return a predicate matching failed or unreadable rows from :func:`parse_replies`."""
    return is_error() | col("unreadable")


def find_reply_issues(parsed_replies: DataFrame) -> DataFrame:
    """Report failed and unreadable rows from :func:`parse_replies` as issues."""
    return list_issues(
        parsed_replies, failed_request(), Issue("unreadable_reply", col("unreadable"))
    )


def extract_product_records(parsed_replies: DataFrame) -> DataFrame:
    """Extract all product records from the output of :func:`parse_replies`, without deduplicating."""
    t_records = t_products.build_t_records(
        t_products.explode_product_layouts(parsed_replies.where(T.owns_row()))
    )
    b_records = b_products.build_b_records(parsed_replies.where(B.owns_row()))
    b_records = b_records.withColumns({"pos": lit(0), "variant_pos": lit(0)})
    return union_products([t_records, b_records], *t_products.RECORD_KEY, "run_ts")


def compute_fetch_status(
    listed_products: DataFrame, detail_replies: DataFrame
) -> DataFrame:
    """Return the ``answered`` flag and number of ``attempts`` per run for each listed product URL.

    A "product not found" reply counts as answered. T requests are matched by shop and product key,
    and B requests by URL.
    """
    t_attempts = (
        t_products.pair_with_requests(detail_replies, t_products.URL_ONLY_LAYOUT_SCHEMA)
        .where("shop_domain IS NOT NULL AND product_key IS NOT NULL")
        .selectExpr(
            "run_ts",
            f"'{T.code}' AS marketplace",
            "array(shop_domain, product_key) AS subject",
            "capture_id",
            "outcome IN ('product', 'no_product') AS answered",
        )
    )
    has_summary = b_products.reply_summary(
        b_products.OPTIONS_ONLY_SUMMARY_SCHEMA
    ).isNotNull()
    b_attempts = with_columns_no_pushdown(
        detail_replies.where(B.owns_row()), answered=is_empty() | has_summary
    ).selectExpr(
        "run_ts", "marketplace", "array(url) AS subject", "capture_id", "answered"
    )
    join_keys = ["run_ts", "marketplace", "subject"]
    attempt_stats = (
        t_attempts.unionByName(b_attempts)
        .groupBy(*join_keys)
        .agg(
            countDistinct("capture_id").alias("attempts"),
            bool_or("answered").alias("answered"),
        )
        # Adaptive query execution can split a skewed join only if both sides are shuffled for it.
        .hint("rebalance")
    )
    request_key = when(
        T.owns_row(), array(*t_products.parse_shop_and_key("url").values())
    ).otherwise(array("url"))
    return (
        listed_products.select("run_ts", "marketplace", "url")
        .distinct()
        .withColumn("subject", request_key)
        .join(attempt_stats, join_keys, "left")
        .selectExpr(
            "run_ts",
            "marketplace",
            "url",
            "coalesce(attempts, 0) AS attempts",
            "answered IS TRUE AS answered",
        )
    )
