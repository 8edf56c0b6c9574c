"""Parse captured search pages into result counts, products and follow-up requests.

Each site caps the number of results per search. A price range that exceeds the cap is *split*
instead of paginated: both halves are requested, and the page's own products are ignored.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from shelfline.functions.evaluation import with_columns_no_pushdown, let
from shelfline.functions.halving import literal_span, midpoint
from shelfline.functions.json_text import parse_json_object
from shelfline.functions.site_urls import (
    build_b_detail_url,
    parse_listing_parameters,
    build_listing_url,
)
from shelfline.functions.status import is_empty, is_ok
from shelfline.functions.text import remove, try_parse_integer
from shelfline.marketplaces import (
    MAX_PRICE,
    B,
    T,
    is_known_marketplace,
    get_marketplace_setting,
)
from shelfline.operators.dedupe import first_per_key, deduplicate_captures
from shelfline.operators.issues import (
    CAPTURE_COLUMNS,
    Issue,
    failed_request,
    list_issues,
)
from shelfline.operators.page_state import (
    count_dangling_links,
    get_entry_at,
    build_entry_schema,
    find_first_entry,
    build_key_index,
    get_linked_keys,
    parse_page_state,
    find_entry_position,
)

REQUEST_COLUMNS = ["run_ts", "marketplace", "category", "lo", "hi", "page"]

# Locators for the result count and product list on T's pages, and B's search response schema.
_T_COUNT_SECTION_PATTERN = r'<section class="css-1dq1dix">(?s:.*?)</section>'
_T_COUNT_TEXT_PATTERN = r"(?s)<strong(?:\s[^>]*)?>(.*?)(?:</strong>|\z)"
_T_SEARCH_KEY = "$ROOT_QUERY.searchProduct"
_B_PAGING_FIELD = "paging: struct<total_item: bigint, total_page: bigint>"
_B_PRODUCTS_FIELD = "products: array<struct<formattedId: string, itemSku: string>>"


def parse_page_metadata(listing_pages: DataFrame) -> DataFrame:
    """Return one row per T or B capture with its URL parameters and result counts.

    * ``category``, ``lo``, ``hi`` (null if unbounded) and ``page`` are parsed from the URL.
    * ``outcome`` is ``counted``, ``empty`` or ``failed``.
    * ``product_count`` and ``page_count`` are null unless the outcome is ``counted``.
    * ``over_cap``, ``is_split``, ``is_widened`` and ``has_next`` determine follow-up requests.
    """
    return deduplicate_captures(
        _parse_pages(listing_pages, with_products=False).select(*_metadata_columns())
    )


def parse_listings(listing_pages: DataFrame) -> DataFrame:
    """Parse products and the :func:`parse_page_metadata` columns, without deduplicating.

    ``product_urls`` is null unless the outcome is ``counted``, and contains a null for each element
    that does not resolve to a product. ``dangling_links`` counts references to entries missing from
    the page. Supports streaming DataFrames.
    """
    pages = with_columns_no_pushdown(
        _parse_pages(listing_pages, with_products=True), listed=_listed()
    )
    return pages.select(*_metadata_columns(), "listed.*")


def listed_product_urls() -> Column:
    """Return the ``product_urls`` of a :func:`parse_listings` row, or null for a split page."""
    return expr("if(is_split, NULL, product_urls)")


def extract_product_sightings(listings: DataFrame) -> DataFrame:
    """Return one row per product ``url`` on each unsplit page, with its position ``pos``."""
    return listings.select(
        "run_ts",
        "marketplace",
        "capture_id",
        "captured_at",
        "category",
        posexplode(listed_product_urls()).alias("pos", "url"),
    ).where("url IS NOT NULL")


def discovered_urls(listings: DataFrame) -> DataFrame:
    """Return the earliest sighting of each product URL per run and marketplace."""
    sightings = extract_product_sightings(listings).drop("captured_at")
    return first_per_key(
        sightings, ["run_ts", "marketplace", "url"], ["capture_id", "pos"]
    )


@cache
def requests_to_follow() -> Column:
    """Build the array of follow-up requests for a :func:`parse_page_metadata` row.

    Each request is a struct of kind, lo, hi, page and url. A split page yields its ``lower`` and
    ``upper`` halves. Other pages yield the ``next`` page, if any. On B, an unbounded range over the
    cap also yields a ``widen`` request, which restarts at twice the lower bound. The sites treat an
    upper bound of 0 as unbounded, so a half ending at 0 gets a null ``hi``.
    """
    lo = col("lo")
    hi = col("hi")
    is_split = col("is_split")
    mid, first_page = midpoint(lo, hi), lit(1)

    def build_request(
        kind: str, condition: Column, start: Column, end: Column, page: Column
    ) -> Column:
        fields = {"kind": lit(kind), "lo": start, "hi": end, "page": page}
        return when(
            condition, struct(*[value.alias(name) for name, value in fields.items()])
        )

    requests = array(
        build_request("lower", is_split, lo, nullif(mid, lit(0)), first_page),
        build_request("upper", is_split, mid + 1, hi, first_page),
        build_request(
            "widen", col("is_widened"), expr("try_multiply(lo, 2)"), hi, first_page
        ),
        build_request("next", col("has_next"), lo, hi, expr("try_add(page, 1)")),
    )
    valid_requests = F.filter(
        requests, lambda r: r["lo"].isNotNull() & r["page"].isNotNull()
    )
    return transform(valid_requests, lambda r: r.withField("url", build_listing_url(r)))


def build_follow_up_requests(listings: DataFrame) -> DataFrame:
    """Explode each page's :func:`requests_to_follow` into one row per request."""
    source_cols = ["capture_id", "run_ts", "marketplace", "category"]
    requests = listings.select(*source_cols, inline(requests_to_follow()))
    return requests.select("capture_id", "kind", *REQUEST_COLUMNS, "url")


def build_initial_requests(
    categories: DataFrame, max_price: int = MAX_PRICE, disjoint: bool = False
) -> DataFrame:
    """Build page 1 requests per category for ``[0, max_price]`` and the unbounded range above it.

    Both ranges include ``max_price`` unless ``disjoint`` is true.
    """
    open_start = max_price + 1 if disjoint else max_price
    ranges = array(literal_span(0, max_price), literal_span(open_start, None))
    return categories.select("*", inline(ranges), lit(1).alias("page"))


def find_listing_issues(listings: DataFrame) -> DataFrame:
    """Report failed or unparseable pages, dangling links, and ranges the cap may truncate."""
    return list_issues(
        listings,
        failed_request(),
        Issue("unreadable_page", is_ok() & expr("outcome = 'failed'")),
        Issue("dangling_link", col("dangling_links"), "warning"),
        Issue("open_range_over_cap", expr("over_cap AND hi IS NULL"), "warning"),
        Issue("single_price_over_cap", expr("over_cap AND hi <= lo"), "warning"),
    )


def _parse_pages(listing_pages: DataFrame, with_products: bool) -> DataFrame:
    """Add the URL parameters, T's ``count_texts`` and ``state``, B's ``reply``, and the count."""
    pages = with_columns_no_pushdown(
        listing_pages.where(is_known_marketplace()), **_parser_columns(with_products)
    )
    count_text = remove(expr("try_element_at(count_texts, -1)"), ".")
    t_count = when(isnotnull("state"), try_parse_integer(count_text))
    return with_columns_no_pushdown(
        pages, product_count=coalesce(t_count, "reply.paging.total_item")
    )


@cache
def _parser_columns(with_products: bool) -> dict[str, Column]:
    t_entry_schema = (
        build_entry_schema("products") if with_products else build_entry_schema()
    )
    b_fields = (
        f"{_B_PAGING_FIELD}, {_B_PRODUCTS_FIELD}" if with_products else _B_PAGING_FIELD
    )
    t_body, b_body = (when(site.owns_row() & is_ok(), col("body")) for site in (T, B))

    def extract_count_texts(section: Column) -> Column:
        return when(
            section != "", regexp_extract_all(section, lit(_T_COUNT_TEXT_PATTERN))
        )

    return {
        **parse_listing_parameters(),
        "count_texts": let(
            regexp_extract(t_body, _T_COUNT_SECTION_PATTERN, 0), extract_count_texts
        ),
        "state": parse_page_state(t_body, t_entry_schema),
        "reply": parse_json_object(b_body, f"struct<data: struct<{b_fields}>>")["data"],
    }


@cache
def _listed() -> Column:
    """Build a struct of a page's ``product_urls`` and ``dangling_links``."""
    state = col("state")
    is_counted = isnotnull("product_count")
    b_urls = transform(
        "reply.products", lambda p: build_b_detail_url(p["formattedId"], p["itemSku"])
    )

    def build_result(keys: Column, positions: Column) -> Column:
        t_urls = transform(
            positions, lambda position: get_entry_at(state, position)["url"]
        )
        return struct(
            when(is_counted, coalesce(t_urls, b_urls)).alias("product_urls"),
            count_dangling_links(keys, positions).alias("dangling_links"),
        )

    def extract_products(index: Column) -> Column:
        def resolve_keys(keys: Column) -> Column:
            positions = transform(keys, lambda key: find_entry_position(index, key))
            return let(positions, lambda resolved: build_result(keys, resolved))

        search_entry = find_first_entry(
            state, index, lambda key: key.startswith(_T_SEARCH_KEY)
        )
        return let(
            when(is_counted, get_linked_keys(search_entry, "products")), resolve_keys
        )

    return let(build_key_index(state), extract_products)


@cache
def _metadata_columns() -> tuple[Column | str, ...]:
    count = col("product_count")
    outcome = (
        when(count.isNotNull(), "counted")
        .when(is_empty() | expr("array_size(count_texts) = 0"), "empty")
        .otherwise("failed")
    )
    page_count = when(T.owns_row(), ceil(count / T.page_size)).when(
        count.isNotNull(), col("reply.paging.total_page")
    )
    should_check_cap = get_marketplace_setting("checks_cap_on_every_page") | expr(
        "page = 1"
    )
    over_cap = coalesce(
        should_check_cap & (count > get_marketplace_setting("cap")), lit(False)
    )
    is_split = over_cap & expr("hi IS NOT NULL AND hi > lo")
    return (
        *CAPTURE_COLUMNS,
        "captured_at",
        "category",
        "lo",
        "hi",
        "page",
        outcome.alias("outcome"),
        "product_count",
        page_count.alias("page_count"),
        over_cap.alias("over_cap"),
        is_split.alias("is_split"),
        (over_cap & isnull("hi") & get_marketplace_setting("widens_open_range")).alias(
            "is_widened"
        ),
        coalesce(~is_split & (col("page") < page_count), lit(False)).alias("has_next"),
    )
