"""Builders and parsers for the two marketplaces' category, listing and product detail URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    when,
)

from shelfline.functions.text import remove, try_parse_integer
from shelfline.functions.urls import (
    after_last_slash,
    extract_query_parameter,
    strip_query_and_fragment,
)
from shelfline.marketplaces import B, T

# Marketplace URL templates; each {} is a positional placeholder.
T_CATEGORY_PREFIX = T.origin + "/p/"
_T_LISTING_URL_TEMPLATE = T_CATEGORY_PREFIX + "{}?page={}&pmin={}&pmax={}"
_B_LISTING_URL_TEMPLATE = (
    B.origin
    + "/backend/search/products?category={}&minPrice={}&maxPrice={}&page={}&start={}"
)
_B_VARIANT_URL_TEMPLATE = B.origin + "/backend/product-detail/products/{}/_summary"
_B_DETAIL_URL_TEMPLATE = _B_VARIANT_URL_TEMPLATE + "?defaultItemSku={}"


def extract_t_category_slug(url: Column | str) -> Column:
    """Extract the slug, including slashes, from a T category URL."""
    return remove(url, T_CATEGORY_PREFIX)


def extract_b_category_code(url: Column | str) -> Column:
    """Extract the category code from the last path segment of a B category URL."""
    return after_last_slash(strip_query_and_fragment(url))


def build_b_detail_url(product_id: Column, item_sku: Column) -> Column:
    """Build the summary URL for a listed B product; return null if either id is null."""
    return _format_template(_B_DETAIL_URL_TEMPLATE, product_id, item_sku)


def build_b_variant_url(option_id: Column | str) -> Column:
    """Build the summary URL for a B product variant."""
    return _format_template(_B_VARIANT_URL_TEMPLATE, option_id)


def build_listing_url(request: Column | None = None) -> Column:
    """Build a listing URL from a row's ``marketplace``, ``category``, ``lo``, ``hi`` and ``page``.

    If given, the ``request`` struct supplies the last three. A null upper bound is left blank in
    the URL. Returns null if the category is null.
    """
    lo, hi, page = (
        col(name) if request is None else request[name] for name in ("lo", "hi", "page")
    )
    hi = coalesce(hi.cast("string"), lit(""))
    offset = (page.cast("bigint") - 1) * B.page_size
    t_url = _format_template(_T_LISTING_URL_TEMPLATE, "category", page, lo, hi)
    b_url = _format_template(_B_LISTING_URL_TEMPLATE, "category", lo, hi, page, offset)
    return when(T.owns_row(), t_url).when(B.owns_row(), b_url)


def extract_listing_category() -> Column:
    """Extract the category from a row's listing ``url``, or null if it has none."""
    slug = get(regexp_extract_all("url", lit(r"/p/([^?]*)")), 0)
    return when(T.owns_row(), slug).otherwise(
        extract_query_parameter("url", "category")
    )


def parse_listing_parameters() -> dict[str, Column]:
    """Parse ``category``, ``lo``, ``hi`` and ``page`` from a row's listing ``url``.

    Missing or invalid numbers default to 0. An upper bound of 0 becomes null, meaning unbounded.
    """
    is_marketplace_t, zero = T.owns_row(), lit(0)

    def parse_integer_parameter(t_name: str, b_name: str, data_type: str) -> Column:
        text = when(is_marketplace_t, extract_query_parameter("url", t_name)).otherwise(
            extract_query_parameter("url", b_name)
        )
        return try_parse_integer(text, data_type)

    return {
        "category": extract_listing_category(),
        "lo": coalesce(parse_integer_parameter("pmin", "minPrice", "bigint"), zero),
        "hi": nullif(parse_integer_parameter("pmax", "maxPrice", "bigint"), zero),
        "page": coalesce(parse_integer_parameter("page", "page", "int"), zero),
    }


def _format_template(template: str, *values: Column | str) -> Column:
    prefix, *suffixes = template.split("{}")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value, lit(suffix)]
    return concat(*parts)
