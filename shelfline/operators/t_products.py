"""Parse T's product detail replies, which batch up to three requests with one layout each."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.functions.json_text import parse_json_array
from shelfline.functions.measures import price_from_text, format_weight
from shelfline.functions.site_urls import extract_t_category_slug
from shelfline.functions.status import is_ok
from shelfline.functions.text import try_parse_integer
from shelfline.functions.urls import extract_path_segment
from shelfline.marketplaces import T
from shelfline.operators.dedupe import first_per_key
from shelfline.operators.records import conform_to_product_schema

RECORD_KEY = ["capture_id", "pos", "variant_pos"]

# The fields read from T's requests and product layouts. The parser skips all others.
_REQUEST_SCHEMA = "struct<variables: struct<shopDomain: string, productKey: string>>"
URL_ONLY_LAYOUT_SCHEMA = "struct<basicInfo: struct<url: string>>"
FULL_LAYOUT_SCHEMA = """struct<
    basicInfo: struct<
        url: string, shopName: string, weight: string, weightUnit: string,
        category: struct<breadcrumbURL: string, detail: array<struct<name: string>>>,
        txStats: struct<countSold: bigint>,
        stats: struct<countView: bigint, countReview: bigint, rating: double>
    >,
    components: array<struct<name: string, data: array<struct<
        name: string,
        price: struct<value: bigint, slashPriceFmt: string>,
        stock: struct<value: string>,
        media: array<struct<type: string, urlOriginal: string>>,
        content: array<struct<title: string, subtitle: string>>,
        children: array<struct<
            productName: string, productURL: string, price: bigint, slashPriceFmt: string,
            stock: struct<stock: string>, picture: struct<urlOriginal: string>,
            optionID: array<bigint>
        >>,
        variants: array<struct<
            name: string, option: array<struct<productVariantOptionID: string, value: string>>
        >>
    >>>>
>"""

# A layout's purchasable items: its variants, or the product itself if it has none.
_VARIANTS_SQL = """
CASE WHEN new_variant_options IS NOT NULL
THEN transform(get(new_variant_options.data, 0).children, child -> named_struct(
    'name', child.productName,
    'url', child.productURL,
    'price', child.price,
    'strike_text', child.slashPriceFmt,
    'stock_text', child.stock.stock,
    'image_urls', array_compact(array(child.picture.urlOriginal)),
    'option_ids', child.optionID
))
ELSE array(named_struct(
    'name', get(product_content.data, 0).name,
    'url', info.url,
    'price', get(product_content.data, 0).price.value,
    'strike_text', get(product_content.data, 0).price.slashPriceFmt,
    'stock_text', get(product_content.data, 0).stock.value,
    'image_urls', filter(get(product_media.data, 0).media, m -> m.type = 'image').urlOriginal,
    'option_ids', NULL
))
END"""

_OPTION_CHOICES_SQL = """
flatten(array_compact(transform(get(new_variant_options.data, 0).variants, axis ->
    transform(axis.option, choice -> named_struct(
        'id', try_cast(choice.productVariantOptionID AS bigint),
        'option', named_struct('key', axis.name, 'value', choice.value)
    ))
)))"""

_DESCRIPTION_SQL = """
get(filter(get(product_detail.data, 0).content, part -> part.title = 'Deskripsi'), 0).subtitle"""

_COMPONENTS = (
    "product_content",
    "product_media",
    "product_detail",
    "new_variant_options",
)


@cache
def reply_elements(layout: str = FULL_LAYOUT_SCHEMA) -> Column:
    """Parse ``body`` into an array; null unless it is a successful reply with valid JSON."""
    element_schema = f"struct<data: struct<pdpGetLayout: {layout}>>"
    return when(is_ok(), parse_json_array(col("body"), element_schema))


def pair_with_requests(
    detail_replies: DataFrame, layout: str = FULL_LAYOUT_SCHEMA
) -> DataFrame:
    """Zip each T row's request and reply arrays, returning one row per ``pos`` in either.

    ``shop_domain`` and ``product_key`` come from the request, and ``layout`` from the reply.
    ``outcome`` is ``product``, ``no_product``, ``error`` or ``unanswered``.
    """
    parsed = with_columns_no_pushdown(
        detail_replies.where(T.owns_row()),
        asked=coalesce(parse_json_array(col("request_body"), _REQUEST_SCHEMA), array()),
        given=coalesce(reply_elements(layout), array()),
    )
    return parsed.selectExpr(
        "capture_id",
        "run_ts",
        "size(given) AS answers",
        "posexplode(arrays_zip(asked, given)) AS (pos, pair)",
    ).selectExpr(
        "capture_id",
        "pos",
        "run_ts",
        "pair.asked.variables.shopDomain AS shop_domain",
        "pair.asked.variables.productKey AS product_key",
        """CASE WHEN pos >= answers THEN 'unanswered'
                WHEN pair.given.data.pdpGetLayout IS NOT NULL THEN 'product'
                WHEN pair.given.data IS NOT NULL THEN 'no_product'
                ELSE 'error' END AS outcome""",
        "pair.given.data.pdpGetLayout AS layout",
    )


def get_first_answers(detail_replies: DataFrame) -> DataFrame:
    """Return the earliest conclusive :func:`pair_with_requests` row per run, shop and product.

    A row is conclusive if its outcome is ``product`` or ``no_product``.
    """
    dedupe_key = ["run_ts", "shop_domain", "product_key"]
    conclusive = pair_with_requests(detail_replies).where(
        "outcome IN ('product', 'no_product')"
    )
    return first_per_key(
        conclusive.dropna(subset=dedupe_key), dedupe_key, ["capture_id", "pos"]
    )


def extract_requested_products(detail_replies: DataFrame) -> DataFrame:
    """Extract the ``shop_domain`` and ``product_key`` at each ``pos`` of T's requests.

    The reply ``body`` is not read.
    """
    requests = posexplode(
        parse_json_array(col("request_body"), _REQUEST_SCHEMA)["variables"]
    )
    return (
        detail_replies.where(T.owns_row())
        .select("capture_id", "run_ts", requests.alias("pos", "asked"))
        .selectExpr(
            "*", "asked.shopDomain AS shop_domain", "asked.productKey AS product_key"
        )
        .drop("asked")
    )


def explode_product_layouts(parsed_replies: DataFrame) -> DataFrame:
    """Explode ``layouts`` to one row per non-null ``layout``, regardless of what was requested."""
    layouts = parsed_replies.select("*", posexplode("layouts").alias("pos", "layout"))
    return layouts.where("layout IS NOT NULL").drop("layouts")


def parse_shop_and_key(url: Column | str) -> dict[str, Column]:
    """Parse the ``shop_domain`` and ``product_key`` from a T product URL."""
    return {
        "shop_domain": extract_path_segment(url, 0),
        "product_key": extract_path_segment(url, 1),
    }


def record_count() -> Column:
    """Return the number of records :func:`build_t_records` produces for a row's ``layout``."""
    variant_options = _get_component("new_variant_options")
    variant_count = array_size(get(variant_options["data"], 0)["children"])
    return when(variant_options.isNull(), 1).otherwise(coalesce(variant_count, lit(0)))


def build_t_records(layouts: DataFrame) -> DataFrame:
    """Build product records from layouts: one per variant, or one for a product without variants.

    Each variant has its own name, URL, prices, stock, image and options; other fields are shared.
    Missing counts and ratings default to 0, arrays to empty, and all other fields to null.
    """
    components = with_columns_no_pushdown(
        layouts.where("layout IS NOT NULL"),
        info=col("layout.basicInfo"),
        **{name: _get_component(name) for name in _COMPONENTS},
    )
    variants = components.select(*_shared_fields()).selectExpr(
        "*", "posexplode(offer.articles) AS (variant_pos, article)"
    )
    return conform_to_product_schema(
        variants.withColumns(_variant_fields()), *RECORD_KEY, "run_ts"
    )


@cache
def _shared_fields() -> tuple[Column | str, ...]:
    return (
        "capture_id",
        "pos",
        "run_ts",
        lit(T.code).alias("marketplace"),
        expr(f"{_DESCRIPTION_SQL} AS description"),
        extract_t_category_slug("info.category.breadcrumbURL").alias(
            "category_breadcrumb"
        ),
        expr("coalesce(info.category.detail.name, array()) AS categories"),
        format_weight(col("info.weight"), col("info.weightUnit")).alias("weight"),
        expr("info.shopName AS shop_name"),
        extract_path_segment("info.url", 0).alias("shop_domain"),
        expr("coalesce(info.stats.rating, 0) AS rating"),
        expr("coalesce(info.stats.countReview, 0) AS review_count"),
        expr("coalesce(info.stats.countView, 0) AS view_count"),
        expr("coalesce(info.txStats.countSold, 0) AS sale_count"),
        expr(
            f"named_struct('choices', {_OPTION_CHOICES_SQL}, 'articles', {_VARIANTS_SQL}) AS offer"
        ),
    )


@cache
def _variant_fields() -> dict[str, Column]:
    selected = (
        "filter(offer.choices, choice -> array_contains(article.option_ids, choice.id))"
    )
    return {
        "name": col("article.name"),
        "url": col("article.url"),
        "price": col("article.price"),
        "strike_price": price_from_text("article.strike_text"),
        "stock": try_parse_integer(col("article.stock_text")),
        "image_urls": expr("coalesce(article.image_urls, array())"),
        "options": expr(f"coalesce({selected}.option, array())"),
    }


@cache
def _get_component(name: str) -> Column:
    return expr(f"get(filter(layout.components, c -> c.name = '{name}'), 0)")
