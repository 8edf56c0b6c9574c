"""Extract category links from B's menu pages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_join, col, posexplode, transform

from shelfline.functions import markup
from shelfline.functions.status import is_ok
from shelfline.functions.text import strip_whitespace
from shelfline.functions.urls import resolve_url
from shelfline.marketplaces import B
from shelfline.operators.dedupe import deduplicate_captures

# CSS classes that identify B's menus and leaf category links.
MENU_CLASS = "categories"
LEAF_LINK_CLASS = "category__name-level-4"


def extract_category_links(
    category_pages: DataFrame,
    container_class: str = MENU_CLASS,
    link_class: str = LEAF_LINK_CLASS,
) -> DataFrame:
    """Return one row per leaf link in the menus of successful B captures, with an absolute ``url``.

    ``pos`` is the link's index among its page's leaf links. Duplicate links are preserved.
    """
    pages = category_pages.where(B.owns_row() & is_ok())
    urls = _extract_leaf_urls(container_class, link_class)
    return (
        deduplicate_captures(pages.select("capture_id", "run_ts", urls.alias("urls")))
        .select("capture_id", "run_ts", posexplode("urls").alias("pos", "url"))
        .select("capture_id", "pos", "run_ts", "url")
    )


@cache
def _extract_leaf_urls(container_class: str, link_class: str) -> Column:
    menus = markup.extract_elements_by_class(
        markup.strip_non_content("body"), container_class
    )
    anchors = markup.extract_start_tags(array_join(menus, ""), "a")
    leaf_anchors = F.filter(anchors, lambda tag: markup.class_contains(tag, link_class))
    hrefs = transform(
        leaf_anchors,
        lambda tag: strip_whitespace(markup.extract_attribute(tag, "href")),
    )
    return transform(array_compact(hrefs), lambda href: resolve_url(col("url"), href))
