"""Reference implementations for listing page parsing and listing crawl audits."""

import math
import re
from collections import defaultdict
from itertools import combinations

from tests.brute_force import pages
from tests.brute_force.common import (
    strip_query,
    get_nested,
    shortest_distances,
    distinct,
    firsts,
    group_by,
    integer,
    is_ok,
    listed,
    load,
    get_fields,
)
from tests.support.builders import listing_url

_RESULT_CAP = {"T": 6000, "B": 800}
_INITIAL_REQUESTS = [(0, 10_000_000, 1), (10_000_000, None, 1)]
_RANGE_KEYS = ("run_ts", "marketplace", "category", "lo", "hi")
_REQUEST_KEYS = (*_RANGE_KEYS, "page")


def _parse_url_params(row):
    query = row["url"].partition("#")[0].partition("?")[2]
    params = dict(param.partition("=")[::2] for param in reversed(query.split("&")))
    if row["marketplace"] == "T":
        _, separator, slug = row["url"].partition("/p/")
        category, lo, hi = slug.partition("?")[0] if separator else None, "pmin", "pmax"
    else:
        category, lo, hi = params.get("category"), "minPrice", "maxPrice"
    lo, hi, page = (integer(params.get(name)) or 0 for name in (lo, hi, "page"))
    return {"category": category, "lo": lo, "hi": hi or None, "page": page}


def _parse_t_listing(body):
    section = re.search(
        r'<section class="css-1dq1dix">(.*?)</section>', body, re.DOTALL
    )
    texts = re.findall("<strong>(.*?)</strong>", section[1]) if section else [""]
    if not texts:
        return {"outcome": "empty"}
    count = integer(texts[-1].replace(".", ""))
    state = pages.parse_page_state(body)
    if count is None or state is None:
        return {}
    searches = [
        state[key] for key in state if key.startswith("$ROOT_QUERY.searchProduct")
    ]
    urls = [
        get_nested(state.get(get_nested(ref, "id")), "url")
        for ref in listed(searches, 0, "products")
    ]
    return dict(
        outcome="counted",
        product_count=count,
        page_count=math.ceil(count / 60),
        urls=urls,
    )


def _parse_b_listing(body):
    data = get_nested(load(body), "data")
    count = get_nested(data, "paging", "total_item")
    page_count = get_nested(data, "paging", "total_page")
    if count is None:
        return {}
    url_template = "https://b.example/backend/product-detail/products/{}/_summary?defaultItemSku={}"
    ids = [
        (get_nested(item, "formattedId"), get_nested(item, "itemSku"))
        for item in listed(data, "products")
    ]
    urls = [None if None in pair else url_template.format(*pair) for pair in ids]
    return dict(
        outcome="counted", product_count=count, page_count=page_count, urls=urls
    )


def listing_page_facts(tables):
    for row in distinct(tables["listing_pages"]):
        if (site := row["marketplace"]) not in _RESULT_CAP:
            continue
        page = (
            row
            | _parse_url_params(row)
            | {"product_count": None, "page_count": None, "urls": []}
        )
        page["outcome"] = "empty" if row["status"] == 422 else "failed"
        if is_ok(row):
            page |= (_parse_t_listing if site == "T" else _parse_b_listing)(
                row["body"] or ""
            )
        should_check_cap = site == "B" or page["page"] == 1
        page["over"] = (
            should_check_cap and (page["product_count"] or 0) > _RESULT_CAP[site]
        )
        page["split"] = (
            page["over"] and page["hi"] is not None and page["hi"] > page["lo"]
        )
        yield page


def get_listed_products(tables, marketplaces="TB", categories=None):
    """Yield the products on pages whose price range is not split, earliest first."""
    for page in listing_page_facts(tables):
        category_key = get_fields(page, "marketplace", "run_ts", "category")
        is_selected = categories is None or category_key in categories
        if page["marketplace"] in marketplaces and is_selected and not page["split"]:
            for pos, url in enumerate(page["urls"]):
                if url is not None:
                    yield page | {
                        "pos": pos,
                        "url": url,
                        "product_url": strip_query(url),
                    }


def t_discovery_job(tables):
    return firsts(get_listed_products(tables, "T"), "run_ts", "url")


def b_discovery_job(tables):
    return firsts(get_listed_products(tables, "B"), "run_ts", "url")


def new_product_urls(tables):
    for discoveries in group_by(
        get_listed_products(tables), "marketplace", "product_url"
    ).values():
        first = min(discoveries, key=lambda row: row["run_ts"])
        yield first | {
            "first_run_ts": first["run_ts"],
            "runs_seen": len(group_by(discoveries, "run_ts")),
        }


def category_overlap(tables):
    for marketplace in "TB":
        urls_by_category = defaultdict(set)
        for row in get_listed_products(tables, marketplace):
            if row["category"] is not None:
                urls_by_category[row["category"]].add(row["product_url"])
        for (name_a, a), (name_b, b) in combinations(
            sorted(urls_by_category.items()), 2
        ):
            if a & b:
                names = dict(
                    marketplace=marketplace, category_a=name_a, category_b=name_b
                )
                sizes = dict(shared=len(a & b), size_a=len(a), size_b=len(b))
                yield names | sizes | {"jaccard": len(a & b) / len(a | b)}


def _with_url(request):
    url = listing_url(*get_fields(request, *_REQUEST_KEYS[1:]))
    return request | {"url": None if request["category"] is None else url}


def listing_followups(tables):
    for page in listing_page_facts(tables):
        lo, hi, page_number = get_fields(page, "lo", "hi", "page")
        followups = {}
        if page["split"]:
            mid = (lo + hi) // 2
            followups = {"lower": (lo, mid or None, 1), "upper": (mid + 1, hi, 1)}
        elif page["page_count"] is not None and page_number < page["page_count"]:
            followups = {"next": (lo, hi, page_number + 1)}
        if (
            page["over"]
            and hi is None
            and page["marketplace"] == "B"
            and 2 * lo < 2**63
        ):
            followups["widen"] = (2 * lo, None, 1)
        for kind, request in followups.items():
            source = {"kind": kind, "source": get_fields(page, *_REQUEST_KEYS)}
            yield _with_url(page | source | dict(zip(("lo", "hi", "page"), request)))


def _get_categorized_pages(tables, *outcomes):
    facts = (
        page for page in listing_page_facts(tables) if page["category"] is not None
    )
    return [page for page in facts if page["outcome"] in outcomes]


def listing_coverage(tables):
    for captures in group_by(
        _get_categorized_pages(tables, "counted"), *_RANGE_KEYS
    ).values():
        first_page = next((page for page in captures if page["page"] == 1), None)
        if first_page and not first_page["split"]:
            expected = set(range(1, (first_page["page_count"] or 0) + 1))
            missing = expected - {page["page"] for page in captures}
            yield first_page | {
                "pages_expected": first_page["page_count"] or 0,
                "pages_captured": len(expected - missing),
                "first_missing": min(missing, default=None),
                "complete": not missing,
            }


def split_count_check(tables):
    first_pages = [
        page
        for page in _get_categorized_pages(tables, "counted", "empty")
        if page["page"] == 1
    ]
    counts = {
        get_fields(page, *_RANGE_KEYS): page["product_count"] or 0
        for page in reversed(first_pages)
    }
    for page in firsts(first_pages, *_RANGE_KEYS):
        if page["split"]:
            *category_key, lo, hi = get_fields(page, *_RANGE_KEYS)
            mid = (lo + hi) // 2
            parent = page["product_count"]
            lower = counts.get((*category_key, lo, mid))
            upper = counts.get((*category_key, mid + 1, hi))
            gap = None if None in (lower, upper) else parent - lower - upper
            yield page | dict(
                parent_count=parent, lower_count=lower, upper_count=upper, gap=gap
            )


def listing_lineage(tables):
    captures = _get_categorized_pages(tables, "counted", "empty", "failed")
    adjacency = defaultdict(list)
    for request in listing_followups(tables):
        adjacency[request["source"]].append(get_fields(request, *_REQUEST_KEYS))
    seeds = [
        (*get_fields(page, *_REQUEST_KEYS[:3]), *start)
        for page in captures
        for start in _INITIAL_REQUESTS
    ]
    hops = shortest_distances(seeds, adjacency)
    for page in captures:
        request = get_fields(page, *_REQUEST_KEYS)
        yield page | {"hops": hops.get(request), "orphan": request not in hops}


def listing_resume_job(tables):
    runs = {row["run_ts"] for row in tables["listing_pages"]}
    expected = {
        get_fields(request, *_REQUEST_KEYS) for request in listing_followups(tables)
    }
    for site, run_ts, category in pages.categories(tables):
        expected |= {
            (run_ts, site, category, *start)
            for start in _INITIAL_REQUESTS
            if run_ts in runs
        }
    completed = group_by(
        _get_categorized_pages(tables, "counted", "empty"), *_REQUEST_KEYS
    )
    failed = group_by(_get_categorized_pages(tables, "failed"), *_REQUEST_KEYS)
    for request in expected - completed.keys():
        if request[2] is not None:
            yield _with_url(
                dict(zip(_REQUEST_KEYS, request), attempts=len(failed[request]))
            )


def stream_discovery(tables):
    discovered = [row | {"kind": "product"} for row in get_listed_products(tables)]
    discovered += [
        row | {"kind": "listing"} for row in listing_followups(tables) if row["url"]
    ]
    return firsts(discovered, "run_ts", "marketplace", "kind", "url")
