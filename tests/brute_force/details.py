"""Reference implementations for detail responses, product records and end-to-end crawls."""

from collections import Counter, defaultdict
from itertools import zip_longest
from urllib.parse import urlsplit

from tests.brute_force import listings, pages
from tests.brute_force.common import (
    T_PREFIX,
    as_list,
    as_text,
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
    remove_substring,
)
from tests.support.builders import b_url

_PRODUCT_KEYS = ("run_ts", "shop_domain", "product_key")


def unpack_batch_replies(tables):
    for row in distinct(tables["detail_replies"], "T"):
        elements = as_list(row["body"]) if is_ok(row) else []
        requests = as_list(row["request_body"])
        for pos, (request, element) in enumerate(zip_longest(requests, elements)):
            layout = get_nested(element, "data", "pdpGetLayout")
            if pos >= len(elements):
                outcome = "unanswered"
            elif layout is not None:
                outcome = "product"
            else:
                outcome = (
                    "no_product"
                    if isinstance(get_nested(element, "data"), dict)
                    else "error"
                )
            yield row | {
                "pos": pos,
                "shop_domain": get_nested(request, "variables", "shopDomain"),
                "product_key": get_nested(request, "variables", "productKey"),
                "outcome": outcome,
                "product_url": get_nested(layout, "basicInfo", "url"),
                "layout": layout,
            }


def _path_segments(url):
    return urlsplit(url).path.split("/")[1:]


def _parse_price(text):
    return integer(remove_substring(remove_substring(text, "Rp"), "."))


def _parse_t_records(element):
    info = get_nested(element["layout"], "basicInfo")
    components = {}
    for component in listed(element["layout"], "components"):
        components.setdefault(
            get_nested(component, "name"), get_nested(component, "data", 0)
        )
    content = components.get("product_content")
    url = get_nested(info, "url")
    weight = as_text(get_nested(info, "weight")), get_nested(info, "weightUnit")
    sections = listed(components, "product_detail", "content")
    media = listed(components, "product_media", "media")
    record = element | {
        "variant_pos": 0,
        "name": get_nested(content, "name"),
        "description": get_nested(
            [s for s in sections if get_nested(s, "title") == "Deskripsi"],
            0,
            "subtitle",
        ),
        "options": [],
        "url": url,
        "category_breadcrumb": remove_substring(
            get_nested(info, "category", "breadcrumbURL"), T_PREFIX
        ),
        "price": get_nested(content, "price", "value"),
        "strike_price": _parse_price(get_nested(content, "price", "slashPriceFmt")),
        "weight": (
            None if weight == (None, None) else " ".join(part or "" for part in weight)
        ),
        "brand": None,
        "stock": integer(get_nested(content, "stock", "value")),
        "shop_name": get_nested(info, "shopName"),
        "shop_domain": url and _path_segments(url)[0],
        "image_urls": [
            get_nested(m, "urlOriginal")
            for m in media
            if get_nested(m, "type") == "image"
        ],
        "rating": float(get_nested(info, "stats", "rating") or 0),
        "review_count": get_nested(info, "stats", "countReview") or 0,
        "view_count": get_nested(info, "stats", "countView") or 0,
        "sale_count": get_nested(info, "txStats", "countSold") or 0,
        "categories": [
            get_nested(c, "name") for c in listed(info, "category", "detail")
        ],
    }
    if "new_variant_options" not in components:
        yield record
    for variant_pos, variant in enumerate(
        listed(components, "new_variant_options", "children")
    ):
        image_url = get_nested(variant, "picture", "urlOriginal")
        option_ids = set(listed(variant, "optionID")) - {None}
        yield record | {
            "variant_pos": variant_pos,
            "name": get_nested(variant, "productName"),
            "url": get_nested(variant, "productURL"),
            "price": get_nested(variant, "price"),
            "strike_price": _parse_price(get_nested(variant, "slashPriceFmt")),
            "stock": integer(get_nested(variant, "stock", "stock")),
            "image_urls": [] if image_url is None else [image_url],
            "options": [
                {
                    "key": get_nested(attribute, "name"),
                    "value": get_nested(option, "value"),
                }
                for attribute in listed(components, "new_variant_options", "variants")
                for option in listed(attribute, "option")
                if integer(get_nested(option, "productVariantOptionID")) in option_ids
            ],
        }


def t_product_job(tables, product_keys=None):
    for element in unpack_batch_replies(tables):
        is_selected = (
            product_keys is None or get_fields(element, *_PRODUCT_KEYS) in product_keys
        )
        if element["outcome"] == "product" and is_selected:
            yield from _parse_t_records(element)


def _parse_b_summaries(tables):
    for row in filter(is_ok, distinct(tables["detail_replies"], "B")):
        if isinstance(data := get_nested(load(row["body"]), "data"), dict):
            yield row | {"data": data}


def _parse_b_record(row):
    data = row["data"]
    price = get_nested(data, "price", "offered")
    strike_price = get_nested(data, "price", "listed")
    brand = get_nested(data, "brand", "name")
    return row | {
        "pos": 0,
        "variant_pos": 0,
        "name": data.get("name"),
        "description": None,
        "options": [
            {
                "key": get_nested(attribute, "name"),
                "value": get_nested(attribute, "value"),
            }
            for option in listed(data, "options")
            for attribute in listed(option, "attributes")
            if option.get("selected")
        ],
        "url": data.get("url"),
        "category_breadcrumb": get_nested(data, "categories", -1, "url"),
        "price": None if price is None else int(price),
        "strike_price": None if strike_price is None else int(strike_price),
        "weight": as_text(data.get("weight")),
        "brand": None if brand == "no brand" else brand,
        "stock": data.get("stock"),
        "shop_name": get_nested(data, "merchant", "name"),
        "shop_domain": remove_substring(
            get_nested(data, "merchant", "url"), "/merchant/"
        ),
        "image_urls": [get_nested(image, "full") for image in listed(data, "images")],
        "rating": get_nested(data, "review", "rating"),
        "review_count": get_nested(data, "review", "count") or 0,
        "view_count": get_nested(data, "statistics", "seen") or 0,
        "sale_count": get_nested(data, "statistics", "sold") or 0,
        "categories": [
            get_nested(category, "name") for category in listed(data, "categories")
        ],
    }


def b_product_job(tables):
    return firsts(map(_parse_b_record, _parse_b_summaries(tables)), "run_ts", "url")


def _variant_requests(summaries):
    return [
        row | {"url": b_url(option["id"], first_level=False)}
        for row in summaries
        for option in listed(row["data"], "options")
        if row["scrape_variants"]
        and get_nested(option, "id") is not None
        and not option.get("selected")
    ]


def b_variant_frontier(tables):
    for requests in group_by(
        _variant_requests(_parse_b_summaries(tables)), "run_ts", "url"
    ).values():
        yield requests[0] | {"askers": len(group_by(requests, "capture_id"))}


def b_variant_families(tables):
    siblings, captured_ids = defaultdict(set), set()
    for row in _parse_b_summaries(tables):
        options = [
            o for o in listed(row["data"], "options") if get_nested(o, "id") is not None
        ]
        captured_ids |= {option["id"] for option in options if option.get("selected")}
        for option in options:
            siblings[option["id"]] |= {other["id"] for other in options}
    for option_id in siblings:
        family = shortest_distances([option_id], siblings)
        yield dict(
            option_id=option_id,
            family_id=min(family),
            family_size=len(family),
            captured=option_id in captured_ids,
        )


def detail_resume_job(tables):
    t_attempts = group_by(unpack_batch_replies(tables), *_PRODUCT_KEYS)
    b_attempts = group_by(distinct(tables["detail_replies"], "B"), "run_ts", "url")
    summary_ids = {row["capture_id"] for row in _parse_b_summaries(tables)}
    for row in firsts(
        listings.get_listed_products(tables), "run_ts", "marketplace", "url"
    ):
        if row["marketplace"] == "T":
            attempts = t_attempts[(row["run_ts"], *_path_segments(row["url"])[:2])]
            is_answered = any(
                attempt["outcome"] in ("product", "no_product") for attempt in attempts
            )
        else:
            attempts = b_attempts[get_fields(row, "run_ts", "url")]
            is_answered = any(
                attempt["status"] == 422 or attempt["capture_id"] in summary_ids
                for attempt in attempts
            )
        if not is_answered:
            yield row | {"attempts": len(group_by(attempts, "capture_id"))}


def stream_products(tables):
    return [*t_product_job(tables), *map(_parse_b_record, _parse_b_summaries(tables))]


def both_marketplaces_load(tables):
    records = sorted(stream_products(tables), key=lambda row: row["capture_id"])
    return firsts((row for row in records if row["url"] is not None), "run_ts", "url")


def _crawl_t_categories(tables, leaves):
    categories = {("T", leaf["run_ts"], leaf["category_slug"]) for leaf in leaves}
    products = listings.get_listed_products(tables, "T", categories)
    return t_product_job(
        tables, {(row["run_ts"], *_path_segments(row["url"])[:2]) for row in products}
    )


def catalogue_run(tables):
    return _crawl_t_categories(tables, pages.t_category_job(tables))


def catalogue_dry_run(tables):
    runs = group_by(pages.t_category_job(tables), "run_ts").values()
    return _crawl_t_categories(
        tables, [leaf for leaves in runs for leaf in leaves[-2:]]
    )


def start_page_job(tables):
    leaves = group_by(pages.t_category_job(tables), "run_ts", "url")
    products_by_category = group_by(
        listings.get_listed_products(tables, "T"), "run_ts", "category"
    )
    replies = [
        element
        for element in unpack_batch_replies(tables)
        if element["layout"] is not None
    ]
    record_counts = Counter(
        get_fields(reply, *_PRODUCT_KEYS)
        for reply in replies
        for _ in _parse_t_records(reply)
    )
    crawls = []
    for run_ts, url in group_by(
        distinct(tables["category_pages"], "T"), "run_ts", "url"
    ):
        slugs = {leaf["category_slug"] for leaf in leaves[run_ts, url]}
        urls = {
            row["url"] for slug in slugs for row in products_by_category[run_ts, slug]
        }
        counts = dict(run_ts=run_ts, start_url=url, slugs=len(slugs), urls=len(urls))
        crawls.append(
            (
                counts,
                {(run_ts, *_path_segments(product_url)[:2]) for product_url in urls},
            )
        )
    crawl_counts = Counter(key for _, product_keys in crawls for key in product_keys)
    for counts, product_keys in crawls:
        yield counts | {
            "product_rows": sum(record_counts[key] for key in product_keys),
            "exclusive_rows": sum(
                record_counts[key] for key in product_keys if crawl_counts[key] == 1
            ),
        }


def _walk_json_types(value, path):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    children = [(f"{path}[]", item) for item in listed(value)]
    if isinstance(value, dict):
        children = [(f"{path}.{name}", item) for name, item in value.items()]
    for child_path, item in children:
        yield child_path, json_types.get(type(item), "number")
        yield from _walk_json_types(item, child_path)


def reply_schema_drift(tables):
    documents, previous = defaultdict(list), {}
    for row in filter(is_ok, distinct(tables["detail_replies"])):
        for document in as_list(row["body"]):
            if isinstance(document, dict):
                documents[row["marketplace"], row["run_ts"]].append(
                    list(_walk_json_types(document, "$"))
                )
    for (site, run_ts), run_documents in sorted(documents.items()):
        field_counts = Counter(field for fields in run_documents for field in fields)
        document_counts = Counter(
            field for fields in run_documents for field in set(fields)
        )
        for field in {*field_counts, *previous.get(site, ())}:
            change = (
                "first"
                if site not in previous
                else "kept" if field in previous[site] else "new"
            )
            yield dict(
                zip(("field_path", "json_type"), field), marketplace=site, run_ts=run_ts
            ) | {
                "occurrences": field_counts[field],
                "documents": document_counts[field],
                "share": document_counts[field] / len(run_documents),
                "change": change if field_counts[field] else "gone",
            }
        previous[site] = field_counts


def b_catalogue_run(tables):
    runs = {row["run_ts"] for row in tables["listing_pages"]}
    categories = pages.categories(tables)
    categories |= {
        ("B", run_ts, code)
        for run_ts in runs
        for code in pages.get_start_category_codes(tables)
    }
    discovered = group_by(
        listings.get_listed_products(tables, "B", categories), "run_ts", "url"
    )
    summaries = list(_parse_b_summaries(tables))
    discovered_summaries = [
        row for row in summaries if get_fields(row, "run_ts", "url") in discovered
    ]
    frontier = group_by(_variant_requests(discovered_summaries), "run_ts", "url")
    reachable_summaries = [
        row
        for row in summaries
        if get_fields(row, "run_ts", "url")
        in (discovered if row["scrape_variants"] else frontier)
    ]
    return firsts(map(_parse_b_record, reachable_summaries), "run_ts", "url")


def stream_fetch_lag(tables):
    fetches = group_by(
        filter(is_ok, distinct(tables["detail_replies"], "B")), "run_ts", "url"
    )
    for key, discoveries in group_by(
        listings.get_listed_products(tables, "B"), "run_ts", "url"
    ).items():
        discovered_at = min(row["captured_at"] for row in discoveries)
        fetched_at = min((row["captured_at"] for row in fetches[key]), default=None)
        lag = fetched_at and (fetched_at - discovered_at).total_seconds()
        yield discoveries[0] | {
            "discovered_at": discovered_at,
            "fetched_at": fetched_at,
            "lag_seconds": lag,
        }


def crawl_funnel(tables):
    crawl_keys = ("run_ts", "marketplace")
    valid_pages = [
        page
        for page in listings.listing_page_facts(tables)
        if page["outcome"] != "failed"
    ]
    valid_pages = [page for page in valid_pages if page["category"] is not None]
    menu_category_counts = Counter(
        (run_ts, site) for site, run_ts, _ in pages.categories(tables)
    )
    listed_categories = group_by(
        firsts(valid_pages, *crawl_keys, "category"), *crawl_keys
    )
    discovered = group_by(
        firsts(listings.get_listed_products(tables), *crawl_keys, "url"), *crawl_keys
    )
    pending = group_by(detail_resume_job(tables), *crawl_keys)
    for key in {*menu_category_counts, *listed_categories, *discovered}:
        yield dict(zip(crawl_keys, key)) | {
            "menu_categories": menu_category_counts[key],
            "listed_categories": len(listed_categories[key]),
            "discovered_urls": len(discovered[key]),
            "answered_urls": len(discovered[key]) - len(pending[key]),
        }


def queue_drain_job(tables):
    answered = (
        row for row in unpack_batch_replies(tables) if "product" in row["outcome"]
    )
    replies_by_key = group_by(answered, *_PRODUCT_KEYS)
    record_counts = Counter(
        get_fields(record, "capture_id", "pos") for record in t_product_job(tables)
    )
    for message in listings.t_discovery_job(tables):
        shop, key, *_ = [
            *remove_substring(message["url"], "https://t.example/").split("/"),
            "",
        ]
        key = key.partition("?")[0]
        result = dict(shop_domain=shop, product_key=key, outcome="unanswered")
        result |= dict(capture_id=None, pos=None)
        if not (shop and key):
            result |= dict(shop_domain=None, product_key=None, outcome="unusable")
        elif replies := replies_by_key[message["run_ts"], shop, key]:
            result |= {
                name: replies[0][name] for name in ("outcome", "capture_id", "pos")
            }
        yield message | result | {
            "product_rows": record_counts[get_fields(result, "capture_id", "pos")]
        }
