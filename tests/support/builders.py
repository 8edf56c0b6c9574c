"""Builders for input rows. All generated data is synthetic."""

import json
from datetime import datetime, timedelta, timezone

# The third run starts in the daylight saving time gap of the test session's time zone.
RUNS = [
    datetime(2025, 2, 23, 2, 30, 7, tzinfo=timezone.utc) + timedelta(weeks=n)
    for n in range(8)
]


def capture(capture_id, marketplace, url, body, status=200, run=0, **fields):
    """Build a row for any capture table. A non-null, non-string body is serialized as JSON."""
    return {
        "capture_id": capture_id,
        "run_ts": RUNS[run],
        "marketplace": marketplace,
        "worker": "vm-0",
        "captured_at": RUNS[run] + timedelta(seconds=capture_id),
        "url": url,
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **fields,
    }


def links(*keys):
    return [{"type": "id", "id": key} for key in keys]


def t_page(state, content="", indent=None):
    """Build a marketplace T page with decoy terminators before and after its embedded state."""
    return (
        (
            f"<html><body><p><strong>7</strong></p>{content}<footer><strong>24</strong></footer>"
            f'<script>window.__flags={{"a":{{}}}};\nwindow.__cache={json.dumps(state, indent=indent)}'
        ).removesuffix("\n}")
        + ("};" if indent else ";")
        + '\nwindow.__user={"b":{}};</script></html>'
    )


def t_menu(roots, children):
    """Build a menu's state. ``children`` maps each node to its child keys, or None for a leaf."""
    state = {"$ROOT_QUERY.categoryAllList({})": {"categories": links(*roots)}}
    for key, child_keys in children.items():
        state[key] = {"url": f"https://t.example/p/{key}", "__typename": "Category"}
        if child_keys is not None:
            state[key]["child"] = links(*child_keys)
    return state


def b_menu(*hrefs):
    anchors = "".join(
        f'<a class="category__name-level-4" href="{href}">x</a>' for href in hrefs
    )
    return f'<html><section class="categories">{anchors}</section></html>'


def listing_url(marketplace, category, lo=0, hi=10_000_000, page=1):
    hi = "" if hi is None else hi
    if marketplace == "T":
        return f"https://t.example/p/{category}?page={page}&pmin={lo}&pmax={hi}"
    return (
        f"https://b.example/backend/search/products?category={category}"
        f"&minPrice={lo}&maxPrice={hi}&page={page}&start={(page - 1) * 40}"
    )


def t_search_state(urls):
    entries = {
        f"Product:{n}": {"url": url, "__typename": "Product"}
        for n, url in enumerate(urls)
    }
    return {"$ROOT_QUERY.searchProduct({})": {"products": links(*entries)}, **entries}


def t_count_section(count):
    text = f"{count:,}".replace(",", ".") if isinstance(count, int) else count
    count_html = (
        "Nothing"
        if text is None
        else f"<strong>1 - 60</strong> of <strong>{text}</strong>"
    )
    return f'<section class="css-1dq1dix"><div>{count_html}</div></section>'


def t_listing(count, urls=()):
    return t_page(t_search_state(urls), t_count_section(count))


def b_listing(count, ids=(), pages=1):
    products = [
        {"formattedId": product_id, "itemSku": f"{product_id}-1"} for product_id in ids
    ]
    return {
        "data": {
            "paging": {"total_item": count, "total_page": pages},
            "products": products,
        }
    }


def b_url(product_id, first_level=True):
    url = f"https://b.example/backend/product-detail/products/{product_id}/_summary"
    return f"{url}?defaultItemSku={product_id}-1" if first_level else url


def t_request(shop, product_key):
    return {
        "operationName": "Query",
        "variables": {"shopDomain": shop, "productKey": product_key},
    }


def t_element(shop, product_key, variants=None):
    """Build one element of a T detail response. ``variants`` lists each variant's option IDs."""
    url = f"https://t.example/{shop}/{product_key}"
    category = {
        "breadcrumbURL": "https://t.example/p/home/cups",
        "detail": [{"name": "Home"}],
    }
    basic_info = {
        "url": url,
        "shopName": shop.title(),
        "weight": 250,
        "weightUnit": "GRAM",
        "category": category,
        "txStats": {"countSold": 4},
        "stats": {"countView": 90, "countReview": 2, "rating": 4.5},
    }
    price = {"value": 12_000, "slashPriceFmt": "Rp1.250.000"}
    media = [
        {"type": media_type, "urlOriginal": f"{url}.{media_type}"}
        for media_type in ("video", "image")
    ]
    sections = [
        {"title": "deskripsi", "subtitle": "no"},
        {"title": "Deskripsi", "subtitle": "é\n"},
    ]
    components = {
        "product_content": {
            "name": product_key,
            "price": price,
            "stock": {"value": "8"},
        },
        "product_media": {"media": media},
        "product_detail": {"content": sections},
    }
    if variants is not None:
        components["new_variant_options"] = _t_variants(url, variants)
    component_list = [
        {"name": name, "data": [data, {}]} for name, data in components.items()
    ]
    return {
        "data": {
            "pdpGetLayout": {"basicInfo": basic_info, "components": component_list}
        }
    }


def _t_variants(url, variants):
    children = [
        {
            "productName": f"variant {n}",
            "productURL": f"{url}-{n}",
            "price": 13_000 + n,
            "slashPriceFmt": ["", "Rp15.000", "Rp1,5 m"][n % 3],
            "stock": {"stock": ["3", "10+"][n % 2]},
            "picture": {"urlOriginal": f"{url}-{n}.jpg"},
            "optionID": option_ids,
        }
        for n, option_ids in enumerate(variants)
    ]
    attributes = {
        "Colour": {"1": "Red", "2": "Blue"},
        "Size": {"3": "S", "4": "L", "n/a": "?"},
    }
    attribute_specs = [
        {
            "name": name,
            "option": [
                {"productVariantOptionID": i, "value": v} for i, v in options.items()
            ],
        }
        for name, options in attributes.items()
    ]
    return {"children": children, "variants": attribute_specs}


def b_summary(variant_id, siblings=(), **fields):
    """Build a marketplace B detail response for ``variant_id``."""
    options = [
        {
            "id": option_id,
            "selected": option_id == variant_id,
            "attributes": [{"name": "Size", "value": option_id}],
        }
        for option_id in siblings
    ]
    data = {
        "name": f"Cup {variant_id}",
        "url": f"https://b.example/p/{variant_id}",
        "stock": 3,
        "weight": 250.0,
        "brand": {"name": "Acme"},
        "options": options,
        "categories": [
            {"name": "Home", "url": "/c1/home"},
            {"name": "Cups", "url": "/c4/cups/C1"},
        ],
        "price": {"offered": 1999.9, "listed": 2500.0},
        "merchant": {"name": "Shop", "url": "/merchant/shop"},
        "images": [{"full": f"https://img.b.example/{variant_id}.jpg"}],
        "review": {"rating": 4.0, "count": 2},
        "statistics": {"seen": 10, "sold": 1},
    }
    return {"code": 200, "data": data | fields}


def t_crawl_tables(fetched="abc"):
    """Build crawl tables for three single-product categories, with details only for ``fetched``."""
    menu = t_page(t_menu("abc", dict.fromkeys("abc")))
    listings, responses = [], []
    for n, key in enumerate("abc"):
        listing = t_listing(1, [f"https://t.example/shop/{key}?ad=1"])
        listings.append(capture(n, "T", listing_url("T", key), listing))
        if key in fetched:
            request = json.dumps(t_request("shop", key))
            element = t_element("shop", key)
            responses.append(capture(n, "T", "u", element, request_body=request))
    return {
        "category_pages": [capture(1, "T", "u", menu)],
        "listing_pages": listings,
        "detail_replies": responses,
    }


def product(row_id, url, run=0, marketplace="T", **fields):
    return {
        "row_id": row_id,
        "run_ts": RUNS[run],
        "url": url,
        "marketplace": marketplace,
        **fields,
    }


def feed_path(run, file_number=0, marketplace="t"):
    return f"feeds/{marketplace}_products/{RUNS[run]:%Y%m%d-%H%M%S}/{file_number}.jl"


def file_lines(path, *lines):
    """Build one row per line of a file. Dict lines are serialized as JSON."""
    texts = [json.dumps(line) if isinstance(line, dict) else line for line in lines]
    return [
        {"file_path": path, "line_no": n, "line": text}
        for n, text in enumerate(texts, 1)
    ]


def message(message_id, queue_name, payload):
    pushed_at = RUNS[0] + timedelta(microseconds=message_id)
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return dict(
        message_id=message_id, queue_name=queue_name, pushed_at=pushed_at, payload=text
    )
