"""Schema definitions for the product record, the input tables and the work queues."""

# The product record shared by both marketplaces, in warehouse column order.
PRODUCT_TYPES = {
    "name": "string",
    "description": "string",
    "options": "array<struct<key:string,value:string>>",
    "url": "string",
    "marketplace": "string",
    "category_breadcrumb": "string",
    "price": "bigint",
    "strike_price": "bigint",
    "weight": "string",
    "brand": "string",
    "stock": "bigint",
    "shop_name": "string",
    "shop_domain": "string",
    "image_urls": "array<string>",
    "rating": "double",
    "review_count": "bigint",
    "view_count": "bigint",
    "sale_count": "bigint",
    "categories": "array<string>",
}
PRODUCT_FIELDS = list(PRODUCT_TYPES)
PRODUCT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PRODUCT_TYPES.items())

_CAPTURE_SCHEMA = (
    "capture_id bigint, run_ts timestamp, marketplace string, worker string, "
    "captured_at timestamp, url string, status int, body string"
)

TABLE_SCHEMAS = {
    "category_pages": _CAPTURE_SCHEMA,
    "listing_pages": _CAPTURE_SCHEMA,
    "detail_replies": f"{_CAPTURE_SCHEMA}, request_body string, scrape_variants boolean",
    "start_url_lines": "file_path string, line_no bigint, line string",
    "feed_lines": "file_path string, line_no bigint, line string",
    "queue_messages": "message_id bigint, queue_name string, pushed_at timestamp, payload string",
    "request_log": (
        "request_id bigint, stage string, worker string, queued_at timestamp, "
        "http_method string, url string, body string, dont_filter boolean"
    ),
    "products": f"row_id bigint, run_ts timestamp, {PRODUCT_SCHEMA}",
    "offers": (
        "offer_id bigint, marketplace string, category string, shop_domain string, price bigint"
    ),
}

_DISCOVERED_URL_SCHEMA = (
    "run_ts timestamp, url string, capture_id bigint, pos int, category string"
)
_PLANNED_PAGE_SCHEMA = (
    "url string, marketplace string, category string, lo bigint, hi bigint, page int, "
    "start bigint, expected int, beyond_cap boolean"
)
_PENDING_DETAIL_SCHEMA = (
    "run_ts timestamp, marketplace string, url string, attempts bigint"
)
_STREAMED_URL_SCHEMA = "run_ts timestamp, marketplace string, kind string, url string"

# JSON message schema for each queue that a job writes to.
QUEUE_SCHEMAS = {
    "t_categories:items": (
        "capture_id bigint, pos int, run_ts timestamp, category_slug string, depth int"
    ),
    "b_categories:items": "capture_id bigint, pos int, run_ts timestamp, url string",
    "t_discovery:start_urls": "run_ts timestamp, category_slug string",
    "b_discovery:start_urls": "pos bigint, url string, category_code string, file_path string",
    "t_discovery:requests": _PLANNED_PAGE_SCHEMA,
    "b_discovery:requests": _PLANNED_PAGE_SCHEMA,
    "t_discovery:items": _DISCOVERED_URL_SCHEMA,
    "b_discovery:items": _DISCOVERED_URL_SCHEMA,
    "discovery:pending": (
        "run_ts timestamp, url string, marketplace string, category string, lo bigint, "
        "hi bigint, page int, attempts bigint"
    ),
    "discovery:new_products": "run_ts timestamp, marketplace string, url string",
    "discovery:distinct_items": "queue_name string, url string, message_id bigint",
    "discovery:products": _STREAMED_URL_SCHEMA,
    "discovery:listings": _STREAMED_URL_SCHEMA,
    "t_products:requests": (
        "queue_name string, batch_no bigint, message_ids array<bigint>, "
        "shop_domains array<string>, product_keys array<string>, body string"
    ),
    "t_products:sent": (
        "run_ts timestamp, urls array<string>, shop_domains array<string>, "
        "product_keys array<string>, body string"
    ),
    "t_products:recheck": (
        "batch_no bigint, shop_domains array<string>, product_keys array<string>, body string"
    ),
    "b_products:requests": "run_ts timestamp, url string, capture_id bigint, askers bigint",
    "t_products:pending": _PENDING_DETAIL_SCHEMA,
    "b_products:pending": _PENDING_DETAIL_SCHEMA,
    "b_products:items": f"capture_id bigint, run_ts timestamp, {PRODUCT_SCHEMA}",
    "scheduler:requests": (
        "request_id bigint, stage string, http_method string, canonical_url string, "
        "body string, exempt boolean"
    ),
}
