"""Reference implementations for loading feeds and merging them into warehouse tables."""

from collections import defaultdict
from datetime import datetime, timezone
from itertools import groupby, zip_longest

from shelfline.schemas import PRODUCT_TYPES
from tests.brute_force.common import (
    JsonInt,
    JsonFloat,
    as_text,
    shortest_distances,
    firsts,
    group_by,
    load,
    get_fields,
)


def _parse_run_ts(path):
    try:
        run_ts = datetime.strptime(path.split("/")[-2], "%Y%m%d-%H%M%S")
    except (IndexError, ValueError):
        return None
    return run_ts.replace(tzinfo=timezone.utc)


def _cast_or_none(value, dtype):
    """Cast the value to the column's data type, or return None on a type mismatch."""
    if dtype == "string" and isinstance(value, (str, JsonInt, JsonFloat)):
        return as_text(value)
    if dtype == "bigint" and isinstance(value, JsonInt) and -(2**63) <= value < 2**63:
        return int(value)
    if dtype == "double" and isinstance(value, (JsonInt, JsonFloat)):
        return float(value)
    if dtype == "array<string>" and isinstance(value, list):
        return value
    if dtype.startswith("array<struct") and isinstance(value, list):
        return [
            o if o is None else {"key": o.get("key"), "value": o.get("value")}
            for o in value
        ]
    return None


def feed_salvage_load(tables):
    for row in sorted(
        tables["feed_lines"], key=lambda row: get_fields(row, "file_path", "line_no")
    ):
        if not (row["line"] or "").strip(" \t\r\n"):
            continue
        record = load(row["line"])
        raw_values = record if isinstance(record, dict) else {}
        values = {
            name: _cast_or_none(raw_values.get(name), dtype)
            for name, dtype in PRODUCT_TYPES.items()
        }
        bad_fields = sorted(
            name
            for name in values
            if values[name] is None and raw_values.get(name) is not None
        )
        verdict = (
            "malformed"
            if raw_values is not record
            else "mistyped" if bad_fields else "good"
        )
        yield row | values | dict(
            run_ts=_parse_run_ts(row["file_path"]),
            verdict=verdict,
            bad_fields=bad_fields,
        )


def feed_load_job(tables):
    for lines in group_by(feed_salvage_load(tables), "file_path").values():
        if all(line["verdict"] == "good" for line in lines):
            yield from lines


def _get_valid_lines(tables):
    lines = (line for line in feed_salvage_load(tables) if line["verdict"] == "good")
    return [line for line in lines if line["url"] is not None and line["run_ts"]]


def _get_stored_products(tables):
    rows = sorted(tables["products"], key=lambda row: row["row_id"])
    return [row for row in rows if row["url"] is not None]


def _get_latest_records(rows):
    return [
        max(group, key=lambda row: row["run_ts"])
        for group in group_by(rows, "url").values()
    ]


def feed_reconcile_job(tables):
    stored = group_by(_get_stored_products(tables), "url", "run_ts")
    for line in _get_valid_lines(tables):
        diffs = [
            (
                sorted(name for name in PRODUCT_TYPES if line[name] != row[name]),
                row["row_id"],
            )
            for row in stored[get_fields(line, "url", "run_ts")]
        ]
        differing_fields, row_id = min(
            diffs, key=lambda diff: len(diff[0]), default=([], None)
        )
        verdict = "conflict" if differing_fields else "stored" if diffs else "new"
        yield line | {
            "verdict": verdict,
            "row_id": row_id,
            "differing_fields": differing_fields,
        }


def stream_feed_upsert(tables):
    return _get_latest_records(_get_valid_lines(tables))


def product_upsert_job(tables):
    existing_urls = {row["url"] for row in _get_stored_products(tables)}
    for row in _get_latest_records(
        _get_stored_products(tables) + _get_valid_lines(tables)
    ):
        action = (
            "kept"
            if "row_id" in row
            else "updated" if row["url"] in existing_urls else "inserted"
        )
        yield row | {"action": action}


def price_history_merge(tables):
    observations = firsts(
        _get_stored_products(tables) + _get_valid_lines(tables), "url", "run_ts"
    )
    for rows in group_by(
        sorted(observations, key=lambda row: row["run_ts"]), "url"
    ).values():
        price_groups = groupby(
            rows, lambda row: get_fields(row, "price", "strike_price")
        )
        intervals = [list(group) for _, group in price_groups]
        for interval, next_interval in zip_longest(intervals, intervals[1:]):
            yield interval[0] | {
                "valid_from": interval[0]["run_ts"],
                "valid_to": next_interval and next_interval[0]["run_ts"],
                "observations": len(interval),
            }


def shared_image_groups(tables):
    latest_by_url = {
        row["url"]: row for row in _get_latest_records(_get_stored_products(tables))
    }
    adjacency = defaultdict(list)
    for url, row in latest_by_url.items():
        for image in filter(None, row["image_urls"] or []):
            adjacency[url].append(("image", image))
            adjacency["image", image].append(url)
    unvisited = set(latest_by_url)
    while unvisited:
        component = latest_by_url.keys() & shortest_distances(
            [unvisited.pop()], adjacency
        )
        shops = {
            get_fields(latest_by_url[url], "marketplace", "shop_domain")
            for url in component
        }
        counts = {
            "group_size": len(component),
            "shop_count": sum(domain is not None for _, domain in shops),
        }
        yield from (
            {"url": url, "group_url": min(component)} | counts for url in component
        )
        unvisited -= component


def warehouse_star_job(tables):
    dimensions = {
        "shop_id": "shop_domain shop_name",
        "category_id": "category_breadcrumb categories",
        "listing_id": "url name description options weight brand image_urls",
    }
    surrogate_keys = {}
    for row in sorted(tables["products"], key=lambda row: row["row_id"]):
        natural_keys = [
            (dim, repr(get_fields(row, "marketplace", *dimensions[dim].split())))
            for dim in dimensions
        ]
        yield row | {
            key[0]: surrogate_keys.setdefault(key, row["row_id"])
            for key in natural_keys
        }
