"""Shared helpers for the brute-force reference implementations."""

import json
import re
from collections import defaultdict

T_PREFIX = "https://t.example/p/"


class JsonFloat(float):
    """A JSON float that preserves its source text."""

    def __init__(self, text):
        self.text = text


class JsonInt(int):
    """A JSON integer that preserves its source text."""

    def __init__(self, text):
        self.text = text


def load(text):
    """Parse JSON text, returning None if it is invalid."""
    try:
        return json.loads(text, parse_float=JsonFloat, parse_int=JsonInt)
    except (TypeError, ValueError):
        return None


def get_nested(value, *path):
    """Return the value at a path of field names and list indexes, or None."""
    for segment in path:
        if isinstance(segment, str):
            value = value.get(segment) if isinstance(value, dict) else None
        else:
            value = value[segment] if isinstance(value, list) and value else None
    return value


def listed(value, *path):
    """Return the list at a path, or an empty list if there is none."""
    nested = get_nested(value, *path)
    return nested if isinstance(nested, list) else []


def as_list(text):
    value = load(text)
    return [value] if isinstance(value, dict) else listed(value)


def as_text(value):
    return getattr(value, "text", value)


def integer(text):
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None


def remove_substring(text, substring):
    return text and text.replace(substring, "")


def is_ok(row):
    return row["status"] is not None and 200 <= row["status"] <= 299


def distinct(rows, marketplace=None, key="capture_id"):
    """Deduplicate rows and sort by ``key`` (arrival order), optionally for one marketplace."""
    rows_by_key = {
        row[key]: row for row in rows if marketplace in (None, row.get("marketplace"))
    }
    return [rows_by_key[value] for value in sorted(rows_by_key)]


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[get_fields(row, *keys)].append(row)
    return groups


def firsts(rows, *keys):
    return [group[0] for group in group_by(rows, *keys).values()]


def get_fields(row, *keys):
    return tuple(row[key] for key in keys)


def strip_query(url):
    return re.split("[?#]", url)[0]


def shortest_distances(sources, adjacency):
    """Return the minimum hop count to each reachable node, using breadth-first search."""
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances
