"""Reference implementations for parsing embedded page state and category menus."""

from collections import Counter, defaultdict
from html.parser import HTMLParser
from itertools import pairwise
from urllib.parse import urljoin

from tests.brute_force.common import (
    T_PREFIX,
    strip_query,
    get_nested,
    shortest_distances,
    distinct,
    is_ok,
    listed,
    load,
    remove_substring,
)


def parse_page_state(body):
    _, _, rest = (body or "").partition("window.__cache=")
    text, terminator, _ = rest.partition("}};")
    state = load(text + "}}") if terminator else None
    return state if isinstance(state, dict) else None


def _iter_page_states(tables, *stages):
    for stage in stages:
        for row in distinct(tables[f"{stage}_pages"], "T"):
            if is_ok(row) and (state := parse_page_state(row["body"])):
                yield row | {"stage": stage}, state


def page_state_entities(tables):
    for row, state in _iter_page_states(tables, "category", "listing"):
        for pos, (key, entry) in enumerate(state.items()):
            fields = {
                "type_name": get_nested(entry, "__typename"),
                "url": get_nested(entry, "url"),
            }
            yield row | fields | {"pos": pos, "entry_key": key, "entry": entry}


def resolve_state_refs(tables):
    for row, state in _iter_page_states(tables, "category", "listing"):
        for key, entry in state.items():
            for name in ("categories", "child", "products"):
                for pos, ref in enumerate(listed(entry, name)):
                    if isinstance(to_key := get_nested(ref, "id"), str):
                        edge = {
                            "from_key": key,
                            "list_name": name,
                            "pos": pos,
                            "to_key": to_key,
                        }
                        target = {
                            "dangling": to_key not in state,
                            "url": get_nested(state, to_key, "url"),
                        }
                        yield row | edge | target


def _walk_category_tree(state, refs, depth):
    for key in (get_nested(ref, "id") for ref in refs):
        if key not in state:
            continue
        if depth > 50:
            raise RecursionError
        if get_nested(state[key], "child") is not None:
            yield from _walk_category_tree(state, state[key]["child"], depth + 1)
        elif (url := get_nested(state[key], "url")) is not None:
            yield {"category_slug": remove_substring(url, T_PREFIX), "depth": depth}


def t_category_job(tables):
    for row, state in _iter_page_states(tables, "category"):
        roots = [
            entry
            for key, entry in state.items()
            if "$ROOT_QUERY.categoryAllList" in key
        ]
        try:
            leaves = list(_walk_category_tree(state, listed(roots, 0, "categories"), 1))
        except RecursionError:
            continue
        yield from (row | leaf | {"pos": pos} for pos, leaf in enumerate(leaves))


def category_ancestors(tables):
    min_distances = {}
    for row, state in _iter_page_states(tables, "category"):
        children = defaultdict(list)
        for entry in state.values():
            for ref in listed(entry, "child"):
                urls = get_nested(entry, "url"), get_nested(
                    state.get(get_nested(ref, "id")), "url"
                )
                if None not in urls:
                    children[remove_substring(urls[0], T_PREFIX)].append(
                        remove_substring(urls[1], T_PREFIX)
                    )
        for ancestor in children:
            for descendant, distance in shortest_distances(
                [ancestor], children
            ).items():
                key = row["run_ts"], ancestor, descendant
                min_distances[key] = min(distance, min_distances.get(key, distance))
    for (run_ts, ancestor, descendant), distance in min_distances.items():
        if distance:
            yield dict(
                run_ts=run_ts,
                ancestor=ancestor,
                descendant=descendant,
                distance=distance,
            )


class _MenuParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.hrefs = []
        self._container = None
        self._depth = 0
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        classes = attributes.get("class") or ""
        if not self._depth and "categories" in classes.split():
            self._container, self._depth = tag, 1
        elif self._depth and tag == self._container:
            self._depth += 1
        elif self._depth and tag == "a" and "category__name-level-4" in classes:
            self.hrefs += [attributes["href"]] if "href" in attributes else []

    def handle_endtag(self, tag):
        if self._depth and tag == self._container:
            self._depth -= 1


def b_category_job(tables):
    for row in filter(is_ok, distinct(tables["category_pages"], "B")):
        for pos, href in enumerate(_MenuParser(row["body"] or "").hrefs):
            url = urljoin(row["url"], href)
            yield row | {
                "pos": pos,
                "url": url,
                "code": strip_query(url).split("/")[-1],
            }


def categories(tables):
    """Return the set of (marketplace, run_ts, category) tuples found in the menus."""
    t_categories = {
        ("T", row["run_ts"], row["category_slug"]) for row in t_category_job(tables)
    }
    return t_categories | {
        ("B", row["run_ts"], row["code"]) for row in b_category_job(tables)
    }


def category_tree_changes(tables):
    for marketplace in "TB":
        categories_by_run = defaultdict(set)
        for site, run_ts, category in categories(tables):
            if site == marketplace:
                categories_by_run[run_ts].add(category)
        for previous_ts, current_ts in pairwise(sorted(categories_by_run)):
            for category in (
                categories_by_run[previous_ts] ^ categories_by_run[current_ts]
            ):
                yield {
                    "marketplace": marketplace,
                    "run_ts": current_ts,
                    "category": category,
                    "previous_run_ts": previous_ts,
                    "change": (
                        "added"
                        if category in categories_by_run[current_ts]
                        else "removed"
                    ),
                }


def get_start_category_codes(tables):
    lines = (
        row["line"] or "" for row in tables["start_url_lines"] if row["line_no"] != 1
    )
    return [url.split("/")[-1] for line in lines if (url := line.strip(" \t\r\n"))]


def start_list_drift(tables):
    code_counts = Counter(get_start_category_codes(tables))
    links = sorted(b_category_job(tables), key=lambda row: row["run_ts"])
    last_seen = {row["code"]: row["run_ts"] for row in links}
    for code in {*code_counts, *last_seen}:
        in_latest_menu = bool(links) and last_seen.get(code) == links[-1]["run_ts"]
        yield {
            "category_code": code,
            "listed_times": code_counts[code],
            "last_seen": last_seen.get(code),
            "verdict": [["retired", "missing"], ["stale", "current"]][
                code in code_counts
            ][in_latest_menu],
        }
