"""Parse the state embedded in T's pages: a JSON object of entries that reference each other.

A link ``{"id": key}`` can only reference an entry on the same page, so links are resolved within
the row by binary search over a sorted key index. This avoids joins and shuffles.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    map_values,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from shelfline.functions.evaluation import with_columns_no_pushdown, let
from shelfline.functions.json_text import parse_json_object, string_value
from shelfline.functions.sorted_arrays import count_leading
from shelfline.functions.status import is_ok
from shelfline.marketplaces import T
from shelfline.operators.dedupe import deduplicate_captures

STATE_MARKER = "window.__cache="
LINK_LISTS = ("categories", "child", "products")


def build_entry_schema(*list_names: str) -> str:
    """Build the DDL schema for an entry's ``url`` and the given link lists."""
    fields = [
        "url: string",
        *(f"{name}: array<struct<id: variant>>" for name in list_names),
    ]
    return f"struct<{', '.join(fields)}>"


def parse_page_state(
    body: Column | str, entry_schema: str = "variant", marker: str = STATE_MARKER
) -> Column:
    """Parse a page's state into a map of entries in document order, or null if unparseable.

    The state extends from the first marker through the braces of the next ``}};``. Entry fields
    that do not match ``entry_schema`` are null.
    """

    def parse(parts: Column) -> Column:
        text = when(size(parts) == 2, concat(parts[0], lit("}}")))
        untyped = parse_json_object(text, "map<string,variant>", lenient=False)
        if entry_schema == "variant":
            return untyped
        schema = f"map<string,{entry_schema}>"
        return coalesce(
            parse_json_object(text, schema, lenient=False), untyped.try_cast(schema)
        )

    after_marker = get(split(body, re.escape(marker), 2), 1)
    return let(split(after_marker, re.escape("}};"), 2), parse)


def get_linked_keys(entry: Column, list_name: str) -> Column:
    """Return the keys referenced by an entry's list, with null for elements that are not links.

    The result is null if the entry has no such list.
    """
    return transform(entry[list_name]["id"], string_value)


def build_key_index(state: Column) -> Column:
    """Build a sorted index of the state's keys, each with its document position as ``place``."""
    key_positions = transform(
        map_keys(state), lambda key, position: _struct(key=key, place=position)
    )
    return sort_array(key_positions)


def find_entry_position(index: Column, key: Column) -> Column:
    """Look up the entry position for ``key`` in a :func:`build_key_index` result; null if absent.

    For duplicate keys the last entry is used, as with any repeated JSON field.
    """

    def get_matching_position(insertion_point: Column) -> Column:
        candidate = get(index, insertion_point - 1)
        return when(candidate["key"] == key, candidate["place"])

    return let(
        count_leading(index, lambda item: item["key"] <= key), get_matching_position
    )


def get_entry_at(state: Column, position: Column) -> Column:
    """Return the entry at a position from :func:`find_entry_position`."""
    return get(map_values(state), position)


def find_first_entry(
    state: Column, index: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the entry for the first key, in document order, that satisfies ``predicate``."""
    first_key = get(F.filter(map_keys(state), predicate), 0)
    return get_entry_at(
        state, let(first_key, lambda key: find_entry_position(index, key))
    )


def count_dangling_links(keys: Column, positions: Column) -> Column:
    """Count the ``keys`` that reference missing entries, given their resolved ``positions``."""
    link_count, resolved_count = (
        array_size(array_compact(values)) for values in (keys, positions)
    )
    return coalesce(link_count - resolved_count, lit(0))


def with_page_state(captures: DataFrame, entry_schema: str = "variant") -> DataFrame:
    """Filter to successful T captures and add the parsed ``state``."""
    return with_columns_no_pushdown(
        captures.where(T.owns_row() & is_ok()),
        state=parse_page_state("body", entry_schema),
    )


def extract_page_entries(captures: DataFrame) -> DataFrame:
    """Return one row per successful T capture and ``stage``, with its state as ``entries``.

    An unparseable page has null ``entries`` and keeps its ``body`` so that it can be quarantined.
    """

    def build_entry(item: Column) -> Column:
        return struct(
            item["key"].alias("key"),
            item["value"]
            .try_cast("struct<__typename: string, url: string>")
            .alias("fields"),
            to_json(item["value"]).alias("json"),
        )

    pages = with_page_state(captures).select(
        "stage",
        "capture_id",
        "run_ts",
        "url",
        transform(map_entries("state"), build_entry).alias("entries"),
        expr("if(state IS NULL, body, NULL) AS body"),
    )
    return deduplicate_captures(pages, "stage")


def state_entries(pages: DataFrame) -> DataFrame:
    """Explode :func:`extract_page_entries` to one row per entry, with document position ``pos``."""
    entries = pages.select(
        "stage", "capture_id", posexplode("entries").alias("pos", "entry")
    )
    return entries.selectExpr(
        "stage",
        "capture_id",
        "pos",
        "entry.key AS entry_key",
        "entry.fields.__typename AS type_name",
        "entry.fields.url AS url",
        "entry.json AS entry_json",
    )


def resolve_links(captures: DataFrame) -> DataFrame:
    """Return one row per link in each page's entries, with the URL of the referenced entry."""
    state = col("state")

    def resolve_list(item: Column, list_name: str) -> Column:
        def resolve_link(key: Column, pos: Column) -> Column:
            def build_link(target_position: Column) -> Column:
                return _struct(
                    from_key=item["key"],
                    list_name=lit(list_name),
                    pos=pos,
                    to_key=key,
                    dangling=target_position.isNull(),
                    url=get_entry_at(state, target_position)["url"],
                )

            return let(find_entry_position(col("index"), key), build_link)

        return transform(get_linked_keys(item["value"], list_name), resolve_link)

    def resolve_entry_links(item: Column) -> Column:
        return flatten(
            array_compact(array(*[resolve_list(item, name) for name in LINK_LISTS]))
        )

    links = flatten(transform(map_entries(state), resolve_entry_links))
    pages = with_columns_no_pushdown(
        with_page_state(captures, build_entry_schema(*LINK_LISTS)),
        index=build_key_index(state),
    )
    pages = pages.select("stage", "capture_id", links.alias("links"))
    return (
        deduplicate_captures(pages, "stage")
        .select("stage", "capture_id", inline("links"))
        .where("to_key IS NOT NULL")
    )


def _struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
