"""Regex-based extraction of HTML elements and attributes.

Matching ignores attribute order, quote style, name casing and line breaks within a tag.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from shelfline.functions.evaluation import let

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = rf"[\s/]*+[^\s=/>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
_TAG_NAME_PATTERN = r"[A-Za-z][A-Za-z0-9-]*+"
_NON_CONTENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
# Entities for reserved HTML characters. "&amp;" must come last to avoid double unescaping.
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def strip_non_content(html: Column | str) -> Column:
    """Remove comments, scripts and styles, whose contents could be mistaken for markup."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, "")


def extract_start_tags(html: Column, name: str) -> Column:
    """Return all start tags with the given name, in document order."""
    pattern = rf"(?i)<{name}(?=[\s/>])(?:{_ATTRIBUTE_PATTERN})*+[\s/]*+>"
    return regexp_extract_all(html, lit(pattern), 0)


def extract_attribute(tag: Column, name: str) -> Column:
    """Return the unescaped value of a start tag's attribute, or null if it is missing."""
    pattern = rf"^<{_TAG_NAME_PATTERN}{_build_attribute_prefix_pattern(name)}({_ATTRIBUTE_VALUE_PATTERN})"
    raw_value = get(regexp_extract_all(tag, lit(pattern)), 0)
    value = regexp_replace(raw_value, r"""(?s)^(["'])(.*)\1\z""", "$2")
    for entity, character in _HTML_ENTITIES.items():
        value = replace(value, lit(entity), lit(character))
    return value


def class_contains(tag: Column, substring: str) -> Column:
    """Return whether a start tag's class attribute contains ``substring``."""
    value_prefix = r"""(?:"[^"]*?|'[^']*?|[^\s>"']*?)"""
    return tag.rlike(
        rf"^<{_TAG_NAME_PATTERN}{_build_attribute_prefix_pattern('class')}{value_prefix}{re.escape(substring)}"
    )


def extract_elements_by_class(html: Column, class_name: str) -> Column:
    """Return the HTML of each element with a class equal to ``class_name``, in document order.

    Matching elements must not be nested. An unclosed element extends to the next match or to the
    end of the input.
    """
    value_prefix = r"""(?:"(?:[^"]*?\s)?|'(?:[^']*?\s)?|)"""
    start_tag_pattern = rf"""{_TAG_NAME_PATTERN}{_build_attribute_prefix_pattern("class")}{value_prefix}{re.escape(class_name)}[\s"'>]"""
    fragments = F.filter(
        split(html, f"<(?={start_tag_pattern})"), lambda _, index: index > 0
    )
    return transform(fragments, _extract_leading_element)


def _build_attribute_prefix_pattern(name: str) -> str:
    """Build a regex that skips other attributes and stops just before the value of ``name``."""
    target_pattern = rf"[\s/]*+(?i:{name})\s*+=\s*+"
    return rf"(?:(?!{target_pattern}){_ATTRIBUTE_PATTERN})*+{target_pattern}"


def _extract_leading_element(html: Column) -> Column:
    """Extract the first element by tracking tag depth. ``html`` starts just after its opening ``<``."""
    tag_name = regexp_extract(html, rf"^{_TAG_NAME_PATTERN}", 0)
    split_pattern = concat(lit("<(?i)(?=/?"), tag_name, lit(r"[\s/>])"))
    initial_state = expr("named_struct('open', 0, 'taken', 0)")

    def track_depth(acc: Column, fragment: Column) -> Column:
        fragment_count = acc["taken"]
        depth = acc["open"] + when(fragment.startswith("/"), -1).otherwise(1)
        is_inside = (depth > 0).cast("int")
        next_state = struct(
            depth.alias("open"), (fragment_count + is_inside).alias("taken")
        )
        return when((fragment_count == 0) | (acc["open"] > 0), next_state).otherwise(
            acc
        )

    def concat_until_end_tag(fragments: Column) -> Column:
        element_fragments = F.slice(
            fragments, 1, aggregate(fragments, initial_state, track_depth)["taken"]
        )
        return concat_ws("<", lit(""), element_fragments)

    return let(split(html, split_pattern), concat_until_end_tag)
