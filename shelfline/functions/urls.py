"""Site-independent URL parsing, normalisation and resolution.

These functions operate on raw strings. ``parse_url`` is not used because it rejects the unescaped
characters that are common in captured URLs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from shelfline.functions.evaluation import let

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"
# Scheme, authority, path, query and fragment with their delimiters (RFC 3986, appendix B).
_URL_PATTERN = rf"(?s)^({_SCHEME_PATTERN})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_URL_COMPONENTS = ("scheme", "authority", "path", "query", "fragment")


def strip_query_and_fragment(url: Column | str) -> Column:
    """Truncate the URL before its first ``?`` or ``#``."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def after_last_slash(text: Column | str) -> Column:
    """Return the text after the last ``/``, or the whole string if there is none."""
    return substring_index(text, "/", -1)


def extract_path_segment(url: Column | str, index: int) -> Column:
    """Return the path segment at zero-based ``index``, or null if out of range."""
    path = regexp_replace(
        strip_query_and_fragment(url), rf"^(?:(?:{_SCHEME_PATTERN})?//[^/]*)?/?", ""
    )
    return get(split(nullif(path, lit("")), "/"), index)


def extract_query_parameter(url: Column | str, name: str) -> Column:
    """Return a query parameter's first value without decoding it; empty if blank, null if absent."""
    pattern = rf"^[^?#]*+\?(?:(?!{name}=)[^&#]*+&)*+{name}=([^&#]*)"
    return get(regexp_extract_all(url, lit(pattern)), 0)


def canonical_url(url: Column | str) -> Column:
    """Normalise a URL by dropping the fragment and empty query entries and sorting the parameters."""
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    parameters = sort_array(array_remove(split(query, "&"), ""))
    return concat_ws(
        "?", strip_query_and_fragment(url), nullif(array_join(parameters, "&"), lit(""))
    )


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base_url`` to an absolute URL (RFC 3986, section 5.2)."""
    origin = regexp_extract(base_url, rf"^(?:{_SCHEME_PATTERN})?(?://[^/?#]*)?", 0)
    resolved = let(
        struct(_parse_url(base_url).alias("page"), _parse_url(reference).alias("link")),
        _resolve_reference,
    )
    is_simple_absolute_path = reference.rlike("^/(?!/)") & ~reference.contains("/.")
    return when(is_simple_absolute_path, concat(origin, reference)).otherwise(resolved)


def _parse_url(url: Column) -> Column:
    groups = enumerate(_URL_COMPONENTS, start=1)
    return struct(
        *[
            regexp_extract(url, _URL_PATTERN, group).alias(name)
            for group, name in groups
        ]
    )


def _resolve_reference(both: Column) -> Column:
    base, reference = both["page"], both["link"]
    scheme = reference["scheme"]
    reference_path = reference["path"]
    query = reference["query"]
    has_scheme_or_authority = concat(scheme, reference["authority"]) != ""
    inherits_base_path = ~has_scheme_or_authority & (reference_path == "")
    base_dir = concat(regexp_replace(base["path"], r"/[^/]*\z", ""), lit("/"))
    path = (
        when(has_scheme_or_authority | reference_path.startswith("/"), reference_path)
        .when(inherits_base_path, base["path"])
        .otherwise(concat(base_dir, reference_path))
    )
    return concat(
        when(scheme != "", scheme).otherwise(base["scheme"]),
        when(has_scheme_or_authority, reference["authority"]).otherwise(
            base["authority"]
        ),
        let(path, _remove_dot_segments),
        when(inherits_base_path & (query == ""), base["query"]).otherwise(query),
        reference["fragment"],
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    padded_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    segments = split(substr(padded_path, lit(2)), "/")
    may_have_dot_segments = path.startswith("/") & path.contains("/.")
    return when(
        may_have_dot_segments, aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)
