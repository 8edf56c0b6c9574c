"""Strict JSON parsing against an explicit schema.

By default, ``from_json`` accepts single quotes and ignores content after the first value, so a
duplicated or partially overwritten body would parse. To detect this, the text is embedded as the
first value of a wrapper object that must have exactly two keys. Trailing content either adds a key
or closes the wrapper before the second one. The keys are random, so the input cannot spoof them.

For duplicate keys, the last value is used. For ``variant`` values this requires
:func:`shelfline.session.allow_duplicate_json_keys`, which is called when an input table is read.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    ltrim,
    map_contains_key,
    regexp_replace,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfline.functions.evaluation import let
from shelfline.functions.text import WHITESPACE

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_rejected",
}
_FRAME, _END = (f"_{secrets.token_hex(8)}" for _ in range(2))
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_json_object(text: Column, schema: str, lenient: bool = True) -> Column:
    """Parse text into a struct or map, returning null unless it is exactly one valid JSON object.

    A field that does not match ``schema`` becomes null without affecting the other fields. If
    ``lenient`` is false, a type mismatch makes the whole result null.
    """
    return _parse_with_fallback(text, schema, lenient)


def parse_json_array(text: Column, element_schema: str) -> Column:
    """Parse a JSON array, or a single object as a one-element array; return null for anything else."""
    singleton = let(
        parse_json_object(text, element_schema),
        lambda obj: when(obj.isNotNull(), array(obj)),
    )
    is_array = ltrim(text, lit(WHITESPACE)).startswith("[")
    return when(
        is_array, _parse_with_fallback(text, f"array<{element_schema}>")
    ).otherwise(singleton)


def quote_numbers(text: Column, *fields: str) -> Column:
    """Quote the numeric values of the given JSON fields to preserve their original formatting.

    The parser would otherwise convert them to doubles, turning ``250.50`` into ``250.5``.
    """
    for field in fields:
        pattern = rf'"{field}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}[,}}])'
        text = regexp_replace(text, pattern, f'"{field}":"$1"')
    return text


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_with_fallback(text: Column, schema: str, lenient: bool = True) -> Column:
    """Parse with ``from_json``; if ``lenient``, retry corrupt records with the slower variant parser."""
    wrapper_schema = f"struct<{_FRAME}:map<string,{schema}>,_rejected:string>"

    def unwrap(wrapper: Column) -> Column:
        is_valid = (size(wrapper[_FRAME]) == 2) & map_contains_key(
            wrapper[_FRAME], _END
        )
        return when(is_valid, wrapper[_FRAME][_FRAME])

    def unwrap_or_reparse(wrapper: Column) -> Column:
        corrupt_record = wrapper["_rejected"]
        parsed = when(corrupt_record.isNull(), unwrap(wrapper))
        if not lenient:
            return parsed
        reparsed = try_variant_get(try_parse_json(corrupt_record), "$", wrapper_schema)
        return parsed.otherwise(let(reparsed, unwrap))

    wrapped_json = concat(
        lit(f'{{"{_FRAME}":{{"{_FRAME}":'), text, lit(f',"{_END}":null}}}}')
    )
    return let(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_or_reparse
    )
