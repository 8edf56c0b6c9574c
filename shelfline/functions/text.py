"""Trimming, cleaning and tokenising text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    replace,
    split,
    trim,
    upper,
    when,
)

WHITESPACE = " \t\r\n"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return btrim(text, lit(WHITESPACE))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character. Null text yields false."""
    return coalesce(ltrim(text, lit(WHITESPACE)) != "", lit(False))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def remove(text: Column | str, literal: str) -> Column:
    """Remove all occurrences of ``literal`` from the text."""
    return replace(text, lit(literal))


def try_parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse text as an integer, returning null if it is invalid or out of range for ``data_type``.

    Blanks are common, so a regex check first avoids the internal exception of a failed ``try_cast``.
    """
    return when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast(data_type))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a brand or option label, returning null if the result is empty."""
    return lower(null_if_empty(trim(text)))


def strip_bracketed_tags(name: Column | str) -> Column:
    """Replace bracketed tags such as ``[PROMO]`` in a product name with a space."""
    return regexp_replace(name, r"\[[^\[\]]*\]", " ")


def ascii_words(text: Column | str) -> Column:
    """Return distinct lowercase ASCII alphanumeric tokens in order of appearance."""
    normalized = lower(regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return array_remove(array_distinct(split(normalized, " ")), "")


def words(text: Column | str) -> Column:
    """Return distinct case-folded Unicode alphanumeric tokens in order of appearance."""
    case_folded = lower(upper(text))
    return array_remove(array_distinct(split(case_folded, r"[^\p{L}\p{N}]+")), "")
