"""Parsing, formatting and comparison of marketplace prices and weights."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from shelfline.functions.text import try_parse_integer

_WEIGHT_PATTERN = r"^ *(\d+(?:\.\d+)?)(?: +(\S+))? *\z"


def price_from_text(text: Column | str) -> Column:
    """Parse a price such as ``Rp12.500`` as 12500; return null if empty or not an integer price."""
    return try_parse_integer(regexp_replace(text, r"Rp|\.", ""))


def format_weight(number: Column, unit: Column) -> Column:
    """Format as ``<number> <unit>``, leaving a null part empty; return null if both are null."""
    empty = lit("")
    label = concat_ws(" ", coalesce(number, empty), coalesce(unit, empty))
    return when(coalesce(number, unit).isNotNull(), label)


def weight_in_grams(label: Column) -> Column:
    """Parse a number and optional unit as grams, or null if invalid. Only ``KILOGRAM`` is scaled."""
    number = regexp_extract(label, _WEIGHT_PATTERN, 1).try_cast("double")
    factor = when(
        regexp_extract(label, _WEIGHT_PATTERN, 2) == "KILOGRAM", 1000
    ).otherwise(1)
    return when(label.rlike(_WEIGHT_PATTERN), number * factor)


def discount_ratio(original_price: Column, discounted_price: Column) -> Column:
    """Return the discount as a fraction of ``original_price``, which must be positive."""
    return (original_price - discounted_price) / original_price


def exceeds_multiple(price: Column, factor: int, reference_price: Column) -> Column:
    """Return ``price > factor * reference_price`` without precision loss or overflow."""
    return price > reference_price.cast("decimal(20,0)") * factor
