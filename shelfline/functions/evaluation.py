"""Helpers to avoid evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and joins can use without recomputing them.

    Predicate pushdown inlines a projected expression into the filter, so filtering on a parsed
    response body would parse it twice. A filter on generator output cannot be pushed down, so the
    columns are emitted by a generator that yields exactly one row per input row.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))
