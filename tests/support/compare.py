"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as plain dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls last."""
    return sorted(
        (row[column] for row in collect_rows(df)),
        key=lambda value: (value is None, value),
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> list[dict]:
    """Assert that ``df`` matches ``expected`` on its own columns, in any order; return its rows."""
    actual = collect_rows(df)
    actual_rows, expected_rows = (
        sorted(
            (_plain([row[column] for column in df.columns]) for row in rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_approx_equal, actual_rows, expected_rows)
    ):
        extra = [
            row
            for row in actual_rows
            if not any(_rows_approx_equal(row, other) for other in expected_rows)
        ]
        missing = [
            row
            for row in expected_rows
            if not any(_rows_approx_equal(row, other) for other in actual_rows)
        ]
        raise AssertionError(
            f"got {len(actual_rows)} rows of {df.columns} and expected {len(expected_rows)}\n"
            f"unexpected: {extra[:2]}\nmissing: {missing[:2]}"
        )
    return actual


def _plain(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, dict):
        return tuple((key, _plain(value[key])) for key in sorted(value))
    if isinstance(value, list):
        return tuple(map(_plain, value))
    return value


def _sort_key(row: tuple) -> str:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats) + repr(
        [f"{value:.6g}" for value in row if isinstance(value, float)]
    )


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    def values_approx_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or repr(a) == repr(b)
        return a == b

    return all(map(values_approx_equal, row, other))
