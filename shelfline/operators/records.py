"""Conform records to the common product schema, and deduplicate them by URL or by URL and run."""

from functools import reduce

from pyspark.sql import Column, DataFrame

from shelfline.operators.dedupe import first_per_key, newest_first
from shelfline.schemas import PRODUCT_TYPES


def conform_to_product_schema(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the product fields, filling missing fields with null.

    Raises ``TypeError`` if an existing field's type does not match the product schema.
    """
    actual_types = dict(df.dtypes)
    mismatched_types = {
        name: dtype
        for name, dtype in actual_types.items()
        if dtype != PRODUCT_TYPES.get(name, dtype)
    }
    if mismatched_types:
        raise TypeError(
            f"fields that do not fit the product schema: {mismatched_types}"
        )
    fields = [
        name if name in actual_types else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in PRODUCT_TYPES.items()
    ]
    return df.selectExpr(*leading_columns, *fields)


def union_products(sources: list[DataFrame], *leading_columns: str) -> DataFrame:
    """Union the sources after applying :func:`conform_to_product_schema` to each."""
    return reduce(
        DataFrame.unionByName,
        [conform_to_product_schema(df, *leading_columns) for df in sources],
    )


def observations(products: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the first row loaded for each URL and run, with the given columns.

    A URL has at most one observation per run, so windows partitioned by URL stay small.
    """
    return first_per_key(
        _select_rows_with_url(products, columns), ["url", "run_ts"], ["row_id"]
    )


def current_rows(products: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest observation for each URL, with the given columns."""
    return first_per_key(
        _select_rows_with_url(products, columns), ["url"], [newest_first(), "row_id"]
    )


def first_rows(products: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the earliest observation for each URL, with the given columns."""
    return first_per_key(
        _select_rows_with_url(products, columns), ["url"], ["run_ts", "row_id"]
    )


def _select_rows_with_url(
    products: DataFrame, columns: tuple[Column | str, ...]
) -> DataFrame:
    return products.where("url IS NOT NULL").select("url", "run_ts", "row_id", *columns)
