"""Deduplication helpers. Rows are reduced before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, unix_micros


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the entire first row for each key, sorted by ``order`` (ascending, nulls first).

    Null keys are grouped like any other value. ``aggregates`` are computed over all rows for the
    key and replace columns of the same name.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    first_row = min_by(struct(*value_cols), struct(*order)).alias("_first")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return (
        rows.groupBy(*keys)
        .agg(first_row, *agg_exprs)
        .select(
            *[f"_first.{name}" if name in value_cols else name for name in output_cols]
        )
    )


def newest_first(timestamp_col: str = "run_ts") -> Column:
    """Return an ``order`` expression for :func:`first_per_key` that sorts by descending timestamp."""
    return -unix_micros(timestamp_col)


def deduplicate_captures(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop duplicate rows caused by redelivery of the same capture.

    ``extra_keys`` are the columns that identify a row within a capture. Call this after parsing to
    shuffle the small parsed results instead of the raw bodies.
    """
    return rows.dropDuplicates(["capture_id", *extra_keys])


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``place``.

    For small limits, Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)
