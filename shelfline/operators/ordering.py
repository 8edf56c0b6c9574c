"""Row numbers, running totals and exact quantiles for groups of any size.

A window function would process each group in a single task. Instead, rows are range-partitioned
so that a large group spans many partitions. The window runs only over each group's partition
totals, at most one row per partition, to compute each partition's starting offset.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from shelfline.sources.scratch import materialize
from shelfline.tuning import ROWS_PER_KEY


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``pos``, a consecutive zero-based row number within each group, and ``group_size``.

    The ``keys`` columns must be non-null, and ``order`` must be unique within each group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first_serial")
    )
    return partitioned.join(
        _with_partition_offsets(partition_stats, keys), [*keys, "_slice"]
    ).select(
        *df.columns, expr("_offset + _serial - _first_serial AS pos"), "group_size"
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: str, weight: str
) -> DataFrame:
    """Add each group's inclusive ``running_total`` of ``weight``, and its sum as ``group_size``.

    The ``keys`` columns must be non-null, and ``order`` must be unique within each group. If every
    group is small, a plain window is used instead of range partitioning.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*keys)
    is_hot = col("count") > ROWS_PER_KEY.of(df.sparkSession)
    if df.groupBy(*keys).count().where(is_hot).isEmpty():
        total = F.sum(weight)
        return df.withColumns(
            {
                "running_total": total.over(group_window.orderBy(order)),
                "group_size": total.over(group_window),
            }
        )
    partitioned = materialize(
        df.repartitionByRange(*keys, order).withColumn("_slice", spark_partition_id())
    )
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.sum(weight).alias("_size")
    )
    local_running_total = F.sum(weight).over(
        Window.partitionBy(*keys, "_slice").orderBy(order)
    )
    return partitioned.join(
        _with_partition_offsets(partition_stats, keys), [*keys, "_slice"]
    ).select(
        *df.columns,
        (col("_offset") + local_running_total).alias("running_total"),
        "group_size",
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate :func:`running_total` rows to the value at rank ``ceil(probability * n)``."""
    reaches_rank = f"running_total * {probability.denominator} >= group_size * {probability.numerator}"
    return F.min(when(expr(reaches_rank), col(value_col)))


def _with_partition_offsets(
    partition_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return partition_stats.withColumns(
        {
            "_offset": F.sum("_size").over(group_window.orderBy("_slice"))
            - col("_size"),
            "group_size": F.sum("_size").over(group_window),
        }
    )
