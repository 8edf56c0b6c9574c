"""Crawl recall and product survival estimates.

Both are based on each product's capture history: the set of runs in which it was seen. Products
with the same group and history are aggregated before any per-run expansion, so later steps stay
small regardless of catalogue size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    product,
    sort_array,
)

from shelfline.operators.joins import Lookup
from shelfline.sources.scratch import materialize


def estimate_recall_by_category(products: DataFrame) -> DataFrame:
    """Estimate crawl recall for each category in each run of its marketplace.

    A product seen both before and after a run is assumed to have been on sale during it.
    ``spanning`` counts these products, ``missed`` counts those the run did not find, and ``recall``
    is the fraction it found. ``estimated_size`` is ``seen`` divided by ``recall``. Both ratios are
    null when undefined. Products are assigned to their latest non-null category, and are excluded
    if they never had one.
    """
    latest_category = expr(
        """min_by(category_breadcrumb, struct(-unix_micros(run_ts), row_id))
           FILTER (WHERE category_breadcrumb IS NOT NULL)"""
    )
    is_seen = "array_contains(runs, run_ts)"
    spans_run = "first < run AND run < last"
    conditions = {
        "seen": is_seen,
        "spanning": spans_run,
        "missed": f"{spans_run} AND NOT {is_seen}",
    }
    return (
        _count_capture_histories(products, latest_category)
        .selectExpr("*", "posexplode(calendar) AS (run, run_ts)")
        .groupBy("marketplace", col("group").alias("category_breadcrumb"), "run_ts")
        .agg(
            *[
                expr(f"sum(if({condition}, products, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
        .withColumn("recall", expr("try_divide(spanning - missed, spanning)"))
        .withColumn("estimated_size", expr("try_divide(seen, recall)"))
    )


def estimate_survival_by_category(products: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of new products per top category, by ``age`` in runs.

    A product is ``at_risk`` from its first run through its last, where it counts as ``ended``. An
    end cannot be observed in the latest run, so products seen there are right-censored at the
    previous run. Products in the earliest run are excluded because their start is unknown.
    Products whose first row has no category are also excluded.
    """
    top_category = expr("min_by(get(categories, 0), struct(run_ts, row_id))")
    age_window = Window.partitionBy("marketplace", "top_category").orderBy("age")
    return (
        _count_capture_histories(products, top_category)
        .withColumn("oldest", expr("least(last, size(calendar) - 2) - first"))
        .where("first > 0 AND oldest >= 0")
        .withColumn("age", expr("explode(sequence(0, oldest))"))
        .groupBy("marketplace", col("group").alias("top_category"), "age")
        .agg(
            F.sum("products").alias("at_risk"),
            expr("sum(if(last = first + age, products, 0)) AS ended"),
        )
        .withColumn("survival", product(expr("1 - ended / at_risk")).over(age_window))
    )


def _count_capture_histories(products: DataFrame, group_expr: Column) -> DataFrame:
    """Count the ``products`` in each ``group`` that were seen in exactly the same ``runs``.

    ``first`` and ``last`` are zero-based indexes into ``calendar``, the sorted array of the
    marketplace's runs.
    """
    histories = materialize(
        products.where("url IS NOT NULL")
        .groupBy("marketplace", "url")
        .agg(group_expr.alias("group"), sort_array(collect_set("run_ts")).alias("runs"))
        .groupBy("marketplace", "group", "runs")
        .agg(count("*").alias("products"))
    )
    calendars = (
        histories.select("marketplace", explode("runs").alias("run_ts"))
        .groupBy("marketplace")
        .agg(
            sort_array(collect_set("run_ts")).alias("calendar"),
            count("*").alias("load"),
        )
    )
    run_indexes = {
        "first": expr("int(array_position(calendar, array_min(runs))) - 1"),
        "last": expr("int(array_position(calendar, array_max(runs))) - 1"),
    }
    grouped = histories.where("group IS NOT NULL")
    return (
        Lookup(calendars, ["marketplace"], "load")
        .join(grouped)
        .withColumns(run_indexes)
    )
