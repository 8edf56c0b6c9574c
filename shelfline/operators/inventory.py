"""Per-run summary statistics for a product table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, first, struct

_RUN_KEY = ["run_ts", "marketplace"]


def compute_run_inventory(products: DataFrame) -> DataFrame:
    """Return one row of statistics per run and marketplace, including groups with null keys.

    ``loaded_rows`` counts rows with a ``file_path``, and ``files`` counts distinct paths.
    ``unique_ids`` counts rows whose ID is unique across all runs, so it equals ``row_count`` in a
    valid table. ``mean_price`` is the average of the positive prices.
    """
    unique_id_counts = (
        products.groupBy("row_id")
        .agg(
            count("*").alias("holders"), *[first(name).alias(name) for name in _RUN_KEY]
        )
        .groupBy(struct(*_RUN_KEY).alias("run"))
        .agg(expr("count_if(holders = 1) AS unique_ids"))
    )
    run_stats = products.groupBy(struct(*_RUN_KEY).alias("run")).agg(
        count("*").alias("row_count"),
        count("file_path").alias("loaded_rows"),
        count_distinct("file_path").alias("files"),
        count_distinct("url").alias("urls"),
        expr("count_if(size(options) > 0) AS with_options"),
        expr("avg(if(price > 0, double(price), NULL)) AS mean_price"),
    )
    return run_stats.join(unique_id_counts, "run", "left").selectExpr(
        "run.*",
        "row_count",
        "loaded_rows",
        "files",
        "ifnull(unique_ids, 0) AS unique_ids",
        "urls",
        "with_options",
        "mean_price",
    )
