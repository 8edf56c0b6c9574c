"""Reconcile feed lines against the product table by URL and run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, sha2, struct, to_json

from shelfline.operators.joins import Lookup, join_in_tiles, build_key_lookup
from shelfline.schemas import PRODUCT_FIELDS
from shelfline.sources.scratch import materialize

_PRODUCT_KEY = ["url", "run_ts"]


def reconcile(feed_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each line's ``verdict``, its closest stored ``row_id``, and ``differing_fields``.

    A line is ``new`` if no stored row shares its URL and run, ``stored`` if one matches on every
    product field, and a ``conflict`` otherwise. Both sides are deduplicated before comparison,
    and a tiled join handles skew from products with many distinct versions.
    """
    record = struct(*PRODUCT_FIELDS)
    feed_lines = feed_lines.withColumn("version", sha2(to_json(record), 256))
    feed_versions = materialize(
        feed_lines.groupBy(*_PRODUCT_KEY, "version").agg(
            first(record).alias("new"), expr("count(*) n")
        )
    )
    stored_versions = materialize(
        build_key_lookup(products, feed_versions, _PRODUCT_KEY)
        .join(products, "left_semi")
        .groupBy(*_PRODUCT_KEY, record.alias("old"))
        .agg(F.min("row_id").alias("row_id"))
    )
    diff_exprs = (
        f"if(new.{name} <=> old.{name}, NULL, '{name}')"
        for name in sorted(PRODUCT_FIELDS)
    )
    best_matches = (
        join_in_tiles(feed_versions, stored_versions, _PRODUCT_KEY)
        .withColumn("fields", expr(f"array_compact(array({', '.join(diff_exprs)}))"))
        .groupBy("run_ts", "version", "n")
        .agg(expr("min(struct(size(fields) AS count, row_id, fields)) AS best"))
    )
    verdict_sql = "CASE WHEN best IS NULL THEN 'new' WHEN best.count = 0 THEN 'stored' ELSE 'conflict'"
    return (
        Lookup(best_matches, ["run_ts", "version"], "n")
        .join(
            feed_lines.select("file_path", "line_no", *_PRODUCT_KEY, "version"), "left"
        )
        .selectExpr(
            "file_path",
            "line_no",
            "run_ts",
            "url",
            f"{verdict_sql} END AS verdict",
            "best.row_id",
            "coalesce(best.fields, array()) AS differing_fields",
        )
    )
