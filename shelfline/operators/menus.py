"""Extract both marketplaces' menu categories and detect changes between runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from shelfline.functions.site_urls import extract_b_category_code
from shelfline.marketplaces import B, T
from shelfline.operators.category_links import extract_category_links
from shelfline.operators.category_tree import traverse_menus
from shelfline.operators.runs import compare_consecutive_runs
from shelfline.sources.scratch import materialize


def extract_run_categories(category_pages: DataFrame) -> DataFrame:
    """Return the distinct ``marketplace``, ``run_ts`` and ``category`` rows found in the menus.

    A category is a slug on T and a code on B, as in listing URLs.
    """
    t_categories = traverse_menus(category_pages).select(
        lit(T.code).alias("marketplace"),
        "run_ts",
        explode("leaf_slugs").alias("category"),
    )
    b_categories = extract_category_links(category_pages).select(
        lit(B.code).alias("marketplace"),
        "run_ts",
        extract_b_category_code("url").alias("category"),
    )
    return t_categories.unionByName(b_categories).distinct()


def detect_category_changes(categories: DataFrame) -> DataFrame:
    """Find :func:`extract_run_categories` rows ``added`` or ``removed`` since the previous run."""
    return (
        compare_consecutive_runs(categories, "category")
        .where("old IS NULL OR new IS NULL")
        .selectExpr(
            "marketplace",
            "run_ts",
            "category",
            "previous_run_ts",
            "if(old IS NULL, 'added', 'removed') AS change",
        )
    )


def compare_start_list(start_urls: DataFrame, links: DataFrame) -> DataFrame:
    """Reconcile B's start list with the menu ``links``, returning one row per category code.

    ``verdict`` is ``current`` for codes in both the start list and the latest menus, ``stale`` for
    the start list only, ``missing`` for the latest menus only, and ``retired`` for neither.
    """
    start_codes = start_urls.select("category_code", lit(True).alias("listed"))
    menu_codes = links.select(
        extract_b_category_code("url").alias("category_code"), "run_ts"
    )
    codes = materialize(
        start_codes.unionByName(menu_codes, allowMissingColumns=True)
        .groupBy("category_code")
        .agg(count("listed").alias("listed_times"), F.max("run_ts").alias("last_seen"))
    )
    latest_run = codes.agg(F.max("last_seen")).scalar()
    is_listed = col("listed_times") > 0
    verdict = when(
        col("last_seen") == latest_run, when(is_listed, "current").otherwise("missing")
    ).otherwise(when(is_listed, "stale").otherwise("retired"))
    return codes.withColumn("verdict", verdict)
