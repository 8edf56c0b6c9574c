"""Incrementally load the product table into a star schema of versioned dimensions and facts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import star
from shelfline.session import run_together
from shelfline.sources.scratch import stage_as_parquet
from shelfline.sources.tables import read_table
from shelfline.sources.workspace import Workspace


def warehouse_star_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load products into dimension and fact tables, and return the denormalized rows.

    The tables are ``shop_versions``, ``category_versions``, ``listing_versions`` and
    ``product_facts``. A rerun appends only rows with a new ``row_id`` and reuses existing dimension
    versions. Dimensions are committed before facts, so an interruption leaves no orphaned facts.
    The job writes a referential integrity report, ``star_check``, and fails unless every fact
    matches exactly one version in each dimension.
    """
    workspace = Workspace(spark, out_dir)
    facts = workspace.table("product_facts", star.FACT_SCHEMA)
    tables = {
        dim: workspace.table(f"{dim.name}_versions", dim.schema)
        for dim in star.DIMENSIONS
    }

    products = read_table(spark, data_dir, "products")
    if facts.exists():
        products = stage_as_parquet(_find_new_products(products, facts.read()))

    def append_new_versions(dimension: star.Dimension) -> None:
        tables[dimension].append(
            star.find_new_versions(products, dimension, tables[dimension].read())
        )

    run_together(
        spark, *[partial(append_new_versions, dimension) for dimension in tables]
    )
    versions = {dimension: table.read() for dimension, table in tables.items()}
    facts.append(star.as_facts(products, versions))

    report = workspace.report("star_check")
    report.replace(star.check_referential_integrity(facts.read(), versions))
    if violations := report.read().where("broken_facts > 0").collect():
        raise ValueError(f"facts without exactly one version: {violations}")
    return star.denormalize_facts(facts.read(), versions)


def _find_new_products(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Return products whose ``row_id`` has no fact, pruning ids below the smallest new one."""
    new_ids = stage_as_parquet(
        products.select("row_id").join(facts, "row_id", "left_anti")
    )
    (min_row_id,) = new_ids.selectExpr("min(row_id)").first()
    return products.where(products.row_id >= min_row_id).join(
        new_ids, "row_id", "left_semi"
    )
