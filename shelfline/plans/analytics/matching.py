"""Product matching and entity resolution across shops and marketplaces."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import identity, matching
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table
from shelfline.sources.workspace import Workspace


def cross_marketplace_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each B product to the T product with the most similar name, and compare prices.

    Names match if their word sets have a Jaccard similarity of at least 0.6.
    """
    return matching.find_best_name_matches(
        read_table(spark, data_dir, "products")
    ).selectExpr(
        "b.url AS b_url",
        "t.url AS t_url",
        "similarity",
        "candidates",
        "b.price AS b_price",
        "t.price AS t_price",
        "try_subtract(b.price, t.price) AS price_gap",
    )


def category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each B category to a T category by majority vote over matched products."""
    matches = matching.find_best_name_matches(read_table(spark, data_dir, "products"))
    return matching.map_categories_by_majority(matches)


def shared_image_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that share images to detect resellers and copied listings."""
    return matching.group_by_shared_images(read_table(spark, data_dir, "products"))


def product_identity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a stable ``goods_id`` to all listings of the same goods; return one row per URL.

    The result is persisted in the ``product_identity`` table, and the next run reuses its ids. When
    two entities merge, the ``goods_successors`` table maps the retired id to its successor.
    """
    workspace = Workspace(spark, out_dir)
    identity_table = workspace.table("product_identity", identity.IDENTITY_SCHEMA)
    successor_table = workspace.table("goods_successors", identity.SUCCESSOR_SCHEMA)
    goods = identity.resolve_goods_identities(
        read_table(spark, data_dir, "products"), identity_table.read()
    )
    if identity_table.exists():
        # Write the successors first, so a failure between the two writes cannot lose an id.
        goods = materialize(goods)
        successor_table.replace(
            identity.resolve_successor_ids(
                successor_table.read(), identity_table.read(), goods
            )
        )
    identity_table.replace(goods)
    return identity_table.read()
