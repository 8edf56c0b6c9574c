"""Star schema for the product table: a narrow fact table and deduplicated text dimensions.

A *version* is a distinct combination of a dimension's fields under exact, null-safe equality. Its
surrogate key is the lowest ``row_id`` with those values when first stored, and never changes. Facts
join to versions on a SHA-256 of those fields, so they are never shuffled with their text columns.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, struct, to_json, unhex

from shelfline.operators.joins import Lookup
from shelfline.schemas import PRODUCT_FIELDS, PRODUCT_TYPES
from shelfline.sources.scratch import stage_as_parquet


class Dimension(NamedTuple):
    name: str
    fields: tuple[str, ...]

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> str:
        fields = ", ".join(f"{field} {PRODUCT_TYPES[field]}" for field in self.fields)
        return f"{self.id} bigint, {fields}, fingerprint binary"

    def fingerprint(self) -> Column:
        return unhex(sha2(to_json(struct(*self.fields)), 256))


DIMENSIONS = (
    Dimension("shop", ("marketplace", "shop_domain", "shop_name")),
    Dimension("category", ("marketplace", "category_breadcrumb", "categories")),
    Dimension(
        "listing",
        (
            "marketplace",
            "url",
            "name",
            "description",
            "options",
            "weight",
            "brand",
            "image_urls",
        ),
    ),
)

_DIMENSION_ID_COLUMNS = [dimension.id for dimension in DIMENSIONS]
_MEASURES = [
    name for name, dtype in PRODUCT_TYPES.items() if dtype in ("bigint", "double")
]
FACT_SCHEMA = "row_id bigint, run_ts timestamp, " + ", ".join(
    f"{name} {PRODUCT_TYPES.get(name, 'bigint')}"
    for name in [*_DIMENSION_ID_COLUMNS, *_MEASURES]
)

DimensionVersions = Mapping[Dimension, DataFrame]


def find_new_versions(
    products: DataFrame, dimension: Dimension, stored: DataFrame
) -> DataFrame:
    """Return the versions in ``products`` not yet ``stored``. Duplicates are combined map-side."""
    return (
        products.groupBy(*dimension.fields)
        .agg(F.min("row_id").alias(dimension.id))
        .withColumn("fingerprint", dimension.fingerprint())
        .join(stored.select("fingerprint"), "fingerprint", "left_anti")
    )


def as_facts(products: DataFrame, versions: DimensionVersions) -> DataFrame:
    """Convert products to ``FACT_SCHEMA``. Skewed shop and category keys are spread over tasks."""
    fingerprints = [
        dimension.fingerprint().alias(dimension.name) for dimension in DIMENSIONS
    ]
    facts = staged = stage_as_parquet(
        products.select("row_id", "run_ts", *fingerprints, *_MEASURES)
    )
    for dimension in DIMENSIONS:
        ids = versions[dimension].select(
            col("fingerprint").alias(dimension.name), dimension.id
        )
        facts = _join_dimension(facts, staged, ids, dimension.name)
    return facts.select("row_id", "run_ts", *_DIMENSION_ID_COLUMNS, *_MEASURES)


def denormalize_facts(facts: DataFrame, versions: DimensionVersions) -> DataFrame:
    """Return facts with their ids and all product fields. Long text columns are joined last."""
    joined = facts
    for dimension in DIMENSIONS:
        missing_fields = [
            field for field in dimension.fields if field not in joined.columns
        ]
        attributes = versions[dimension].select(dimension.id, *missing_fields)
        joined = _join_dimension(joined, facts, attributes, dimension.id)
    return joined.select("row_id", "run_ts", *_DIMENSION_ID_COLUMNS, *PRODUCT_FIELDS)


def check_referential_integrity(
    facts: DataFrame, versions: DimensionVersions
) -> DataFrame:
    """Count ``versions``, ``facts`` and ``broken_facts`` per dimension.

    A fact is broken if its foreign key does not match exactly one version.
    """
    foreign_keys = ", ".join(
        f"'{dimension.name}', {dimension.id}" for dimension in DIMENSIONS
    )
    unpivot_sql = f"stack({len(DIMENSIONS)}, {foreign_keys}) AS (dimension, id)"
    fact_keys = facts.selectExpr(unpivot_sql, "true AS is_fact")
    dimension_keys = [
        df.selectExpr(f"'{dim.name}'", dim.id, "false") for dim, df in versions.items()
    ]
    return (
        reduce(DataFrame.union, dimension_keys, fact_keys)
        .groupBy("dimension", "id")
        .agg(
            expr("count_if(NOT is_fact) AS versions"),
            expr("count_if(is_fact) AS facts"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("facts").alias("facts"),
            expr("sum(if(versions = 1, 0, facts)) AS broken_facts"),
        )
    )


def _join_dimension(
    rows: DataFrame, stored_rows: DataFrame, table: DataFrame, key: str
) -> DataFrame:
    """Left-join ``rows`` to ``table``, using key counts from ``stored_rows`` to handle skew."""
    table_with_counts = table.join(stored_rows.groupBy(key).count(), key)
    return Lookup(table_with_counts, [key], "count").join(rows, "left").drop("count")
