"""Readers for the input tables, each a Parquet file or folder with an explicit schema."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.schemas import PRODUCT_FIELDS, TABLE_SCHEMAS
from shelfline.session import allow_duplicate_json_keys
from shelfline.sources.files import FileSystem
from shelfline.sources.warehouse import Warehouse
from shelfline.sources.workspace import Workspace

CAPTURE_TABLE_BY_STAGE = {
    "category": "category_pages",
    "listing": "listing_pages",
    "detail": "detail_replies",
}

_SMALL_TABLE_BYTES_PER_CORE = 1 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`shelfline.schemas.TABLE_SCHEMAS`.

    ``data_dir`` may also be a load job's output folder, whose warehouse is read as ``products``.
    """
    allow_duplicate_json_keys(spark)
    path = table_path(data_dir, name)
    if name == "products" and not FileSystem(spark, path).exists(path):
        warehouse = Warehouse(Workspace(spark, data_dir))
        if warehouse.table.exists():
            return warehouse.read().select("row_id", "run_ts", *PRODUCT_FIELDS)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Call :func:`read_table`, repartitioning small tables to parse bodies or lines in parallel."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table across all cores if it is too small to give each an input split.

    Text compresses so well that a file read by a single task can take many seconds to parse.
    Large tables are returned unchanged, so their bodies are never shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes, _ = FileSystem(spark, path).usage(path)
    if size_bytes >= num_cores * _SMALL_TABLE_BYTES_PER_CORE:
        return df
    return df.repartition(
        num_cores, "capture_id" if "capture_id" in df.columns else "line_no"
    )


def read_captures(
    spark: SparkSession,
    data_dir: str,
    *stages: str,
    reader: Callable[..., DataFrame] = read_table,
) -> DataFrame:
    """Union the captured responses of ``stages`` (all by default), adding a ``stage`` column."""
    stage_dfs = [
        reader(spark, data_dir, CAPTURE_TABLE_BY_STAGE[stage]).withColumn(
            "stage", lit(stage)
        )
        for stage in stages or CAPTURE_TABLE_BY_STAGE
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), stage_dfs
    )
