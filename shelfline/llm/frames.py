"""DataFrame helpers for passing input rows through an operator without column name collisions."""

import pickle
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfline.llm.words import iter_text_chunks

TEXT_KEY_COLUMNS = ["id", "checksum"]
# Operators replace null ids with this sentinel internally so that they sort last.
MAX_ID = (1 << 63) - 1

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    The JVM and Python each hold several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value using cloudpickle, since executors may not have this package's classes."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def wrap_rows(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct, alongside the operator's working columns."""
    return df.select(struct("*").alias("row"), *working_columns)


def unwrap_rows(wrapped_df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``outputs``, replacing any columns of the same name."""
    names = wrapped_df.schema["row"].dataType.names
    passthrough_columns = [
        col("row")[name].alias(name) for name in names if name.lower() not in outputs
    ]
    return wrapped_df.select(
        *passthrough_columns, *(column.alias(name) for name, column in outputs.items())
    )


def text_key() -> list[Column]:
    """Build the ``TEXT_KEY_COLUMNS``, which distinguish texts even with duplicate or null ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id"),
        F.hash("text").alias("checksum"),
    ]


def null_safe_join_key(column: str) -> Column:
    """Encode a column as a string join key in which nulls match each other."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit(""))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a value uniformly distributed over [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def apply_text_udf(
    spark: SparkSession, chunk_fn: Callable[[list[bytes]], Sequence], schema_ddl: str
) -> Column:
    """Apply ``chunk_fn`` to ``text`` as an Arrow UDF returning a struct of type ``schema_ddl``.

    ``chunk_fn`` takes a chunk of texts and returns one array per struct field.
    """
    limit_arrow_batch_size(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(chunk_fn(chunk), arrow_type.names).cast(
                arrow_type
            )
            for _, chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return arrow_udf(compute_batch, schema)(col("text").cast("string"))
