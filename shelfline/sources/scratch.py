"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from shelfline.session import is_single_machine

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    On a single machine this defaults to a temporary directory. On a cluster that directory would
    be local to each node, so the setting is required.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all nodes share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfline-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, for reuse without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """:func:`materialize` a DataFrame and compute numeric aggregates in the same pass.

    The metrics are read from the executed plan. An ``Observation`` would block on a listener
    event, which a busy application may drop.
    """
    observed_df = df.observe("measures", *aggregates)
    checkpointed_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("measures")
    if metrics.isEmpty():
        return checkpointed_df, list(checkpointed_df.agg(*aggregates).first())
    return checkpointed_df, [metrics.get().get(i) for i in range(len(aggregates))]


def stage_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a scratch path as Parquet and read it back.

    Unlike a checkpoint, this allows column and partition pruning and gives the optimizer accurate
    size statistics.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    df.write.partitionBy(*partition_by).parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)
