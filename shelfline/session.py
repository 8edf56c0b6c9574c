"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_ALLOW_DUPLICATE_KEYS_KEY = "spark.sql.variant.allowDuplicateKeys"

_SETTINGS = {
    _ALLOW_DUPLICATE_KEYS_KEY: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs dozens of queries, and the codegen cache holds only 100 classes by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "shelfline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs. Their results do not depend on this tuning."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a cloned session, isolating ``settings`` from other queries.

    Some settings are read both when a write is planned and when it runs, so changing them in a
    shared session could break another thread's write.
    """
    spark = df.sparkSession
    # Unlike newSession, cloneSession preserves config set at runtime.
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(clone._jsparkSession, df._jdf.logicalPlan()), clone
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make the variant parser keep the last value of a duplicate key, like the typed JSON parser.

    By default it rejects the whole document, and Spark exposes this option only per session.
    """
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_KEY, "true")


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that adaptive query execution cannot size.

    This applies to streams and to stages that do far more work than their input size suggests.
    Spark's default of 200 shuffle partitions is meant for a cluster and is ignored in local mode.
    """
    cores = spark.sparkContext.defaultParallelism
    if (
        is_single_machine(spark)
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), cores)


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that a small write does not leave executors idle.

    Returns their results in order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
