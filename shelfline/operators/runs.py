"""Compare consecutive crawl runs of each marketplace."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lag, lead, row_number, struct

from shelfline.operators.joins import Lookup
from shelfline.sources.scratch import materialize


def with_adjacent_runs(df: DataFrame) -> DataFrame:
    """Add ``previous_run_ts`` and ``next_run_ts`` from the runs of each row's marketplace."""
    df = materialize(df)
    run_window = Window.partitionBy("marketplace").orderBy("run_ts")
    distinct_runs = (
        df.select("marketplace", "run_ts")
        .distinct()
        .withColumn("previous_run_ts", lag("run_ts").over(run_window))
        .withColumn("next_run_ts", lead("run_ts").over(run_window))
    )
    return Lookup(distinct_runs, ["marketplace", "run_ts"]).join(df)


def with_later_run_count(df: DataFrame, runs: DataFrame, run_column: str) -> DataFrame:
    """Add ``later_runs``, the number of distinct ``run_ts`` in ``runs`` after the row's run."""
    later_run_count = (
        row_number().over(Window.partitionBy("marketplace").orderBy(desc("run_ts"))) - 1
    )
    distinct_runs = runs.select("marketplace", "run_ts").distinct()
    distinct_runs = distinct_runs.withColumn("later_runs", later_run_count.cast("long"))
    join_keys = ["marketplace", run_column]
    return Lookup(
        distinct_runs.withColumnRenamed("run_ts", run_column), join_keys
    ).join(df)


def compare_consecutive_runs(df: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Compare each run with the previous one, returning one row per ``key`` present in either.

    ``df`` must have at most one row per marketplace, run and key. The ``old`` and ``new`` structs
    contain the ``value_columns``, and are null on the side that lacks the key. This emulates a
    full outer join with one shuffle, and each window partition has at most one row per run.
    """
    history_window = Window.partitionBy("marketplace", key).orderBy("run_ts")
    observation = struct("run_ts", *value_columns)
    return (
        with_adjacent_runs(df)
        .withColumns(
            {
                "seen": observation,
                "seen_before": lag(observation).over(history_window),
                "next_seen_ts": lead("run_ts").over(history_window),
            }
        )
        .selectExpr(
            "marketplace",
            key,
            """stack(2,
                run_ts, previous_run_ts,
                if(seen_before.run_ts = previous_run_ts, seen_before, NULL), seen,
                nullif(next_run_ts, next_seen_ts), run_ts,
                seen, NULL
            ) AS (run_ts, previous_run_ts, old, new)""",
        )
        .where("run_ts IS NOT NULL AND previous_run_ts IS NOT NULL")
    )
