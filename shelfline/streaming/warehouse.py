"""Incrementally maintained product tables that tolerate out-of-order input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct

from shelfline.operators import feed_lines, merging
from shelfline.session import task_count
from shelfline.sources.store import MergeTable
from shelfline.sources.workspace import Workspace
from shelfline.streaming.runner import DEFAULT_BATCHES, run_until_drained
from shelfline.streaming.sources import (
    read_committed,
    read_stream,
    read_stream_for_parsing,
)


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the latest valid feed line per URL as feeds arrive, and return the resulting table.

    A late-arriving file never overwrites a newer row. Invalid lines are quarantined.
    """
    workspace = Workspace(spark, out_dir)
    validated = feed_lines.check_lines(
        read_stream_for_parsing(workspace, data_dir, "feed_lines", batches)
    )
    target = workspace.table(
        "newest_feed_lines", feed_lines.mergeable_lines(validated).schema
    )
    table = MergeTable(target, merging.newest_per_url)

    def upsert(batch: DataFrame, label: str) -> None:
        table.upsert(merging.newest_per_url(feed_lines.mergeable_lines(batch)), label)

    def quarantine_invalid(batch: DataFrame, label: str) -> None:
        workspace.quarantine("streamed_feed_lines").append(
            feed_lines.bad_lines(batch), label
        )

    run_until_drained(workspace, "feed_upsert", validated, upsert, quarantine_invalid)
    return table.read()


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a table of price drops as product rows are loaded, and return the drops.

    Two aggregations keep keyed state, so a batch updates only the URLs it contains. The first
    reduces each URL to one row per run. The second streams the first's stored changes and collects
    each URL's price history, in which a late row may add, change or remove a drop.
    """
    workspace = Workspace(spark, out_dir)
    columns = ["url", "run_ts", "row_id", "price"]
    observations = (
        read_stream(workspace, data_dir, "products", batches, columns)
        .where("url IS NOT NULL")
        .groupBy("url", "run_ts")
        .agg(F.min(struct(*columns[1:])).alias("observation"))
        .drop("run_ts")
    )
    changelog = workspace.table("price_observations", observations.schema)
    table = workspace.keyed_table("price_drops", merging.PRICE_DROPS_SCHEMA, ["url"])

    def clear_ordering(batch: DataFrame) -> DataFrame:
        # Spark 4.1 cannot cache a batch that retains the output ordering of its aggregation.
        return batch.coalesce(task_count(spark))

    run_until_drained(
        workspace,
        "prices",
        observations,
        changelog.append,
        mode="update",
        prepare=clear_ordering,
    )
    changes = read_committed(changelog, batches)
    price_history = changes.groupBy("url").agg(
        collect_set("observation").alias("trail")
    )
    drops = price_history.select(
        "url", merging.price_drops(col("trail")).alias("drops")
    )
    run_until_drained(workspace, "price_drops", drops, table.upsert, mode="update")
    return table.read().select("url", inline("drops"))
