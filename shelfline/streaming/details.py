"""Product detail stage for marketplace T, consuming directly from the discovery queue."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, timestamp_micros, when

from shelfline.marketplaces import T
from shelfline.operators import requests, t_products
from shelfline.operators.joins import Lookup
from shelfline.plans.crawl.discovery import extend_discoveries
from shelfline.session import task_count
from shelfline.sources.run_table import run_partition_value, collect_distinct_runs
from shelfline.sources.scratch import stage_as_parquet
from shelfline.sources.tables import read_for_parsing
from shelfline.sources.warehouse import Warehouse
from shelfline.sources.workspace import Workspace
from shelfline.streaming.runner import DEFAULT_BATCHES, Follow, run_until_drained
from shelfline.streaming.seen import deduplicate_stream
from shelfline.streaming.sources import follow_committed

_ITEM_QUEUE = "t_discovery:items"
_MESSAGE_KEYS = ["run_ts", "url"]
_PRODUCT_KEYS = ["run_ts", "shop_domain", "product_key"]
_RESPONSE_KEYS = ["capture_id", "pos"]
_OUTCOME_SCHEMA = (
    "run_ts timestamp, url string, shop_domain string, product_key string, outcome string, "
    "capture_id bigint, pos int"
)


def queue_drain_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    queue: str = _ITEM_QUEUE,
    batches: int = DEFAULT_BATCHES,
    skip_discovery: bool = False,
    table: str | None = None,
    poll_seconds: float | None = None,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Enqueue T's discovered URLs, then request each queued product and load its response.

    Returns one row per message, with its ``outcome`` and the number of product table rows for its
    response (``product_rows``). Discovery adds the URLs missing from ``queue``; with
    ``skip_discovery`` the existing queue is consumed as is. A restart consumes only unprocessed
    messages, even if the queue was overwritten in between.

    Requests are written to the ``t_products:sent`` queue, three per request body. Messages without
    a run, shop and product key are quarantined, and those with no response are written to the
    ``unanswered_messages`` report. ``table`` sets the product table's name in the catalog.

    If ``poll_seconds`` is set, the job polls the queue for writes from other jobs until it has
    been idle for ``idle_seconds``.
    """
    workspace = Workspace(spark, out_dir)
    follow = Follow.of(poll_seconds, idle_seconds)
    warehouse = Warehouse(workspace, "queue_drain", table)
    item_queue = workspace.queue(queue, like=_ITEM_QUEUE)
    if not skip_discovery:
        pages = read_for_parsing(spark, data_dir, "listing_pages")
        extend_discoveries(
            workspace, T, pages, item_queue, files=max(batches, task_count(spark))
        )

    query_name = f"drain-{queue.replace(':', '-')}"
    cache = _ResponseCache(read_for_parsing(spark, data_dir, "detail_replies"))
    outcomes = workspace.table(f"{query_name}-outcomes", _OUTCOME_SCHEMA)
    sent_queue = workspace.queue("t_products:sent")

    def send_requests(batch: DataFrame, label: str) -> None:
        usable = batch.where("outcome != 'unusable'")
        sent_queue.append(
            requests.batch_product_requests(usable, by="run_ts", order="url"), label
        )

    def load_responses(batch: DataFrame, label: str) -> None:
        warehouse.load(cache.records(batch), once_per=_RESPONSE_KEYS, label=label)

    def quarantine_unusable(batch: DataFrame, label: str) -> None:
        unusable = batch.where("outcome = 'unusable'").select(_MESSAGE_KEYS)
        workspace.quarantine("discovered_urls").append(unusable, label)

    def report_unanswered(batch: DataFrame, label: str) -> None:
        unanswered = batch.where("outcome = 'unanswered'").drop(
            "outcome", *_RESPONSE_KEYS
        )
        workspace.report("unanswered_messages").append(unanswered, label)

    sinks = (
        send_requests,
        load_responses,
        quarantine_unusable,
        report_unanswered,
        outcomes.append,
    )
    for stream in follow_committed(item_queue, batches, follow):
        messages = deduplicate_stream(stream, _MESSAGE_KEYS)
        run_until_drained(
            workspace, query_name, messages, *sinks, mode="update", prepare=cache.match
        )
    return _add_product_row_counts(outcomes.read(), warehouse.loaded())


class _ResponseCache:
    """Cache of the first response per product and run. Each run is parsed lazily on first use."""

    def __init__(self, detail_replies: DataFrame):
        self._replies = detail_replies
        self._runs: set[int | None] = {None}
        self._parsed = [self._parse([])]

    def match(self, messages: DataFrame) -> DataFrame:
        """Join messages to responses as ``_OUTCOME_SCHEMA`` rows, without reading ``layout``."""
        addressed = requests.with_product_address(messages)
        is_usable = expr("usable AND run_ts IS NOT NULL")
        address_columns = [
            when(is_usable, col(name)).alias(name) for name in _PRODUCT_KEYS[1:]
        ]
        staged = stage_as_parquet(addressed.select(*_MESSAGE_KEYS, *address_columns))
        usable = staged.where("product_key IS NOT NULL")
        responses = self._of_runs(usable).drop("layout")
        products = (
            usable.groupBy(_PRODUCT_KEYS).count().join(responses, _PRODUCT_KEYS, "left")
        )
        matched = Lookup(
            products.fillna("unanswered", "outcome"), _PRODUCT_KEYS, "count"
        ).join(usable)
        unusable = staged.where("product_key IS NULL").withColumn(
            "outcome", lit("unusable")
        )
        return matched.drop("count").unionByName(unusable, allowMissingColumns=True)

    def records(self, matched: DataFrame) -> DataFrame:
        """Build product records from the distinct responses of the matched messages."""
        product_matches = matched.where("outcome = 'product'")
        lookup = Lookup(
            product_matches.select(_RESPONSE_KEYS).distinct(), _RESPONSE_KEYS
        )
        return t_products.build_t_records(
            lookup.join(self._of_runs(product_matches), "left_semi")
        )

    def _of_runs(self, df: DataFrame) -> DataFrame:
        runs = collect_distinct_runs(df)
        if unparsed_runs := sorted(runs - self._runs):
            self._parsed.append(stage_as_parquet(self._parse(unparsed_runs), "run"))
            self._runs |= runs
        parsed = reduce(DataFrame.unionByName, self._parsed)
        return parsed.where(col("run").isin(list(runs))).drop("run")

    def _parse(self, runs: list[int]) -> DataFrame:
        run_timestamps = [timestamp_micros(lit(run)) for run in runs]
        replies = self._replies.where(col("run_ts").isin(run_timestamps))
        return t_products.get_first_answers(replies).withColumn(
            "run", run_partition_value()
        )


def _add_product_row_counts(outcomes: DataFrame, products: DataFrame) -> DataFrame:
    answered = outcomes.where("capture_id IS NOT NULL")
    product_counts = products.groupBy(_RESPONSE_KEYS).agg(
        count("*").alias("product_rows")
    )
    counts = (
        answered.groupBy(_RESPONSE_KEYS)
        .count()
        .join(product_counts, _RESPONSE_KEYS, "left")
    )
    return (
        Lookup(counts, _RESPONSE_KEYS, "count")
        .join(answered)
        .unionByName(outcomes.where("capture_id IS NULL"), allowMissingColumns=True)
        .selectExpr(*outcomes.columns, "ifnull(product_rows, 0) AS product_rows")
    )
