"""Summarize request outcomes for each crawl stage, based only on response status.

``captures`` is the output of :func:`shelfline.sources.tables.read_captures`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    window,
)

from shelfline.functions.status import (
    STATUS_THROTTLED,
    is_empty,
    is_error,
    is_ok,
    classify_status,
)
from shelfline.operators.joins import Lookup
from shelfline.sources.scratch import materialize

_CRAWL_KEY = ["stage", "run_ts", "marketplace"]
_MINUTE_COUNT_COLUMNS = ["responses", "ok", "empty", "errors", "throttled"]


def count_outcomes(captures: DataFrame) -> DataFrame:
    """Count responses, URLs and bytes per stage, run, marketplace and outcome.

    ``share`` is the outcome's fraction of all responses for that stage, run and marketplace.
    """
    responses = captures.select(
        *_CRAWL_KEY,
        "capture_id",
        "url",
        classify_status().alias("outcome"),
        expr("coalesce(octet_length(body), 0) AS body_bytes"),
    ).distinct()
    counts = responses.groupBy(*_CRAWL_KEY, "outcome").agg(
        count("*").alias("responses"),
        countDistinct("url").alias("urls"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    total_responses = F.sum("responses").over(Window.partitionBy(*_CRAWL_KEY))
    return counts.withColumn("share", col("responses") / total_responses)


def error_responses(captures: DataFrame) -> DataFrame:
    """Return the failed captures, without their bodies. Status 422 does not count as a failure."""
    errors = captures.where(is_error())
    return errors.select(
        *_CRAWL_KEY, "capture_id", "captured_at", "worker", "url", "status"
    ).distinct()


def count_outcomes_per_minute(captures: DataFrame) -> DataFrame:
    """Count already deduplicated captures by outcome, per marketplace and ``captured_at`` minute."""
    conditions = (
        lit(True),
        is_ok(),
        is_empty(),
        is_error(),
        col("status").eqNullSafe(STATUS_THROTTLED),
    )
    indicators = [
        cond.cast("int").alias(name)
        for name, cond in zip(_MINUTE_COUNT_COLUMNS, conditions, strict=True)
    ]
    window_start = window("captured_at", "1 minute")["start"].alias("window_start")
    return merge_minutes(captures.select("marketplace", window_start, *indicators))


def merge_minutes(minutes: DataFrame) -> DataFrame:
    """Sum the :func:`count_outcomes_per_minute` results from different sets of captures."""
    return (
        minutes.groupBy("marketplace", "window_start")
        .agg(*[F.sum(name).alias(name) for name in _MINUTE_COUNT_COLUMNS])
        .withColumn("error_share", expr("errors / responses"))
    )


def summarize_worker_outcomes(captures: DataFrame) -> DataFrame:
    """Summarize each worker's responses and errors per stage and run, compared with its peers."""
    capture_metadata = captures.select(
        *_CRAWL_KEY, "worker", "capture_id", "captured_at", "status"
    ).distinct()
    worker_stats = materialize(
        capture_metadata.groupBy(*_CRAWL_KEY, "worker").agg(
            count("*").alias("responses"),
            count_if(is_error()).alias("errors"),
            count_if(col("status") == STATUS_THROTTLED).alias("throttled"),
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
        )
    )
    crawl_totals = worker_stats.groupBy(*_CRAWL_KEY).agg(
        count("*").alias("workers"),
        F.sum("responses").alias("all_responses"),
        F.sum("errors").alias("all_errors"),
    )
    return (
        Lookup(crawl_totals, _CRAWL_KEY, "workers")
        .join(worker_stats)
        .selectExpr(
            *worker_stats.columns,
            "responses / all_responses * workers AS relative_load",
            "errors / responses AS error_share",
            "try_divide(all_errors - errors, all_responses - responses) AS peer_error_share",
        )
    )


def summarize_retry_outcomes(captures: DataFrame) -> DataFrame:
    """Count the requests that succeeded on the first attempt, after a retry, or never.

    Results are per stage, run and marketplace. ``wasted`` counts the attempts made after a request
    had succeeded. Counting the failures before each first success avoids a per-request sort.
    """
    request_hash = sha2(to_json(struct("url", "request_body")), 256)
    attempts = materialize(
        captures.select(
            *_CRAWL_KEY,
            unhex(request_hash).alias("request"),
            struct("captured_at", "capture_id").alias("moment"),
            is_error().alias("failed"),
        ).distinct()
    )
    keys = [*_CRAWL_KEY, "request"]
    requests = materialize(
        attempts.groupBy(*keys).agg(
            count("*").alias("attempts"),
            F.min("moment").alias("first_attempt"),
            expr("min(moment) FILTER (WHERE NOT failed) AS first_success"),
        )
    )
    recovered = requests.where("first_attempt < first_success").drop("first_attempt")
    required_retries = (
        Lookup(recovered, keys, "attempts")
        .join(attempts.where("failed"))
        .where("moment < first_success")
        .groupBy(*_CRAWL_KEY)
        .agg(count("*").alias("needed"))
    )
    totals = requests.groupBy(*_CRAWL_KEY).agg(
        count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        expr("count_if(first_attempt = first_success) AS first_try"),
        expr("count_if(first_attempt < first_success) AS recovered"),
        expr("count_if(first_success IS NULL) AS lost"),
        expr("sum(if(first_success IS NULL, 0, attempts - 1)) AS retries"),
    )
    return (
        totals.join(required_retries, _CRAWL_KEY, "left")
        .withColumn("wasted", expr("retries - coalesce(needed, 0)"))
        .drop("retries", "needed")
    )
