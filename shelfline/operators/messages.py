"""Parse and build work queue messages, whose payload is plain text or a small JSON object."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shelfline.functions.evaluation import with_columns_no_pushdown, let
from shelfline.functions.json_text import parse_json_object, string_value
from shelfline.functions.text import null_if_empty, strip_whitespace
from shelfline.functions.urls import after_last_slash
from shelfline.marketplaces import B, T
from shelfline.operators.ordering import number_rows

T_START_QUEUE = "t_discovery:start_urls"
B_START_QUEUE = "b_discovery:start_urls"


def deduplicate_messages(
    queue_messages: DataFrame, queues: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate redelivered messages from the given ``queues`` (all queues by default)."""
    if queues:
        queue_messages = queue_messages.where(col("queue_name").isin(*queues))
    return queue_messages.select("message_id", "queue_name", "payload").distinct()


def decode(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the columns below. Supports streaming DataFrames.

    * ``form`` is ``plain``, ``json``, ``blank`` or ``broken``.
    * ``url`` is the plain text or the JSON field ``url``.
    * ``category_slug`` is the JSON field of that name.
    * ``work_value`` is ``url``, falling back to ``category_slug``.

    JSON fields are ignored unless they are non-empty strings.
    """
    text = col("_text")
    fields = parse_json_object(
        text, "struct<url: variant, category_slug: variant>", lenient=False
    )
    parsed = with_columns_no_pushdown(messages, _text=strip_whitespace("payload"))
    parsed = with_columns_no_pushdown(
        parsed.withColumn("_is_json", text.startswith("{")),
        _plain=expr("if(_is_json OR _text = '', NULL, _text)"),
        _fields=when(col("_is_json"), fields),
    )
    url = coalesce("_plain", let(string_value(col("_fields.url")), null_if_empty))
    slug = let(string_value(col("_fields.category_slug")), null_if_empty)
    return with_columns_no_pushdown(parsed, url=url, category_slug=slug).selectExpr(
        *messages.columns,
        """CASE WHEN _plain IS NOT NULL THEN 'plain'
                WHEN coalesce(url, category_slug) IS NOT NULL THEN 'json'
                WHEN _is_json THEN 'broken'
                ELSE 'blank' END AS form""",
        "url",
        "category_slug",
        "coalesce(url, category_slug) AS work_value",
    )


def extract_queued_categories(queue_messages: DataFrame) -> DataFrame:
    """Extract ``marketplace`` and ``category`` from valid discovery start queue messages."""
    is_t_queue = col("queue_name") == T_START_QUEUE
    return (
        decode(deduplicate_messages(queue_messages, [T_START_QUEUE, B_START_QUEUE]))
        .select(
            "message_id",
            when(is_t_queue, T.code).otherwise(B.code).alias("marketplace"),
            when(is_t_queue, col("url"))
            .otherwise(after_last_slash("url"))
            .alias("category"),
        )
        .where("category != ''")
    )


def build_start_messages(urls: DataFrame, first_pos: int = 0) -> DataFrame:
    """Build B's start queue from start list URLs, numbered by ``file_path``, then ``place``."""
    queued = urls.withColumn("queue_name", lit(B_START_QUEUE))
    return number_rows(queued, ["queue_name"], ["file_path", "place"]).select(
        (col("pos") + first_pos).alias("pos"),
        "url",
        after_last_slash("url").alias("category_code"),
        "file_path",
    )


def assign_workers_round_robin(messages: DataFrame, num_workers: int) -> DataFrame:
    """Assign ``worker_no`` round-robin per queue, so message counts differ by at most one."""
    if num_workers < 1:
        raise ValueError(f"there must be at least one worker: {num_workers}")
    numbered = number_rows(messages, ["queue_name"], ["message_id"])
    return numbered.selectExpr(
        *messages.columns, f"int(pos % {num_workers}) AS worker_no"
    )
