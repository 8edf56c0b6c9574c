"""Jobs that populate, decode and distribute the work queues between crawl stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, to_json

from shelfline.functions.site_urls import build_listing_url
from shelfline.marketplaces import MAX_PRICE, T
from shelfline.operators import messages, requests
from shelfline.operators.listings import build_initial_requests
from shelfline.operators.runs import with_later_run_count
from shelfline.session import run_together
from shelfline.sources import start_urls
from shelfline.sources.queues import QueueStore
from shelfline.sources.scratch import materialize, new_scratch_path
from shelfline.sources.tables import read_table
from shelfline.sources.workspace import Workspace

_T_PRODUCT_QUEUES = ["t_discovery:items", "t_products:start_urls"]


def start_url_queue_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    add: bool = False,
    csv_path: str | None = None,
) -> DataFrame:
    """Populate B's discovery queue from CSV start lists, in file and line order, and return it.

    Reads the files at ``csv_path`` if given, otherwise the ``start_url_lines`` table. Overwrites
    the queue by default, or appends to it if ``add`` is set.
    """
    if csv_path:
        urls = start_urls.read_start_urls(spark, csv_path)
    else:
        lines = read_table(spark, data_dir, "start_url_lines")
        urls = start_urls.stage_start_urls(
            lines, new_scratch_path(spark, "start-lists")
        )
    queue = Workspace(spark, out_dir).queue(messages.B_START_QUEUE)
    if add:
        queue.append(
            messages.build_start_messages(urls, first_pos=queue.read().count())
        )
    else:
        queue.replace(messages.build_start_messages(urls))
    return queue.read()


def slug_handover_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite T's discovery start queue with the slugs from its category items.

    Returns the full queue store; no other queue is rewritten. Items without a slug are
    quarantined, and the ``slug_handover`` report counts enqueued and quarantined items.
    """
    workspace = Workspace(spark, out_dir)
    store = QueueStore(workspace)
    store.start_from(
        messages.deduplicate_messages(read_table(spark, data_dir, "queue_messages"))
    )
    items = messages.decode(store.read().where("queue_name = 't_categories:items'"))
    slugs = items.selectExpr("message_id", "category_slug AS payload").dropna()
    invalid_items = items.where("category_slug IS NULL").select(
        "message_id", "payload", "form"
    )
    counts = items.selectExpr(
        "count(category_slug) AS handed_over",
        "count_if(category_slug IS NULL) AS quarantined",
    )
    run_together(
        spark,
        lambda: store.replace(messages.T_START_QUEUE, slugs),
        lambda: workspace.quarantine("category_items").replace(invalid_items),
        lambda: workspace.report("slug_handover").replace(counts),
    )
    return store.read()


def decode_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each plain-text or JSON queue message into its ``form`` and ``work_value``."""
    queued = messages.deduplicate_messages(
        read_table(spark, data_dir, "queue_messages")
    )
    return messages.decode(queued).select(
        "message_id", "queue_name", "form", "work_value"
    )


def seed_listing_requests(
    spark: SparkSession, data_dir: str, max_price: int = MAX_PRICE
) -> DataFrame:
    """Build the initial closed-range and open-range listing requests for each queued category."""
    categories = messages.extract_queued_categories(
        read_table(spark, data_dir, "queue_messages")
    )
    return build_initial_requests(categories, max_price).select(
        "message_id",
        "lo",
        "hi",
        "marketplace",
        "category",
        build_listing_url().alias("url"),
    )


def t_request_batch_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = T.details_per_request,
    drop_short_batch: bool = False,
    query: str | None = None,
) -> DataFrame:
    """Batch queued T product URLs into detail requests of ``batch_size``, in queue order.

    Returns the ``t_products:requests`` queue. Each request uses the GraphQL ``query``, which by
    default selects every field the parser reads. Messages that identify no product are quarantined.
    """
    workspace = Workspace(spark, out_dir)
    queued = read_table(spark, data_dir, "queue_messages")
    decoded = messages.decode(messages.deduplicate_messages(queued, _T_PRODUCT_QUEUES))
    keyed_messages = materialize(
        requests.with_product_address(decoded).selectExpr(
            "queue_name",
            "message_id",
            "shop_domain",
            "product_key",
            "usable",
            "if(usable, NULL, payload) AS payload",
        )
    )
    invalid_messages = keyed_messages.where("NOT usable").select(
        "queue_name", "message_id", "payload"
    )
    queue = workspace.queue("t_products:requests")
    run_together(
        spark,
        lambda: queue.replace(
            requests.batch_product_requests(
                keyed_messages.where("usable"), batch_size, drop_short_batch, query
            )
        ),
        lambda: workspace.quarantine("product_messages").replace(invalid_messages),
    )
    return queue.read()


def product_recheck_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enqueue detail requests for stored T products that are missing from the latest crawl.

    Returns one row per missing product and overwrites ``t_products:recheck`` with batches of three.
    The ``product_recheck`` report lists stored rows whose URL yields no shop and product key.
    """
    workspace = Workspace(spark, out_dir)
    key_columns = ["shop_domain", "product_key"]
    products = read_table(spark, data_dir, "products").where(T.owns_row())
    keyed_products = requests.with_product_address(products)
    last_seen = keyed_products.where("usable").groupBy("marketplace", *key_columns)
    last_seen = last_seen.agg(F.max("run_ts").alias("last_run_ts"))
    missing_products = materialize(
        with_later_run_count(last_seen, products, "last_run_ts")
        .where("later_runs > 0")
        .selectExpr(*key_columns, "last_run_ts", "later_runs AS runs_missed")
    )
    queued = missing_products.withColumns(
        {"queue_name": lit("recheck"), "message_id": array(*key_columns)}
    )
    invalid_products = keyed_products.where("NOT usable").select(
        "row_id", "run_ts", "url"
    )
    run_together(
        spark,
        lambda: workspace.queue("t_products:recheck").replace(
            requests.batch_product_requests(queued)
        ),
        lambda: workspace.report("product_recheck").replace(invalid_products),
    )
    return missing_products.withColumn(
        "request", to_json(requests.build_product_request(struct(*key_columns)))
    )


def distribute_work(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, workers: int = 50
) -> DataFrame:
    """Distribute each queue's messages evenly across ``workers`` and return the assignments.

    The ``worker_shares`` table has one ``worker_no=<n>`` partition for each worker with messages.
    """
    queued = messages.deduplicate_messages(
        read_table(spark, data_dir, "queue_messages")
    )
    assignments = Workspace(spark, out_dir).table(
        "worker_shares", partition_by=["worker_no"]
    )
    assignments.replace(messages.assign_workers_round_robin(queued, workers))
    return assignments.read()


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests across all workers by stage, method, canonical URL and body.

    Requests marked ``dont_filter`` are always kept and never cause others to be dropped.
    """
    return requests.deduplicate_requests(read_table(spark, data_dir, "request_log"))
