"""Merge rules for upserting new rows into stored tables.

Every rule is idempotent and independent of arrival order. Stored rows have a null ``file_path``,
so they take precedence over feed lines in a tie.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count_if,
    flatten,
    get,
    inline,
    lag,
    lead,
    max_by,
    sort_array,
    struct,
    transform,
    unix_micros,
    xxhash64,
)

from shelfline.functions.evaluation import let
from shelfline.functions.measures import discount_ratio
from shelfline.functions.urls import strip_query_and_fragment
from shelfline.operators.dedupe import first_per_key, newest_first
from shelfline.sources.scratch import stage_as_parquet

SEEN_KEY = ["marketplace", "product_url"]
PRICE_DROPS_SCHEMA = """
    url string,
    drops array<struct<
        run_ts: timestamp, price: bigint,
        previous_run_ts: timestamp, previous_price: bigint, drop_share: double
    >>"""

_LINEAGE_COLUMNS = ["file_path", "line_no"]


def iter_run_batches(rows: DataFrame, *id_cols: str) -> Iterator[tuple[str, DataFrame]]:
    """Yield a label and a batch per run, oldest first. The label changes only if the rows do.

    ``id_cols`` are the columns that uniquely identify a row. The input is computed once, and only
    the list of runs is collected to the driver.
    """
    staged = stage_as_parquet(rows.withColumn("run", unix_micros("run_ts")), "run")
    runs = staged.groupBy("run").agg(F.hex(bit_xor(xxhash64(*id_cols))))
    for run, digest in sorted(runs.collect()):
        yield f"run-{run}-{digest}", staged.where(col("run") == run).drop("run")


def newest_per_url(rows: DataFrame) -> DataFrame:
    """Return the latest row per URL. Ties prefer the stored row, then the first feed line.

    If present, ``was_stored`` is true in the result when it is true for any of the URL's rows.
    """
    flags = (
        {"was_stored": bool_or("was_stored")} if "was_stored" in rows.columns else {}
    )
    return first_per_key(rows, ["url"], [newest_first(), *_LINEAGE_COLUMNS], **flags)


def build_price_intervals(candidates: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals of unchanged ``price`` and ``strike_price`` per URL.

    Each interval keeps its ``members``, one per run, so that a late-arriving run can split it.
    """
    url_window = Window.partitionBy("url").orderBy("run_ts")
    prices = struct("price", "strike_price")
    return (
        first_per_key(candidates, ["url", "run_ts"], _LINEAGE_COLUMNS)
        .withColumns(
            {
                "changes": ~prices.eqNullSafe(lag(prices).over(url_window)),
                "next_run_ts": lead("run_ts").over(url_window),
            }
        )
        .withColumn("stretch", count_if("changes").over(url_window))
        .groupBy("url", "stretch", "price", "strike_price")
        .agg(
            F.min("run_ts").alias("valid_from"),
            max_by("next_run_ts", "run_ts").alias("valid_to"),
            sort_array(collect_list(struct("run_ts", *_LINEAGE_COLUMNS))).alias(
                "members"
            ),
        )
        .select("url", "valid_from", "valid_to", "price", "strike_price", "members")
    )


def merge_price_intervals(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge new ``candidates`` into ``history`` and rerun :func:`build_price_intervals`."""
    existing = history.select("url", "price", "strike_price", inline("members"))
    return build_price_intervals(existing.unionByName(candidates))


def get_first_sightings(sightings: DataFrame) -> DataFrame:
    """Return each product's first sighting per run, keyed by URL without query or fragment."""
    products = sightings.select(
        "run_ts",
        "marketplace",
        strip_query_and_fragment("url").alias("product_url"),
        "url",
        "capture_id",
        "pos",
    )
    first_sightings = first_per_key(
        products, ["run_ts", *SEEN_KEY], ["capture_id", "pos"]
    )
    return first_sightings.withColumn("runs", array("run_ts"))


def merge_seen_products(rows: DataFrame) -> DataFrame:
    """Keep each product's earliest :func:`get_first_sightings` row and union its ``runs``."""
    runs = array_distinct(flatten(collect_list("runs")))
    return first_per_key(rows, SEEN_KEY, ["run_ts", "capture_id", "pos"], runs=runs)


def price_drops(price_history: Column) -> Column:
    """Find drops in one URL's array of (run_ts, row_id, price), using the first row per run."""

    def filter_observations(rows: Column) -> Column:
        def is_valid_observation(row: Column, index: Column) -> Column:
            return (row["price"] > 0) & ~row["run_ts"].eqNullSafe(
                get(rows, index - 1)["run_ts"]
            )

        return F.filter(rows, is_valid_observation)

    def build_changes(observations: Column) -> Column:
        def compare_to_previous(current: Column, index: Column) -> Column:
            previous = get(observations, index - 1)
            return struct(
                current["run_ts"].alias("run_ts"),
                current["price"].alias("price"),
                previous["run_ts"].alias("previous_run_ts"),
                previous["price"].alias("previous_price"),
                discount_ratio(previous["price"], current["price"]).alias("drop_share"),
            )

        return transform(observations, compare_to_previous)

    changes = let(let(sort_array(price_history), filter_observations), build_changes)
    return F.filter(changes, lambda change: change["price"] < change["previous_price"])
