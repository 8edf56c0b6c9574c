"""Sketches of large tables: approximate distinct counts, deciles, heavy hitters and membership."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from shelfline.marketplaces import get_marketplace_setting
from shelfline.operators.joins import Lookup
from shelfline.operators.ordering import quantile, running_total
from shelfline.operators.price_ranges import CATEGORY_KEY, filter_searchable_offers

# 2^14 HyperLogLog registers: about 8 KB, and a standard error of 0.8%.
_HLL_BITS = 14
# Greenwald-Khanna sketches with a rank error of at most 1/400.
_QUANTILE_ACCURACY = 400
_MAX_EXACT_DOUBLE_INT = 2**53
# A frequent-items sketch of this size has an error below 0.05% of the total count.
_MAX_TRACKED_SHOPS = 6_000
_MERGE_TASKS = 256
# Split-block Bloom filter: a key sets one bit in each of a block's eight 64-bit words. With 16
# bits per key, the false positive rate is about 0.1%.
_BLOOM_WORDS = 8
_BLOOM_BITS_PER_KEY = 16


def build_run_sketches(products: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the URLs and shops per marketplace and run."""
    return products.groupBy("marketplace", "run_ts").agg(
        count("*").alias("row_count"),
        F.max("row_id").alias("last_row_id"),
        hll_sketch_agg("url", _HLL_BITS).alias("urls"),
        hll_sketch_agg("shop_domain", _HLL_BITS).alias("shops"),
    )


def estimate_distinct_counts(run_sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs and shops per run and to date, merging all sketches of each run."""
    sketch_columns = ("urls", "shops")
    to_date_window = Window.partitionBy("marketplace").orderBy("run_ts")
    runs = run_sketches.groupBy("marketplace", "run_ts").agg(
        F.sum("row_count").alias("row_count"),
        *[hll_union_agg(c).alias(c) for c in sketch_columns],
    )
    runs = runs.withColumns(
        {f"{c}_to_date": hll_union_agg(c).over(to_date_window) for c in sketch_columns}
    )
    estimate_columns = [*sketch_columns, *(f"{c}_to_date" for c in sketch_columns)]
    return runs.withColumns(
        {name: hll_sketch_estimate(name) for name in estimate_columns}
    )


def estimate_price_deciles(offers: DataFrame) -> DataFrame:
    """Estimate the nine price deciles of each category that exceeds its marketplace's result cap.

    The sketches store doubles, so categories with a price too large to represent exactly fall
    back to exact quantiles.
    """
    probabilities = [Fraction(decile, 10) for decile in range(1, 10)]
    offers = filter_searchable_offers(offers)
    category_sizes = offers.groupBy(*CATEGORY_KEY).agg(
        count("*").alias("n"), (F.max("price") <= _MAX_EXACT_DOUBLE_INT).alias("fits")
    )
    categories = category_sizes.withColumn("number", monotonically_increasing_id())
    large_categories = Lookup(
        categories.where(col("n") > get_marketplace_setting("cap")), CATEGORY_KEY, "n"
    )
    # With many groups Spark uses sort-based aggregation, far cheaper on a numeric id than a name.
    approx_deciles = percentile_approx(
        "price", [float(p) for p in probabilities], _QUANTILE_ACCURACY
    )
    cuts = (
        large_categories.join(offers)
        .where("fits")
        .groupBy("number")
        .agg(approx_deciles.alias("cuts"))
    )
    if not large_categories.table.where("NOT fits").isEmpty():
        price_counts = (
            large_categories.join(offers)
            .where("NOT fits")
            .groupBy("number", "price")
            .count()
        )
        ranked = running_total(price_counts, ["number"], "price", "count").groupBy(
            "number"
        )
        cuts = cuts.union(
            ranked.agg(array(*[quantile("price", p) for p in probabilities]))
        )
    return (
        cuts.join(large_categories.table, "number")
        .selectExpr(*CATEGORY_KEY, "n", "posexplode(cuts) AS (pos, cut_price)")
        .selectExpr(*CATEGORY_KEY, "pos + 1 AS decile", "n", "cut_price")
    )


def find_heavy_hitter_shops(offers: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find the shops estimated to have at least ``min_share`` of their marketplace's offers.

    Each task keeps a fixed-size sketch, regardless of the number of shops. The sketches are merged
    in two stages so that no single task receives all of them.
    """
    partial_sketches = (
        offers.where("shop_domain IS NOT NULL")
        .withColumn("merger", spark_partition_id() % _MERGE_TASKS)
        .groupBy("marketplace", "merger")
        .agg(
            count("*").alias("total"),
            expr(
                f"approx_top_k_accumulate(shop_domain, {_MAX_TRACKED_SHOPS}) AS summary"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("marketplace").agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(summary, {_MAX_TRACKED_SHOPS}) AS summary"),
    )
    top_k = min(math.ceil(2 / min_share), _MAX_TRACKED_SHOPS)
    return (
        merged_sketches.selectExpr(
            "*", f"inline(approx_top_k_estimate(summary, {top_k}))"
        )
        .selectExpr(
            "marketplace", "item AS shop_domain", "total", "count AS offer_estimate"
        )
        .where(col("offer_estimate") >= col("total") * min_share)
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null keys as a table of 64-byte blocks (two bytes per key).

    Using a table lets the filter be built and probed in parallel, without fitting on one machine.
    """
    keys = df.select(key).dropna()
    approx_key_count = keys.agg(approx_count_distinct(key)).first()[0]
    num_blocks = max(
        math.ceil(approx_key_count * _BLOOM_BITS_PER_KEY / (64 * _BLOOM_WORDS)), 1
    )
    return (
        keys.groupBy(_bloom_block(key, num_blocks))
        .agg(*[bit_or(mask).alias(word) for word, mask in _bloom_bits(key).items()])
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, which is true for every key in the filter and a few false positives."""
    metadata = bloom_filter.select("blocks").first()
    maybe_seen = lit(True)
    for word, mask in _bloom_bits(key).items():
        maybe_seen &= coalesce(word, lit(0)).bitwiseAND(mask) != 0
    return (
        df.select("*", _bloom_block(key, metadata.blocks if metadata else 1))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, maybe_seen.alias("maybe_seen"))
    )


def _bloom_block(key: str, num_blocks: int) -> Column:
    return expr(f"pmod(xxhash64({key}), {num_blocks}) AS block")


def _bloom_bits(key: str) -> dict[str, Column]:
    second_hash = f"xxhash64(xxhash64({key}))"
    return {
        f"word_{i}": expr(
            f"shiftleft(1L, int(shiftright({second_hash}, {6 * i}) & 63))"
        )
        for i in range(_BLOOM_WORDS)
    }
