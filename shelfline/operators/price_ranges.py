"""Plan a crawl as price ranges small enough to fit within a site's result cap.

A crawler finds these ranges by bisection, one request at a time. The bisection tree does not depend
on the data, so a single aggregation counts its top ``_TOP_LEVELS`` levels. Only the distinct prices
in buckets that still exceed the cap are then traced to the leaves. The input is scanned twice and
pre-aggregated before every shuffle, and no category has to fit in one task.

Ranges use binary heap indexing: the full range is node 1, and the children of node k are 2k and
2k + 1. A node's ancestors can therefore be computed with bit shifts.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    split,
    when,
)

from shelfline.functions import halving
from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.functions.site_urls import build_listing_url
from shelfline.marketplaces import (
    MAX_PRICE,
    is_known_marketplace,
    get_marketplace_setting,
)
from shelfline.operators.joins import Lookup
from shelfline.session import task_count
from shelfline.sources.scratch import materialize

CATEGORY_KEY = ["marketplace", "category"]

_TOP_LEVELS = 8
LARGEST_PRICE = 2**63 - 1
_PAGES_PER_ROW = 10_000
_CELLS_PER_RANGE = 4


def bisect_ranges_to_cap(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    lo: int,
    hi: int,
    cap: Column | int,
    with_rest: bool = False,
) -> DataFrame:
    """Bisect ``[lo, hi]`` for each key until no range contains more than ``cap`` rows.

    Returns the leaf ranges, including empty ones, as ``lo``, ``hi``, ``n``, ``depth`` (the number
    of bisections) and ``overflow`` (a single value's row count exceeds the cap). ``value_column``
    is an integer column, and ``cap`` may depend on the keys, which must not be null. Rows outside
    ``[lo, hi]`` are ignored, unless ``with_rest`` is set: then rows above ``hi`` are returned as
    one open range, without an extra scan.
    """
    levels = (hi - lo).bit_length()
    if not 0 <= hi - lo <= LARGEST_PRICE:
        raise ValueError(f"the range is empty or wider than 63 bits: [{lo}, {hi}]")
    top_levels = min(max(levels - 4, 1), _TOP_LEVELS)
    starts, ends = _subrange_bounds(lo, hi, top_levels)
    # Bisection puts each bucket's start less than one bucket above its equal-width position,
    # provided buckets are several values wide. Division thus gives the right bucket or the next.
    overflow_safe_type = "bigint" if levels + top_levels < 63 else "decimal(20)"
    estimate = expr(
        f"int(CAST(value - {lo}L AS {overflow_safe_type}) * {2**top_levels} div {hi - lo + 1})"
    )
    bucket_index = estimate - (col("value") < starts[estimate]).cast("int")
    bucketed = (
        df.where(
            col(value_column) >= lo if with_rest else col(value_column).between(lo, hi)
        )
        .selectExpr(*keys, f"bigint({value_column}) AS value", "1L AS n")
        .withColumn("piece", when(col("value") <= hi, bucket_index))
    )
    exceeds_cap = col("n") > cap
    bucket = col("piece")
    bucket_counts = materialize(_sum_counts(bucketed, *keys, "piece"))
    closed_buckets = bucket_counts.where("piece IS NOT NULL")
    over_cap_lookup = Lookup(
        closed_buckets.where(exceeds_cap), [*keys, "piece"], "n", stored=True
    )
    value_counts = _sum_counts(
        over_cap_lookup.join(bucketed, "left_semi"), *keys, "piece", "value"
    )
    value_counts = value_counts.repartition(task_count(df.sparkSession))

    node = bucket.cast("bigint") + 2**top_levels
    lower_levels = max(levels - top_levels, 1)
    bounds = halving.span(starts[bucket], ends[bucket])
    leaf_node = halving.node_below(node, bounds, col("value"), lower_levels)
    counts = _explode_to_ancestors(closed_buckets, keys, node, top_levels).unionByName(
        _explode_to_ancestors(value_counts, keys, leaf_node, lower_levels)
    )
    ranges = _select_leaf_ranges(counts, keys, lo, hi, lit(cap))
    if with_rest and hi < LARGEST_PRICE:
        open_ranges = bucket_counts.where("piece IS NULL").selectExpr(
            *keys, "n", f"{hi + 1}L AS lo"
        )
        ranges = ranges.unionByName(open_ranges, allowMissingColumns=True)
    return ranges.withColumn("overflow", exceeds_cap)


def double_ranges_to_cap(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    start: int,
    cap: Column | int,
    widen: Column | bool = True,
) -> DataFrame:
    """Build open ranges by doubling the lower bound, for each key with rows at or above ``start``.

    Returns ``step``, ``lo``, ``n`` (the row count at or above ``lo``) and ``overflow``. The first
    range begins at ``start``. Where ``widen`` is true, each range that exceeds the cap is followed
    by the next, as long as ``lo`` fits in 64 bits.
    """
    if start < 1:
        raise ValueError(f"only a start above 0 grows by doubling: {start}")
    cap = lit(cap)
    last_step = (LARGEST_PRICE // start).bit_length() - 1
    top_step = expr(f"length(bin({value_column} div {start})) - 1 AS top_step")
    return (
        df.where(col(value_column) >= start)
        .groupBy(*keys, top_step)
        .agg(count("*").alias("n"))
        .withColumn(
            "step", expr(f"explode(sequence(0, least(top_step + 1, {last_step})))")
        )
        .groupBy(*keys, "step")
        .agg(expr("sum(if(step <= top_step, n, 0)) AS n"), F.sum("n").alias("n_before"))
        .where((col("step") == 0) | (lit(widen) & (col("n_before") > cap)))
        .select(
            *keys,
            "step",
            expr(f"shiftleft({start}L, step) AS lo"),
            "n",
            (col("n") > cap).alias("overflow"),
        )
    )


def filter_searchable_offers(offers: DataFrame) -> DataFrame:
    """Keep offers with a known marketplace, a non-null category and a non-negative price."""
    return offers.where(
        is_known_marketplace() & expr("category IS NOT NULL AND price >= 0")
    )


def plan_closed_ranges(
    offers: DataFrame, max_price: int = MAX_PRICE, with_rest: bool = False
) -> DataFrame:
    """Apply :func:`bisect_ranges_to_cap` per category up to ``max_price``, using its site's cap."""
    cap = get_marketplace_setting("cap")
    return bisect_ranges_to_cap(
        filter_searchable_offers(offers),
        CATEGORY_KEY,
        "price",
        0,
        max_price,
        cap,
        with_rest,
    )


def plan_open_ranges(offers: DataFrame, max_price: int = MAX_PRICE) -> DataFrame:
    """Apply :func:`double_ranges_to_cap` to each category's offers at or above ``max_price``."""
    cap = get_marketplace_setting("cap")
    widen = get_marketplace_setting("widens_open_range")
    return double_ranges_to_cap(
        filter_searchable_offers(offers), CATEGORY_KEY, "price", max_price, cap, widen
    )


def expand_pages(ranges: DataFrame) -> DataFrame:
    """Explode each range of ``n`` offers into one row per listing page, with its URL.

    Pages are chunked and repartitioned first, so that a huge range is spread across many tasks.
    """
    page_chunks = (
        ranges.where("n > 0")
        .select(
            *CATEGORY_KEY,
            "lo",
            "hi",
            "n",
            get_marketplace_setting("page_size").alias("page_size"),
        )
        .withColumn("pages", expr("(n + page_size - 1) div page_size"))
        .withColumn(
            "first_page", expr(f"explode(sequence(1, pages, {_PAGES_PER_ROW}))")
        )
        .repartition(task_count(ranges.sparkSession))
    )
    pages_sql = f"sequence(int(first_page), int(least(first_page + {_PAGES_PER_ROW - 1}, pages)))"
    return page_chunks.withColumn("page", explode(expr(pages_sql))).select(
        build_listing_url().alias("url"),
        *CATEGORY_KEY,
        "lo",
        "hi",
        "page",
        expr("(page - 1L) * page_size AS start"),
        expr("int(least(page_size, n - (page - 1L) * page_size)) AS expected"),
        (col("page") > get_marketplace_setting("max_pages")).alias("beyond_cap"),
    )


def assign_offers_to_ranges(offers: DataFrame, max_price: int = MAX_PRICE) -> DataFrame:
    """Join each searchable offer to its price range and flag offers that the cap may hide.

    The range join is rewritten as an equi-join on a price grid. Each category's grid has a few
    cells per range, so its size tracks the plan and offers are only compared with nearby ranges.
    """

    def build_cell_sql(price_column: str) -> str:
        return f"least({price_column}, {max_price}L) div cell_width"

    ranges = materialize(plan_closed_ranges(offers, max_price, with_rest=True))
    cell_widths = ranges.groupBy(*CATEGORY_KEY).agg(
        expr(f"{max_price}L div ({_CELLS_PER_RANGE} * count(*)) + 1 AS cell_width"),
        F.sum("n").alias("offers"),
    )
    grid_lookup = Lookup(cell_widths, CATEGORY_KEY, "offers")
    range_cells = grid_lookup.join(ranges).selectExpr(
        *CATEGORY_KEY,
        f"explode(sequence({build_cell_sql('lo')}, {build_cell_sql('hi')})) AS cell",
        "lo",
        "hi",
        "n",
    )
    offers_with_width = grid_lookup.join(
        filter_searchable_offers(offers).select("offer_id", *CATEGORY_KEY, "price")
    )
    return (
        Lookup(range_cells, [*CATEGORY_KEY, "cell"], "n")
        .join(
            offers_with_width.selectExpr(
                "offer_id", *CATEGORY_KEY, "price", f"{build_cell_sql('price')} AS cell"
            )
        )
        .where("price >= lo AND (hi IS NULL OR price <= hi)")
        .select(
            "offer_id",
            *CATEGORY_KEY,
            "price",
            "lo",
            "hi",
            col("n").alias("range_offers"),
            (col("n") > get_marketplace_setting("cap")).alias("at_risk"),
        )
    )


def compute_request_budget(offers: DataFrame, max_price: int = MAX_PRICE) -> DataFrame:
    """Count the requests needed to fully crawl each category, and the offers hidden by the cap."""
    visible_count = least("n", get_marketplace_setting("cap"))
    totals = (
        plan_closed_ranges(offers, max_price, with_rest=True)
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.sum("n").alias("offer_count"),
            # The crawl starts with one closed range, and each split adds one more.
            expr("greatest(count(hi) - 1, 0) AS split_requests"),
            expr("count_if(n > 0) AS filled_ranges"),
            F.sum(ceil(visible_count / get_marketplace_setting("page_size"))).alias(
                "page_requests"
            ),
            F.sum(visible_count).alias("shown"),
        )
    )
    return totals.select(
        *CATEGORY_KEY,
        "offer_count",
        "split_requests",
        expr("split_requests + 2 - filled_ranges AS empty_requests"),
        "page_requests",
        expr("offer_count - shown AS hidden_offers"),
        ceil(col("shown") / get_marketplace_setting("details_per_request")).alias(
            "detail_requests"
        ),
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n"))


def _subrange_bounds(lo: int, hi: int, levels: int) -> list[Column]:
    """Return arrays of the subrange starts and ends after ``levels`` bisections of ``[lo, hi]``."""
    edges = [lo, hi + 1]
    for _ in range(levels):
        edges = sorted(
            edges + [(start + end + 1) // 2 for start, end in pairwise(edges)]
        )
    bounds = edges[:-1], [edge - 1 for edge in edges[1:]]
    return [
        split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
        for values in bounds
    ]


def _explode_to_ancestors(
    counts: DataFrame, keys: Sequence[str], node: Column, levels: int
) -> DataFrame:
    """Emit each count once per ancestor (``parent``) up to ``levels`` above its node.

    ``half`` identifies which of the ancestor's two subtrees contains the node.
    """
    return (
        counts.select(*keys, "n", node.alias("node"))
        .withColumn("up", expr(f"explode(sequence(0, {levels - 1}))"))
        .selectExpr(
            *keys, "n", "node >>> (up + 1) AS parent", "(node >>> up) & 1 AS half"
        )
    )


def _select_leaf_ranges(
    counts: DataFrame, keys: Sequence[str], lo: int, hi: int, cap: Column
) -> DataFrame:
    """Return the leaf ranges: unsplit roots and the unsplit children of over-cap ranges."""
    parent_counts = (
        counts.groupBy(*keys, "parent")
        .agg(F.sum("n").alias("n"), expr("sum(n * half) AS upper_n"))
        .where((col("n") > cap) | (col("parent") == 1))
    )
    bounds = halving.range_of_node(halving.literal_span(lo, hi), col("parent"))
    nodes = with_columns_no_pushdown(parent_counts, bounds=bounds).select(
        "*", "bounds.*"
    )
    needs_split = (col("n") > cap) & expr("lo < hi")
    children_sql = """array(
        struct(lo, mid AS hi, n - upper_n AS n, depth + 1 AS depth),
        struct(mid + 1 AS lo, hi, upper_n AS n, depth + 1 AS depth)
    )"""
    candidate_ranges = when(needs_split, expr(children_sql)).when(
        col("parent") == 1, expr("array(struct(lo, hi, n, depth))")
    )
    return (
        nodes.withColumn("mid", halving.midpoint(col("lo"), col("hi")))
        .withColumn("depth", expr("length(bin(parent)) - 1"))
        .select(*keys, inline(candidate_ranges))
        .where(~needs_split)
    )
