"""Test boundary values, ties and skipped runs against hand-computed results."""

import pytest

from shelfline.jobs import get_all_jobs
from tests.support import builders as build
from tests.support.compare import assert_same_rows

JOBS = get_all_jobs()
RUN = build.RUNS
PRICE_BOUND = 10_000_000


@pytest.fixture
def expect(spark, make_tables):
    """Return a helper that runs a job on the given tables and checks selected columns of all rows."""

    def assert_job_output(job_name, tables, columns, *expected, **options):
        names = columns.split()
        result_df = JOBS[job_name](spark, make_tables(**tables).dir, **options)
        assert_same_rows(
            result_df.select(names),
            [dict(zip(names, row, strict=True)) for row in expected],
        )

    return assert_job_output


def offers(site="B", **prices_by_category):
    pairs = [
        (category, price)
        for category, prices in prices_by_category.items()
        for price in prices
    ]
    rows = [
        dict(marketplace=site, category=category, price=price)
        for category, price in pairs
    ]
    return {"offers": [row | {"offer_id": n} for n, row in enumerate(rows)]}


def products(columns, *rows, **common_fields):
    """Build the products table from ``(url, run, *values)`` tuples, one value per column."""
    return {
        "products": [
            build.product(
                n, url, run, **common_fields, **dict(zip(columns.split(), values))
            )
            for n, (url, run, *values) in enumerate(rows)
        ]
    }


def make_url_history(url, *values):
    """Build one ``(url, run, value)`` tuple per run. Pass ``...`` to skip a run."""
    return [(url, run, value) for run, value in enumerate(values) if value is not ...]


CAP_BOUNDARY_OFFERS = offers(
    full=[PRICE_BOUND] * 800 + [-1, None],
    split=[PRICE_BOUND // 2] * 800 + [PRICE_BOUND // 2 + 1, PRICE_BOUND + 1],
)


def test_range_splits_only_above_cap_with_midpoint_in_lower_half(expect):
    halves = ("split", 0, 5_000_000, 800, 1), ("split", 5_000_001, PRICE_BOUND, 1, 1)
    columns = "category lo hi n depth"
    expect(
        "split_price_ranges",
        CAP_BOUNDARY_OFFERS,
        columns,
        ("full", 0, PRICE_BOUND, 800, 0),
        *halves,
    )


def test_max_price_option_sets_range_bounds(expect):
    tables = offers(dear=[PRICE_BOUND] * 400 + [3 * PRICE_BOUND] * 401)
    ranges = (0, 2 * PRICE_BOUND, 400), (2 * PRICE_BOUND + 1, 4 * PRICE_BOUND, 401)
    expect("split_price_ranges", tables, "lo hi n", *ranges, max_price=4 * PRICE_BOUND)
    expect("widen_open_ranges", tables, "lo n", max_price=4 * PRICE_BOUND)
    queue_tables = {
        "queue_messages": [build.message(1, "t_discovery:start_urls", "cups")]
    }
    expect(
        "seed_listing_requests", queue_tables, "lo hi", (0, 7), (7, None), max_price=7
    )


def test_needed_bound_is_just_above_first_offer_exceeding_cap(expect):
    tables = offers(
        full=[PRICE_BOUND] * 800,
        over=[PRICE_BOUND + 5] + [PRICE_BOUND + 6] * 800,
        stuck=[PRICE_BOUND] * 803,
    )
    expect(
        "price_bound_job",
        tables,
        "category needed_bound price_bound open_before open_after ranges_after still_hidden",
        ("full", PRICE_BOUND, PRICE_BOUND + 6, 800, 0, 1, 0),
        ("over", PRICE_BOUND + 6, PRICE_BOUND + 6, 801, 800, 2, 0),
        ("stuck", PRICE_BOUND + 1, PRICE_BOUND + 6, 803, 0, 1, 3),
    )


def test_open_range_bound_doubles_until_within_cap_even_if_empty(expect):
    steps = (
        (0, PRICE_BOUND, 801, True),
        (1, 2 * PRICE_BOUND, 801, True),
        (2, 4 * PRICE_BOUND, 0, False),
    )
    expect(
        "widen_open_ranges",
        offers(dear=[2 * PRICE_BOUND] * 801),
        "step lo n overflow",
        *steps,
    )


def test_crawl_budget_counts_empty_ranges_and_hidden_offers(expect):
    columns = "category split_requests empty_requests page_requests hidden_offers detail_requests"
    expected = ("full", 0, 1, 20, 0, 800), ("split", 1, 0, 22, 0, 802)
    expect("crawl_budget", CAP_BOUNDARY_OFFERS, columns, *expected)
    # Isolating price 0 takes 24 bisections, each of which leaves an empty upper half.
    expect(
        "crawl_budget",
        offers("T", free=[0] * 6001),
        columns,
        ("free", 24, 25, 100, 1, 2000),
    )


def test_offer_at_bound_is_assigned_to_closed_range(expect):
    tables = offers(cups=[0, PRICE_BOUND, PRICE_BOUND + 1, -1, None])
    expected = (
        (0, 0, PRICE_BOUND, 2),
        (1, 0, PRICE_BOUND, 2),
        (2, PRICE_BOUND + 1, None, 1),
    )
    expect("offer_range_assignment", tables, "offer_id lo hi range_offers", *expected)


def test_distinguishes_retries_from_duplicate_deliveries(expect):
    attempts = [
        ("a", 422),
        ("a", 500),
        ("b", None),
        ("b", 299),
        ("b", 200),
        ("c", 300),
        ("c", 199),
    ]
    pages = [
        build.capture(n, "B", url, "", status)
        for n, (url, status) in enumerate(attempts)
    ]
    columns = "requests attempts first_try recovered lost wasted"
    expect("retry_summary", {"listing_pages": pages * 2}, columns, (3, 7, 1, 1, 1, 2))
    outcomes = ("ok", 2, 1), ("empty", 1, 1), ("error", 4, 3)
    expect(
        "route_responses",
        {"listing_pages": pages * 2},
        "outcome responses urls",
        *outcomes,
    )


def test_peer_error_share_excludes_current_worker(expect):
    responses = [
        ("a", 429, 0),
        ("a", None, 0),
        ("a", 422, 0),
        ("b", 200, 0),
        ("c", 200, 1),
    ]
    pages = [
        build.capture(n, "T", "u", "", *args, worker=w)
        for n, (w, *args) in enumerate(responses)
    ]
    columns = "worker errors throttled relative_load peer_error_share"
    expected = ("a", 2, 1, 1.5, 0.0), ("b", 0, 0, 0.5, 2 / 3), ("c", 0, 0, 1.0, None)
    expect("worker_health", {"listing_pages": pages}, columns, *expected)


def test_price_index_includes_tenfold_changes_and_requires_consecutive_runs(expect):
    prices = (
        make_url_history("a", 10, 100, 10)
        + make_url_history("b", 10, 101, 10)
        + make_url_history("c", 5, ..., 10)
    )
    tables = products(
        "price", *prices, *make_url_history("d", 0, 10, 25), categories=["Home"]
    )
    expected = (RUN[1], 1, 10.0, 1000.0), (RUN[2], 2, 0.5, 500.0)
    expect("category_price_index", tables, "run_ts pairs link price_index", *expected)


def test_price_exactly_ten_times_lower_median_is_not_outlier(expect):
    prices = [9, 10, 100, 200, 1000, 1001, 0, None]
    tables = products(
        "price", *[(f"u{p}", 0, p) for p in prices], category_breadcrumb="cups"
    )
    expected = (9, 100, "low"), (0, 100, "low"), (1001, 100, "high")
    expect("price_outliers", tables, "price median_price side", *expected)
    expect(
        "category_price_stats",
        tables,
        "n p25 p50 p75 mean_discount",
        (6, 10, 100, 1000, None),
    )


def test_sales_estimate_deduplicates_variants_and_treats_zero_total_as_missing(expect):
    rows = [("red", 0, 10, 7), ("red", 1, 0, 7), ("red", 2, 15, 7), ("blue", 1, 12, 9)]
    rows += [("blue", 2, 15, 9), ("flat", 0, 4, 1), ("flat", 2, 4, 1)]
    tables = products("sale_count price", *rows, shop_domain="shop")
    columns = "run_ts selling_products units turnover"
    expect("shop_sales_estimate", tables, columns, (RUN[2], 1, 3, 21.0))


def test_null_stock_and_skipped_runs_do_not_end_stockout(expect):
    tables = products("stock", *make_url_history("u", 3, 0, None, ..., -1, 2, 0))
    columns = (
        "first_run_ts last_run_ts observations stock_before restocked_at restocked_to"
    )
    stockouts = (RUN[1], RUN[4], 2, 3, RUN[5], 2), (RUN[6], RUN[6], 1, 2, None, None)
    expect("stockout_spells", tables, columns, *stockouts)


def test_url_missing_from_one_run_is_reported_removed_then_added(expect):
    tables = products(
        "price",
        *make_url_history("a", 1, ..., 1),
        *make_url_history("b", None, None, 2),
        ("b", 1, 5),
    )
    expected = (
        ("a", RUN[1], "removed"),
        ("a", RUN[2], "added"),
        ("b", RUN[2], "changed"),
    )
    expect("run_changes", tables, "url run_ts change", *expected)


def test_strike_price_matching_earlier_price_is_not_inflated(expect):
    rows = ("u", 0, 100, 500), ("u", 1, 80, 100), ("u", 2, 75, 150)
    tables = products("price strike_price", *rows)
    columns = "run_ts highest_before claimed_discount real_discount"
    expect("inflated_discounts", tables, columns, (RUN[2], 100, 0.5, 0.25))


def test_top_sellers_breaks_ties_by_url(expect):
    sale_counts = (
        make_url_history("b", 1, 8)
        + make_url_history("a", 1, 0, 15)
        + make_url_history("c", 0, 99)
        + make_url_history("d", 5, 5)
    )
    tables = products("sale_count", *sale_counts, category_breadcrumb="cups")
    expected = (1, "a", 14, 1.0), (2, "b", 7, 1.0)
    expect("top_sellers", tables, "place url units units_per_day", *expected)


def test_lift_weights_periods_by_duration_and_excludes_decreasing_totals(expect):
    rows = [("u", 0, 1, None), ("u", 1, 5, 10), ("u", 3, 29, 11), ("u", 4, 2, 11)]
    rows += [("always", 0, 1, 11), ("always", 1, 9, 11)]
    tables = products(
        "sale_count strike_price", *rows, price=10, category_breadcrumb="cups"
    )
    columns = "urls discounted_units expected_units lift"
    expect("discount_sales_lift", tables, columns, (1, 24, 8.0, 3.0))


def test_tied_brands_share_rank_and_total_includes_unbranded_products(expect):
    brands = [" ACME", "acme", "Bolt", "bolt ", "Zed", "No Brand", "", None]
    rows = [(f"u{n}", 0, brand) for n, brand in enumerate(brands)]
    tables = products("brand", *rows, category_breadcrumb="cups")
    shares = ("acme", 0.25, 1), ("bolt", 0.25, 1), ("zed", 0.125, 3)
    expect("brand_shelf_share", tables, "brand_key share place", *shares)
