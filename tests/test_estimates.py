"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter

from shelfline.operators import sketches
from shelfline.plans.analytics import estimates
from tests.brute_force.common import get_nested, group_by, load, get_fields
from tests.support import builders as build
from tests.support.compare import collect_sorted_column, collect_rows


def test_distinct_counts_are_within_five_percent(spark, tables):
    rows = collect_rows(estimates.approx_catalogue_counts(spark, tables.dir))
    products_by_run = group_by(tables["products"], "marketplace", "run_ts")
    assert sorted(get_fields(row, "marketplace", "run_ts") for row in rows) == sorted(
        products_by_run
    )
    for row in rows:
        marketplace, run_ts = get_fields(row, "marketplace", "run_ts")
        runs_to_date = [
            key for key in products_by_run if key[0] == marketplace and key[1] <= run_ts
        ]
        products_to_date = [
            product for key in runs_to_date for product in products_by_run[key]
        ]
        assert row["row_count"] == len(products_by_run[marketplace, run_ts])
        for suffix, products in (
            ("", products_by_run[marketplace, run_ts]),
            ("_to_date", products_to_date),
        ):
            for metric, field in (("urls", "url"), ("shops", "shop_domain")):
                exact_count = len({product[field] for product in products} - {None})
                assert abs(row[metric + suffix] - exact_count) <= max(
                    0.05 * exact_count, 2
                )


def test_catalogue_counts_are_updated_incrementally(spark, make_tables, out_dir):
    old_products = [build.product(1, "a"), build.product(2, "b")]
    new_products = [build.product(3, "a", run=1), build.product(4, "late")]
    estimates.approx_catalogue_counts(
        spark, make_tables(products=old_products).dir, out_dir
    )
    for products in (new_products, old_products + new_products):
        data_dir = make_tables(products=products).dir
        counts_df = estimates.approx_catalogue_counts(spark, data_dir, out_dir)
        rows = collect_rows(counts_df.orderBy("run_ts"))
        assert [
            get_fields(row, "row_count", "urls", "urls_to_date", "shops")
            for row in rows
        ] == [
            (3, 3, 3, 0),
            (1, 1, 3, 0),
        ]


def test_price_deciles_are_within_one_percent_rank_error(spark, tables):
    result_df = estimates.approx_price_cuts(spark, tables.dir)
    deciles = group_by(collect_rows(result_df), "marketplace", "category")
    eligible_offers = [
        o
        for o in tables["offers"]
        if o["category"] is not None and (o["price"] or 0) >= 0
    ]
    large_categories = set()
    for (marketplace, category), offers in group_by(
        eligible_offers, "marketplace", "category"
    ).items():
        prices = sorted(
            offer["price"] for offer in offers if offer["price"] is not None
        )
        if len(prices) > {"T": 6000, "B": 800}.get(marketplace, len(prices)):
            large_categories.add((marketplace, category))
            rows = sorted(deciles[marketplace, category], key=lambda row: row["decile"])
            assert [row["decile"] for row in rows] == list(range(1, 10))
            assert [row["cut_price"] for row in rows] == sorted(
                row["cut_price"] for row in rows
            )
            for row in rows:
                min_rank = prices.index(row["cut_price"])
                n = len(prices)
                assert row["n"] == n and min_rank <= (row["decile"] / 10 + 0.01) * n
                assert (
                    min_rank + prices.count(row["cut_price"])
                    >= (row["decile"] / 10 - 0.01) * n
                )
    assert large_categories and set(deciles) == large_categories


def test_price_deciles_preserve_values_beyond_double_precision(spark, make_tables):
    offers = [
        dict(offer_id=n, marketplace="B", category="c", price=2**62 + n)
        for n in range(1000)
    ]
    deciles = collect_rows(
        estimates.approx_price_cuts(spark, make_tables(offers=offers).dir)
    )
    assert sorted(row["cut_price"] - 2**62 for row in deciles) == list(
        range(99, 900, 100)
    )


def assert_heavy_shops(heavy_hitters_df, exact_counts):
    totals = Counter()
    for (marketplace, _), count in exact_counts.items():
        totals[marketplace] += count
    rows = {
        get_fields(row, "marketplace", "shop_domain"): row
        for row in collect_rows(heavy_hitters_df)
    }
    assert {
        shop for shop, count in exact_counts.items() if count >= 0.005 * totals[shop[0]]
    } <= set(rows)
    for shop, row in rows.items():
        assert (
            row["total"] == totals[shop[0]]
            and exact_counts[shop] >= 0.004 * row["total"]
        )
        assert abs(row["offer_estimate"] - exact_counts[shop]) <= 0.001 * row["total"]


def test_finds_all_heavy_hitters_and_excludes_infrequent_shops(spark, tables):
    shops = [
        get_fields(offer, "marketplace", "shop_domain") for offer in tables["offers"]
    ]
    exact_counts = Counter(shop for shop in shops if shop[1] is not None)
    assert_heavy_shops(estimates.approx_heavy_shops(spark, tables.dir), exact_counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    shop_expr = "CASE WHEN id < 1000 THEN 'early' WHEN id % 251 = 0 THEN 'light' ELSE string(id) END"
    ids_df = spark.range(200_000, numPartitions=3)
    offers_df = ids_df.selectExpr("'T' AS marketplace", f"{shop_expr} AS shop_domain")
    heavy_hitters_df = sketches.find_heavy_hitter_shops(offers_df)
    assert collect_sorted_column(heavy_hitters_df, "shop_domain") == ["early"]
    assert abs(heavy_hitters_df.first().offer_estimate - 1000) <= 200


def test_seen_urls_have_no_false_negatives_and_few_false_positives(spark, tables):
    rows = collect_rows(estimates.approx_seen_urls(spark, tables.dir))
    urls = [get_nested(load(row["line"]), "url") for row in tables["feed_lines"]]
    expected = Counter(url for url in urls if isinstance(url, str))
    assert sorted(get_fields(row, "url", "line_count") for row in rows) == sorted(
        expected.items()
    )
    known_urls = {product["url"] for product in tables["products"]}
    assert all(row["maybe_seen"] for row in rows if row["url"] in known_urls)
    false_positive_flags = [
        row["maybe_seen"] for row in rows if row["url"] not in known_urls
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_bloom_filter_uses_about_two_bytes_per_key(spark):
    keys_df = spark.range(100_000).selectExpr(
        "'https://t.example/' || id url", "id < 50000 known"
    )
    bloom_df = sketches.build_bloom_filter(keys_df.where("known"), "url")
    assert bloom_df.count() * 64 < 2.5 * 50_000
    positives_df = sketches.probe_bloom_filter(keys_df, "url", bloom_df).where(
        "maybe_seen"
    )
    counts = Counter(collect_sorted_column(positives_df, "known"))
    assert counts[True] == 50_000 and counts[False] < 150
