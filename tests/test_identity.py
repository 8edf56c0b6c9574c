"""Tests for entity resolution: listings of the same product share one stable ID."""

import re
from collections import Counter
from math import comb

from shelfline.plans.analytics.matching import product_identity
from tests.brute_force.common import group_by
from tests.support import builders as build
from tests.support.compare import collect_rows


def listing(row_id, url, name, price=100, colour=None, run=1, **fields):
    options = [{"key": "Colour", "value": colour}] if colour else []
    return build.product(
        row_id, url, run, name=name, price=price, options=options, **fields
    )


def groups(result_df, column):
    clusters = group_by(collect_rows(result_df), column).values()
    return sorted(
        "".join(sorted(row["url"] for row in cluster)) for cluster in clusters
    )


def test_matching_uses_name_price_image_and_option_signals(spark, make_tables):
    listing_specs = [
        (
            "a",
            "Acme steel cup X100 - Red",
            {"colour": "Red", "image_urls": ["blank.jpg"]},
        ),
        (
            "b",
            "[PROMO] ACME STEEL CUP X100",
            {"colour": " red", "marketplace": "B", "price": 190},
        ),
        ("c", "Acme cup X100 original", {"colour": "Blue"}),
        ("d", "Acme steel cup X200", {}),
        ("e", "Acme steel cup X100", {"price": 5_000}),
        (
            "f",
            "Large wool picnic blanket",
            {"image_urls": ["blanket.jpg", "blank.jpg"]},
        ),
        (
            "g",
            "Soft wool picnic blanket deluxe",
            {"image_urls": ["blanket.jpg"], "price": None},
        ),
        ("h", "Wool picnic blanket for dogs", {}),
        ("i", "Garden hose", {"image_urls": ["blank.jpg"]}),
        ("j", None, {"image_urls": ["blank.jpg"]}),
        ("k", None, {}),
    ]
    products = [
        listing(n, url, name, **fields)
        for n, (url, name, fields) in enumerate(listing_specs)
    ]
    result_df = product_identity(spark, make_tables(products=products).dir)
    assert groups(result_df, "goods_id") == ["abc", "d", "e", "fg", "h", "i", "j", "k"]
    assert groups(result_df, "variant_id") == [
        "ab",
        "c",
        "d",
        "e",
        "fg",
        "h",
        "i",
        "j",
        "k",
    ]


def test_clusters_match_ground_truth_labels(spark, make_tables):
    """Each listing is prefixed with its ground-truth label. All listings share one placeholder image."""
    labelled_names = [
        "a Acme steel cup X100",
        "a Acme steel cup X100 500ml",
        "a Acme steel cup X100 SKU77",
        "b Acme steel cup X200 500ml",
        # This listing could match either "a" or "b", so it must not merge the two clusters.
        "c Acme steel cup",
        "d Large wool picnic blanket",
        "d Soft wool picnic blanket deluxe",
        "e Bolt cordless drill D18 18v",
        "e Bolt cordless drill",
        "f Garden hose 20m",
        "g Desk lamp",
        "h Tea towel 2pcs",
        "i Rubber duck 2pcs",
        "j Wall clock",
    ]
    rows = [
        listing(n, entry, entry[2:], image_urls=["blank.jpg"])
        for n, entry in enumerate(labelled_names)
    ]
    clusters = group_by(
        collect_rows(product_identity(spark, make_tables(products=rows).dir)),
        "goods_id",
    )
    labels = sorted(
        "".join(row["url"][0] for row in cluster) for cluster in clusters.values()
    )
    assert labels == ["aaa", "b", "c", "dd", "ee", *"fghij"]


def test_number_with_letter_suffix_splits_only_conflicting_listings(spark, make_tables):
    format_cpu_name = "Acme Turbo {} desktop processor boxed with cooler".format
    names = dict(
        a=format_cpu_name("5600X"),
        b=format_cpu_name("5800X"),
        c=format_cpu_name("5700G"),
        d=format_cpu_name("5600x") + " new",
    )
    names |= dict(e="Acme steel kettle K7", f="Acme steel kettle K7 2l 1500w")
    names |= dict(g="Acme fine sugar 500g", h="Acme fine flour 500g")
    products = [listing(n, url, name) for n, (url, name) in enumerate(names.items())]
    result_df = product_identity(spark, make_tables(products=products).dir)
    assert groups(result_df, "goods_id") == ["ad", "b", "c", "ef", "g", "h"]


def test_id_retired_by_merge_maps_to_successor(spark, make_tables, workspace):
    products = [
        listing(n, str(n), "Cup X100", price) for n, price in enumerate((100, 400, 200))
    ]

    def resolve_goods_ids(rows):
        result_df = product_identity(
            spark, make_tables(products=rows).dir, workspace.root
        )
        return [row["goods_id"] for row in collect_rows(result_df.orderBy("url"))]

    low_price_id, high_price_id = resolve_goods_ids(products[:2])
    assert resolve_goods_ids(products) == [low_price_id] * 3
    successor_rows = collect_rows(workspace.table("goods_successors").read())
    assert successor_rows == [
        {"retired_id": high_price_id, "founder_url": "1", "goods_id": low_price_id}
    ]


def test_id_is_stable_after_late_arriving_listing(spark, make_tables, out_dir):
    products = [listing(1, "m", "Acme steel cup X100")]
    (initial_row,) = collect_rows(
        product_identity(spark, make_tables(products=products).dir, out_dir)
    )
    products.append(listing(2, "a", "Acme steel cup X100", run=0))
    updated_rows = collect_rows(
        product_identity(spark, make_tables(products=products).dir, out_dir)
    )
    assert [(row["goods_id"], row["listings"]) for row in updated_rows] == [
        (initial_row["goods_id"], 2)
    ] * 2


def test_sample_clusters_match_model_codes_with_high_precision_and_recall(
    spark, sample
):
    names = {
        row["url"]: row["name"]
        for row in sample["products"]
        if row["url"] and row["name"]
    }
    model_codes = {
        url: re.search(r"[a-z]{2}\d+", name.lower())[0] for url, name in names.items()
    }
    goods_ids = {
        row["url"]: row["goods_id"]
        for row in collect_rows(product_identity(spark, sample.dir))
    }

    def count_pairs(labels):
        return sum(comb(size, 2) for size in Counter(labels).values())

    true_positives = count_pairs(
        (goods_ids[url], model_codes[url]) for url in model_codes
    )
    assert true_positives / count_pairs(goods_ids[url] for url in model_codes) >= 0.99
    assert true_positives / count_pairs(model_codes.values()) >= 0.95


def test_every_url_in_edge_case_data_gets_one_id(spark, awkward):
    rows = collect_rows(product_identity(spark, awkward.dir))
    urls = {row["url"] for row in awkward["products"]} - {None}
    assert sorted(row["url"] for row in rows) == sorted(urls)
    for cluster in group_by(rows, "goods_id").values():
        assert {row["listings"] for row in cluster} == {len(cluster)}
        assert cluster[0]["founder_url"] in {row["url"] for row in cluster}
