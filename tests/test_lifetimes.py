"""Tests for crawl recall and product survival against hand-calculated values."""

import pytest

from shelfline.plans.analytics.lifetimes import crawl_recall, product_survival
from tests.support import builders as build


def make_products_for_runs(**runs_by_url):
    observations = [
        (url, int(run)) for url, runs in runs_by_url.items() for run in runs
    ]
    fields = {"category_breadcrumb": "cups", "categories": ["Home"]}
    return [
        build.product(n, url, run, **fields)
        for n, (url, run) in enumerate(observations)
    ]


def test_recall_is_estimated_from_products_seen_before_and_after_run(
    spark, make_tables
):
    products = make_products_for_runs(a="0123", b="023", c="03", d="11")
    # A null breadcrumb in a later run must not remove the product from its category.
    products[3] |= {"category_breadcrumb": None}
    result = crawl_recall(spark, make_tables(products=products).dir).orderBy("run_ts")
    assert [row[3:] for row in result.collect()] == [
        (3, 0, 0, None, None),
        (2, 3, 2, pytest.approx(1 / 3), pytest.approx(6)),
        (2, 3, 1, pytest.approx(2 / 3), pytest.approx(3)),
        (3, 0, 0, None, None),
    ]


def test_survival_treats_still_listed_products_as_right_censored(spark, make_tables):
    products = make_products_for_runs(
        old="04", brief="1", skipping="13", lasting="124", young="34", newest="4"
    )
    result = product_survival(spark, make_tables(products=products).dir).orderBy("age")
    curve = [row[2:] for row in result.collect()]
    assert curve == [(0, 4, 1, 0.75), (1, 2, 0, 0.75), (2, 2, 1, 0.375)]
