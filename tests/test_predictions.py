"""Tests that models are evaluated on held-out rows without data leakage."""

import math
from statistics import mean, median

import pytest

from shelfline.plans.analytics import predictions
from tests.brute_force.common import firsts, get_fields
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows


def split_first_seen_rows(tables):
    """Return the first row per URL, split into the earliest run and all later runs."""
    rows = sorted(
        tables["products"], key=lambda row: get_fields(row, "run_ts", "row_id")
    )
    first_seen = [row for row in firsts(rows, "url") if row["url"] is not None]
    earliest_rows = [row for row in first_seen if row["run_ts"] == rows[0]["run_ts"]]
    return earliest_rows, first_seen[len(earliest_rows) :]


def read_reported_accuracy(workspace, name):
    report = collect_rows(workspace.report(name).read())
    return sum(row["accuracy"] * row["judged"] for row in report) / sum(
        r["judged"] for r in report
    )


def test_predicts_top_category_for_new_products(spark, sample, workspace):
    result = predictions.learn_top_category(spark, sample.dir, workspace.root)
    _, holdout_rows = split_first_seen_rows(sample)
    labelled = [
        row for row in holdout_rows if row["name"] is not None and row["categories"]
    ]
    expected = [row | {"actual": row["categories"][0]} for row in labelled]
    assert_same_rows(result.select("url", "marketplace", "actual"), expected)
    rows = collect_rows(result)
    accuracy = mean(row["predicted"] == row["actual"] for row in rows)
    assert accuracy >= 0.85
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    assert read_reported_accuracy(workspace, "top_category") == pytest.approx(accuracy)


def test_holdout_categories_do_not_leak_into_training(spark, make_tables):
    products = [
        build.product(1, "known", name="Red cup", categories=["Home"]),
        build.product(2, "upper", 1, name="GROSSE CUP", categories=["Toys"]),
        build.product(3, "lower", 2, name="große cup", categories=["Toys"]),
        build.product(4, "wordless", 1, name="?", categories=["Toys"]),
        build.product(5, "elsewhere", 1, "B", name="Red cup", categories=["Toys"]),
    ]
    rows = collect_rows(
        predictions.learn_top_category(spark, make_tables(products=products).dir)
    )
    by_url = {row["url"]: get_fields(row, "predicted", "confidence") for row in rows}
    assert by_url["upper"] == by_url["lower"] > by_url["wordless"]
    assert by_url["upper"][0] == by_url["wordless"][0] == "Home"
    assert by_url["elsewhere"] == (None, None)


def test_predicts_brand_for_new_marketplace_b_products(spark, sample, workspace):
    result = predictions.learn_missing_brand(spark, sample.dir, workspace.root)
    earliest_rows, holdout_rows = split_first_seen_rows(sample)
    expected = [
        row for row in earliest_rows if row["marketplace"] == "T"
    ] + holdout_rows
    assert collect_sorted_column(result, "url") == sorted(
        r["url"] for r in expected if r["name"] is not None
    )
    eval_rows = collect_rows(result.where("marketplace = 'B'"))
    accuracy = mean(row["predicted"] == row["actual"] for row in eval_rows)
    assert accuracy >= 0.6
    assert read_reported_accuracy(workspace, "brand") == pytest.approx(accuracy)


def test_brand_model_trains_only_on_earliest_run(spark, make_tables):
    products = [
        build.product(1, "a", 0, "B", name="Acme red cup", brand=" ACME "),
        build.product(2, "b", 0, "B", name="Red cup", brand=None),
        build.product(3, "c", 0, "T", name="acme RED CUP", brand="Bolt"),
        build.product(4, "d", 1, "B", name="Bolt red pot", brand="Bolt"),
    ]
    result = predictions.learn_missing_brand(spark, make_tables(products=products).dir)
    expected = [
        {"url": "c", "marketplace": "T", "actual": None, "predicted": "acme"},
        {"url": "d", "marketplace": "B", "actual": "bolt", "predicted": "no brand"},
    ]
    assert_same_rows(result, expected)


def test_fair_price_model_beats_median_baseline(spark, sample, workspace):
    result = predictions.learn_fair_price(spark, sample.dir, workspace.root)
    train_rows, holdout_rows = (
        [r for r in rows if (r["price"] or 0) > 0]
        for rows in split_first_seen_rows(sample)
    )
    assert_same_rows(result.select("url", "price"), holdout_rows)
    median_price = median(row["price"] for row in train_rows)
    baseline_error = median(
        abs(math.log(median_price / row["price"])) for row in holdout_rows
    )
    error = median(
        abs(math.log(row["predicted_price"] / row["price"]))
        for row in collect_rows(result)
    )
    assert error <= 0.5 * baseline_error
    report = workspace.report("fair_price").read().first()
    assert report.median_error == pytest.approx(error, abs=0.05)
    assert report.baseline_error == pytest.approx(baseline_error, abs=0.05)


@pytest.mark.parametrize(
    ("known_price", "predicted"), [(500, pytest.approx(500)), (0, None)]
)
def test_holdout_prices_do_not_leak_into_training(
    spark, make_tables, known_price, predicted
):
    products = [
        build.product(1, "a", price=known_price),
        build.product(2, "b", 1, price=9_000),
    ]
    result = predictions.learn_fair_price(spark, make_tables(products=products).dir)
    assert collect_sorted_column(result, "predicted_price") == [predicted]


def test_stockout_risk_ranks_holdout_run_without_leakage(
    spark, sample, make_tables, workspace
):
    result = predictions.learn_stockout_risk(spark, sample.dir, workspace.root)
    products = sorted(sample["products"], key=lambda row: row["row_id"])
    *_, scored_run, latest_run = sorted({row["run_ts"] for row in products})
    observations = [
        r
        for r in firsts(products, "url", "run_ts")
        if None not in get_fields(r, "url", "stock")
    ]
    outcomes = {
        row["url"]: row["stock"] <= 0
        for row in observations
        if row["run_ts"] == latest_run
    }
    in_stock = [
        row for row in observations if row["run_ts"] == scored_run and row["stock"] > 0
    ]
    expected = [row | {"sold_out": outcomes.get(row["url"])} for row in in_stock]
    assert_same_rows(result.drop("risk"), expected)

    rows = collect_rows(result)
    positive_scores = [row["risk"] for row in rows if row["sold_out"]]
    negative_scores = [row["risk"] for row in rows if row["sold_out"] is False]
    auc = mean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
    assert auc >= 0.8 and all(0 <= row["risk"] <= 1 for row in rows)
    report = workspace.report("stockout_risk").read().first()
    assert report.area_under_roc == pytest.approx(auc)

    altered = [
        row | {"stock": 0} if row["run_ts"] == latest_run else row for row in products
    ]
    rerun_rows = collect_rows(
        predictions.learn_stockout_risk(spark, make_tables(products=altered).dir)
    )
    risks = {row["url"]: row["risk"] for row in rows}
    assert {row["url"]: row["risk"] for row in rerun_rows} == pytest.approx(
        risks, abs=1e-9
    )


@pytest.mark.parametrize(("runs", "scores"), [(2, 0), (3, 1)])
def test_stockout_risk_needs_three_runs(spark, make_tables, runs, scores):
    products = [build.product(run, "u", run, stock=5) for run in range(runs)]
    result = predictions.learn_stockout_risk(spark, make_tables(products=products).dir)
    risks = collect_sorted_column(result, "risk")
    assert len(risks) == scores and all(0 < risk < 0.5 for risk in risks)


@pytest.mark.parametrize(
    ("job", "predicted"),
    [
        (
            predictions.learn_top_category,
            "marketplace = 'X' OR confidence BETWEEN 0 AND 1",
        ),
        (
            predictions.learn_missing_brand,
            "predicted RLIKE '^(acme|bolt|ölé|zed|no brand)$'",
        ),
        (
            predictions.learn_fair_price,
            "predicted_price > 0 AND predicted_price < 1e300",
        ),
        (predictions.learn_stockout_risk, "risk BETWEEN 0 AND 1"),
    ],
)
def test_edge_case_products_each_get_one_valid_prediction(
    spark, awkward, job, predicted
):
    result = job(spark, awkward.dir)
    assert (
        0 < result.count() == result.where(predicted).select("url").distinct().count()
    )
