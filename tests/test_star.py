"""Tests for the star schema: unique dimension versions, stable surrogate keys and no data loss."""

import pytest

from shelfline.operators import star
from shelfline.plans.warehouse.star import warehouse_star_job
from tests.brute_force import warehouse as brute_force
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows
from tests.support.faults import stopping


def test_surrogate_keys_are_stable_across_incremental_loads_reruns_and_crashes(
    spark, awkward, make_tables, workspace
):
    rows = sorted(awkward["products"], key=lambda row: row["row_id"])
    warehouse_star_job(
        spark, make_tables(products=rows[: len(rows) // 2]).dir, workspace.root
    )
    with stopping(star, "as_facts"):
        warehouse_star_job(spark, awkward.dir, workspace.root)
    for _ in range(2):
        result = warehouse_star_job(spark, awkward.dir, workspace.root)
    facts = assert_same_rows(result, brute_force.warehouse_star_job(awkward))
    for dimension in ("shop", "category", "listing"):
        stored_ids = collect_sorted_column(
            workspace.table(f"{dimension}_versions").read(), f"{dimension}_id"
        )
        assert stored_ids == sorted({fact[f"{dimension}_id"] for fact in facts})
    types = dict(workspace.table("product_facts").read().dtypes).values()
    assert set(types) == {"bigint", "double", "timestamp"} and len(types) == 12


def test_null_empty_and_reordered_values_are_different_versions(spark, make_tables):
    category_lists = [
        None,
        [],
        [None],
        [""],
        ["a", "b"],
        ["b", "a"],
        ["a,b"],
        None,
        ["a", "b"],
    ]
    rows = [
        build.product(n, None, categories=categories)
        for n, categories in enumerate(category_lists)
    ]
    rows[1] |= {"shop_name": ""}
    rows[2] |= {"shop_domain": ""}
    facts = collect_rows(
        warehouse_star_job(spark, make_tables(products=rows).dir).orderBy("row_id")
    )
    assert [fact["category_id"] for fact in facts] == [0, 1, 2, 3, 4, 5, 6, 0, 4]
    assert [fact["shop_id"] for fact in facts] == [0, 1, 2, *[0] * 6]
    assert [fact["categories"] for fact in facts] == category_lists


def test_duplicate_or_missing_dimension_version_fails_job(
    spark, make_tables, workspace
):
    data_dir = make_tables(products=[build.product(1, "u")]).dir
    warehouse_star_job(spark, data_dir, workspace.root)
    shops = workspace.table("shop_versions")
    listings = workspace.table("listing_versions")
    shops.append(shops.read())
    listings.replace(listings.read().limit(0))
    with pytest.raises(ValueError, match="exactly one version"):
        warehouse_star_job(spark, data_dir, workspace.root)
    violations_df = workspace.report("star_check").read().where("broken_facts = 1")
    assert collect_sorted_column(violations_df, "dimension") == ["listing", "shop"]
