"""Tests for path enumeration and shortest distances on deep graphs and graphs with exponentially many paths."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfline.operators import category_tree, closure
from shelfline.plans.crawl.categories import t_category_job
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table
from tests.brute_force import pages
from tests.brute_force.common import shortest_distances
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows


def ladder(levels):
    """Build a menu page where both nodes of each level link to both of the next, giving 2**levels paths."""
    children = {
        f"{side}{n}": [f"a{n + 1}", f"b{n + 1}"]
        for n in range(1, levels)
        for side in "ab"
    }
    return build.t_page(
        build.t_menu(["a1", "b1"], children | {f"{s}{levels}": None for s in "ab"})
    )


def test_million_paths_from_one_page_are_enumerated_across_partitions(
    spark, make_tables
):
    data_dir = make_tables(category_pages=[build.capture(1, "T", "u", ladder(20))]).dir
    menus_df = materialize(
        category_tree.traverse_menus(read_table(spark, data_dir, "category_pages"))
    )
    assert len(str(menus_df.first())) < 20_000
    is_expected_leaf = "depth = 20 AND category_slug = if(pos % 2 = 0, 'a20', 'b20')"
    leaves_df = category_tree.extract_category_leaves(menus_df).withColumn(
        "task", spark_partition_id()
    )
    stats_df = leaves_df.where(is_expected_leaf).selectExpr(
        "count(DISTINCT pos)", "max(pos)", "max(task) > 0"
    )
    assert stats_df.first() == (2**20, 2**20 - 1, True)


def test_page_exceeding_path_limit_is_reported(spark, make_tables, workspace):
    menus = [build.capture(levels, "T", "u", ladder(levels)) for levels in (2, 50)]
    leaves_df = t_category_job(
        spark, make_tables(category_pages=menus).dir, workspace.root
    )
    assert collect_sorted_column(leaves_df, "capture_id") == [2] * 4
    issues_df = workspace.report("t_categories").read().select("capture_id", "issue")
    assert issues_df.collect() == [(50, "too_many_paths")]


@pytest.mark.parametrize("large", [False, True])
def test_random_menus_are_traversed_depth_first(spark, make_tables, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng, menus = random.Random(3), []
    for capture_id in range(25):
        # Edges point only to higher-numbered nodes, so the graph is acyclic. Nodes 10 and 11 do not exist.
        children = {
            str(n): (
                [str(rng.randint(n + 1, 11)) for _ in range(rng.randint(0, 4))]
                if rng.random() < 0.6
                else None
            )
            for n in range(10)
        }
        state = build.t_menu(rng.choices("0123", k=3), children)
        state[rng.choice("56789")]["url"] = None
        menus.append(build.capture(capture_id, "T", "u", build.t_page(state)))
    tables = make_tables(category_pages=menus)
    leaves = assert_same_rows(
        t_category_job(spark, tables.dir), pages.t_category_job(tables)
    )
    assert len(leaves) > 50


def test_shortest_distances_match_bfs_on_random_graphs(spark, as_if_large):
    rng, edges, expected = random.Random(5), [], []
    for graph_id in range(6):
        adjacency = {
            n: rng.choices(range(24), k=rng.choice([1, 1, graph_id])) for n in range(24)
        }
        edges += [
            (graph_id, source, target)
            for source, targets in adjacency.items()
            for target in targets
        ]
        expected += [
            dict(graph=graph_id, source=source, target=target, distance=distance)
            for source in adjacency
            for target, distance in shortest_distances([source], adjacency).items()
            if distance
        ]
    edges = spark.createDataFrame(edges, "graph int, source int, target int")
    assert assert_same_rows(
        closure.compute_shortest_distances(edges, ["graph"]), expected
    )


def test_chain_converges_in_logarithmic_iterations_without_duplicate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_join = closure.join_in_tiles

    def spy_join(*args):
        pairs_df = materialize(original_join(*args))
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(closure, "join_in_tiles", spy_join)
    chain_df = spark.range(299).selectExpr(
        "0 AS graph", "id AS source", "id + 1 AS target"
    )
    pairs = collect_rows(closure.compute_shortest_distances(chain_df, ["graph"]))
    assert all(pair["distance"] == pair["target"] - pair["source"] for pair in pairs)
    assert (
        len(pairs) == 300 * 299 // 2 == 299 + sum(pair_counts) and len(pair_counts) == 9
    )
