"""Extract and traverse T's category graph from the state embedded in each menu page.

Each page contains its entire graph, so edges and per-node values are computed within a single row.
Paths can far outnumber nodes, so they are always represented as separate rows.

Leaves are found by expanding a frontier one level per join. Path counts are precomputed for every
node, so each frontier row can derive its depth-first position independently. This allows the paths
of a single page to be distributed across the cluster.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    expr,
    flatten,
    inline,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.functions.site_urls import extract_t_category_slug
from shelfline.functions.status import is_ok
from shelfline.marketplaces import T
from shelfline.operators.closure import compute_shortest_distances
from shelfline.operators.dedupe import deduplicate_captures
from shelfline.operators.issues import (
    CAPTURE_COLUMNS,
    Issue,
    failed_request,
    list_issues,
)
from shelfline.operators.joins import Lookup
from shelfline.operators.page_state import (
    count_dangling_links,
    get_entry_at,
    build_entry_schema,
    find_first_entry,
    build_key_index,
    get_linked_keys,
    parse_page_state,
    find_entry_position,
    with_page_state,
)
from shelfline.session import run_together, task_count
from shelfline.sources.scratch import materialize
from shelfline.tuning import ROWS_PER_KEY

# A traversal that exceeds this depth is treated as a cycle.
MAX_DEPTH = 50
# A leaf's position within its page must fit in a 32-bit integer.
MAX_LEAVES = 1 << 31
_ROOT_LIST_KEY = "$ROOT_QUERY.categoryAllList"
_VIRTUAL_ROOT = -1

# Deduplicate each level so that its size stays bounded even with a branching cycle.
_REACHABLE_NODES_SQL = """
aggregate(
    sequence(1, {limit}),
    struct(array_distinct(roots) AS level, slice(roots, 1, 0) AS nodes, 0 AS height),
    (walk, depth) -> if(size(walk.level) > 0, struct(
        array_distinct(flatten(array_compact(transform(walk.level, n -> children[n])))) AS level,
        array_union(walk.nodes, walk.level) AS nodes,
        depth AS height
    ), walk)
)"""

# Count the paths from each node to a leaf with a slug. Counts are capped at MAX_LEAVES + 1.
_PATH_COUNTS_SQL = f"""
aggregate(
    sequence(1, reached.height),
    array_repeat(0L, size(children)),
    (below, _) -> transform(children, (own, node) -> if(
        own IS NULL,
        bigint(slugs[node] IS NOT NULL),
        least(aggregate(own, 0L, (total, n) -> total + below[n]), {MAX_LEAVES + 1})
    ))
)"""

# Adjacency lists for each reachable node and the virtual root, limited to edges that lead to a leaf.
_TRAVERSAL_STEPS_SQL = f"""
transform(array_append(reached.nodes, {_VIRTUAL_ROOT}), node -> struct(node, filter(
    transform(if(node < 0, roots, children[node]), n -> struct(
        n AS child, paths[n] AS paths, if(children[n] IS NULL, slugs[n], NULL) AS slug
    )),
    step -> step.paths > 0
) AS steps))"""


def traverse_menus(category_pages: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return one row per T capture with the distinct ``leaf_slugs`` reachable from its roots,
    traversal diagnostics, and the graph required by :func:`extract_category_leaves`.

    A leaf is a node without a ``child`` list. Pages deeper than ``max_depth`` are flagged ``cyclic``,
    and pages with more than ``MAX_LEAVES`` paths are flagged ``oversized``. Neither yields leaves.
    """
    pages = category_pages.where(T.owns_row())
    for columns in _graph_columns():
        pages = with_columns_no_pushdown(pages, **columns)
    pages = with_columns_no_pushdown(
        pages, reached=expr(_REACHABLE_NODES_SQL.format(limit=max_depth + 1))
    )
    has_valid_depth = col("reached.height").between(1, max_depth)
    pages = with_columns_no_pushdown(
        pages, paths=when(has_valid_depth, expr(_PATH_COUNTS_SQL))
    )
    pages = with_columns_no_pushdown(
        pages, leaves=expr("aggregate(roots, 0L, (sum, n) -> sum + paths[n])")
    )
    has_leaves = col("leaves").between(1, MAX_LEAVES)
    slugs = expr(
        "transform(reached.nodes, n -> if(children[n] IS NULL, slugs[n], NULL))"
    )
    graph = expr(f"struct(reached.height, leaves, {_TRAVERSAL_STEPS_SQL} AS nodes)")
    linked_keys = expr("flatten(array_compact(array_append(child_keys, root_keys)))")
    resolved_positions = expr("flatten(array_compact(array_append(children, roots)))")
    menus = pages.select(
        *CAPTURE_COLUMNS,
        expr("roots IS NOT NULL AS readable"),
        expr(f"reached.height > {max_depth} AS cyclic"),
        expr(f"leaves > {MAX_LEAVES} AS oversized"),
        count_dangling_links(linked_keys, resolved_positions).alias("dangling_links"),
        when(has_leaves, array_distinct(array_compact(slugs))).alias("leaf_slugs"),
        when(has_leaves, graph).alias("graph"),
    )
    return deduplicate_captures(menus)


def extract_category_leaves(menus: DataFrame) -> DataFrame:
    """Return one row per root-to-leaf path in the materialized output of :func:`traverse_menus`.

    A leaf with multiple paths appears multiple times. ``pos`` is its position in the page's
    depth-first order, and ``depth`` is 1 for a root.
    """
    spark = menus.sparkSession
    skew_threshold = ROWS_PER_KEY.of(menus.sparkSession)
    # A tree has exactly one path per leaf, so the surplus is 0 and no node is visited twice.
    pages = menus.where("graph IS NOT NULL").selectExpr(
        "capture_id", "run_ts", "graph.*", "graph.leaves - size(leaf_slugs) AS surplus"
    )
    page_metadata, max_surplus_by_height, edge_lookup = run_together(
        spark,
        lambda: materialize(pages.drop("nodes")),
        lambda: dict(pages.groupBy("height").agg(F.max("surplus")).collect()),
        lambda: Lookup(_extract_edges(pages), ["capture_id", "node"], "most_visits"),
    )

    def build_initial_frontier(height: int) -> DataFrame:
        initial_exprs = "0L AS pos", "0 AS depth", "string(NULL) AS category_slug"
        matching_pages = page_metadata.where(col("height") == height)
        return matching_pages.selectExpr(
            "capture_id", "run_ts", f"{_VIRTUAL_ROOT}L AS node", *initial_exprs
        )

    frontier = build_initial_frontier(0).limit(0)
    for remaining_levels in range(max(max_surplus_by_height, default=0), 0, -1):
        if remaining_levels in max_surplus_by_height:
            # Add each page as late as possible, so one deep page adds no joins for the others.
            frontier = frontier.union(build_initial_frontier(remaining_levels))
        if (
            max(max_surplus_by_height.values()) > skew_threshold
            and edge_lookup.is_small
        ):
            frontier = frontier.repartition(task_count(spark), "capture_id", "pos")
        # A completed path gets a unique sentinel node with no edges, so later joins leave it unchanged.
        frontier = edge_lookup.join(frontier, "left").selectExpr(
            "capture_id",
            "run_ts",
            f"if(slug IS NULL, ifnull(child, node), {_VIRTUAL_ROOT - 1} - pos - skipped) AS node",
            "pos + ifnull(skipped, 0) AS pos",
            "depth + int(child IS NOT NULL) AS depth",
            "ifnull(category_slug, slug) AS category_slug",
        )
    return frontier.selectExpr(
        "capture_id", "int(pos) AS pos", "run_ts", "category_slug", "depth"
    )


def find_menu_issues(menus: DataFrame) -> DataFrame:
    """Report traversal failures and dangling links in the output of :func:`traverse_menus`."""
    return list_issues(
        menus,
        failed_request(),
        Issue("unreadable_page", is_ok() & ~col("readable")),
        Issue("category_cycle", col("cyclic")),
        Issue("too_many_paths", col("oversized")),
        Issue("dangling_link", col("dangling_links"), "warning"),
    )


def build_ancestor_pairs(category_pages: DataFrame) -> DataFrame:
    """Return each run's ``ancestor`` and ``descendant`` slug pairs with their shortest distance.

    Paths never span pages, and pages with identical edges are traversed once per run. Cycles and
    multiple parents are supported, and there is no depth limit.
    """
    state = col("state")

    def build_outgoing_edges(entry: Column) -> Column:
        def build_edge(key: Column) -> Column:
            endpoints = {
                "source": entry,
                "target": get_entry_at(state, find_entry_position(col("index"), key)),
            }
            return struct(
                *[
                    extract_t_category_slug(node["url"]).alias(name)
                    for name, node in endpoints.items()
                ]
            )

        return transform(get_linked_keys(entry, "child"), build_edge)

    edges = flatten(array_compact(transform(map_values(state), build_outgoing_edges)))
    edges = F.filter(edges, lambda edge: edge["source"] != edge["target"])
    graphs = (
        with_columns_no_pushdown(
            with_page_state(category_pages, build_entry_schema("child")),
            index=build_key_index(state),
        )
        .groupBy("run_ts", sort_array(edges).alias("links"))
        .agg(F.min("capture_id").alias("page"))
    )
    return (
        compute_shortest_distances(
            graphs.select("run_ts", "page", inline("links")), ["run_ts", "page"]
        )
        .groupBy(
            "run_ts", col("source").alias("ancestor"), col("target").alias("descendant")
        )
        .agg(F.min("distance").alias("distance"))
    )


def _extract_edges(pages: DataFrame) -> DataFrame:
    """Return each edge with its preceding siblings' path count (``skipped``) and a visit count bound."""
    sibling_window = Window.partitionBy("capture_id", "node").orderBy("place")
    return (
        pages.selectExpr("capture_id", "surplus", "inline(nodes)")
        .selectExpr(
            "capture_id",
            "surplus",
            "bigint(node)",
            "posexplode(steps) AS (place, step)",
        )
        .withColumn(
            "skipped", F.sum("step.paths").over(sibling_window) - col("step.paths")
        )
        .withColumn("most_visits", expr("surplus div step.paths + int(place = 0)"))
        .select(
            "capture_id", "node", "step.child", "step.slug", "skipped", "most_visits"
        )
    )


@cache
def _graph_columns() -> tuple[dict[str, Column], ...]:
    """Return the ordered projections that parse a body into indexed ``roots``, ``children`` and ``slugs``."""
    state, index = col("state"), col("index")
    entries = map_values(state)
    root_list = find_first_entry(state, index, lambda key: key.contains(_ROOT_LIST_KEY))

    def resolve_node_positions(keys: Column) -> Column:
        return array_compact(
            transform(keys, lambda key: find_entry_position(index, key))
        )

    return (
        {
            "state": when(
                is_ok(),
                parse_page_state("body", build_entry_schema("categories", "child")),
            )
        },
        {"index": build_key_index(state)},
        {
            "root_keys": get_linked_keys(root_list, "categories"),
            "child_keys": transform(
                entries, lambda entry: get_linked_keys(entry, "child")
            ),
        },
        {
            "roots": resolve_node_positions(col("root_keys")),
            "children": transform("child_keys", resolve_node_positions),
            "slugs": transform(
                entries, lambda entry: extract_t_category_slug(entry["url"])
            ),
        },
    )
