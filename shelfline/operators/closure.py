"""Compute all-pairs shortest distances for multiple directed graphs using path doubling.

Once all pairs up to distance d are known, the *frontier* is the set of pairs at exactly d. Any longer
shortest path of up to 2d edges is a frontier pair followed by a known pair, so each join doubles the
distance covered. A chain of 1,000 nodes takes ten iterations and generates each pair once (based on
Ioannidis, "On the Computation of the Transitive Closure of Relational Operators", 1986).

All state is stored as rows, so even a single deep or wide graph is distributed across the cluster.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfline.operators.joins import Lookup, join_in_tiles
from shelfline.sources.scratch import materialize_with_metrics
from shelfline.tuning import ROWS_PER_KEY


def compute_shortest_distances(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable node (``target``).

    ``links`` contains ``source``, ``target`` and the ``graph`` columns that identify each graph.
    All must be non-null. Self-loops, cycles and duplicate edges are supported.
    """
    graph, pair_keys = list(graph), [*graph, "source", "target"]
    direct_pairs = (
        links.where("source != target")
        .selectExpr(*pair_keys, "1 AS distance")
        .distinct()
    )
    metrics = F.max("distance"), count("*")
    delta, (max_distance, pair_count) = materialize_with_metrics(direct_pairs, *metrics)
    deltas, search_depth = [delta], 1
    while max_distance == search_depth:
        frontier = delta.where(col("distance") == search_depth)
        closure = reduce(DataFrame.union, deltas)
        if pair_count > ROWS_PER_KEY.of(links.sparkSession):
            # Graphs with an empty frontier have converged and need not be shuffled again.
            active_graphs = Lookup(frontier.select(*graph).distinct(), graph)
            closure = (
                active_graphs.join(closure, "left_semi")
                if active_graphs.is_small
                else closure
            )
        prefixes = frontier.selectExpr(*graph, "source", "target AS via")
        suffixes = closure.withColumnRenamed("source", "via")
        paths = join_in_tiles(prefixes, suffixes, [*graph, "via"]).where(
            "source != target"
        )
        candidates = paths.selectExpr(
            *pair_keys, f"distance + {search_depth} AS distance"
        )
        shortest = (
            candidates.unionByName(closure)
            .groupBy(*pair_keys)
            .agg(F.min("distance").alias("distance"))
        )
        new_pairs = shortest.where(col("distance") > search_depth)
        delta, (max_distance, added_count) = materialize_with_metrics(
            new_pairs, *metrics
        )
        deltas = [*deltas, delta]
        pair_count = pair_count + added_count
        search_depth = 2 * search_depth
    return reduce(DataFrame.union, deltas)
