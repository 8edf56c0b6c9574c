"""Test the generic operators against naive implementations on random, skewed input."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, spark_partition_id

from shelfline.operators.components import with_connected_components
from shelfline.operators.dedupe import first_per_key
from shelfline.operators.joins import Lookup, join_in_tiles, generate_pairs_per_key
from shelfline.operators.listings import build_initial_requests
from shelfline.operators.ordering import number_rows, running_total
from shelfline.operators.price_ranges import bisect_ranges_to_cap
from shelfline.operators.records import conform_to_product_schema
from shelfline.operators.similarity import (
    SET_COLUMNS,
    find_similar_pairs,
    build_word_sets,
)
from tests.brute_force.common import shortest_distances
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def frame(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns))


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def bisect_range(values, lo, hi, cap, depth=0):
    in_range = [value for value in values if lo <= value <= hi]
    if len(in_range) <= cap or lo == hi:
        yield {
            "lo": lo,
            "hi": hi,
            "n": len(in_range),
            "depth": depth,
            "overflow": len(in_range) > cap,
        }
    else:
        yield from bisect_range(in_range, lo, (lo + hi) // 2, cap, depth + 1)
        yield from bisect_range(in_range, (lo + hi) // 2 + 1, hi, cap, depth + 1)


@pytest.mark.parametrize(
    ("lo", "hi"),
    [(5, 5), (0, 2), (-40, 36), (-1000, 1048), (7, 2**53 + 9), (0, 2**63 - 1)],
)
def test_bisection_matches_recursive_reference(frame, lo, hi):
    rng = random.Random(hi)
    values = {
        "every": list(range(lo - 1, min(hi, lo + 3000) + 2)),
        "hot": [lo] * 4 + [hi] * 50 + [rng.randint(lo, hi) for _ in range(100)],
        "few": [hi],
    }
    df = frame(
        key=[k for k, vs in values.items() for _ in vs], value=sum(values.values(), [])
    )
    expected = [
        leaf | {"key": k}
        for k, vs in values.items()
        for leaf in bisect_range(vs, lo, hi, 3)
    ]
    assert_same_rows(bisect_ranges_to_cap(df, ["key"], "value", lo, hi, 3), expected)


@pytest.mark.parametrize(("lo", "hi"), [(1, 0), (-1, 2**63 - 1)])
def test_bisection_rejects_inverted_or_overflowing_range(frame, lo, hi):
    with pytest.raises(ValueError):
        bisect_ranges_to_cap(frame(key=["a"], value=[1]), ["key"], "value", lo, hi, 3)


def test_initial_ranges_share_bound_unless_disjoint(frame):
    for disjoint, start in ((False, 100), (True, 101)):
        requests_df = build_initial_requests(
            frame(category=["a"]), 100, disjoint
        ).select("lo", "hi")
        assert_same_rows(requests_df, [{"lo": 0, "hi": 100}, {"lo": start, "hi": None}])


def test_first_per_key_preserves_entire_row(frame):
    df = frame(
        key=["a", "a", None, None], order=[2, 1, 4, 3], value=["late", None, "x", "y"]
    )
    expected = [
        dict(key="a", order=1, value=None, n=2),
        dict(key=None, order=3, value="y", n=2),
    ]
    assert_same_rows(first_per_key(df, ["key"], ["order"], n=count("*")), expected)


def test_conform_to_product_schema_rejects_type_mismatch(frame):
    with pytest.raises(TypeError, match="price"):
        conform_to_product_schema(frame(url=["u"], price=["12"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(frame, as_if_large, how):
    df = frame(key=["hot"] * 200 + ["cold", "unknown", None], n=list(range(203)))
    lookup_df = frame(key=["hot", "cold", "unused"], load=[200, 1, 0])
    expected = collect_rows(df.join(lookup_df, "key", how))
    assert_same_rows(Lookup(lookup_df, ["key"], "load").join(df, how), expected)


def test_lookup_salts_hot_key_when_too_large_to_broadcast(frame, as_if_large):
    df = frame(key=["hot"] * 1000, n=list(range(1000)))
    joined_df = Lookup(frame(key=["hot"], load=[1000]), ["key"], "load").join(df)
    assert max_partition_size(joined_df) < 400


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(frame, as_if_large):
    left_df = frame(key=["hot"] * 40 + ["cold", "left"], a=list(range(42)))
    right_df = frame(key=["hot"] * 25 + ["cold"] * 2, b=list(range(27)))
    pairs_df = join_in_tiles(left_df, right_df, ["key"])
    assert_same_rows(pairs_df, collect_rows(left_df.join(right_df, "key")))
    assert max_partition_size(pairs_df) < 450


def test_pairs_per_key_are_unique_and_distributed_across_partitions(frame, as_if_large):
    df = frame(key=["hot"] * 40 + ["two", "two", "alone"], member=list(range(43)))
    pairs_df = generate_pairs_per_key(df, ["key"], "member")
    expected = [
        dict(key="hot", lower=a, upper=b) for a, b in combinations(range(40), 2)
    ]
    assert_same_rows(pairs_df, [*expected, dict(key="two", lower=40, upper=41)])
    assert max_partition_size(pairs_df) < 400


def test_lookup_size_estimate_includes_nested_fields(frame, settings):
    settings({"spark.shelfline.join.broadcastBytes": "1000"})
    for length, is_small in ((10, True), (1000, False)):
        lookup_df = frame(
            key=[1, None], nested=[[{"texts": ["x" * length, None]}], None]
        )
        assert Lookup(lookup_df, ["key"]).is_small == is_small


def test_row_numbers_and_running_totals_continue_across_partitions(frame, as_if_large):
    rng = random.Random(1)
    ids = rng.sample(range(-(10**15), 10**15), 600)
    groups = rng.choices(["hot", "hot", "hot", "a", "z"], k=600)
    df = frame(group=groups, id=ids, weight=[n % 7 for n in ids])
    expected_positions, expected_totals = [], []
    for group in set(groups):
        members = sorted(n for n, row_group in zip(ids, groups) if row_group == group)
        sums = list(accumulate(n % 7 for n in members))
        expected_positions += [
            dict(id=n, pos=pos, group_size=len(members))
            for pos, n in enumerate(members)
        ]
        expected_totals += [
            dict(id=n, running_total=s, group_size=sums[-1])
            for n, s in zip(members, sums)
        ]
    assert_same_rows(
        number_rows(df, ["group"], ["id"]).drop("group", "weight"), expected_positions
    )
    assert_same_rows(
        running_total(df, ["group"], "id", "weight").drop("group", "weight"),
        expected_totals,
    )


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(2)
    edges = [*pairwise(range(130)), *pairwise(rng.sample(range(200, 300), 100)), (5, 5)]
    edges += [(499, n) for n in range(300, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(130)]
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    edges_df = frame(a=[a for a, _ in edges], b=[b for _, b in edges])
    components_df = with_connected_components(
        frame(node=list(range(700))), "node", edges_df, "lowest"
    )
    expected = [
        {"node": n, "lowest": min(shortest_distances([n], neighbours))}
        for n in range(700)
    ]
    assert_same_rows(components_df, expected)


def make_word_sets(frame, word_sets):
    rows = [
        (n, len(words), word) for n, words in enumerate(word_sets) for word in words
    ]
    words_df = frame(**dict(zip(("id", "size", "word"), map(list, zip(*rows)))))
    vocabulary_df = words_df.groupBy("word").agg(count("*").alias("frequency"))
    return build_word_sets(words_df, vocabulary_df).checkpoint()


@pytest.mark.parametrize(
    ("threshold", "rare_word_names"),
    [
        ("1/4", 20),
        ("1/2", 0),
        ("3/5", 0),
        ("3/5", 14),
        ("3/5", 38),
        ("3/5", 99),
        ("1", 30),
    ],
)
def test_similarity_join_counts_each_pair_once(
    frame, settings, threshold, rare_word_names
):
    settings({"spark.shelfline.similarity.rareWordNames": str(rare_word_names)})
    rng = random.Random(3)
    sizes = [1, 2, 3, 4, 5, 7, 9, 16, 20, 31, 32, 33, 40, 56]
    word_sets = [
        {f"w{n}" for n in rng.sample(range(size + 2), size)} for size in sizes * 4
    ]
    expected = [
        {"a": i, "b": j, "similarity": len(a & b) / len(a | b), "times": 1}
        for (i, a), (j, b) in product(enumerate(word_sets), repeat=2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    word_sets_df = make_word_sets(frame, word_sets)
    pairs_df = find_similar_pairs(word_sets_df, word_sets_df, Fraction(threshold))
    pair_stats_df = pairs_df.groupBy(expr("left.id a"), expr("right.id b")).agg(
        F.max("similarity").alias("similarity"), count_if("is_new").alias("times")
    )
    assert_same_rows(pair_stats_df, expected)


def test_names_differing_only_by_serial_number_avoid_pair_explosion(frame):
    word_sets = [{"usb", "cable", "black", "long", f"n{n // 2}"} for n in range(2000)]
    distinct_sets_df = make_word_sets(frame, word_sets).select(*SET_COLUMNS).distinct()
    assert (
        find_similar_pairs(distinct_sets_df, distinct_sets_df, Fraction(3, 5)).count()
        == 1 + 1000
    )
