"""Tests for word hashing and for splitting skewed keys into tiles."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfline.llm import groups, words
from tests.brute_force.common import group_by
from tests.llm import brute_force
from tests.support.compare import collect_rows

hypothesis_settings = settings(deadline=None, database=None)
pieces = st.sampled_from([*"aA \t\n\x0b\r\x00é ", "b" * 7, "c" * 31])
texts_strategy = st.lists(
    st.lists(pieces, max_size=20).map("".join), min_size=1, max_size=6
)


@hypothesis_settings
@given(texts_strategy)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = words.hash_words([text.encode() for text in texts])
    word_lists = [brute_force.words(text) for text in texts]
    assert hashed.sizes.tolist() == [len(word_list) for word_list in word_lists]
    pairs = set(zip(sum(word_lists, []), hashed.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.values.tolist()))


@hypothesis_settings
@given(texts_strategy, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(row)
        for row in words.shingle_sets([t.encode() for t in texts], width).rows()
    ]
    unhashed = [brute_force.shingles(text, width) for text in texts]
    assert [len(a & b) for a, b in product(hashed, hashed)] == [
        len(a & b) for a, b in product(unhashed, unhashed)
    ]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 3), max_size=8), max_size=6))
def test_tally_returns_value_counts_per_row(rows):
    offsets = words.offsets_from_sizes([len(row) for row in rows])
    distinct, counts = words.Ragged(np.array(sum(rows, []), np.int64), offsets).tally()
    value_counts = zip(distinct.rows(), distinct.holding(counts).rows())
    assert [dict(zip(*pair)) for pair in value_counts] == [Counter(row) for row in rows]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_union_find_root_is_lowest_index_in_component(edges):
    roots = np.arange(20)
    for batch in (edges[:10], edges[10:]):
        groups.union_components(roots, *np.array(batch, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots.tolist())) == brute_force.components(range(20), edges)


def test_tiles_cover_each_probe_member_pair_once_with_bounded_size(spark):
    df = spark.range(150).selectExpr(
        "id",
        "if(id < 120, 0, id % 10) AS key",
        "id % 3 = 0 AS is_probe",
        "id % 7 > 0 AS is_member",
    )

    def count_pairs(rows, *keys):
        pairs = (
            pair
            for group in group_by(rows, *keys).values()
            for pair in product(group, group)
        )
        return Counter(
            (a["id"], b["id"]) for a, b in pairs if a["is_probe"] and b["is_member"]
        )

    tiled_rows = collect_rows(groups.assign_tiles(df, "key", ["id"], lit(1 / 10)))
    assert count_pairs(tiled_rows, "key", "tile") == count_pairs(
        collect_rows(df), "key"
    )
    assert max(map(len, group_by(tiled_rows, "key", "tile").values())) < 40


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def get_group_sizes(batch, offsets):
        yield {"size": [end - start for start, end in pairwise(offsets)]}

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    rows = collect_rows(groups.map_groups(df, ["key"], get_group_sizes, "size long"))
    assert sorted(row["size"] for row in rows) == list(range(1, 40, 2))
