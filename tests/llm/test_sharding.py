"""Test consistent hashing against sequential assignment and check that resharding moves few keys."""

from collections import Counter

import numpy as np
import pytest

from shelfline.llm import sharding
from shelfline.llm.sharding import assign_shards
from tests.brute_force.common import group_by
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def keys(spark, count):
    return spark.range(count).selectExpr(
        "id AS doc_id", "xxhash64(string(id)) AS hashed"
    )


def assign_shards_sequentially(rows, ring, capacities):
    """Assign each key by probing ring nodes clockwise until a shard has spare capacity."""
    num_nodes = len(ring.owners)
    home_nodes = {
        row["doc_id"]: int(np.sum(ring.positions < row["hashed"])) % num_nodes
        for row in rows
    }
    pending = sorted(rows, key=lambda row: (home_nodes[row["doc_id"]], row["hashed"]))
    loads = Counter()
    for probe in range(num_nodes):
        batch, pending = pending, []
        for row in batch:
            home_shard, shard = (
                int(ring.owners[(home_nodes[row["doc_id"]] + n) % num_nodes])
                for n in (0, probe)
            )
            if loads[shard] < capacities[shard]:
                yield row | {
                    "shard": shard,
                    "slot": loads[shard],
                    "home_shard": home_shard,
                }
                loads[shard] += 1
            else:
                pending.append(row)


@pytest.mark.parametrize("slack, room", [(0, [143] * 6 + [142]), (0.05, [150] * 7)])
def test_overflow_keys_are_reassigned_clockwise(spark, slack, room):
    keys_df = keys(spark, 1000)
    expected = assign_shards_sequentially(
        collect_rows(keys_df), sharding.build_hash_ring(7, 5), room
    )
    assignments = assert_same_rows(
        assign_shards(keys_df, 7, slack=slack, virtual_nodes=5), expected
    )
    assert any(row["shard"] != row["home_shard"] for row in assignments)


def test_adding_a_shard_moves_few_keys(spark):
    before, after = (
        {
            row["doc_id"]: row["shard"]
            for row in collect_rows(assign_shards(keys(spark, 40_000), num_shards))
        }
        for num_shards in (40, 41)
    )
    assert set(Counter(after.values()).values()) == {975, 976}
    assert sum(before[key] != after[key] for key in before) < 3 * 40_000 / 41


def test_hot_key_and_edge_case_rows_are_balanced_and_written(spark, tmp_path):
    rows = (
        [(7, "copy")] * 40
        + [(None, text) for text in EDGE_CASE_TEXTS]
        + list(enumerate("abcdef"))
    )
    sharded_df = assign_shards(
        add_conflicting_columns(documents(spark, rows)), 5
    ).checkpoint()
    slots = [
        sorted(r["slot"] for r in shard_rows)
        for shard_rows in group_by(collect_rows(sharded_df), "shard").values()
    ]
    assert sorted(slots) == [list(range(count)) for count in (10, 10, 11, 11, 11)]
    assert_input_columns_preserved(sharded_df, ["shard"])

    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=6)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("doc_id", "text", "shard", "slot"), collect_rows(sharded_df)
    )
    assert len(written_df.inputFiles()) == 10


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
