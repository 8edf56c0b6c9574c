"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each
shard owns many virtual nodes on the ring. A key is assigned to the next node clockwise whose shard
has spare capacity. This guarantees balanced shards, and few keys are reassigned when the shards or
rows change.

Keys are assigned in bulk. Spark counts the keys per ring arc, overflow is simulated on those counts
(one per virtual node, regardless of data size), and a key's rank in its arc determines its shard.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from shelfline.llm.frames import unwrap_rows, wrap_rows
from shelfline.llm.words import offsets_from_sizes
from shelfline.operators.ordering import number_rows


class HashRing(NamedTuple):
    """The sorted positions of all virtual nodes, and the shard that owns each."""

    positions: np.ndarray
    owners: np.ndarray

    def arcs(self, key_hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first node at or after each key hash, wrapping around."""
        return np.searchsorted(self.positions, key_hashes) % len(self.positions)


def build_hash_ring(num_shards: int, virtual_nodes: int) -> HashRing:
    """Build a ring where each node's position depends only on its shard and node index."""
    node_names = (
        f"{shard}/{node}"
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(name.encode()) for name in node_names], np.uint64
    )
    order = hashes.view(np.int64).argsort(kind="stable")
    return HashRing(hashes.view(np.int64)[order], order // virtual_nodes)


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. With zero slack, capacities sum to exactly ``num_rows``."""
    if slack:
        return [math.ceil(num_rows * (1 + slack) / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless index in the shard) and ``home_shard`` (before overflow).

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one; with more slack, fewer rows overflow from their home shard.

    Null keys are hashed like any other value. Rows with the same key are assigned individually,
    ordered by content hash, so a hot key overflows into subsequent shards. Load is measured in
    rows, regardless of text length. Empty input produces an empty result.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError("a ring needs shards and nodes, and slack cannot be negative")
    ring = build_hash_ring(num_shards, virtual_nodes)
    arc_udf = arrow_udf(
        lambda key_hashes: pa.array(ring.arcs(key_hashes.to_numpy())), "long"
    )
    keyed_df = wrap_rows(df, xxhash64(col(key).cast("string")).alias("position"))
    keyed_df = keyed_df.withColumn("arc", arc_udf("position"))

    arc_counts = np.zeros(len(ring.owners), np.int64)
    count_table = keyed_df.groupBy("arc").count().toArrow()
    arc_counts[count_table["arc"].to_numpy()] = count_table["count"].to_numpy()
    capacities = compute_shard_capacities(int(arc_counts.sum()), num_shards, slack)
    run_starts, run_shards, first_slots = _assign_with_overflow(
        ring, arc_counts, capacities
    )
    arc_starts = offsets_from_sizes(arc_counts)

    def lookup_assignments(arcs: pa.Array, ranks: pa.Array) -> pa.Array:
        key_idx = arc_starts[arcs.to_numpy()] + ranks.to_numpy()
        run_idx = np.searchsorted(run_starts, key_idx, side="right") - 1
        slots = first_slots[run_idx] + key_idx - run_starts[run_idx]
        home_shards = ring.owners[arcs.to_numpy()]
        columns = (
            run_shards[run_idx].astype(np.int32),
            slots,
            home_shards.astype(np.int32),
        )
        return pa.StructArray.from_arrays(columns, ["shard", "slot", "home_shard"])

    hashed_df = keyed_df.withColumn("contents", xxhash64(col("row").cast("string")))
    ranked_df = number_rows(hashed_df, ["arc"], ["position", "contents"])
    assignment_udf = arrow_udf(
        lookup_assignments, "shard int, slot long, home_shard int"
    )
    assigned_df = ranked_df.withColumn("place", assignment_udf("arc", "pos"))
    return unwrap_rows(
        assigned_df,
        {name: assigned_df.place[name] for name in ("shard", "slot", "home_shard")},
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 250_000
) -> None:
    """Write a new ``shard=S/part=P`` Parquet dataset, sorted by slot, with bounded file sizes."""
    parts_df = sharded_df.withColumn("part", expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)


def _assign_with_overflow(
    ring: HashRing, arc_counts: np.ndarray, capacities: list[int]
) -> np.ndarray:
    """Assign runs of consecutive keys to shards; return each run's first key, shard and first slot.

    Keys are indexed in ring order. All keys try their home node first; overflow moves on by one
    node per round. A run ends only at the end of its arc or when its shard reaches capacity.
    """
    owners = ring.owners.tolist()
    arc_ends = arc_counts.cumsum().tolist()
    loads = [0] * len(capacities)
    pending = {arc: count for arc, count in enumerate(arc_counts.tolist()) if count}
    runs, hops = [], 0
    while pending:
        for arc, count in pending.items():
            shard = owners[(arc + hops) % len(owners)]
            if num_assigned := min(count, capacities[shard] - loads[shard]):
                runs.append((arc_ends[arc] - count, shard, loads[shard]))
                loads[shard] += num_assigned
                pending[arc] -= num_assigned
        pending, hops = {
            arc: count for arc, count in pending.items() if count
        }, hops + 1
    return np.array(sorted(runs), np.int64).reshape(-1, 3).T
