"""Hierarchical residual bin packing of pieces into sequences of bounded length.

Each partition packs its pieces locally with best-fit decreasing. Nearly full bins become finished
sequences. Each underfilled bin moves up a merge tree as a single item: the residual bins of several
nodes are packed by best fit again, and so on up to the root. An underfilled bin is closed only when
it cannot be merged with another. Only residual bins are shuffled, and the number of items each task
holds in memory is bounded.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfline.llm.frames import unwrap_rows, wrap_rows
from shelfline.sources.scratch import stage_as_parquet

_PLACEMENT_SCHEMA = "bin long, offset long, fill long, is_open boolean"
_MAX_CHUNK_BYTES = 64 << 20
# A bin id encodes the partition id and a local index. Merged bins keep the id of the largest one.
_LOCAL_INDEX_BITS = 36


class _PackingConfig(NamedTuple):
    capacity: int
    full: int
    node_items: int


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    min_fill_ratio: float = 0.995,
    node_items: int = 65_536,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    A sequence's pieces are contiguous from offset 0. Every row, including duplicates, is placed
    exactly once; equal lengths keep their input order. Out-of-range lengths raise an error.
    Empty input produces empty output.

    Each tree node packs about ``node_items`` items and passes bins filled below ``min_fill_ratio``
    to the next level. The result is deterministic for a given input and partitioning.
    """
    if capacity < 1 or node_items < 2:
        raise ValueError("a bin needs room, and a node at least two items")
    rules = _PackingConfig(capacity, math.ceil(min_fill_ratio * capacity), node_items)
    wrapped = wrap_rows(pieces, col("length").cast("long").alias("length"))
    schema = StructType([*wrapped.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    leaf_placements = stage_as_parquet(
        wrapped.mapInArrow(partial(_pack_partition, rules=rules), schema)
    )
    packed = _merge_underfilled_bins(leaf_placements, rules)
    return unwrap_rows(packed, {"sequence_id": col("bin"), "offset": col("offset")})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated token ``ids`` and metadata for its ``pieces``."""
    piece_columns = [
        name for name in packed.columns if name not in ("sequence_id", "offset")
    ]
    sorted_pieces = sort_array(collect_list(struct("offset", *piece_columns)))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first in the fullest bin that fits."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_sizes, length)
        if best_fit_index == len(free_sizes):
            free_size = capacity
            bin_index = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[best_fit_index]
            bin_index = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bins[item], offsets[item] = bin_index, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_index)
    return bins, offsets


def _merge_underfilled_bins(
    placements: DataFrame, rules: _PackingConfig, prev_num_items: float = math.inf
) -> DataFrame:
    """Recursively merge underfilled bins and return items with their final ``bin`` and ``offset``.

    Only items that fit in a bin with the shortest one move up, so nearly every level merges some.
    Recursion stops at a level that makes no progress or has a single node.
    """
    open_bins = placements.where("is_open AND offset = 0").selectExpr(
        "bin AS item", "fill AS length"
    )
    length_counts = dict(open_bins.groupBy("length").count().collect())
    max_mergeable_length = rules.capacity - min(length_counts, default=0)
    num_items = sum(
        count
        for length, count in length_counts.items()
        if length <= max_mergeable_length
    )
    if not 2 <= num_items < prev_num_items:
        return placements
    num_nodes = math.ceil(num_items / rules.node_items)

    def pack_node(table: pa.Table) -> pa.Table:
        sorted_items = table.select(["item", "length"]).sort_by("item")
        return _pack_chunk(sorted_items, sorted_items["item"].to_numpy(), rules)

    parent_placements = stage_as_parquet(
        open_bins.where(col("length") <= max_mergeable_length)
        .withColumn("node", pmod(xxhash64("item", lit(num_items)), lit(num_nodes)))
        .groupBy("node")
        .applyInArrow(pack_node, f"item long, length long, {_PLACEMENT_SCHEMA}")
    )
    if num_nodes > 1:
        parent_placements = _merge_underfilled_bins(parent_placements, rules, num_items)
    merged_bins = parent_placements.where("bin != item")
    bin_mapping = merged_bins.selectExpr(
        "item AS bin", "bin AS parent", "offset AS shift"
    )
    column_updates = {
        "bin": expr("ifnull(parent, bin)"),
        "offset": expr("offset + ifnull(shift, 0)"),
    }
    remapped = (
        placements.where("is_open")
        .join(bin_mapping, "bin", "left")
        .withColumns(column_updates)
    )
    return placements.where("NOT is_open").unionByName(remapped.drop("parent", "shift"))


def _pack_partition(
    batches: Iterator[pa.RecordBatch], rules: _PackingConfig
) -> Iterator[pa.RecordBatch]:
    next_item_id = TaskContext.get().partitionId() << _LOCAL_INDEX_BITS
    for chunk in _iter_bounded_chunks(batches, rules.node_items):
        yield from _pack_chunk(
            chunk, next_item_id + np.arange(len(chunk)), rules
        ).to_batches()
        next_item_id += len(chunk)


def _iter_bounded_chunks(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Split a partition into chunks of bounded row count and byte size."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            buffer.append(batch.slice(start, target_rows))
            num_rows = num_rows + len(buffer[-1])
            num_bytes = num_bytes + buffer[-1].nbytes
            if num_rows >= target_rows or num_bytes >= _MAX_CHUNK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_chunk(
    items: pa.Table, item_ids: np.ndarray, rules: _PackingConfig
) -> pa.Table:
    """Pack items and add the ``_PLACEMENT_SCHEMA`` columns. Each bin takes its first item's id."""
    lengths = items["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > rules.capacity:
        raise ValueError(f"every length must lie from 1 to {rules.capacity}")
    bins, offsets = best_fit_decreasing(lengths, rules.capacity)
    fills = np.bincount(bins, lengths).astype(np.int64)[bins]
    bin_ids = item_ids[offsets == 0][np.argsort(bins[offsets == 0])]
    placement = dict(
        bin=bin_ids[bins], offset=offsets, fill=fills, is_open=fills < rules.full
    )
    return pa.table({**dict(zip(items.column_names, items.columns)), **placement})
