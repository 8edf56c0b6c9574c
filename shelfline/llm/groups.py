"""Helpers for comparing rows with the same key within a task, including heavily skewed keys."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.words import batch_slices_by_size
from shelfline.operators.joins import Lookup
from shelfline.session import task_count

GroupMapFunction = Callable[
    [pa.RecordBatch, np.ndarray], Iterable[Mapping[str, np.ndarray]]
]

# Approximate target sizes for buffering, shuffling and processing records, respectively.
_BUFFER_BYTES = 16 << 20
_BUCKET_BYTES = 32 << 20
_SLICE_BYTES = 2 << 20


def map_groups(
    df: DataFrame, keys: Sequence[str], group_fn: GroupMapFunction, schema_ddl: str
) -> DataFrame:
    """Apply ``group_fn(batch, bounds)`` to batches of complete groups.

    ``group_fn`` yields mappings of field name to array. Group i spans rows ``bounds[i]`` to
    ``bounds[i + 1]``. Keys must be integers, and the caller must limit group sizes. Batching avoids
    the overhead of one call per group when there are millions of small groups.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_group(batches, keys):
            for result in group_fn(batch, bounds):
                yield pa.RecordBatch.from_pydict(result, arrow_schema)

    partitioned_df = df.repartition(task_count(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(map_partition, schema)


def map_record_groups(
    df: DataFrame,
    expand_fn: Callable[[pa.RecordBatch], np.ndarray],
    record_dtype: np.dtype,
    estimated_count: int,
    group_fn: Callable[[np.ndarray, np.ndarray], Mapping[str, np.ndarray]],
    schema_ddl: str,
) -> DataFrame:
    """Like :func:`map_groups`, for about ``estimated_count`` small records built by ``expand_fn``.

    Records are grouped by their hashed ``key`` field. They are shuffled as packed binary blocks
    because Spark's per-row overhead would far exceed the cost of processing them. Each buffer
    produces one block per target partition, which is then processed in slices of complete groups.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    num_buckets = max(
        task_count(df.sparkSession),
        estimated_count * record_dtype.itemsize // _BUCKET_BYTES,
    )

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_arrays(map(expand_fn, batches)):
            records, bounds = _sort_and_group_records(
                records, records["key"] % num_buckets
            )
            offsets = (bounds * record_dtype.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(records.view(np.uint8)),
            ]
            blocks = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
            bucket_ids = (records["key"][bounds[:-1]] % num_buckets).astype(np.int32)
            for block_slice in batch_slices_by_size(np.diff(offsets), _SLICE_BYTES):
                yield pa.record_batch(
                    {"bucket": bucket_ids[block_slice], "block": blocks[block_slice]}
                )

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = bytearray()
        for batch in batches:
            records += b"".join(batch["block"].to_pylist())
        records = np.frombuffer(records, record_dtype)
        records, bounds = _sort_and_group_records(records, records["key"])
        for group_slice in batch_slices_by_size(
            np.diff(bounds) * record_dtype.itemsize, _SLICE_BYTES
        ):
            slice_bounds = bounds[group_slice.start : group_slice.stop + 1]
            result = group_fn(
                records[slice_bounds[0] : slice_bounds[-1]],
                slice_bounds - slice_bounds[0],
            )
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    blocks_df = df.mapInArrow(pack_records, "bucket int, block binary")
    return blocks_df.repartitionById(num_buckets, "bucket").mapInArrow(
        process_bucket, schema
    )


def assign_tiles(
    df: DataFrame, key: str, id_columns: Sequence[str], row_weight: Column
) -> DataFrame:
    """Add ``tile`` so that each probe-member pair with the same key occurs in exactly one tile.

    ``is_probe`` and ``is_member`` give each row's roles, and both may be true; in the output they
    are set per tile. ``row_weight`` is the fraction of a tile's per-side capacity that a row uses.
    A skewed key is split into a grid, with probes replicated across one grid row and members down
    one grid column, so a key with few probes and many members does not replicate its members.
    """
    num_grid_rows, num_grid_columns = (
        greatest(ceil(F.sum(when(col(role), row_weight))), lit(1)).alias(name)
        for role, name in (("is_probe", "lines"), ("is_member", "columns"))
    )
    grids_df = df.groupBy(key).agg(
        num_grid_rows, num_grid_columns, count("*").alias("load")
    )
    skewed_keys = Lookup(grids_df.where("lines * columns > 1"), [key], "load")
    salt = xxhash64(lit("tile"), *id_columns)
    probe_tiles_sql = "sequence(line * columns, line * columns + columns - 1)"
    member_tiles_sql = "sequence(column, column + (lines - 1) * columns, columns)"
    tiles_sql = f"if(is_probe, {probe_tiles_sql}, array()), if(is_member, {member_tiles_sql}, array())"
    return (
        skewed_keys.join(df, "left")
        .fillna(1, ["lines", "columns"])
        .withColumns({"line": pmod(salt, "lines"), "column": pmod(salt, "columns")})
        .withColumn("tile", expr(f"explode(array_union({tiles_sql}))"))
        .withColumn("is_probe", expr("is_probe AND tile div columns = line"))
        .withColumn("is_member", expr("is_member AND tile % columns = column"))
        .select(*df.columns, "tile")
    )


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into a union-find forest in place; ``roots[i]`` is the lowest row connected to i.

    Tasks emit this forest instead of the edges: one row per node, however many pairs match.
    """
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        if (buffered_bytes := buffered_bytes + array.nbytes) >= _BUFFER_BYTES:
            combined = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffered_bytes:
        yield np.concatenate(buffer)


def _sort_and_group_records(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = keys.argsort()
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
    return records.take(order), np.append(group_starts, len(keys))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries so that no group spans two batches."""
    last_group = None
    for batch in batches:
        if last_group is not None:
            batch = pa.concat_batches([last_group, batch])
        key_changed = np.any(
            [key[1:] != key[:-1] for key in columns_to_numpy(batch, *keys)], axis=0
        )
        bounds = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(bounds) > 1:
            yield batch.slice(0, bounds[-1]), bounds
        last_group = batch.slice(bounds[-1])
    if last_group is not None:
        yield last_group, np.array([0, len(last_group)])
