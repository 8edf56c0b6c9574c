"""Online, bounded-space packing of documents into training sequences.

Based on Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Each partition keeps a fixed number of windows open while it tokenizes. A document goes to the
fullest window with room for it. If none has room, the fullest window is emitted and replaced with
a new one. Task memory is therefore independent of input size, and finished windows are never shuffled.

A window that would be emitted with too much padding is first filled with a prefix of the document
that did not fit. This is rare with a hundred open windows, but it bounds the padding on any input.

Windows still underfilled at the end are merged by redistributing the emptiest into the others. Each
partition merges locally, so only its last window is shuffled. Leftover windows from neighbouring
partitions are then merged level by level until only one remains.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.llm.tokens import (
    TOKEN_ID_DTYPE,
    make_partition_tokenizer,
    select_tokenizer_input,
)
from shelfline.sources.scratch import stage_as_parquet

_PLACED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "next_node": pa.int64(),
    }
)
# A sequence id encodes the tree level, the node that opened the sequence and a node-local index.
_NODE_BITS, _PLACE_BITS = 27, 31


class PackingLimits(NamedTuple):
    """Limits on tokens per sequence, open windows per partition, padding per emitted window,
    and the number of partitions whose leftovers are merged in one task."""

    capacity: int
    open_windows: int = 128
    max_padding: int = 16
    fan_in: int = 1024


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, offset: int, length: int) -> "Piece":
        ids = self.ids[
            offset
            * TOKEN_ID_DTYPE.itemsize : (offset + length)
            * TOKEN_ID_DTYPE.itemsize
        ]
        return self._replace(start=self.start + offset, length=length, ids=ids)


class PackingWindow(NamedTuple):
    """A sequence being packed. Windows sort fullest first, then oldest first."""

    room: int
    sequence_id: int
    pieces: list[Piece]


def pack_online(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: PackingLimits,
    content: Column | str = "ids",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with ``doc_id``, ``start``,
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``. Pass an expression over
    ``ids`` as ``content`` to store it instead of the token ids.

    Each document is its token ids followed by ``eos_token_id``, and each token belongs to exactly
    one piece. A sequence's pieces are contiguous from offset 0, and at most one sequence overall
    needs more than ``max_padding`` tokens of padding. Ties between equally full windows go to the
    oldest, so the result is deterministic for a given input and partitioning.

    Null or empty text yields only the EOS token, and long text spans as many sequences as needed.
    Duplicate rows and rows with a null id are packed normally. All other columns are dropped,
    regardless of name. Empty input produces no pieces.
    """
    if limits.open_windows < 1 or limits.max_padding < 0 or limits.fan_in < 2:
        raise ValueError(f"no packing can keep to {limits}")
    tokenize = make_partition_tokenizer(
        docs.sparkSession, tokenizer_path, limits.capacity, eos_token_id
    )
    schema = from_arrow_schema(_PLACED_PIECE_SCHEMA)
    is_leftover = col("next_node").isNotNull()
    output_struct = struct(
        "doc_id", "start", "length", content, "doc_tokens", "sequence_id", "offset"
    )

    def stage_level(placed: DataFrame) -> DataFrame:
        finished = when(~is_leftover, output_struct)
        leftover = when(is_leftover, struct("*"))
        return stage_as_parquet(
            placed.select(finished.alias("finished"), leftover.alias("leftover"))
        )

    levels = [
        stage_level(
            select_tokenizer_input(docs).mapInArrow(
                lambda batches: _pack_partition(tokenize(batches), limits), schema
            )
        )
    ]
    max_node_id = levels[0].agg(F.max("leftover.next_node")).first()[0]
    while max_node_id is not None:
        leftovers = levels[-1].where("leftover IS NOT NULL").select("leftover.*")
        levels.append(
            stage_level(
                _merge_leftovers(
                    leftovers, limits, len(levels), is_last=max_node_id == 0
                )
            )
        )
        max_node_id = max_node_id // limits.fan_in if max_node_id else None
    return (
        reduce(DataFrame.union, levels)
        .where("finished IS NOT NULL")
        .select("finished.*")
    )


class WindowPacker:
    """Best-fit packer for one task. Tracks open windows and buffers finished ones in ``emitted``."""

    def __init__(self, limits: PackingLimits, first_sequence_id: int = 0):
        self.open: list[PackingWindow] = []
        self.emitted: list[PackingWindow] = []
        self._limits = limits
        self._ids = count(first_sequence_id)

    def place(self, piece: Piece, most_open: int) -> None:
        """Add a piece to the best-fit window, emitting the fullest window as needed to make room."""
        while (best_fit_index := bisect_left(self.open, (piece.length,))) == len(
            self.open
        ):
            if len(self.open) < most_open or piece.length == self._limits.capacity:
                self.open.append(
                    PackingWindow(self._limits.capacity, next(self._ids), [])
                )
            elif (room := self.open[0].room) > self._limits.max_padding:
                self._add(self.open.pop(0), piece.part(0, room))
                piece = piece.part(room, piece.length - room)
            else:
                self.emitted.append(self.open.pop(0))
        self._add(self.open.pop(best_fit_index), piece)

    def merge(self) -> None:
        """Emit nearly full windows, then redistribute the emptiest until at most one is open."""
        while self.open and self.open[0].room <= self._limits.max_padding:
            self.emitted.append(self.open.pop(0))
        while len(self.open) > 1:
            for piece in sorted(
                self.open.pop().pieces, key=lambda piece: -piece.length
            ):
                self.place(piece, most_open=1)

    def take_emitted(self) -> list[PackingWindow]:
        emitted, self.emitted = self.emitted, []
        return emitted

    def _add(self, window: PackingWindow, piece: Piece) -> None:
        window.pieces.append(piece)
        window = window._replace(room=window.room - piece.length)
        if window.room:
            insort(self.open, window)
        else:
            self.emitted.append(window)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], limits: PackingLimits
) -> Iterator[pa.RecordBatch]:
    node_id = TaskContext.get().partitionId()
    packer = WindowPacker(limits, _first_sequence_id(0, node_id))
    for batch in batches:
        for piece in _iter_pieces(batch):
            packer.place(piece, limits.open_windows)
        yield _windows_to_batch(packer.take_emitted())
    packer.merge()
    yield _windows_to_batch(packer.take_emitted())
    yield _windows_to_batch(packer.open, node_id // limits.fan_in)


def _merge_leftovers(
    leftovers: DataFrame, limits: PackingLimits, level: int, is_last: bool
) -> DataFrame:
    def merge_node(table: pa.Table) -> pa.Table:
        node_id = table["next_node"][0].as_py()
        packer = WindowPacker(limits, _first_sequence_id(level, node_id))
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        keyed_pieces = zip(table["sequence_id"].to_pylist(), _iter_pieces(table))
        for sequence_id, group in groupby(keyed_pieces, key=itemgetter(0)):
            pieces = [piece for _, piece in group]
            room = limits.capacity - sum(piece.length for piece in pieces)
            insort(packer.open, PackingWindow(room, sequence_id, pieces))
        packer.merge()
        next_node = None if is_last else node_id // limits.fan_in
        return pa.Table.from_batches(
            [
                _windows_to_batch(packer.emitted),
                _windows_to_batch(packer.open, next_node),
            ]
        )

    return leftovers.groupBy("next_node").applyInArrow(merge_node, leftovers.schema)


def _iter_pieces(rows: pa.RecordBatch | pa.Table) -> Iterator[Piece]:
    return map(Piece, *(rows[name].to_pylist() for name in Piece._fields))


def _windows_to_batch(
    windows: list[PackingWindow], next_node: int | None = None
) -> pa.RecordBatch:
    """Flatten windows to one row per piece. ``next_node`` routes leftovers to the next merge level."""
    rows = []
    for window in windows:
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, window.sequence_id, offset, next_node))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_PLACED_PIECE_SCHEMA))
    )


def _first_sequence_id(level: int, node_id: int) -> int:
    return (level << _NODE_BITS | node_id) << _PLACE_BITS
