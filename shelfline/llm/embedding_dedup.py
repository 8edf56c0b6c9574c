"""Near-duplicate vector detection using an exact subspace pigeonhole join.

Unit vectors with cosine similarity at least t have squared distance at most 2 (1 - t). If the
coordinates are split into blocks and each block gets a proportional share of that budget, at least
one block must be within its share. One range join per low-dimensional block therefore finds every
match. A random rotation is applied first to spread differences evenly across the blocks.

Each block's space is partitioned into a grid whose resolution grows with the table. A vector is
assigned to its home cell and replicated to the higher-numbered cells within range; skewed cells are
split into tiles. Candidate pairs are verified within each tile and counted only in the first block
where they match. A tile emits a count per vector and a spanning forest instead of all its pairs.

Rotated coordinates are quantized to small integers, and the budget is widened to cover the rounding
error. Block distances are then exact, so all tasks agree on which block a pair belongs to. Only the
quantized vectors are shuffled to the cells, which resolves nearly every pair. A full-precision
vector is sent to a tile only if it has a pair there within rounding error of the threshold.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from shelfline.llm.frames import unwrap_rows, wrap_rows
from shelfline.llm.groups import (
    columns_to_numpy,
    union_components,
    assign_tiles,
    map_groups,
)
from shelfline.operators.components import with_connected_components
from shelfline.operators.joins import Lookup
from shelfline.sources.scratch import stage_as_parquet
from shelfline.tuning import IntSetting

# The grid targets half this many vectors per cell. Cells above this limit are split into tiles.
VECTORS_PER_TILE = IntSetting("spark.shelfline.vectors.tileRows", 16_384)

# L2 norm of a quantized vector, small enough to keep dot products exact in single precision.
_QUANTIZATION_SCALE = 2000
# A finer grid would only replicate each vector to more cells.
_MAX_CELLS_PER_AXIS = 4
_LEAF_ROWS = 256
_ROUTING_BATCH_SIZE = 512
_PROBE_BATCH_SIZE = 4096
_DIGEST_COLUMNS = ["digest_0", "digest_1"]


class _RangeJoinConfig(NamedTuple):
    threshold: float
    block_width: int
    seed: int

    def blocks(self, dimensions: int) -> list[tuple[slice, int]]:
        """Return each block's coordinate slice and squared distance budget in quantized units."""
        bounds = [*range(0, dimensions, self.block_width), dimensions]
        budget_per_axis = (
            _QUANTIZATION_SCALE * math.sqrt(2 * (1 - self.threshold) / dimensions) + 1
        ) ** 2
        return [
            (slice(start, end), math.ceil(budget_per_axis * (end - start)))
            for start, end in pairwise(bounds)
        ]

    def doubtful_range(self, dimensions: int) -> tuple[int, int]:
        """Return the maximum quantized squared distances for a definite and a possible match."""
        distance = _QUANTIZATION_SCALE * math.sqrt(2 * (1 - self.threshold))
        error = math.sqrt(dimensions) + 0.01
        definite_limit = math.floor((distance - error) ** 2) if distance > error else -1
        return definite_limit, math.ceil((distance + error) ** 2)

    def rotation(self, dimensions: int) -> np.ndarray:
        random_matrix = np.random.default_rng(self.seed).standard_normal(
            (dimensions, dimensions)
        )
        return np.linalg.qr(random_matrix)[0]


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, block_width: int = 8, seed: int = 0
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``, with
    no false negatives. ``n_links`` counts a row's direct links. Each connected component is
    identified by its lowest id, and that row is kept.

    Rows with a null id, or with a vector that is null, empty, all zeros or contains a null or
    non-finite value, are never linked and always kept. Vectors of different dimensions are never
    linked. Rows with the same id belong to the same component, and their links are counted as
    usual. Empty input produces empty output.
    """
    if not 0 < threshold < 1 or block_width < 1:
        raise ValueError(
            "threshold must lie between 0 and 1, and a block needs a coordinate"
        )
    geometry = _RangeJoinConfig(threshold, block_width, seed)
    all_finite_sql = (
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    )
    is_valid = expr(
        f"id IS NOT NULL AND {all_finite_sql} AND exists(embedding, x -> x != 0)"
    )
    digest_exprs = [
        xxhash64(lit(name), size("embedding"), "embedding") for name in _DIGEST_COLUMNS
    ]
    wrapped_df = wrap_rows(vectors, col("vec_id").cast("long").alias("id"), "embedding")
    wrapped_df = wrapped_df.withColumns(dict(zip(_DIGEST_COLUMNS, digest_exprs)))
    valid_df = wrapped_df.where(is_valid).drop("row")

    quantize_udf = arrow_udf(
        lambda embeddings: _quantize_embeddings(embeddings, geometry), "binary"
    )
    distinct_df = stage_as_parquet(
        valid_df.groupBy(*_DIGEST_COLUMNS, "embedding")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {
                "point": monotonically_increasing_id(),
                "rounded": quantize_udf("embedding"),
            }
        )
    )
    matches_df = _range_join(distinct_df.drop(*_DIGEST_COLUMNS), geometry)

    neighbour_counts_df = matches_df.groupBy("point").agg(
        F.sum("neighbours").alias("neighbours")
    )
    degrees_df = distinct_df.join(neighbour_counts_df, "point", "left").selectExpr(
        *_DIGEST_COLUMNS,
        "first_id",
        "copies",
        "copies - 1 + ifnull(neighbours, 0) AS n_links",
    )
    linked_df = Lookup(degrees_df.where("n_links > 0"), _DIGEST_COLUMNS, "copies").join(
        valid_df.drop("embedding")
    )
    linked_df = stage_as_parquet(linked_df.distinct())
    edges_df = matches_df.select("first_id", "root_id").union(
        linked_df.select("id", "first_id")
    )
    components_df = with_connected_components(linked_df, "id", edges_df, "component_id")

    component_id = coalesce("component_id", "id")
    outputs = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("id")),
    }
    return unwrap_rows(
        wrapped_df.join(components_df, ["id", *_DIGEST_COLUMNS], "left"), outputs
    )


def _range_join(points_df: DataFrame, geometry: _RangeJoinConfig) -> DataFrame:
    """Return the neighbour count and local component root id of each matched point, per tile."""
    tile_size = VECTORS_PER_TILE.of(points_df.sparkSession)
    route_partition = partial(
        _route_to_cells,
        geometry=geometry,
        cells=math.ceil(2 * points_df.count() / tile_size),
    )
    assignments_df = stage_as_parquet(
        points_df.select("point", "rounded")
        .mapInArrow(
            route_partition,
            "point long, dimensions long, block long, place long, at_home boolean",
        )
        .selectExpr(
            "point", "block", "xxhash64(dimensions, block, place) AS cell", "at_home"
        )
    )
    roles_df = assignments_df.selectExpr(
        "*", "true AS is_probe", "at_home AS is_member"
    )
    tiles_df = assign_tiles(roles_df, "cell", ["point"], lit(1 / tile_size))
    tile_ddl = ", ".join(map(" ".join, tiles_df.dtypes))
    schema_ddl = (
        f"{tile_ddl}, first_id long, neighbours long, root_id long, in_doubt boolean"
    )

    def compare_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[dict]:
        return (
            _compare_tile_pairs(batch[start:end], geometry)
            for start, end in pairwise(bounds.tolist())
        )

    def compare_tiles(candidates_df: DataFrame, payload_df: DataFrame) -> DataFrame:
        joined_df = candidates_df.join(payload_df, "point")
        return stage_as_parquet(
            map_groups(joined_df, ["cell", "tile"], compare_batch, schema_ddl)
        )

    quantized_pass_df = compare_tiles(tiles_df, points_df.drop("embedding"))
    exact_pass_df = compare_tiles(
        quantized_pass_df.where("in_doubt").select(tiles_df.columns), points_df
    )
    return quantized_pass_df.union(exact_pass_df).where("neighbours > 0")


def _quantize_embeddings(embeddings: pa.Array, geometry: _RangeJoinConfig) -> pa.Array:
    """Normalize, rotate and scale each vector, then encode it as int16 bytes."""
    lengths = embeddings.value_lengths().to_numpy()
    encoded = np.empty(len(embeddings), object)
    for dimensions in np.unique(lengths):
        rows = np.flatnonzero(lengths == dimensions)
        rotated = _l2_normalize(embeddings.take(rows)) @ geometry.rotation(dimensions)
        for row, quantized in zip(
            rows, np.rint(rotated * _QUANTIZATION_SCALE).astype(np.int16)
        ):
            encoded[row] = quantized.tobytes()
    return pa.array(encoded, pa.binary())


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and avoids overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _coordinates(quantized: pa.Array) -> np.ndarray:
    values = np.frombuffer(b"".join(quantized.to_pylist()), np.int16)
    return values.reshape(len(quantized), -1).astype(np.float32)


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], geometry: _RangeJoinConfig, cells: int
) -> Iterator[pa.RecordBatch]:
    """For each point and block, yield the home cell and any higher-numbered cells within range."""
    for batch in batches:
        lengths = pc.binary_length(batch["rounded"]).to_numpy()
        for length in np.unique(lengths):
            same_length_batch = batch.filter(lengths == length)
            for start in range(0, len(same_length_batch), _ROUTING_BATCH_SIZE):
                chunk = same_length_batch.slice(start, _ROUTING_BATCH_SIZE)
                yield from _generate_cell_assignments(
                    chunk["point"], _coordinates(chunk["rounded"]), geometry, cells
                )


def _generate_cell_assignments(
    point_ids: pa.Array, coordinates: np.ndarray, geometry: _RangeJoinConfig, cells: int
) -> Iterator[pa.RecordBatch]:
    num_points, dimensions = coordinates.shape
    distribution = NormalDist(0, _QUANTIZATION_SCALE / math.sqrt(dimensions))
    for block, (axes, budget) in enumerate(geometry.blocks(dimensions)):
        rows = np.arange(num_points)
        sq_dist = np.zeros(num_points)
        home_cell_ids = cell_ids = np.zeros(num_points, np.int64)
        for axis_values, num_bins in zip(
            coordinates.T[axes], _compute_grid_shape(axes.stop - axes.start, cells)
        ):
            bin_edges = np.array(
                [
                    distribution.inv_cdf(bin_idx / num_bins)
                    for bin_idx in range(1, num_bins)
                ]
            )
            nearest = axis_values[:, None].clip(
                np.append(-np.inf, bin_edges), np.append(bin_edges, np.inf)
            )
            total = sq_dist[:, None] + ((nearest - axis_values[:, None]) ** 2)[rows]
            in_range, bin_idx = np.nonzero(total <= budget)
            rows = rows[in_range]
            cell_ids = cell_ids[in_range] * num_bins + bin_idx
            sq_dist = total[in_range, bin_idx]
            home_cell_ids = home_cell_ids * num_bins + np.searchsorted(
                bin_edges, axis_values
            )
        assignments = {
            "point": point_ids.take(rows),
            "dimensions": np.full(len(rows), dimensions),
            "block": np.full(len(rows), block),
            "place": cell_ids,
            "at_home": cell_ids == home_cell_ids[rows],
        }
        yield pa.record_batch(assignments).filter(cell_ids >= home_cell_ids[rows])


def _compute_grid_shape(num_axes: int, cells: int) -> list[int]:
    """Return the number of bins per axis for a grid of roughly ``cells`` cells."""
    shape = [1] * num_axes
    while math.prod(shape) < cells and min(shape) < _MAX_CELLS_PER_AXIS:
        shape[shape.index(min(shape))] += 1
    return shape


def _compare_tile_pairs(tile: pa.RecordBatch, geometry: _RangeJoinConfig) -> dict:
    """Link the definite matches in a tile and flag points with borderline pairs.

    If the tile includes full-precision embeddings, resolve only the borderline pairs instead.
    """
    point_ids, first_ids, copies, is_home_cell = columns_to_numpy(
        tile, "point", "first_id", "copies", "at_home"
    )
    coordinates = _coordinates(tile["rounded"])
    unit_vectors = (
        _l2_normalize(tile["embedding"]) if "embedding" in tile.column_names else None
    )
    *prev_blocks, (axes, budget) = geometry.blocks(coordinates.shape[1])[
        : tile["block"][0].as_py() + 1
    ]
    definite_limit, possible_limit = geometry.doubtful_range(coordinates.shape[1])
    block_coordinates = np.ascontiguousarray(coordinates[:, axes])
    role_indices = map(np.flatnonzero, columns_to_numpy(tile, "is_probe", "is_member"))
    neighbour_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    needs_recheck = np.zeros(len(tile), bool)
    for probes, members in _iter_candidate_leaves(
        block_coordinates, *role_indices, budget
    ):
        candidates = _is_within_distance(
            block_coordinates[probes], block_coordinates[members], budget
        )
        probes, candidates = (
            probes[has_candidate := candidates.any(axis=1)],
            candidates[has_candidate],
        )
        # Deduplicate pairs with the same home cell, which appear once in each direction.
        candidates &= ~is_home_cell[probes, None] | (
            point_ids[probes, None] < point_ids[members]
        )
        candidates &= _is_within_distance(
            coordinates[probes], coordinates[members], possible_limit
        )
        probes, candidates = (
            probes[has_candidate := candidates.any(axis=1)],
            candidates[has_candidate],
        )
        for prev_axes, prev_budget in prev_blocks if len(probes) else ():
            candidates &= ~_is_within_distance(
                coordinates[probes, prev_axes],
                coordinates[members, prev_axes],
                prev_budget,
            )
        borderline = candidates & ~_is_within_distance(
            coordinates[probes], coordinates[members], definite_limit
        )
        if unit_vectors is None:
            needs_recheck[probes[borderline.any(axis=1)]] = needs_recheck[
                members[borderline.any(axis=0)]
            ] = True
            probe_idx, member_idx = np.nonzero(candidates & ~borderline)
        else:
            similarities = unit_vectors[probes] @ unit_vectors[members].T
            probe_idx, member_idx = np.nonzero(
                borderline & (similarities >= geometry.threshold)
            )
        np.add.at(neighbour_counts, probes[probe_idx], copies[members[member_idx]])
        np.add.at(neighbour_counts, members[member_idx], copies[probes[probe_idx]])
        union_components(roots, probes[probe_idx], members[member_idx])
    output_rows = np.flatnonzero((neighbour_counts > 0) | needs_recheck)
    result_columns = dict(
        neighbours=neighbour_counts, root_id=first_ids[roots], in_doubt=needs_recheck
    )
    input_columns = dict(zip(tile.column_names, tile.columns))
    return {
        name: column.take(output_rows)
        for name, column in (input_columns | result_columns).items()
    }


def _iter_candidate_leaves(
    points: np.ndarray, probes: np.ndarray, members: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split members into k-d tree leaves; yield each with the probes in range of its bounding box."""
    if not len(members) or not len(probes):
        return
    box_min = points[members].min(axis=0)
    box_max = points[members].max(axis=0)
    probe_points = points[probes]
    deltas = probe_points - probe_points.clip(box_min, box_max)
    probes = probes[np.einsum("ij,ij->i", deltas, deltas) <= budget]
    if len(members) <= _LEAF_ROWS:
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            yield probes[start : start + _PROBE_BATCH_SIZE], members
    else:
        sorted_by_widest_axis = members[
            points[members, (box_max - box_min).argmax()].argsort()
        ]
        for half in np.array_split(sorted_by_widest_axis, 2):
            yield from _iter_candidate_leaves(points, probes, half, budget)


def _is_within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> np.ndarray:
    """Return a mask of the pairs whose squared distance is at most ``max_sq_dist``."""
    scores = left @ (2 * right.T)
    scores -= (right**2).sum(axis=1)
    return scores >= (left**2).sum(axis=1, keepdims=True) - max_sq_dist
