"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. This module instead computes two
small collections of half keys, and keys each table on a pair of one half from each (Andoni and
Indyk, 2006; Christiani, "Fast Locality-Sensitive Hashing Frameworks", 2019), so m * m tables need
only 2 * m half keys. This also reduces shuffle size: a document is shuffled once per first half
key, and the full keys are built after the shuffle.

The pairs in a bucket are never materialized. Each bucket is identified by its lowest document id,
its *hub*, and documents with the same hub are compared in tiles using their full shingle sets. A
fast pass compares each document only with the hubs it shares the most tables with, which connects
a cluster of near duplicates in linear time. A second pass compares all remaining candidates,
skipping those already in the same connected component.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.llm.frames import (
    TEXT_KEY_COLUMNS,
    apply_text_udf,
    unwrap_rows,
    wrap_rows,
)
from shelfline.llm.groups import (
    columns_to_numpy,
    union_components,
    assign_tiles,
    map_groups,
)
from shelfline.llm.words import Ragged, splitmix64_mix, shingle_sets
from shelfline.operators.components import (
    build_edges_by_shared_value,
    with_connected_components,
)
from shelfline.operators.joins import Lookup
from shelfline.sources.scratch import stage_as_parquet
from shelfline.tuning import IntSetting

# Number of typical-length documents per tile side. Longer documents count as several.
DOCS_PER_TILE = IntSetting("spark.shelfline.minhash.tileRows", 256)
# Maximum number of documents sharing a first half key for its buckets to be built in one task.
DOCS_PER_HALF_KEY = IntSetting("spark.shelfline.minhash.halfRows", 50_000)
# Approximate maximum number of tiles that one task replicates a text to.
TILES_PER_TEXT = IntSetting("spark.shelfline.minhash.tilesPerText", 1024)

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, firsts array<long>, seconds binary"
_TYPICAL_SHINGLE_COUNT = 2000
_NUM_LIKELY_HUBS = 2
_SMALL_TILE_COUNT = 2
_SHINGLE_BATCH_SIZE = 4096


class BandingConfig(NamedTuple):
    """LSH banding with two collections of ``halves`` half keys of ``hashes_per_half`` minhashes."""

    halves: int = 14
    hashes_per_half: int = 3
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair shares no table; by default 1 in 11,000 at 0.8."""
        return 1 - (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2

    def shared_tables(self, similarity: float) -> float:
        """Return the expected number of tables in which a pair collides."""
        return (self.halves * similarity**self.hashes_per_half) ** 2


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Each text is treated as a set of word shingles, with A-Z lowercased; a text with fewer than
    ``shingle_words`` words is a single shingle. Documents are connected if the Jaccard similarity
    of their sets is at least ``threshold``. Each connected component is identified by its lowest
    ``doc_id``, and that document is kept.

    Rows with a null id, a null text or no words match nothing and are kept. Rows that share an id
    count as one document, with the edges of all its texts. Long texts are never truncated. Empty
    input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1], and a shingle needs a word")
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    )
    signature_func = partial(
        _compute_signatures, shingle_words=shingle_words, banding=banding
    )
    signature_col = apply_text_udf(docs.sparkSession, signature_func, _SIGNATURE_SCHEMA)
    signatures = texts.select(
        "id", xxhash64("text").alias("text_hash"), signature_col.alias("signature")
    )
    signatures = stage_as_parquet(signatures.select("id", "text_hash", "signature.*"))

    valid_signatures = signatures.where("id IS NOT NULL AND n_shingles > 0")
    distinct_signatures = valid_signatures.groupBy(
        "digest", "n_shingles", "firsts", "seconds"
    ).agg(F.min("id").alias("id"))
    similarity_edges = _build_similarity_edges(
        stage_as_parquet(distinct_signatures), texts, shingle_words, threshold, banding
    )
    edges = build_edges_by_shared_value(valid_signatures, "id", "digest").union(
        similarity_edges
    )

    nodes = signatures.select("id", "text_hash", "n_shingles").distinct()
    components = with_connected_components(
        nodes, "id", edges, "component_id"
    ).withColumnRenamed("id", "node")
    rows = wrap_rows(
        docs, col("doc_id").cast("long").alias("id"), xxhash64("text").alias("hash")
    )
    joined = rows.join(components, expr("id <=> node AND hash = text_hash"), "left")
    output_columns = {name: col(name) for name in ("n_shingles", "component_id")}
    return unwrap_rows(joined, {**output_columns, "kept": expr("id <=> component_id")})


def _compute_signatures(
    texts: list[bytes], shingle_words: int, banding: BandingConfig
) -> list:
    sets = shingle_sets(texts, shingle_words)
    shingles = (sets.values >> 32).astype(np.uint32)
    shape = 2 * banding.halves, banding.hashes_per_half, 2
    permutations = np.random.default_rng(banding.seed).integers(
        1 << 32, size=shape, dtype="u4"
    )
    half_keys = np.empty((len(texts), 2 * banding.halves), np.uint64)
    for half_index, coefficients in enumerate(permutations):
        key = np.full(len(texts), half_index << 32, np.uint64)
        for multiplier, offset in coefficients:
            key = splitmix64_mix(
                key
                ^ sets.holding(shingles * (multiplier | 1) + offset).reduce(np.minimum)
            )
        half_keys[:, half_index] = key
    first_halves, second_halves = np.hsplit(half_keys, 2)
    return [
        sets.sizes,
        [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets.rows()],
        pa.FixedSizeListArray.from_arrays(
            first_halves.ravel().view(np.int64), banding.halves
        ),
        [row.tobytes() for row in second_halves.astype(np.int32)],
    ]


def _build_similarity_edges(
    signatures: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    banding: BandingConfig,
) -> DataFrame:
    """Build edges that give the distinct sets the same components as all verified pairs would."""
    hub_assignments = stage_as_parquet(_find_hub_assignments(signatures, banding))
    members = _build_hub_memberships(hub_assignments)
    shingle_counts = signatures.groupBy("id").agg(
        F.sum("n_shingles").alias("n_shingles")
    )
    candidates = Lookup(shingle_counts.join(members, "id", "left_semi"), ["id"])
    texts = stage_as_parquet(candidates.join(texts.dropna(), "left_semi").distinct())
    min_similarity = Fraction(threshold).limit_denominator(10_000)

    def verify(hub_members: DataFrame) -> DataFrame:
        return _verify_candidate_edges(
            candidates.join(hub_members), texts, shingle_words, min_similarity
        )

    hub_rank_window = Window.partitionBy("id").orderBy(desc("tables"), "hub")
    likely_assignments = (
        hub_assignments.where(col("tables") >= banding.shared_tables(threshold) / 2)
        .withColumn("choice", row_number().over(hub_rank_window))
        .where(col("choice") <= _NUM_LIKELY_HUBS)
    )
    fast_pass_edges = verify(
        _build_hub_memberships(likely_assignments).withColumn(
            "is_probe", expr("id = hub")
        )
    )
    labelled_members = stage_as_parquet(
        with_connected_components(members, "id", fast_pass_edges, "family")
    )
    unresolved_members = _prune_unmatchable_members(
        _mark_minority_components_as_probes(labelled_members),
        texts,
        shingle_words,
        min_similarity,
    )
    return labelled_members.select("id", "family").union(verify(unresolved_members))


def _find_hub_assignments(signatures: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return each document's hubs, excluding itself, with the number of shared ``tables``."""
    half_keys = signatures.select("id", explode("firsts").alias("first"), "seconds")
    is_skewed = col("count") > DOCS_PER_HALF_KEY.of(signatures.sparkSession)
    skewed_keys = Lookup(
        half_keys.groupBy("first").count().where(is_skewed), ["first"], "count"
    )
    schema = "id long, hub long, tables long"
    assignments = map_groups(
        skewed_keys.join(half_keys, "left_anti"),
        ["first"],
        _compute_bucket_hubs,
        schema,
    )
    if not skewed_keys.is_empty:
        bucket_keys = (
            skewed_keys.join(half_keys, "left_semi")
            .withColumn("half", explode(sequence(lit(0), lit(banding.halves - 1))))
            .selectExpr(
                "id",
                "xxhash64(first, half, substring(seconds, 4 * half + 1, 4)) AS key",
            )
        )
        hubs = build_edges_by_shared_value(bucket_keys, "id", "key").where("id != hub")
        assignments = assignments.union(hubs.withColumn("tables", lit(1)))
    return assignments.groupBy("id", "hub").agg(F.sum("tables").alias("tables"))


def _compute_bucket_hubs(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[dict]:
    """Bucket each first-half group by every second half key and use the lowest id as the hub."""
    (ids,) = columns_to_numpy(batch, "id")
    second_halves = np.frombuffer(b"".join(batch["seconds"].to_pylist()), np.uint32)
    id_order = ids.argsort()
    bucket_keys = (
        Ragged(ids, bounds).owners()[:, None] << 32
        | second_halves.reshape(len(ids), -1)
    )[id_order]
    ids, pairs = ids[id_order], []
    for table_keys in bucket_keys.T:
        _, hub_rows, bucket_indices = np.unique(
            table_keys, return_index=True, return_inverse=True
        )
        rows = np.flatnonzero(ids[hub_rows[bucket_indices]] != ids)
        pairs.append(rows << 32 | hub_rows[bucket_indices[rows]])
    unique_pairs, table_counts = np.unique(np.concatenate(pairs), return_counts=True)
    yield {
        "id": ids[unique_pairs >> 32],
        "hub": ids[unique_pairs & 0xFFFFFFFF],
        "tables": table_counts,
    }


def _build_hub_memberships(hub_assignments: DataFrame) -> DataFrame:
    """Return a (hub, id) row for each assignment, plus one for each hub as its own member."""
    hubs = hub_assignments.select("hub").distinct().withColumn("id", col("hub"))
    return hub_assignments.select("hub", "id").union(hubs)


def _mark_minority_components_as_probes(labelled_members: DataFrame) -> DataFrame:
    """Return members of multi-component hubs, marking all but the largest component as probes."""
    skew_threshold = _SMALL_TILE_COUNT * DOCS_PER_TILE.of(labelled_members.sparkSession)
    multi_component_hubs = (
        labelled_members.groupBy("hub", "family")
        .count()
        .groupBy("hub")
        .agg(
            F.max(struct("count", "family")).alias("largest"),
            F.sum("count").alias("load"),
        )
        .where("largest.count < load")
    )
    flag_exprs = (
        "family != largest.family AS is_probe",
        f"load - largest.count > {skew_threshold} AS is_crowded",
    )
    return (
        Lookup(multi_component_hubs, ["hub"], "load")
        .join(labelled_members)
        .selectExpr("hub", "id", *flag_exprs)
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Drop members of skewed hubs with too many shingles found in no other text in those hubs.

    Such texts cannot reach the threshold with any other member. Boilerplate shared by many
    documents fills buckets with them, and counting shingles takes linear time, unlike pairwise
    comparison.
    """
    skewed_members = members.where("is_crowded")
    if skewed_members.isEmpty():
        return members

    def compute_shingles(chunk: list[bytes]) -> list:
        sets = shingle_sets(chunk, shingle_words)
        return [sets.holding(sets.values.view(np.int64)).to_arrow()]

    skewed_texts = texts.join(skewed_members, "id", "left_semi").withColumn(
        "checksum", F.hash("text")
    )
    shingles = apply_text_udf(
        texts.sparkSession, compute_shingles, "shingles array<long>"
    )["shingles"]
    unmatchable_texts = (
        with_columns_no_pushdown(skewed_texts, shingles=shingles)
        .selectExpr(*TEXT_KEY_COLUMNS, "shingles", "bigint(size(shingles)) AS size")
        .selectExpr(*TEXT_KEY_COLUMNS, "size", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            count("*").alias("uses"),
            *(F.min(name).alias(name) for name in (*TEXT_KEY_COLUMNS, "size")),
        )
        .where("uses = 1")
        .groupBy(*TEXT_KEY_COLUMNS, "size")
        .count()
        .where(
            f"(size - count) * {min_similarity.denominator} < size * {min_similarity.numerator}"
        )
    )
    matchable_texts = skewed_texts.join(
        unmatchable_texts, TEXT_KEY_COLUMNS, "left_anti"
    )
    return members.where("NOT is_crowded").unionByName(
        skewed_members.join(matchable_texts, "id", "left_semi")
    )


def _verify_candidate_edges(
    members: DataFrame, texts: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return a spanning forest of the similar (probe, member) pairs within each hub."""

    def verify_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[dict]:
        ids, is_probe, is_member = columns_to_numpy(
            batch, "id", "is_probe", "is_member"
        )
        encoded_texts = batch["text"].cast(pa.large_binary())
        roots = np.arange(len(ids))
        for start, end in pairwise(bounds.tolist()):
            sets = shingle_sets(encoded_texts[start:end].to_pylist(), shingle_words)
            probe_rows, member_rows = (
                np.flatnonzero(mask[start:end]) for mask in (is_probe, is_member)
            )
            intersection_sizes = _compute_intersection_sizes(
                sets, probe_rows, member_rows
            )
            union_sizes = (
                sets.sizes[probe_rows, None]
                + sets.sizes[member_rows]
                - intersection_sizes
            ).clip(1)
            matched_probes, matched_members = np.nonzero(
                intersection_sizes * min_similarity.denominator
                >= union_sizes * min_similarity.numerator
            )
            forest = np.arange(end - start)
            union_components(
                forest, probe_rows[matched_probes], member_rows[matched_members]
            )
            roots[start:end] = start + forest
        is_non_root = ids != ids[roots]
        yield {"id": ids[is_non_root], "root": ids[roots][is_non_root]}

    weight = greatest(col("n_shingles") / _TYPICAL_SHINGLE_COUNT, lit(1))
    tile_fraction = weight / DOCS_PER_TILE.of(members.sparkSession)
    staged_members = stage_as_parquet(members.withColumn("is_member", lit(True)))
    tiles = _salted_join_texts(
        assign_tiles(staged_members, "hub", ["id"], tile_fraction), texts
    )
    return map_groups(tiles, ["hub", "tile"], verify_tiles, "id long, root long")


def _salted_join_texts(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Join on ``id``, salting skewed ids because a large cluster's hub is in all of its tiles."""
    max_tiles = TILES_PER_TEXT.of(tiles.sparkSession)
    skewed_ids = Lookup(
        tiles.groupBy("id").count().where(col("count") > max_tiles), ["id"], "count"
    )
    if skewed_ids.is_empty:
        return tiles.join(texts, "id")
    num_salts = coalesce(ceil(col("count") / max_tiles), lit(1))
    tile_salt = pmod(xxhash64("hub", "tile"), num_salts).alias("salt")
    exploded_salts = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    salted_tiles = skewed_ids.join(tiles, "left").select(*tiles.columns, tile_salt)
    replicated_texts = skewed_ids.join(texts, "left").select(
        *texts.columns, exploded_salts
    )
    return salted_tiles.join(replicated_texts, ["id", "salt"]).drop("salt")


def _compute_intersection_sizes(
    sets: Ragged, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise set intersection sizes as a product of incidence matrices."""
    order = sets.values.argsort()
    is_repeat = np.diff(sets.values[order]) == 0
    equals_previous = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    shared_positions = np.flatnonzero(equals_previous | equals_next)
    row_indices = sets.owners()[order[shared_positions]]
    column_indices = np.cumsum(~equals_previous[shared_positions]) - 1
    intersection_sizes = np.zeros((len(left_indices), len(right_indices)), np.int64)
    for batch_start in range(
        0, column_indices.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE
    ):
        batch_slice = slice(
            *np.searchsorted(
                column_indices, [batch_start, batch_start + _SHINGLE_BATCH_SIZE]
            )
        )
        incidence = np.zeros(
            (len(sets.sizes), column_indices[batch_slice][-1] - batch_start + 1),
            np.float32,
        )
        incidence[
            row_indices[batch_slice], column_indices[batch_slice] - batch_start
        ] = 1
        intersection_sizes += (
            incidence[left_indices] @ incidence[right_indices].T
        ).astype(np.int64)
    return intersection_sizes
