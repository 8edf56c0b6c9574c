"""Near-duplicate line removal using an exact set-similarity join.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):

1. Compute corpus-wide word frequencies and sort each line's words from rarest to most common.
2. Deduplicate exact copies of a line, keeping the first occurrence.
3. Shuffle only the words in each line's short prefix, since similar lines must share one of them.
4. Prune candidate pairs with a length filter, a positional filter and a bitmap filter (Sandes et
   al., 2020). None of these filters produces false negatives.
5. Verify the remaining pairs against their actual word sets.

A line needs only one earlier match, so a fast pass first checks just its closest candidates. This
resolves a cluster of near duplicates in linear time. Unresolved lines are then compared with all
of their candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    log2,
    pmod,
    posexplode,
    split,
    struct,
)

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.llm.frames import (
    TEXT_KEY_COLUMNS,
    limit_arrow_batch_size,
    text_key,
    unwrap_rows,
    wrap_rows,
)
from shelfline.llm.groups import assign_tiles, map_groups, map_record_groups
from shelfline.llm.rarity import (
    to_rarity_sort_keys,
    compute_frequency_levels,
    occurs_once,
)
from shelfline.llm.words import (
    Ragged,
    batch_slices_by_size,
    offsets_from_sizes,
    splitmix64_mix,
    ragged_arange,
    iter_text_chunks,
    hash_words,
)
from shelfline.operators.joins import Lookup
from shelfline.session import unless_set
from shelfline.sources.scratch import stage_as_parquet
from shelfline.tuning import IntSetting

# Number of lines sharing a word that are compared in a single tile.
LINES_PER_TILE = IntSetting("spark.shelfline.lines.tileRows", 2048)

# Columns that identify a line. Their sort order determines which of two lines comes later.
_LINE_KEY_COLUMNS = [*TEXT_KEY_COLUMNS, "line_no"]
_EARLIER_KEY_COLUMNS = [f"earlier_{name}" for name in _LINE_KEY_COLUMNS]
_SIGNATURE_COLUMNS = ["bag", "size", "bits_0", "bits_1", "first_place", "prefix"]
_LINE_KEY_SCHEMA = "id long, checksum int, line_no int"
_SIGNATURE_SCHEMA = (
    "bag long, size int, bits_0 long, bits_1 long, first_place int, prefix array<int>"
)
_PAIR_SCHEMA = (
    f"{_LINE_KEY_SCHEMA}, earlier_id long, earlier_checksum int, earlier_line_no int"
)
# One posting per line and prefix word. `rest` counts the line's words from that word onward.
_POSTING_DTYPE = np.dtype(
    [(name, "i8") for name in ("id", "bits_0", "bits_1")]
    + [(name, "i4") for name in ("key", "checksum", "line_no", "size", "rest")]
)
Postings = np.ndarray | dict[str, np.ndarray]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PAIR_BATCH_SIZE = 1 << 16
_SAMPLES_PER_TILE = 32
_NUM_WORD_BUCKETS = 1 << 22
# The fast pass checks all of a line's candidates for a word if there are at most this many.
_MAX_FAST_PASS_CANDIDATES = 4


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Each line is treated as a set of words, with A-Z lowercased. It is removed if its Jaccard
    similarity to any earlier line, removed or not, is at least ``threshold``. Lines are ordered by
    ``doc_id`` and then by line number; null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.

    Lines without words are always kept. A null text stays null and has zero lines, and a text with
    every line removed becomes empty. Texts and lines are never truncated for comparison. Empty
    input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and be at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(*text_key(), col("text").cast("string"))
    first_occurrences = _find_first_occurrences(texts, min_similarity)
    retained_lines = (
        first_occurrences.join(
            _find_near_duplicate_lines(first_occurrences, texts, min_similarity),
            _LINE_KEY_COLUMNS,
            "left_anti",
        )
        .groupBy(*TEXT_KEY_COLUMNS)
        .agg(collect_list("line_no").alias("staying"))
    )
    rows = wrap_rows(docs, *text_key()).join(
        _materialize(retained_lines), TEXT_KEY_COLUMNS, "left"
    )
    rewrite_udf = arrow_udf(_rewrite_texts, "text string, n_lines long, n_removed long")
    cleaned = with_columns_no_pushdown(
        rows, new=rewrite_udf(col("row.text").cast("string"), "staying")
    )
    return unwrap_rows(
        cleaned, {name: cleaned.new[name] for name in ("text", "n_lines", "n_removed")}
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Stage a result as Parquet and clean up its shuffle files, limiting disk usage to one step."""
    with unless_set(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage_as_parquet(df)


def _find_first_occurrences(texts: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the signature and earliest line key of each distinct non-blank line."""
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(texts)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                yield _compute_line_signatures(
                    batch.select(TEXT_KEY_COLUMNS)[rows],
                    chunk,
                    frequency_levels.value,
                    min_similarity,
                )

    lines = texts.mapInArrow(
        compute_signatures, f"{_LINE_KEY_SCHEMA}, {_SIGNATURE_SCHEMA}"
    )
    first_occurrences = lines.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.min(struct(*_LINE_KEY_COLUMNS)).alias("first")
    )
    return _materialize(first_occurrences.select("first.*", *_SIGNATURE_COLUMNS))


def _compute_line_signatures(
    keys: pa.RecordBatch,
    texts: list[bytes],
    frequency_levels: np.ndarray,
    min_similarity: Fraction,
) -> pa.RecordBatch:
    """Compute the signature that the filters use in place of each line's words.

    Each word flips one bit of a 128-bit bitmap, so the Hamming distance is a lower bound on the
    number of differing words. Words that occur once in the corpus cannot match, so the prefix
    skips them.
    """
    lines_per_text = [text.lower().split(b"\n") for text in texts]
    words = hash_words([line for lines in lines_per_text for line in lines])
    word_sets = words.holding(
        to_rarity_sort_keys(words.values, frequency_levels)
    ).distinct()
    sizes = word_sets.sizes
    max_unmatched_words = (
        sizes
        * (min_similarity.denominator - min_similarity.numerator)
        // min_similarity.denominator
    )
    prefix = ragged_arange(
        word_sets.bounds[:-1], np.minimum(max_unmatched_words + 1, sizes)
    )
    prefix = prefix.holding(word_sets.values[prefix.values])
    indexed_prefix = prefix.where(~occurs_once(prefix.values))
    bit_index = word_sets.values & 63
    bitmap_half = word_sets.values >> 6 & 1
    lines = Ragged(sizes, offsets_from_sizes([len(lines) for lines in lines_per_text]))
    columns = {
        **{name: keys[name].take(lines.owners()) for name in TEXT_KEY_COLUMNS},
        "line_no": lines.places().astype(np.int32),
        "bag": words.reduce(np.add).view(np.int64),
        "size": sizes.astype(np.int32),
        "bits_0": word_sets.holding((bitmap_half ^ 1) << bit_index)
        .reduce(np.bitwise_xor)
        .view(np.int64),
        "bits_1": word_sets.holding(bitmap_half << bit_index)
        .reduce(np.bitwise_xor)
        .view(np.int64),
        "first_place": (prefix.sizes - indexed_prefix.sizes).astype(np.int32),
        "prefix": indexed_prefix.holding(
            indexed_prefix.values.astype(np.int32)
        ).to_arrow(),
    }
    return pa.record_batch(columns).filter(sizes > 0)


def _find_near_duplicate_lines(
    lines: DataFrame, texts: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the keys of lines that are similar to an earlier line.

    When a large cluster is split, a fast pass leaves the first line of each split unresolved.
    Those lines are compared in the next pass. Passes repeat as long as each one at least halves
    the number of lines in oversized posting lists.
    """
    matched_dfs, unresolved_dfs = [], []
    remaining_lines = lines
    remaining_count = float("inf")
    while True:
        split_depths = lines.sparkSession.sparkContext.broadcast(
            _estimate_split_depths(remaining_lines)
        )
        likely_pairs = _materialize(
            _find_likely_candidates(remaining_lines, split_depths, min_similarity)
        )
        matched_dfs.append(_verify_pairs(likely_pairs, texts, min_similarity))
        unresolved_dfs.append(likely_pairs.where("has_more").select(*_LINE_KEY_COLUMNS))
        if not split_depths.value.any():
            break
        split_list_lines = _filter_lines_in_split_lists(remaining_lines, split_depths)
        remaining_lines = _materialize(
            split_list_lines.join(matched_dfs[-1], _LINE_KEY_COLUMNS, "left_anti")
        )
        unresolved_dfs.append(remaining_lines.select(*_LINE_KEY_COLUMNS))
        previous_count = remaining_count
        remaining_count = remaining_lines.count()
        if (
            remaining_count <= LINES_PER_TILE.of(lines.sparkSession)
            or remaining_count > previous_count / 2
        ):
            break
    matched_keys = reduce(DataFrame.union, matched_dfs)
    unresolved_keys = (
        reduce(DataFrame.union, unresolved_dfs)
        .distinct()
        .join(matched_keys, _LINE_KEY_COLUMNS, "left_anti")
    )
    probes = Lookup(unresolved_keys, _LINE_KEY_COLUMNS)
    if probes.is_empty:
        return matched_keys
    candidates = _materialize(
        _find_all_candidates(_materialize(probes.join(lines)), lines, min_similarity)
    )
    return matched_keys.union(_verify_pairs(candidates, texts, min_similarity))


def _estimate_split_depths(lines: DataFrame) -> np.ndarray:
    """Return a fixed-size table of how many times to halve each posting list to fit a tile.

    List lengths are estimated from a sample. This only affects load balancing, never the matches.
    """
    tile_size = LINES_PER_TILE.of(lines.sparkSession)
    stride = max(tile_size // _SAMPLES_PER_TILE, 1)
    skewed_buckets = (
        lines.where(pmod("bag", lit(stride)) == 0)
        .select(explode("prefix").alias("word"))
        .groupBy("word")
        .agg((count("*") * stride / tile_size).alias("tiles"))
        .where("tiles > 1")
        .groupBy(pmod("word", lit(_NUM_WORD_BUCKETS)))
        .agg(ceil(log2(F.max("tiles"))))
        .toArrow()
    )
    split_depths = np.zeros(_NUM_WORD_BUCKETS, np.uint8)
    split_depths[skewed_buckets[0].to_numpy()] = skewed_buckets[1].to_numpy()
    return split_depths


def _filter_lines_in_split_lists(
    lines: DataFrame, split_depths: Broadcast
) -> DataFrame:
    """Return the lines with at least one prefix word whose posting list was split."""

    def is_in_split_list(prefixes: pa.Array) -> pa.Array:
        words = _to_ragged(prefixes)
        return pa.array(
            words.where(split_depths.value[words.values % _NUM_WORD_BUCKETS]).sizes > 0
        )

    return lines.where(arrow_udf(is_in_split_list, "boolean")("prefix"))


def _find_likely_candidates(
    lines: DataFrame, split_depths: Broadcast, min_similarity: Fraction
) -> DataFrame:
    """Pair each line with its earlier candidates for each prefix word.

    If a word yields too many candidates, return only the closest and set ``has_more``.
    """

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        words = _to_ragged(batch["prefix"])
        line_indices = words.owners()
        postings = np.empty(len(words.values), _POSTING_DTYPE)
        for name in (*_LINE_KEY_COLUMNS, "size", "bits_0", "bits_1"):
            postings[name] = batch[name].to_numpy()[line_indices]
        word_positions = batch["first_place"].to_numpy()[line_indices] + words.places()
        postings["rest"] = postings["size"] - word_positions
        num_splits = (
            np.uint64(1) << split_depths.value[words.values % _NUM_WORD_BUCKETS]
        )
        split_ids = (
            splitmix64_mix(batch["bag"].to_numpy().view(np.uint64))[line_indices]
            & num_splits - 1
        )
        postings["key"] = words.values ^ splitmix64_mix(split_ids).astype(np.int32)
        return postings

    def select_candidates(postings: np.ndarray, bounds: np.ndarray) -> dict:
        candidate_counts = np.zeros(len(postings), np.int64)
        closest = np.full(len(postings), 1 << 62)
        capped_pairs = [np.zeros((2, 0), np.int64)]
        for later, earlier, distance in _generate_filtered_pairs(
            postings, bounds, min_similarity
        ):
            np.add.at(candidate_counts, later, 1)
            np.minimum.at(closest, later, distance << 32 | earlier)
            capped_pairs.append(
                np.stack([later, earlier])[
                    :, candidate_counts[later] <= _MAX_FAST_PASS_CANDIDATES
                ]
            )
        has_more = candidate_counts > _MAX_FAST_PASS_CANDIDATES
        capped_pairs = np.hstack(capped_pairs)
        closest_pairs = np.flatnonzero(has_more), closest[has_more] & 0xFFFFFFFF
        later, earlier = np.hstack(
            [capped_pairs[:, ~has_more[capped_pairs[0]]], closest_pairs]
        )
        return {
            **_build_pair_columns(postings, later, earlier),
            "has_more": has_more[later],
        }

    estimated_postings = (
        lines.agg(F.sum(col("size") * float(1 - min_similarity) + 1)).first()[0] or 0
    )
    schema = f"{_PAIR_SCHEMA}, has_more boolean"
    pairs = map_record_groups(
        lines,
        build_postings,
        _POSTING_DTYPE,
        int(estimated_postings),
        select_candidates,
        schema,
    )
    return pairs.groupBy(*_LINE_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS).agg(
        F.max("has_more").alias("has_more")
    )


def _find_all_candidates(
    probes: DataFrame, lines: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Pair each line in ``probes`` with every earlier line that passes the filters."""

    def build_postings(df: DataFrame, is_probe: bool) -> DataFrame:
        role_exprs = f"{is_probe} AS is_probe", f"NOT {is_probe} AS is_member"
        exploded = df.select("*", posexplode("prefix").alias("place", "key"))
        remaining_words = expr("size - first_place - place")
        return exploded.withColumn("rest", remaining_words).selectExpr(
            *_POSTING_DTYPE.names, *role_exprs
        )

    def generate_probe_pairs(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[dict]:
        postings = {name: np.asarray(batch[name]) for name in batch.column_names}
        for later, earlier, _ in _generate_filtered_pairs(
            postings, bounds, min_similarity
        ):
            is_probe_pair = postings["is_probe"][later] & postings["is_member"][earlier]
            yield _build_pair_columns(
                postings, later[is_probe_pair], earlier[is_probe_pair]
            )

    probe_postings = build_postings(probes, is_probe=True)
    range_aggs = [
        F.min("size").alias("low"),
        F.max("size").alias("high"),
        F.max("id").alias("last"),
    ]
    numerator, denominator = min_similarity.as_integer_ratio()
    member_postings = (
        Lookup(probe_postings.groupBy("key").agg(*range_aggs), ["key"])
        .join(build_postings(lines, is_probe=False))
        .where(
            f"size * {denominator}L >= low * {numerator}L AND size * {numerator}L <= high * {denominator}L"
        )
        .where("id <= last")
    )
    tile_fraction = lit(1 / LINES_PER_TILE.of(lines.sparkSession))
    tiles = assign_tiles(
        _materialize(
            probe_postings.union(member_postings.select(probe_postings.columns))
        ),
        "key",
        _LINE_KEY_COLUMNS,
        tile_fraction,
    )
    return map_groups(
        tiles, ["key", "tile"], generate_probe_pairs, _PAIR_SCHEMA
    ).distinct()


def _generate_filtered_pairs(
    postings: Postings, bounds: np.ndarray, min_similarity: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (later row, earlier row, Hamming distance) for in-group pairs that pass all filters.

    At threshold t, sets of sizes a and b need an overlap of (a + b) t / (1 + t). If the word they
    are joined on is their first shared word, the overlap is at most the ``rest`` of either.
    """
    size, remaining_words = (
        postings[name].astype(np.int64) for name in ("size", "rest")
    )
    bitmaps = [postings[name].astype(np.uint64) for name in ("bits_0", "bits_1")]
    numerator, denominator = min_similarity.as_integer_ratio()
    length_bound = size * denominator // numerator
    position_bound = remaining_words * (numerator + denominator) // numerator - size
    max_candidate_size = np.minimum(length_bound, position_bound).clip(0, size.max())

    group = Ragged(size, bounds).owners() << 32
    order = np.argsort(group | size)
    ends = np.searchsorted(
        (group | size)[order], (group | max_candidate_size)[order], side="right"
    )
    starts = np.arange(1, len(order) + 1)
    counts = (ends - starts).clip(0)
    for batch_slice in batch_slices_by_size(counts, _PAIR_BATCH_SIZE):
        smaller = np.repeat(order[batch_slice], counts[batch_slice])
        larger = order[ragged_arange(starts[batch_slice], counts[batch_slice]).values]
        passes_filter = size[smaller] <= max_candidate_size[larger]
        smaller, larger = smaller[passes_filter], larger[passes_filter]
        distance = sum(
            np.bitwise_count(bitmap[smaller] ^ bitmap[larger]).astype(np.int64)
            for bitmap in bitmaps
        )
        passes_filter = distance * (numerator + denominator) <= (
            size[smaller] + size[larger]
        ) * (denominator - numerator)
        smaller, larger, distance = (
            smaller[passes_filter],
            larger[passes_filter],
            distance[passes_filter],
        )
        for later, earlier in ((smaller, larger), (larger, smaller)):
            is_later = _is_later_line(postings, later, earlier)
            yield later[is_later], earlier[is_later], distance[is_later]


def _is_later_line(
    postings: Postings, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    is_later = np.zeros(len(left_indices), bool)
    for name in reversed(_LINE_KEY_COLUMNS):
        left = postings[name][left_indices]
        right = postings[name][right_indices]
        is_later = np.where(left == right, is_later, left > right)
    return is_later


def _build_pair_columns(
    postings: Postings, later: np.ndarray, earlier: np.ndarray
) -> dict:
    columns = [
        postings[name][rows] for rows in (later, earlier) for name in _LINE_KEY_COLUMNS
    ]
    return dict(zip([*_LINE_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS], columns))


def _to_ragged(lists: pa.Array) -> Ragged:
    return Ragged(
        lists.flatten().to_numpy(), offsets_from_sizes(lists.value_lengths().to_numpy())
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the later line's key for each pair whose Jaccard similarity meets the threshold."""

    def is_similar(left: bytes, right: bytes) -> bool:
        a = set(left.lower().split())
        b = set(right.lower().split())
        return (
            len(a & b) * min_similarity.denominator
            >= len(a | b) * min_similarity.numerator
        )

    def are_similar(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        return pa.array(
            map(is_similar, left_lines.to_pylist(), right_lines.to_pylist()), pa.bool_()
        )

    line_keys = pairs.select(*_LINE_KEY_COLUMNS).union(
        pairs.select(*_EARLIER_KEY_COLUMNS)
    )
    line_numbers = line_keys.groupBy(*TEXT_KEY_COLUMNS).agg(
        collect_set("line_no").alias("numbers")
    )
    extract_lines_expr = "inline(transform(numbers, n -> struct(n, binary(lines[n])))) AS (line_no, line)"
    split_texts = (
        Lookup(line_numbers, TEXT_KEY_COLUMNS)
        .join(texts)
        .withColumn("lines", split("text", "\n"))
    )
    lines = _materialize(
        split_texts.selectExpr(*TEXT_KEY_COLUMNS, extract_lines_expr).distinct()
    )
    line_pairs = pairs.join(lines, _LINE_KEY_COLUMNS).join(
        lines.toDF(*_EARLIER_KEY_COLUMNS, "earlier_line"), _EARLIER_KEY_COLUMNS
    )
    is_match = arrow_udf(are_similar, "boolean")("line", "earlier_line")
    return _materialize(line_pairs.where(is_match).select(*_LINE_KEY_COLUMNS))


def _rewrite_texts(texts: pa.Array, staying: pa.Array) -> pa.Array:
    """Keep only blank lines and those listed in ``staying``, and count total and removed lines."""
    cleaned, n_lines, n_removed = [], [], []
    for text, line_numbers in zip(texts.cast(pa.large_binary()), staying):
        lines = text.as_py().split(b"\n") if text.is_valid else []
        retained_numbers = (
            set(line_numbers.values.to_numpy().tolist())
            if line_numbers.is_valid
            else ()
        )
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if line_no in retained_numbers or not line.strip()
        ]
        cleaned.append(b"\n".join(retained_lines) if text.is_valid else None)
        n_lines.append(len(lines))
        n_removed.append(len(lines) - len(retained_lines))
    counts = [pa.array(column, pa.int64()) for column in (n_lines, n_removed)]
    columns = [pa.array(cleaned, pa.binary()).view(pa.string()), *counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_removed"])
