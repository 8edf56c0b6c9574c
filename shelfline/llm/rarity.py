"""Global word ordering by ascending corpus frequency, using a fixed-size count table.

Every word occurrence is counted in its hash bucket. Colliding words share a count, so frequencies
can only be overestimated. Counts are quantized to log-scale frequency levels, so the table takes
4 MB regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.words import iter_text_chunks, hash_words
from shelfline.session import task_count

_HASH_BITS = 22
_LEVEL_BITS = 6
_MIN_STRIPES = 64


def compute_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return each hash bucket's frequency level for the ASCII-lowercased words in ``text``.

    Each task computes partial counts, which are split into stripes and merged in parallel.
    """
    num_stripes = max(1 << task_count(texts.sparkSession).bit_length(), _MIN_STRIPES)
    stripe_width = (1 << _HASH_BITS) // num_stripes

    def merge_stripe(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "strip": pa.array(group_key),
                "levels": [_merge_counts_to_levels(batches, stripe_width)],
            }
        )

    partial_counts_df = texts.select("text").mapInArrow(
        partial(_count_words, strips=num_stripes),
        "strip int, slots binary, counts binary",
    )
    levels_df = partial_counts_df.groupBy("strip").applyInArrow(
        merge_stripe, "strip int, levels binary"
    )
    levels = np.zeros((num_stripes, stripe_width), np.uint8)
    for stripe_id, stripe_levels in levels_df.collect():
        levels[stripe_id] = np.frombuffer(stripe_levels, np.uint8)
    return levels.ravel()


def to_rarity_sort_keys(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Pack each word's frequency level into the high bits of its hash so rare words sort first."""
    word_levels = levels.take(_hash_to_bucket(hashes)).astype(np.uint64)
    return word_levels << 64 - _LEVEL_BITS | hashes >> _LEVEL_BITS


def occurs_once(sort_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the :func:`to_rarity_sort_keys` keys whose words are known to occur once."""
    return sort_keys >> 64 - _LEVEL_BITS == 0


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _HASH_BITS).view(np.int64)


def _count_words(
    batches: Iterator[pa.RecordBatch], strips: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((strips, (1 << _HASH_BITS) // strips), np.uint32)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            word_hashes = hash_words([text.lower() for text in texts])
            np.add.at(counts.ravel(), _hash_to_bucket(word_hashes.values), np.uint32(1))
    yield pa.record_batch(
        {
            "strip": np.arange(strips, dtype=np.int32),
            "slots": [
                np.flatnonzero(stripe).astype(np.uint16).tobytes() for stripe in counts
            ],
            "counts": [stripe[stripe > 0].tobytes() for stripe in counts],
        }
    )


def _merge_counts_to_levels(
    batches: Iterator[pa.RecordBatch], stripe_width: int
) -> bytes:
    totals = np.zeros(stripe_width, np.int64)
    for batch in batches:
        for buckets, counts in zip(
            batch["slots"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[np.frombuffer(buckets, np.uint16)] += np.frombuffer(
                counts, np.uint32
            )
    return (
        np.minimum(2 * np.log2(totals.clip(1)), (1 << _LEVEL_BITS) - 1)
        .astype(np.uint8)
        .tobytes()
    )
