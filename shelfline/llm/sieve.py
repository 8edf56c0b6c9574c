"""A size-bounded Bloom filter for testing membership of 64-bit hashes on executors."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Caps the filter at 32 MB. Beyond four million keys the false positive rate rises, which affects
# performance but not correctness.
_MOST_WORD_BITS = 22
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """A blocked Bloom filter. It has no false negatives; a join must remove its false positives."""

    words: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        words = self.words.take(hashes & len(self.words) - 1)
        indices = np.flatnonzero(words >> (hashes >> _BIT_SHIFTS[0] & 63) & 1)
        for shift in _BIT_SHIFTS[1:]:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def build_bloom_filter(keys: DataFrame, count: int) -> BloomFilter:
    """Build a Bloom filter from the ``key`` column, sized for ``count`` hashes.

    Only the filter's 64-bit words are collected to the driver.
    """
    words = np.zeros(1 << min((8 * count).bit_length(), _MOST_WORD_BITS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    keys_by_word = keys.groupBy(expr(f"key & {len(words) - 1}"))
    word_masks = keys_by_word.agg(expr(f"bit_or({mask_sql})")).toArrow()
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return BloomFilter(words)
