"""Words, shingles and their 64-bit hashes, for many texts at a time, inside a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of anything but blank, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are worked on in chunks that keep their arrays in the processor's cache.
_CHUNK_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_IS_LETTER_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class Ragged(NamedTuple):
    """Rows of different lengths in one array: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def places(self) -> np.ndarray:
        """The place of each value in its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def holding(self, values: np.ndarray) -> "Ragged":
        """Other values in the same rows."""
        return self._replace(values=values)

    def where(self, keep: np.ndarray) -> "Ragged":
        kept = np.flatnonzero(keep)
        return self._make((self.values[kept], np.searchsorted(kept, self.bounds)))

    def distinct(self) -> "Ragged":
        """Each row as a sorted set."""
        ordered, is_new = self._sorted_runs()
        return ordered.where(is_new[:-1])

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Each row as a sorted set, and how often the row held each of those values."""
        ordered, is_new = self._sorted_runs()
        return ordered.where(is_new[:-1]), np.diff(np.flatnonzero(is_new))

    def _sorted_runs(self) -> tuple["Ragged", np.ndarray]:
        """The sorted rows, and a mark at the start of each run of equal values and at the end."""
        ordered = self.holding(self.values.copy())
        for row in ordered.rows():
            row.sort()
        is_new = np.ones(len(self.values) + 1, bool)
        is_new[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_new[self.bounds] = True
        return ordered, is_new

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """One result per row, and zero for an empty one."""
        filled = self.sizes > 0
        reduced = operation.reduceat(self.values, self.bounds[:-1][filled])
        result = np.zeros((len(filled), *reduced.shape[1:]), reduced.dtype)
        result[filled] = reduced
        return result

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def offsets_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """The bounds of rows with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Row i counts ``sizes[i]`` numbers up from ``starts[i]``."""
    bounds = offsets_from_sizes(sizes)
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
    )


def batch_slices_by_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``total`` plus their last item."""
    batch = offsets_from_sizes(sizes)[:-1] // total
    cuts = np.flatnonzero(np.diff(batch, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(sizes)]))


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Whole texts as UTF-8, a few at a time, with their rows. A null is an empty text."""
    encoded = texts.cast(pa.large_binary())
    for rows in batch_slices_by_size(
        pc.binary_length(encoded).fill_null(0).to_numpy() + 1, _CHUNK_BYTES
    ):
        yield rows, [text or b"" for text in encoded[rows].to_pylist()]


def concat_text_bytes(texts: Sequence[bytes]) -> Ragged:
    """The texts' bytes, each followed by a line feed. Blanks after the last allow 8-byte reads."""
    data = np.frombuffer(b"\n".join([*texts, b" " * 8]), np.uint8)
    return Ragged(data, offsets_from_sizes([len(text) + 1 for text in texts]))


def is_space(codes: np.ndarray) -> np.ndarray:
    """Which unsigned bytes or code points part words."""
    return (codes == 32) | (codes - 9 < 5)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def find_alnum_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The :func:`runs` of letters and digits in :func:`joined_bytes` of valid UTF-8."""
    inside = _IS_LETTER_BYTE.take(data)
    # Outside ASCII, runs are parted by the signs of Latin-1 and by general punctuation.
    signs = np.flatnonzero(data == 0xC2)
    marks = np.flatnonzero(data == 0xE2)
    marks = marks[data[marks + 1] <= 0x81]
    inside[np.concatenate([signs, signs + 1, marks, marks + 1, marks + 2])] = False
    return runs(inside)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of :func:`joined_bytes`, taken eight bytes at a time."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def block(start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return eights[start] & _PREFIX_BYTE_MASKS.take(length, mode="clip")

    lengths = ends - starts
    hashes = splitmix64_mix(
        lengths.view(np.uint64) * _HASH_MULTIPLIER ^ block(starts, lengths)
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        rest = lengths[longer] - done
        hashes[longer] = splitmix64_mix(
            hashes[longer] ^ block(starts[longer] + done, rest)
        )
        longer = longer[rest > 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_words(texts: Sequence[bytes]) -> Ragged:
    """The hash of every word, in order, in one row per text."""
    data, bounds = concat_text_bytes(texts)
    starts, ends = runs(~is_space(data))
    return Ragged(hash_spans(data, starts, ends), np.searchsorted(starts, bounds))


def windows(words: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of up to ``width`` words from each word on, and whether its text has so many."""
    remaining = np.repeat(words.bounds[1:], words.sizes) - np.arange(len(words.values))
    hashes = words.values.copy()
    for step in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes[:-step] += words.values[step:] * (remaining[:-step] > step)
    return splitmix64_mix(hashes), remaining >= width


def shingle_sets(texts: Sequence[bytes], width: int) -> Ragged:
    """Each text's distinct shingles, with A-Z in lower case. A shorter text is one shingle."""
    words = hash_words([text.lower() for text in texts])
    hashes, is_shingle = windows(words, width)
    is_shingle[words.bounds[:-1][words.sizes > 0]] = True
    return words.holding(hashes).where(is_shingle).distinct()
