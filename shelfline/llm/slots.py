"""Extract candidate identifier spans and their lexical context patterns from text.

A *field* is an alphanumeric run, or several joined by punctuation, as in ``@jane_doe``. Digit
groups also merge across spaces and parentheses, as in ``(555) 123-4567``. A *slot* is a candidate
span of any one to four consecutive fields on a line. Its context patterns are built from adjacent
fields on that line, with ASCII letters lowercased and digits normalized to 0. All values and
patterns are represented as 64-bit hashes.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from shelfline.llm.words import (
    hash_spans,
    concat_text_bytes,
    find_alnum_runs,
    splitmix64_mix,
)

MAX_FIELDS_PER_SLOT = 4
# Number of context fields (before, after) the slot in each pattern. Only the first shape anchors a
# slot on both sides, so it is the only one that applies to multi-field slots.
PATTERN_SHAPES = ((1, 1), (1, 0), (2, 0), (3, 0), (0, 1), (0, 2))

_BYTE_VALUES = np.arange(256, dtype=np.uint8)
_IS_DIGIT, _IS_JOINER, _IS_DIGIT_JOINER, _IS_LEAD = (
    np.isin(_BYTE_VALUES, list(chars))
    for chars in (b"0123456789", b"._/@+-%#", b" ()-", b"@+#")
)
_NORMALIZED_BYTES = np.where(
    _IS_DIGIT, np.uint8(ord("0")), np.frombuffer(bytes(_BYTE_VALUES).lower(), np.uint8)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextFields:
    """Fields parsed from valid UTF-8 texts. Slots are identified by first and last field index."""

    def __init__(self, texts: Sequence[bytes]):
        self._data, self._bounds = concat_text_bytes(texts)
        self._starts, self._ends = _find_field_spans(self._data)
        self._lines = np.searchsorted(
            np.flatnonzero(self._data == ord("\n")), self._starts
        )
        self._exact = hash_spans(self._data, self._starts, self._ends)
        self._folded = hash_spans(
            _NORMALIZED_BYTES.take(self._data), self._starts, self._ends
        )

    def slots(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the first and last field indices of all slots, grouped by slot width."""
        for offset in range(min(MAX_FIELDS_PER_SLOT, len(self._lines))):
            first = np.flatnonzero(
                self._lines[offset:] == self._lines[: len(self._lines) - offset]
            )
            yield first, first + offset

    def values(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        hashes = self._exact[first]
        for offset in range(
            1, min(MAX_FIELDS_PER_SLOT, 1 + (last - first).max(initial=0))
        ):
            combined = splitmix64_mix(
                hashes * _HASH_MULTIPLIER
                + self._exact.take(first + offset, mode="clip")
            )
            hashes = np.where(first + offset <= last, combined, hashes)
        return hashes.view(np.int64)

    def patterns(self, first: np.ndarray, last: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slots' context pattern hashes per shape, with 0 where it does not apply."""
        lines = np.append(self._lines, [-1] * 3)
        is_single_field = first == last
        for shape_idx, (before, after) in enumerate(
            PATTERN_SHAPES[: None if is_single_field.any() else 1]
        ):
            hashes = np.full(len(first), shape_idx + 1, np.uint64)
            for offset in (*range(-before, 0), *range(1, after + 1)):
                hashes *= _HASH_MULTIPLIER
                hashes += self._folded.take(
                    (first if offset < 0 else last) + offset, mode="clip"
                )
            is_valid = (lines[first - before] == lines[last + after]) & (
                is_single_field | (shape_idx == 0)
            )
            yield splitmix64_mix(hashes).view(np.int64) * is_valid

    def spans(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each slot's text index and its start and end code point offsets in that text."""
        text_indices = (
            np.searchsorted(self._bounds, self._starts[first], side="right") - 1
        )
        offsets = self._code_points(
            [self._bounds[text_indices], self._starts[first], self._ends[last]]
        )
        return text_indices, *(offsets[1:] - offsets[0])

    def covering(
        self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the first and last field overlapping each code point span.

        Every span must overlap at least one field.
        """
        text_offsets = self._code_points(self._bounds[texts])
        field_starts, field_ends = self._code_points([self._starts, self._ends])
        first = np.searchsorted(field_ends, text_offsets + starts, side="right")
        return np.array([first, np.searchsorted(field_starts, text_offsets + ends) - 1])

    def _code_points(self, byte_offsets: Sequence) -> np.ndarray:
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self._data & 0xC0 == 0x80), byte_offsets
        )


def _find_field_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_alnum_runs(data)
    is_number = _IS_DIGIT[data[starts]] & _IS_DIGIT[data[ends - 1]]
    gap_first = data[ends[:-1]]
    gap_last = data[starts[1:] - 1]
    joins_by_punct = _IS_JOINER[gap_first] & _IS_JOINER[gap_last]
    joins_as_digits = (
        _IS_DIGIT_JOINER[gap_first]
        & _IS_DIGIT_JOINER[gap_last]
        & is_number[:-1]
        & is_number[1:]
    )
    is_continuation = np.zeros(len(starts) + 1, bool)
    is_continuation[1:-1] = (joins_by_punct | joins_as_digits) & (
        starts[1:] - ends[:-1] <= 2
    )
    prefix = data[starts - 1]
    in_parens = (prefix == ord("(")) & (data[ends] == ord(")")) & is_continuation[1:]
    return (starts - (_IS_LEAD[prefix] | in_parens))[~is_continuation[:-1]], ends[
        ~is_continuation[1:]
    ]
