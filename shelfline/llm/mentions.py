"""Corpus scans for text spans that are, or might be, personal data (PII).

A *mention* is a span, in code points, with its value and context patterns; see :mod:`slots`. Any
word could be a mention, so they are never fully enumerated. Instead, each scan takes the target
values or patterns and either counts or returns the matching slots.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline.llm.frames import (
    TEXT_KEY_COLUMNS,
    broadcast_with_classes,
    limit_arrow_batch_size,
    text_key,
)
from shelfline.llm.sieve import build_bloom_filter
from shelfline.llm.slots import TextFields
from shelfline.llm.words import Ragged, iter_text_chunks
from shelfline.sources.scratch import stage_as_parquet

BASE_PII_TYPES = ("email", "ip", "card", "phone")
CANDIDATE_PII_TYPE = "identifier"

# The lookbehinds don't affect the matches. They keep the search linear on long non-matching runs.
_PII_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT_PATTERN = re.compile(r"[0-9]")
_MENTION_SCHEMA = "id long, checksum int, kind string, start int, end int, value long, patterns array<long>"
_COUNT_FLUSH_THRESHOLD = 1 << 18

# Computes the keys that a scan matches on, yielding one or more arrays for the given slots.
SlotKeyFunction = Callable[[TextFields, np.ndarray, np.ndarray], Iterator[np.ndarray]]


def by_value(
    fields: TextFields, first: np.ndarray, last: np.ndarray
) -> Iterator[np.ndarray]:
    yield fields.values(first, last)


def by_pattern(
    fields: TextFields, first: np.ndarray, last: np.ndarray
) -> Iterator[np.ndarray]:
    return fields.patterns(first, last)


def find_base_mentions(docs: DataFrame) -> DataFrame:
    """Return a mention for each valid match of a base PII type."""

    def extract_mentions(
        doc_keys: pa.RecordBatch, texts: list[bytes]
    ) -> Iterator[pa.RecordBatch]:
        # Prefilter the texts: every base PII type contains a digit or an at sign.
        candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
        texts = [texts[row] for row in candidate_rows.to_pylist()]
        matches = [
            (i, *span)
            for i, text in enumerate(texts)
            for span in find_base_spans(text.decode())
        ]
        if matches:
            text_indices, pii_types, *span = map(np.array, zip(*matches))
            fields = TextFields(texts)
            slots = fields.covering(text_indices, *span)
            yield _build_mention_batch(
                doc_keys.take(candidate_rows).take(text_indices),
                pii_types,
                span,
                fields,
                *slots
            )

    return stage_as_parquet(_scan_documents(docs, extract_mentions, _MENTION_SCHEMA))


def count_slots(
    docs: DataFrame, target_keys: DataFrame, key_func: SlotKeyFunction
) -> DataFrame:
    """Add a corpus-wide ``slots`` count for each ``key`` in the materialized ``target_keys``."""
    num_keys = target_keys.count()
    bloom_filter = broadcast_with_classes(
        docs.sparkSession, build_bloom_filter(target_keys, num_keys)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for _, texts in _iter_text_chunks(batches):
            fields = TextFields(texts)
            for keys in (
                keys for slots in fields.slots() for keys in key_func(fields, *slots)
            ):
                unique_keys, key_counts = np.unique(
                    keys[bloom_filter.value.passing(keys)], return_counts=True
                )
                counts.update(dict(zip(unique_keys.tolist(), key_counts.tolist())))
            if len(counts) >= _COUNT_FLUSH_THRESHOLD:
                yield _flush_counts(counts)
        yield _flush_counts(counts)

    counts = _select_texts(docs.where(lit(num_keys > 0))).mapInArrow(
        count_partition, "key long, slots long"
    )
    return target_keys.join(
        counts.groupBy("key").agg(F.sum("slots").alias("slots")), "key"
    )


def find_slot_mentions(
    docs: DataFrame, target_keys: DataFrame, key_func: SlotKeyFunction
) -> DataFrame:
    """Return mentions for the slots that match a ``key`` in the materialized ``target_keys``.

    Slots that overlap a base PII match are excluded. The result may include a few Bloom filter
    false positives.
    """
    bloom_filter = broadcast_with_classes(
        docs.sparkSession, build_bloom_filter(target_keys, target_keys.count())
    )

    def extract_mentions(
        doc_keys: pa.RecordBatch, texts: list[bytes]
    ) -> Iterator[pa.RecordBatch]:
        fields = TextFields(texts)
        matched_slots = [np.zeros((2, 0), np.int64)]
        for slots in fields.slots():
            hit_indices = [
                bloom_filter.value.passing(keys) for keys in key_func(fields, *slots)
            ]
            matched_slots.append(
                np.take(slots, np.unique(np.concatenate(hit_indices)), axis=1)
            )
        slots = np.hstack(matched_slots)
        slots = slots[:, ~_overlaps_base_match(texts, *fields.spans(*slots))]
        text_indices, *span = fields.spans(*slots)
        yield _build_mention_batch(
            doc_keys.take(text_indices),
            np.full(len(text_indices), CANDIDATE_PII_TYPE),
            span,
            fields,
            *slots
        )

    return stage_as_parquet(_scan_documents(docs, extract_mentions, _MENTION_SCHEMA))


def hash_identifiers(identifiers: DataFrame) -> DataFrame:
    """Return the ``value`` hash of each ``text`` that fits in a single slot."""

    def hash_texts(_: pa.RecordBatch, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        fields, field_counts = TextFields(texts), None
        for first, last in fields.slots():
            text_indices, _, _ = fields.spans(first, last)
            field_counts = (
                np.bincount(text_indices) if field_counts is None else field_counts
            )
            is_full_text = field_counts[text_indices] == last - first + 1
            yield pa.record_batch(
                {"value": fields.values(first[is_full_text], last[is_full_text])}
            )

    return _scan_documents(
        identifiers.withColumn("doc_id", lit(0)), hash_texts, "value long"
    )


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (PII type, start, end) for each valid match, ordered by type and then by position."""
    for pii_type in BASE_PII_TYPES:
        if pii_type != "email" or "@" in text:
            matches = _PII_PATTERNS[pii_type].finditer(text)
            yield from (
                (pii_type, *match.span())
                for match in matches
                if _is_valid_match(pii_type, match[0])
            )


def _scan_documents(
    docs: DataFrame,
    process_chunk: Callable[[pa.RecordBatch, list[bytes]], Iterator],
    schema: str,
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_keys, texts in _iter_text_chunks(batches):
            yield from process_chunk(doc_keys, texts)

    return _select_texts(docs).mapInArrow(scan_partition, schema)


def _select_texts(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*text_key(), col("text").cast("string"))


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield (document keys, texts) in small chunks, replacing any invalid UTF-8."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            valid_texts = [text.decode(errors="replace").encode() for text in texts]
            yield batch.select(TEXT_KEY_COLUMNS)[rows], valid_texts


def _flush_counts(counts: Counter) -> pa.RecordBatch:
    columns = [
        pa.array(list(column), pa.int64())
        for column in (counts.keys(), counts.values())
    ]
    counts.clear()
    return pa.record_batch(columns, ["key", "slots"])


def _build_mention_batch(
    doc_keys: pa.RecordBatch,
    pii_types: np.ndarray,
    span: list,
    fields: TextFields,
    *slots: np.ndarray
) -> pa.RecordBatch:
    pattern_matrix = np.column_stack(list(fields.patterns(*slots)))
    patterns = Ragged(
        pattern_matrix.ravel(),
        np.arange(len(pattern_matrix) + 1) * pattern_matrix.shape[1],
    )
    columns = [pa.array(pii_types, pa.string()), *np.int32(span), fields.values(*slots)]
    columns.append(patterns.where(patterns.values != 0).to_arrow())
    return pa.record_batch([*doc_keys.columns, *columns], _MENTION_SCHEMA.split()[::2])


def _overlaps_base_match(
    texts: list[bytes], text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the spans that overlap a base PII match.

    A span overlaps a match if more matches start before its end than end at or before its start.
    """
    matches = [
        (text_index << 32 | start, text_index << 32 | end)
        for text_index in np.unique(text_indices).tolist()
        for _, start, end in find_base_spans(texts[text_index].decode())
    ]
    match_starts, match_ends = np.sort(
        np.array(matches, np.int64).reshape(-1, 2), axis=0
    ).T
    num_started = np.searchsorted(match_starts, text_indices << 32 | ends)
    return num_started > np.searchsorted(
        match_ends, text_indices << 32 | starts, side="right"
    )


def _is_valid_match(pii_type: str, value: str) -> bool:
    if pii_type == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _DIGIT_PATTERN.findall(value)
    if pii_type == "card":
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return pii_type == "email" or 8 <= len(digits) <= 15


def _passes_luhn(digits: list[str]) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
