"""Tokenize documents and split their token IDs into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfline.llm.frames import limit_arrow_batch_size
from shelfline.llm.words import (
    Ragged,
    offsets_from_sizes,
    hash_spans,
    is_space,
    concat_text_bytes,
    ragged_arange,
    runs,
    iter_text_chunks,
)

# Token IDs are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, doc_tokens long, ids binary"
)

_WHITESPACE_TEST_TEXT = "Two words,\tit's 12 é \u0301  x\r\n\n.\x0b'll\x0c end "
_SEPARATOR = " ~ "
_CACHE_SLOTS = 1 << 22
_CACHED_ID_BYTES = 48 << 20
# Tokenizer throughput is highest on texts of a few dozen words.
_WORDS_AT_ONCE, _WORDS_PER_TEXT = 256, 32


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents into one row per piece, with ``PIECE_SCHEMA`` plus ``passthrough_cols``.

    Each document is encoded as its token IDs followed by ``end_id``, for a total of ``doc_tokens``;
    null or empty text yields only ``end_id``. Only documents longer than ``max_tokens`` are split,
    into full-length pieces and a remainder. ``ids`` is serialized as ``TOKEN_ID_DTYPE`` bytes.
    Every row is tokenized, including duplicates and rows with a null ID. All other columns are
    dropped. Empty input produces an empty result.
    """
    tokenize_partition = make_partition_tokenizer(
        docs.sparkSession, tokenizer_path, max_tokens, end_id
    )
    schema = StructType(
        [*StructType.fromDDL(PIECE_SCHEMA), *docs.select(*passthrough_cols).schema]
    )
    return select_tokenizer_input(docs, *passthrough_cols).mapInArrow(
        tokenize_partition, schema
    )


def select_tokenizer_input(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the columns expected by the function from :func:`make_partition_tokenizer`."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *passthrough_cols
    )


def make_partition_tokenizer(
    spark: SparkSession, tokenizer_path: str, max_tokens: int, end_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the per-partition function of :func:`tokenize_into_pieces`, for reuse by operators.

    The tokenizer file is read on the driver.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for a token")
    limit_arrow_batch_size(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast across tasks, which keeps the encoder cache warm.
        if "encoder" not in (worker_state := tokenizer_broadcast.value):
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"]):
                yield _split_into_pieces(
                    batch[row_slice],
                    worker_state["encoder"].encode(texts),
                    max_tokens,
                    end_id,
                )

    return tokenize_partition


class CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word if the tokenizer ignores whitespace.

    Caching is many times faster because most words in a corpus repeat. The cache is direct-mapped
    by hash and bounded in size. Tokenizers that emit whitespace tokens encode whole texts instead.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_tokens = self._of_texts([_WHITESPACE_TEST_TEXT])
        word_tokens = self._of_texts(_WHITESPACE_TEST_TEXT.split())
        self._by_word = np.array_equal(text_tokens.values, word_tokens.values)
        self._separator = self._of_texts([_SEPARATOR]).values
        self._forget()

    def encode(self, texts: list[bytes]) -> Ragged:
        """Return the token IDs of each text."""
        if not self._by_word:
            return self._of_texts([text.decode(errors="replace") for text in texts])
        if len(self._ids) > _CACHED_ID_BYTES:
            self._forget()
        data, text_offsets = concat_text_bytes(texts)
        starts, ends = runs(~is_space(data))
        hashes = hash_spans(data, starts, ends).view(np.int64)
        slots = hashes & _CACHE_SLOTS - 1
        cached = self._cache.take(slots, axis=0)
        misses = np.flatnonzero(cached[:, 0] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        raw_bytes = data.tobytes()
        unique_misses = misses[first_indices]
        spans = zip(starts[unique_misses].tolist(), ends[unique_misses].tolist())
        entries = self._store([raw_bytes[start:end] for start, end in spans])
        self._cache[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], entries]
        )
        cached[misses, 1] = entries[inverse]
        token_indices = ragged_arange(cached[:, 1] >> 32, cached[:, 1] & 0xFFFFFFFF)
        token_ids = np.frombuffer(self._ids, TOKEN_ID_DTYPE).take(token_indices.values)
        return Ragged(
            token_ids, token_indices.bounds[np.searchsorted(starts, text_offsets)]
        )

    def _forget(self) -> None:
        self._cache, self._ids = np.zeros((_CACHE_SLOTS, 2), np.int64), bytearray()

    def _store(self, words: list[bytes]) -> np.ndarray:
        """Store the words' token IDs and return cache entries packed as ``start << 32 | count``."""
        encoded = self._of_words(words)
        start = len(self._ids) // TOKEN_ID_DTYPE.itemsize
        self._ids += encoded.values.tobytes()
        return (start + encoded.bounds[:-1]) << 32 | encoded.sizes

    def _of_words(self, words: list[bytes]) -> Ragged:
        """Encode words in separator-joined batches, or individually if the separator is ambiguous."""
        decoded = [word.decode(errors="replace") for word in words]
        token_ids = [np.zeros(0, TOKEN_ID_DTYPE)]
        sizes = [np.zeros(0, np.int64)]
        for start in range(0, len(decoded), _WORDS_AT_ONCE):
            batch = decoded[start : start + _WORDS_AT_ONCE]
            chunks = (
                batch[i : i + _WORDS_PER_TEXT]
                for i in range(0, len(batch), _WORDS_PER_TEXT)
            )
            joined_ids = self._of_texts(
                [_SEPARATOR.join([*chunk, ""]) for chunk in chunks]
            ).values
            is_separator = np.isin(joined_ids, self._separator, kind="sort")
            if len(self._separator) == 1 and is_separator.sum() == len(batch):
                encoded = Ragged(
                    joined_ids, np.append(0, np.flatnonzero(is_separator))
                ).where(~is_separator)
            else:
                encoded = self._of_texts(batch)
            token_ids.append(encoded.values)
            sizes.append(encoded.sizes)
        return Ragged(
            np.concatenate(token_ids), offsets_from_sizes(np.concatenate(sizes))
        )

    def _of_texts(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return Ragged(
            token_ids, offsets_from_sizes([len(encoding) for encoding in encodings])
        )


def _split_into_pieces(
    rows: pa.RecordBatch, tokens: Ragged, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    token_ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
    doc_lengths = tokens.sizes + 1
    piece_indices = ragged_arange(
        np.zeros(len(doc_lengths), np.int64), -(-doc_lengths // max_tokens)
    )
    doc_indices = piece_indices.owners()
    starts = piece_indices.values * max_tokens
    piece_lengths = np.minimum(doc_lengths[doc_indices] - starts, max_tokens)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_indices),
            "piece": piece_indices.values.astype(np.int32),
            "start": starts,
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": [
                piece.tobytes()
                for piece in Ragged(token_ids, offsets_from_sizes(piece_lengths)).rows()
            ],
            **{name: rows[name].take(doc_indices) for name in rows.schema.names[2:]},
        }
    )
