"""Bounded sampling of labelled texts for classifier training."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from shelfline.llm.frames import uniform_hash
from shelfline.llm.words import splitmix64_mix, shingle_sets, iter_text_chunks
from shelfline.sources.scratch import materialize

# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_TEXT_BYTES_FRACTION = 1 / 8


class TrainingSample(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, non-binary and conflicting labels."""
    return (
        labels.where(
            col("doc_id").isNotNull() & col(label_col).cast("double").isin(0, 1)
        )
        .select("doc_id", col(label_col).cast("int").alias("given"))
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Collect at most ``max_rows`` untruncated labelled texts totalling at most ``max_bytes``.

    Sampling is hash-based, so it does not depend on partitioning, and keeps the classes roughly
    balanced until one runs out. Duplicate texts count once. A text is skipped if it exceeds the
    remaining byte budget or an eighth of the total budget. Only the selected texts leave the
    executors that read them.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    candidates = materialize(
        texts.select("doc_id", "text_hash", octet_length("text").alias("bytes"))
        .where(col("bytes") <= _MAX_TEXT_BYTES_FRACTION * max_bytes)
        .join(clean_binary_labels(labels, label_col), "doc_id")
        .groupBy("text_hash", "bytes", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    negative_count, positive_count = candidates.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    sort_key = uniform_hash("text_hash") * when(
        col("label") == 1, positive_count
    ).otherwise(negative_count)
    sampled_keys = (
        candidates.orderBy(sort_key, "text_hash", "label").limit(max_rows).toArrow()
    )
    selected_indices, remaining_bytes = [], max_bytes
    for index, size in enumerate(sampled_keys["bytes"].to_pylist()):
        if size <= remaining_bytes:
            selected_indices.append(index)
            remaining_bytes -= size
    if not selected_indices:
        return TrainingSample(pa.array([], pa.string()), np.zeros(0, np.int32))
    selected_keys = broadcast(
        docs.sparkSession.createDataFrame(sampled_keys.take(selected_indices))
    )
    sample = (
        texts.join(selected_keys, ["doc_id", "text_hash"])
        .select("text_hash", "label", "text")
        .distinct()
        .toArrow()
        .sort_by([("text_hash", "ascending"), ("label", "ascending")])
    )
    return TrainingSample(sample["text"].combine_chunks(), sample["label"].to_numpy())


def deduplicate_sample(sample: TrainingSample) -> TrainingSample:
    """Remove near-duplicates within each label using MinHash LSH (four bands of two hashes).

    A text is dropped if it shares a band with an earlier one. This leaves about one text per
    cluster, so near-duplicates are not counted as independent evidence.
    """
    bands = [np.zeros((0, 4), np.uint64)]
    for _, texts in iter_text_chunks(sample.texts):
        shingles = shingle_sets(texts, 5)
        minhashes = [
            shingles.holding(splitmix64_mix(shingles.values + seed)).reduce(np.minimum)
            for seed in range(8)
        ]
        bands.append(np.add(minhashes[:4], minhashes[4:]).T)
    keys = np.concatenate(bands).T + sample.labels.astype(np.uint64)
    unique_indices = reduce(
        np.intersect1d,
        (np.unique(band_keys, return_index=True)[1] for band_keys in keys),
    )
    return TrainingSample(
        sample.texts.take(unique_indices), sample.labels[unique_indices]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
