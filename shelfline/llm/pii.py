"""PII detection by bootstrapped contextual extraction.

Valid e-mail addresses, IP addresses, card numbers and phone numbers serve as seeds. Lexical
patterns such as ``call me on <*>`` are induced from their contexts and applied to every text. Any
value that fills a pattern's slot is a candidate, regardless of format. The graph of patterns and
distinct values is scored in rounds, following Agichtein and Gravano, "Snowball" (2000):

* A pattern's confidence is the mean confidence of its values, smoothed with two error pseudocounts.
* A confident pattern propagates its confidence to its values. These values are then matched across
  the corpus and used to induce the next round's patterns.

Confidence decays with each hop from the seeds, which limits semantic drift. Each distinct value
counts once, so a passage duplicated across many documents cannot promote its own pattern.

Patterns and values must also be *specific*: known values must fill at least 5% of a pattern's slots,
and at least 5% of a value's slots must match confident patterns. This excludes ``the <*>`` and the
``home`` in "call me at home". The check uses only counts, so graph size stays proportional to the seeds.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    transform,
)

from shelfline.llm import mentions
from shelfline.llm.frames import TEXT_KEY_COLUMNS, text_key, unwrap_rows, wrap_rows
from shelfline.llm.mentions import (
    BASE_PII_TYPES,
    CANDIDATE_PII_TYPE,
    by_pattern,
    by_value,
)
from shelfline.operators.joins import Lookup, build_key_lookup
from shelfline.sources.scratch import stage_as_parquet

PII_TYPES = (*BASE_PII_TYPES, CANDIDATE_PII_TYPE)

_ERROR_PSEUDOCOUNT = 2
_MAX_SLOTS_PER_HIT = 20
# Decimal sums are order-independent, so results do not depend on partitioning.
_CONFIDENCE_TYPE = "decimal(7, 6)"


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.8,
    rounds: int = 3,
) -> DataFrame:
    """Add ``spans``: the (kind, start, end) of each PII match, ordered by ``PII_TYPES``, then start.

    Offsets are in code points, and ends are exclusive. Matches of the base formats are always
    reported, and matches of different kinds may overlap. A discovered identifier is reported wherever
    it occurs, unless it touches a base match or is nested in a longer match. ``seeds`` may supply
    additional known identifiers, of up to four words each, in a ``value`` column.

    Null or empty text has no spans, and long text is scanned without truncation. Each row gets the
    spans of its own text, even if its id is null or duplicated. Empty input produces empty output.
    """
    if rounds < 1:
        raise ValueError("bootstrapping needs a round")
    base_mentions = mentions.find_base_mentions(docs)
    span_columns = ["kind", "start", "end"]
    discovered_mentions = _bootstrap_mentions(
        docs, base_mentions, seeds, min_confidence, rounds
    )
    outermost_spans = _drop_nested_spans(
        reduce(DataFrame.unionByName, discovered_mentions, base_mentions.limit(0))
    )
    all_spans = base_mentions.select(*TEXT_KEY_COLUMNS, *span_columns).unionByName(
        outermost_spans
    )

    type_rank = array_position(lit(list(PII_TYPES)), col("kind")).alias("place")
    sorted_spans = sort_array(collect_set(struct(type_rank, *span_columns)))
    spans = transform(sorted_spans, lambda span: span.dropFields("place")).alias(
        "spans"
    )
    spans_by_text = Lookup(
        all_spans.groupBy(*TEXT_KEY_COLUMNS).agg(spans), TEXT_KEY_COLUMNS
    )
    docs_with_spans = spans_by_text.join(wrap_rows(docs, *text_key()), "left")
    return unwrap_rows(docs_with_spans, {"spans": coalesce("spans", array())})


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a type placeholder such as ``[EMAIL]``. Overlapping spans are merged."""

    def redact_batch(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), all_spans.to_pylist()), pa.string()
        )

    return arrow_udf(redact_batch, "string")(text, spans)


def _bootstrap_mentions(
    docs: DataFrame,
    known_mentions: DataFrame,
    seeds: DataFrame | None,
    min_confidence: float,
    rounds: int,
) -> Iterator[DataFrame]:
    """Yield mentions of the supplied seeds, then mentions of the values discovered in each round."""
    seed_confidence = lit(1).cast(_CONFIDENCE_TYPE).alias("confidence")
    known_values = known_mentions.select("value", seed_confidence).distinct()

    def register_values(new_values: DataFrame) -> DataFrame:
        nonlocal known_mentions, known_values
        slots = mentions.find_slot_mentions(
            docs, new_values.withColumnRenamed("value", "key"), by_value
        )
        new_mentions = build_key_lookup(slots, new_values, ["value"]).join(
            slots, "left_semi"
        )
        known_mentions, known_values = known_mentions.unionByName(
            new_mentions
        ), stage_as_parquet(known_values.unionByName(new_values))
        return new_mentions

    if seeds is not None:
        seed_values = mentions.hash_identifiers(
            seeds.selectExpr("value AS text")
        ).distinct()
        new_seeds = seed_values.join(known_values, "value", "left_anti")
        yield register_values(
            stage_as_parquet(new_seeds.select("value", seed_confidence))
        )
    for _ in range(rounds):
        patterns = _induce_patterns(docs, known_mentions, min_confidence)
        if patterns.isEmpty():
            return
        new_values = _extract_confident_values(
            docs, known_mentions, known_values, patterns, min_confidence
        )
        if new_values.isEmpty():
            return
        yield register_values(new_values)


def _induce_patterns(
    docs: DataFrame, known_mentions: DataFrame, min_confidence: float
) -> DataFrame:
    """Return specific patterns with enough known values to potentially reach ``min_confidence``."""
    supported_patterns = (
        _build_pattern_value_edges(known_mentions)
        .groupBy("key")
        .agg(count_distinct("value").alias("n_values"), count("*").alias("hits"))
        .where(
            col("n_values") / (col("n_values") + _ERROR_PSEUDOCOUNT) >= min_confidence
        )
    )
    return _filter_by_specificity(docs, supported_patterns, by_pattern).select(
        "key", "slots"
    )


def _extract_confident_values(
    docs: DataFrame,
    known_mentions: DataFrame,
    known_values: DataFrame,
    patterns: DataFrame,
    min_confidence: float,
) -> DataFrame:
    """Return new, specific values from the slots of patterns that reach ``min_confidence``."""
    slots = mentions.find_slot_mentions(docs, patterns, by_pattern)
    edges = _build_pattern_value_edges(known_mentions).union(
        _build_pattern_value_edges(slots)
    )
    smoothed_confidence = F.sum("confidence") / (count("*") + _ERROR_PSEUDOCOUNT)
    confident_patterns = (
        Lookup(patterns, ["key"], "slots", stored=True)
        .join(edges)
        .distinct()
        .join(known_values, "value", "left")
        .groupBy("key", "slots")
        .agg(smoothed_confidence.cast(_CONFIDENCE_TYPE).alias("confidence"))
        .where(col("confidence") >= min_confidence)
    )
    # Count each slot once, even if it matches several confident patterns.
    contexts = (
        slots.groupBy("value", "patterns")
        .count()
        .withColumn("key", explode("patterns"))
    )
    candidate_values = (
        Lookup(confident_patterns, ["key"], "slots")
        .join(contexts)
        .groupBy("value", "patterns", "count")
        .agg(F.max("confidence").alias("confidence"))
        .groupBy("value")
        .agg(F.max("confidence").alias("confidence"), F.sum("count").alias("hits"))
        .join(known_values, "value", "left_anti")
    )
    specific_values = _filter_by_specificity(
        docs, candidate_values.withColumnRenamed("value", "key"), by_value
    )
    return specific_values.selectExpr("key AS value", "confidence")


def _filter_by_specificity(
    docs: DataFrame, candidates: DataFrame, key_fn: mentions.SlotKeyFunction
) -> DataFrame:
    slot_counts = mentions.count_slots(docs, stage_as_parquet(candidates), key_fn)
    return stage_as_parquet(
        slot_counts.where(col("slots") <= _MAX_SLOTS_PER_HIT * col("hits"))
    )


def _build_pattern_value_edges(mentions_df: DataFrame) -> DataFrame:
    return mentions_df.select(explode("patterns").alias("key"), "value")


def _drop_nested_spans(mentions_df: DataFrame) -> DataFrame:
    text_window = Window.partitionBy(*TEXT_KEY_COLUMNS).orderBy("start", desc("end"))
    max_prev_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = mentions_df.select(*TEXT_KEY_COLUMNS, "kind", "start", "end").distinct()
    return (
        spans.withColumn("covered", max_prev_end)
        .where("end > ifnull(covered, 0)")
        .drop("covered")
    )


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
