"""Exact Jaccard similarity join on word sets, without an all-pairs comparison.

Two techniques keep the cost near linear.

*Prefix filtering* (Chaudhuri et al. 2006, Xiao et al. 2008, Wang et al. 2012). Words are sorted by
ascending frequency. If two sets meet the threshold, their first two shared words fall within a
short prefix of both, so candidates can be generated by joining on pairs of their rarest words.

*Equivalence classes.* A million names that differ only in a serial number may all match each other,
so each item has two representations. Its *class* consists of its size and its frequent words: when
two classes match, all their members match, and those pairs are never enumerated. Its *exact set* is
joined to others only on a rare word, which few items contain.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)

from shelfline.operators.joins import Lookup, join_in_tiles
from shelfline.tuning import RARE_WORD_NAMES

SET_COLUMNS = ["words", "size", "rare"]

# Larger sets use single-word signatures, because they would generate too many word pairs.
_MAX_PAIRED_SET_SIZE = 32


def build_word_sets(word_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build each item's class and, if it has rare words, its exact set, as ``SET_COLUMNS``.

    ``word_rows`` has one row per ``word`` of an item. Its other columns identify the item and
    include ``size``, the item's word count. ``vocabulary`` gives the ``frequency`` of every
    ``word`` that two items could share. In the result, ``words`` lists those words by ascending
    frequency, and ``rare`` is the number of rare words at the start of the list.
    """
    item_columns = [name for name in word_rows.columns if name != "word"]
    is_rare = col("frequency") <= RARE_WORD_NAMES.of(word_rows.sparkSession)
    return (
        Lookup(vocabulary, ["word"], "frequency")
        .join(word_rows)
        .groupBy(*item_columns)
        .agg(
            sort_array(collect_list(struct("frequency", "word")))["word"].alias(
                "words"
            ),
            count_if(is_rare).cast("int").alias("rare_words"),
        )
        .withColumn("rare", expr("explode(array_distinct(array(0, rare_words)))"))
        .selectExpr(
            *item_columns,
            "slice(words, rare_words - rare + 1, size(words)) AS words",
            "rare",
        )
    )


def find_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find pairs of classes, and of exact sets sharing a rare word, that meet ``threshold``.

    Both inputs come from :func:`build_word_sets` and should be deduplicated to one row per set.
    The result has the matched rows as structs ``left`` and ``right``, and their ``similarity``. For
    two classes, this is the minimum over their members. ``is_new`` is false for two exact sets
    whose classes also match, so filtering on it counts each pair of items once.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1]: {threshold}")
    both_use_pairs = " AND ".join(
        _uses_pair_signatures_sql(f"{side}.size", threshold)
        for side in ("left", "right")
    )
    class_overlap = "size(array_except(common, slice(left.words, 1, left.rare)))"

    def meets_threshold(overlap: str) -> str:
        return _meets_threshold_sql(overlap, "left.size + right.size", threshold)

    # In any match, the smaller set has a "strong" signature: one that could meet the threshold
    # against a set of the same size. Strong signatures join to all others; weak-weak is skipped.
    left_signatures = _build_prefix_signatures(
        left, "left", threshold
    ).withColumnRenamed("strong", "left_strong")
    right_signatures = _build_prefix_signatures(right, "right", threshold).withColumn(
        "left_strong", expr("explode(if(strong, array(true, false), array(true)))")
    )
    return (
        join_in_tiles(left_signatures, right_signatures, ["signature", "left_strong"])
        .where(meets_threshold("least(left_reach, right_reach)"))
        .withColumn("common", array_intersect("left.words", "right.words"))
        .where(meets_threshold("size(common)"))
        .where(
            f"signature = array_join(slice(common, 1, if({both_use_pairs}, 2, 1)), ' ')"
        )
        .selectExpr(
            "`left`",
            "`right`",
            "size(common) / (left.size + right.size - size(common)) AS similarity",
            f"left.rare = 0 OR NOT {meets_threshold(class_overlap)} AS is_new",
        )
    )


def _meets_threshold_sql(overlap: str, total_size: str, threshold: Fraction) -> str:
    """Return SQL that checks whether ``overlap`` meets the threshold, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        f"(({overlap}) * {numerator + denominator}L >= ({total_size}) * {numerator}L)"
    )


def _uses_pair_signatures_sql(size: str, threshold: Fraction) -> str:
    """Return SQL that is true unless a set is too large to pair or can match on a single word."""
    return f"{size} > {math.floor(1 / threshold)} AND {size} <= {_MAX_PAIRED_SET_SIZE}"


def _build_prefix_signatures(
    word_sets: DataFrame, side: str, threshold: Fraction
) -> DataFrame:
    """Return one row per word or word pair that could be the first a set shares with a match.

    ``{side}_reach`` is the upper bound on the total overlap in that case.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_unmatched = f"size(words) - int((size * {numerator}L + {denominator - 1}) div {denominator})"
    needs_single_word_signature = (
        f"size <= {math.floor(math.floor(1 / threshold) / threshold)}"
        f" OR size >= {math.ceil((_MAX_PAIRED_SET_SIZE + 1) * threshold)}"
    )
    # j is the index of the second word; j = i denotes a single-word signature.
    second_word_indices = f"""concat(
        if({needs_single_word_signature}, array(i), array()),
        if({_uses_pair_signatures_sql("size", threshold)}, sequence(i + 1, can_miss + 1), array())
    )"""
    max_overlap = "size(words) - j + int(j > i)"
    return (
        word_sets.withColumn("can_miss", expr(max_unmatched))
        .where("can_miss >= 0")
        .withColumn(
            "i", expr("explode(sequence(0, least(can_miss, nullif(rare, 0) - 1)))")
        )
        .withColumn("j", expr(f"explode({second_word_indices})"))
        .selectExpr(
            f"struct({', '.join(word_sets.columns)}) AS `{side}`",
            "concat_ws(' ', words[i], if(j > i, words[j], NULL)) AS signature",
            f"{max_overlap} AS {side}_reach",
            f"{_meets_threshold_sql(max_overlap, '2 * size', threshold)} AS strong",
        )
    )
