"""Weighted voting classifier for product names: each token votes for its most associated label.

The model has one row per token regardless of label cardinality, so it scales from a few top-level
categories to a hundred thousand brands. It is trained by aggregation and applied with a single join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    when,
)

from shelfline.functions.text import words
from shelfline.operators.dedupe import first_per_key
from shelfline.operators.joins import Lookup

# Sentinel token appended to every name. It supplies the fallback label when no other token decides.
_PRIOR_TOKEN = ""
# Weights are stored as integer millionths so that sums do not depend on the order of addition.
_VOTE_SCALE = 1_000_000


def fit(
    examples: DataFrame,
    by: Sequence[str] = (),
    default: tuple[str, float] | None = None,
) -> DataFrame:
    """Fit a model that predicts ``label`` from ``name``, separately for each ``by`` group.

    A token's weight is its squared smoothed precision, plus a bonus if it appears in the label.
    ``default`` is a fallback label and the weight that other labels must exceed. If omitted, names
    with only out-of-vocabulary tokens get the most frequent label.
    """
    counts = (
        examples.select(*by, "label", words("name").alias("words"))
        .distinct()
        .select(
            *by, "label", explode(array_append("words", _PRIOR_TOKEN)).alias("word")
        )
        .groupBy(*by, "word", "label")
        .agg(count("*").alias("hits"))
    )
    label_tokens = words("label")
    label_match_bonus = when(
        array_contains(label_tokens, col("word")), 1 / size(label_tokens)
    )
    top_labels = first_per_key(
        counts.withColumn("bonus", coalesce(label_match_bonus, lit(0))),
        [*by, "word"],
        [expr("-hits * (1 + bonus)"), "label"],
        names=F.sum("hits"),
    )
    default_label, default_weight = default or (None, 1 / _VOTE_SCALE)
    is_prior_token = col("word") == _PRIOR_TOKEN
    weight = when(is_prior_token, default_weight).otherwise(
        expr("pow(hits / (names + 0.5D), 2) + 2 * bonus * hits / names")
    )
    return top_labels.select(
        *by,
        "word",
        coalesce(when(is_prior_token, default_label), "label").alias("vote"),
        ceil(weight * _VOTE_SCALE).alias("weight"),
        "names",
    )


def predict(model: DataFrame, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Classify distinct rows, replacing ``name`` with ``predicted`` and ``confidence``.

    Confidence is the top label's share of the vote weight, with 0.5 added to the denominator to avoid
    overconfidence on weak evidence. Both columns are null for groups not seen during training.
    """
    passthrough_columns = [name for name in df.columns if name != "name"]
    tokens = array_append(words("name"), _PRIOR_TOKEN)
    token_rows = df.select(*passthrough_columns, explode(tokens).alias("word"))
    label_scores = (
        Lookup(model, [*by, "word"], "names", stored=True)
        .join(token_rows, "left")
        .groupBy(*passthrough_columns, "vote")
        .agg(expr("coalesce(sum(weight), 0) AS score"))
    )
    top_labels = first_per_key(
        label_scores, passthrough_columns, [-col("score"), "vote"], total=F.sum("score")
    )
    return top_labels.selectExpr(
        *passthrough_columns,
        "vote AS predicted",
        f"if(vote IS NULL, NULL, score / (total + {_VOTE_SCALE // 2})) AS confidence",
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the row count and accuracy per marketplace for rows with an ``actual`` label."""
    return (
        predictions.where("actual IS NOT NULL")
        .groupBy("marketplace")
        .agg(
            count("*").alias("judged"),
            expr("avg(int(predicted <=> actual)) AS accuracy"),
        )
    )
