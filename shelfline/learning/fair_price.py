"""Fair price estimation using a robust additive model of log price.

Factors are fitted from coarse to fine. Each level's effect is the median residual from the earlier
factors, shrunk toward zero for levels with few examples. Medians make the model robust to price
outliers, and unseen levels have no effect on the prediction.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, log

from shelfline.functions.text import normalize_label, strip_bracketed_tags, words
from shelfline.operators.joins import Lookup

FEATURE_COLUMNS = ["marketplace", "name", "brand", "categories", "category_breadcrumb"]

# Shrinkage per factor: the number of examples at which a level's effect is halved.
_SHRINKAGE = {"overall": 0, "department": 2, "category": 0.5, "maker": 8}


def with_factor_levels(products: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and each product's level for every factor."""
    # T provides no brand, but the product name usually starts with it.
    first_word = get(words(strip_bracketed_tags("name")), 0)
    return products.select(
        *passthrough_columns,
        lit("").alias("overall"),
        expr("marketplace || '/' || get(categories, 0) AS department"),
        expr("marketplace || '/' || category_breadcrumb AS category"),
        coalesce(normalize_label("brand"), first_word).alias("maker"),
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit an ``effect`` per ``factor`` and ``level`` from :func:`with_factor_levels` rows with ``price``."""
    residuals = examples.withColumn("residual", log("price"))
    effects = []
    for factor, shrinkage in _SHRINKAGE.items():
        effect_sql = f"percentile_approx(residual, 0.5, 1000) * count(*) / (count(*) + {shrinkage}D)"
        level_effects = Lookup(
            residuals.where(col(factor).isNotNull())
            .groupBy(factor)
            .agg(expr(f"{effect_sql} AS effect"), count("*").alias("examples")),
            [factor],
            "examples",
        )
        effects.append(
            level_effects.table.selectExpr(
                f"'{factor}' factor", f"{factor} level", "effect", "examples"
            )
        )
        residuals = level_effects.join(residuals, "left").selectExpr(
            *examples.columns, "residual - coalesce(effect, 0) AS residual"
        )
    return reduce(DataFrame.unionByName, effects)


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    """Compute ``predicted_price`` and ``baseline_price`` for distinct :func:`with_factor_levels` rows.

    The baseline is the overall median price. Both are null if the model was fitted on empty input.
    """
    passthrough_columns = [name for name in df.columns if name not in _SHRINKAGE]
    levels = df.unpivot(passthrough_columns, list(_SHRINKAGE), "factor", "level")
    return (
        Lookup(model, ["factor", "level"], "examples", stored=True)
        .join(levels, "left")
        .groupBy(*passthrough_columns)
        .agg(
            expr("exp(sum(effect)) AS predicted_price"),
            expr(
                "exp(sum(effect) FILTER (WHERE factor = 'overall')) AS baseline_price"
            ),
        )
    )


def compute_median_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute log errors of the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS judged",
        "percentile_approx(abs(ln(predicted_price / price)), 0.5) AS median_error",
        "percentile_approx(abs(ln(baseline_price / price)), 0.5) AS baseline_error",
    )
