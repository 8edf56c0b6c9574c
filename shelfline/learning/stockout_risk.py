"""Logistic regression for the probability that an in-stock product sells out by the next run."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, exp, expr, lag, lead, lit, log, struct

from shelfline.operators.ordering import running_total
from shelfline.operators.runs import with_adjacent_runs

# All features are known at observation time. `depletion` is the running mean stock decrease per run.
_FEATURES = {
    "stock": "ln(stock)",
    "last_item": "double(stock = 1)",
    "depletion": "log1p(coalesce(depletion, 0))",
    "depletion_unknown": "double(depletion IS NULL)",
    "share_depleted": "least(coalesce(depletion, 0) / stock, 2)",
    "sales_so_far": "log1p(greatest(sale_count, 0))",
}


def with_features(observations: DataFrame) -> DataFrame:
    """Return in-stock observations with ``features`` and, if next-run stock is known, a ``label``."""
    product_window = Window.partitionBy("url").orderBy("run_ts")
    next_observation = lead(struct("run_ts", "stock")).over(product_window)
    stock_decrease = expr(
        "if(before > 0 AND before >= stock, double(before) - stock, NULL)"
    )
    return (
        with_adjacent_runs(observations)
        .withColumns(
            {"before": lag("stock").over(product_window), "after": next_observation}
        )
        .withColumn("depletion", avg(stock_decrease).over(product_window))
        .where("stock > 0")
        .selectExpr(
            "url",
            "run_ts",
            "stock",
            f"array({', '.join(_FEATURES.values())}) AS features",
            "if(after.run_ts = next_run_ts, double(after.stock <= 0), NULL) AS label",
        )
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit the model and return one row with ``intercept``, ``feature_names`` and ``weights``.

    If either class has no examples, the model predicts the smoothed base rate for every product.
    """
    labelled = examples.where("label IS NOT NULL")
    n_positive, n_negative = labelled.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    intercept = log(lit((n_positive + 1) / (n_negative + 1)))
    weights = [0.0] * len(_FEATURES)
    if n_positive and n_negative:
        training_data = labelled.select(
            array_to_vector(col("features")).alias("features"), "label"
        )
        model = LogisticRegression(maxIter=25, regParam=1e-4, tol=1e-4).fit(
            training_data
        )
        intercept = lit(model.intercept)
        weights = model.coefficients.toArray().tolist()
    return examples.sparkSession.range(1, numPartitions=1).select(
        intercept.alias("intercept"),
        lit(list(_FEATURES)).alias("feature_names"),
        lit(weights).alias("weights"),
    )


def risk(model: DataFrame) -> Column:
    """Return the predicted stockout probability for a row's ``features``."""
    parameters = model.first()
    terms = (col("features")[i] * weight for i, weight in enumerate(parameters.weights))
    return 1 / (1 + exp(-sum(terms, lit(parameters.intercept))))


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of ``risk`` against ``sold_out``, counting ties as 0.5."""
    counts_by_score = predictions.groupBy(lit("all").alias("products"), "risk").agg(
        expr("count_if(sold_out) AS sold_out"), expr("count_if(NOT sold_out) AS lasted")
    )
    u_statistic_sql = "sum(sold_out * (running_total - lasted / 2))"
    return running_total(counts_by_score, ["products"], "risk", "lasted").selectExpr(
        "sum(sold_out) AS sold_out",
        "sum(lasted) AS lasted",
        f"try_divide({u_statistic_sql}, double(sum(sold_out)) * sum(lasted)) AS area_under_roc",
    )
