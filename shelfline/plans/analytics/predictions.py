"""Models trained on earlier runs and evaluated on later ones.

Each job saves its model under ``models/``, predicts with the saved model, and writes evaluation
metrics under ``reports/``. Both are named after the prediction target. *Newcomers* are URLs that
are absent from the product table's earliest run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, unix_micros, when

from shelfline.functions.text import normalize_label
from shelfline.learning import fair_price, stockout_risk, word_votes
from shelfline.marketplaces import B, T
from shelfline.operators.assortment import NO_BRAND
from shelfline.operators.records import first_rows, observations
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table
from shelfline.sources.workspace import Workspace

# Vote score a brand needs to outrank "no brand": roughly one word that usually predicts it.
_BRAND_EVIDENCE = 0.6


def learn_top_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a top-level category classifier on names per marketplace, and apply it to newcomers."""
    workspace = Workspace(spark, out_dir)
    df = _read_first_row_per_url(
        spark, data_dir, "marketplace", "name", expr("get(categories, 0) label")
    )
    df = df.where("name IS NOT NULL AND label IS NOT NULL")
    model = workspace.model("top_category")
    model.replace(word_votes.fit(df.where("NOT newcomer"), by=["marketplace"]))
    scoring_df = df.where("newcomer").selectExpr(
        "url", "marketplace", "label AS actual", "name"
    )
    predictions = materialize(
        word_votes.predict(model.read(), scoring_df, by=["marketplace"])
    )
    workspace.report("top_category").replace(word_votes.accuracy(predictions))
    return predictions


def learn_missing_brand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on B's product names to predict brands for T, which has none, and B's newcomers."""
    workspace = Workspace(spark, out_dir)
    label = when(B.owns_row(), coalesce(normalize_label("brand"), lit(NO_BRAND))).alias(
        "label"
    )
    df = _read_first_row_per_url(spark, data_dir, "marketplace", "name", label).where(
        "name IS NOT NULL"
    )
    training_df = df.where(B.owns_row()).where("NOT newcomer")
    model = workspace.model("brand")
    model.replace(word_votes.fit(training_df, default=(NO_BRAND, _BRAND_EVIDENCE)))
    scoring_df = df.where(T.owns_row() | (B.owns_row() & col("newcomer")))
    scoring_df = scoring_df.selectExpr("url", "marketplace", "label AS actual", "name")
    predictions = materialize(
        word_votes.predict(model.read(), scoring_df)
        .drop("confidence")
        .fillna({"predicted": NO_BRAND})
    )
    workspace.report("brand").replace(word_votes.accuracy(predictions))
    return predictions


def learn_fair_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a price model on category and manufacturer, and predict prices for newcomers."""
    workspace = Workspace(spark, out_dir)
    df = _read_first_row_per_url(
        spark, data_dir, "price", *fair_price.FEATURE_COLUMNS
    ).where("price > 0")
    model = workspace.model("fair_price")
    model.replace(
        fair_price.fit(fair_price.with_factor_levels(df.where("NOT newcomer"), "price"))
    )
    scoring_df = fair_price.with_factor_levels(df.where("newcomer"), "url", "price")
    predictions = materialize(fair_price.predict(model.read(), scoring_df))
    workspace.report("fair_price").replace(
        fair_price.compute_median_errors(predictions)
    )
    return predictions.drop("baseline_price")


def learn_stockout_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict which products in stock in the second-latest run are sold out in the latest.

    The latest run supplies only the ``sold_out`` label. With fewer than three runs there is no
    training data, and the result is empty.
    """
    workspace = Workspace(spark, out_dir)
    products = read_table(spark, data_dir, "products")
    run_micros = unix_micros("run_ts")
    recent_runs = (
        products.select(run_micros.alias("run")).distinct().orderBy(desc("run")).take(3)
    )
    latest_run, scoring_run = (
        (row.run for row in recent_runs[:2]) if len(recent_runs) == 3 else (None, None)
    )

    history = observations(
        products.where(run_micros < lit(latest_run)),
        "marketplace",
        "stock",
        "sale_count",
    )
    features = materialize(stockout_risk.with_features(history))
    model = workspace.model("stockout_risk")
    model.replace(stockout_risk.fit(features))

    labels = observations(
        products.where(run_micros == lit(latest_run)), expr("stock <= 0 AS sold_out")
    )
    predictions = materialize(
        features.where(run_micros == lit(scoring_run))
        .select("url", "stock", stockout_risk.risk(model.read()).alias("risk"))
        .join(labels.select("url", "sold_out"), "url", "left")
    )
    workspace.report("stockout_risk").replace(stockout_risk.compute_auc(predictions))
    return predictions


def _read_first_row_per_url(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return the first row per URL, with the given columns and a ``newcomer`` flag."""
    products = read_table(spark, data_dir, "products")
    earliest_run = products.agg(unix_micros(F.min("run_ts"))).first()[0]
    is_newcomer = unix_micros("run_ts") > lit(earliest_run)
    return materialize(
        first_rows(products, *columns).withColumn("newcomer", is_newcomer)
    )
