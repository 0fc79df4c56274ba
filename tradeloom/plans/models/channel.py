"""Predicts electronic or voice from execution attributes for trades that the channel rules leave unclassified."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tradeloom.catalog import job
from tradeloom.functions import first_match, named
from tradeloom.plans.models.holdout import evaluate_accuracy, holdout_predicate
from tradeloom.plans.trades.channels import (
    ELECTRONIC,
    UNCLASSIFIED,
    VOICE,
    load_classified_trades,
)
from tradeloom.sources import Inputs, Warehouse, materialize

# All features are categorical. The indicator and comment define the label, so they are excluded to avoid leakage.
FEATURES = {
    "dealers": "CAST(src_num_dealers AS string)",
    "entry_tool": "src_orig_trade_src",
    "size_class": "CAST(floor(log2(abs(src_trade_qty) + 1)) AS string)",
    "subtype": "src_trade_subtype",
    "processed": "is_processed_trade",
}

# Feature hashing keeps the model size fixed regardless of feature cardinality.
MODEL_WEIGHTS = 8192


def fit_channel_model(trades: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on classified trades, or return None if there are none.

    Trades with identical features and label are first aggregated into one weighted row, so the input is
    scanned once and the solver iterates over a small table.
    """
    label = f"CAST(trade_ind_category = '{ELECTRONIC}' AS double)"
    train_df = materialize(trades.groupBy(*named(label=label, **FEATURES)).count())
    if train_df.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=MODEL_WEIGHTS
    )
    regression = LogisticRegression(
        weightCol="count", family="binomial", regParam=0.001, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def with_suggested_category(
    trades: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add ``electronic_score`` and ``predicted_category``; both are null if ``model`` is None."""
    if model is None:
        scored_df = trades.withColumn("electronic_score", lit(None).cast("double"))
    else:
        scored_df = model.transform(trades.select("*", *named(**FEATURES)))
        scored_df = scored_df.withColumn(
            "electronic_score", vector_to_array(col("probability"))[1]
        )
    category = first_match(
        {ELECTRONIC: "electronic_score >= 0.5", VOICE: "electronic_score < 0.5"}
    )
    return scored_df.selectExpr(*trades.columns, "electronic_score").withColumn(
        "predicted_category", category
    )


@job
def channel_category_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on classified trades and suggest electronic or voice for unclassified ones.

    Writes predictions for the unclassified and holdout trades to ``channel_suggestions`` and reports the
    holdout accuracy.
    """
    warehouse = Warehouse(spark, out_dir)
    trades = load_classified_trades(Inputs(spark, data_dir)).filter(
        "rss_trade_sk IS NOT NULL"
    )
    is_classified = f"trade_ind_category <> '{UNCLASSIFIED}'"
    is_training = expr(f"{is_classified} AND NOT {holdout_predicate('rss_trade_sk')}")
    predictions = with_suggested_category(
        trades.filter(~is_training), fit_channel_model(trades.filter(is_training))
    )
    suggestions = warehouse["channel_suggestions"].replace(
        predictions.select(
            "rss_trade_sk",
            "src_last_update_dt",
            "trade_ind_category",
            "predicted_category",
            "electronic_score",
        )
    )
    metrics = evaluate_accuracy(
        suggestions.filter(is_classified), "trade_ind_category", "predicted_category"
    )
    warehouse.report("channel_category_model", metrics)
    return suggestions
