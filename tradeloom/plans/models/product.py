"""Suggests a product based on mapped trades with the same desk or security.

The number of products grows with the data, so the model is a lookup table rather than a weight matrix. It
stores the most frequent product and a confidence score for each feature value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from tradeloom.catalog import job
from tradeloom.codes import DEFAULT_PRODUCT_ID
from tradeloom.functions import named
from tradeloom.operators.joins import lookup
from tradeloom.plans.models.holdout import evaluate_accuracy, holdout_predicate
from tradeloom.plans.trades.mapping import load_mapped_trades
from tradeloom.sources import Inputs, Warehouse, materialize

# Landing columns for each feature. The book and its note define the label, so they are excluded to avoid leakage.
FEATURE_COLUMNS = {
    "native_book_security": ("src_native_book_id", "src_security_id"),
    "trader_security": ("src_trader_id", "src_security_id"),
    "native_book_entity": ("src_native_book_id", "src_legal_entity"),
    "trader_entity": ("src_trader_id", "src_legal_entity"),
    "settlement_book": ("src_settlement_trading_book",),
    "security": ("src_security_id",),
}

# Pseudocount added to the denominator to lower the confidence of values seen only once or twice.
CONFIDENCE_SMOOTHING = 2


def hash_features() -> list[Column]:
    """Return one hash column per feature, null if any of its source columns is null."""
    hash_exprs = {
        feature: f"if({' OR '.join(f'{column} IS NULL' for column in columns)}, NULL, "
        f"xxhash64('{feature}', {', '.join(columns)}))"
        for feature, columns in FEATURE_COLUMNS.items()
    }
    return named(**hash_exprs)


def fit_product_model(train_df: DataFrame) -> DataFrame:
    """Compute the most frequent product and its confidence (``hint``) for each feature hash (``clue``)."""
    return (
        train_df.selectExpr(
            "rss_product_id", f"explode(array({', '.join(FEATURE_COLUMNS)})) AS clue"
        )
        .filter("clue IS NOT NULL")
        .groupBy("clue", "rss_product_id")
        .agg(*named(seen="count(*)"))
        .groupBy("clue")
        .agg(*named(top="max(struct(seen, rss_product_id))", all_seen="sum(seen)"))
        .selectExpr(
            "clue",
            f"struct(top.seen / (all_seen + {CONFIDENCE_SMOOTHING}) AS trust, top.rss_product_id AS product) AS hint",
        )
    )


def most_frequent_product(train_df: DataFrame) -> Column:
    """Return the most frequent product as a scalar subquery, null if the training set is empty."""
    counts = train_df.groupBy("rss_product_id").agg(*named(seen="count(*)"))
    return counts.selectExpr(
        "max(struct(seen, rss_product_id)).rss_product_id"
    ).scalar()


def with_suggested_product(
    df: DataFrame, model: DataFrame, fallback: Column
) -> DataFrame:
    """Add ``suggested_product_id``: the product with the highest total confidence across the row's features."""
    for feature in FEATURE_COLUMNS:
        df = lookup(df, model, {feature: "clue"}).withColumnRenamed(
            "hint", f"{feature}_hint"
        )

    def build_score_expr(feature: str) -> str:
        votes = (
            f"if({other}_hint.product = {feature}_hint.product, {other}_hint.trust, 0)"
            for other in FEATURE_COLUMNS
        )
        return (
            f"struct({' + '.join(votes)} AS support, {feature}_hint.product AS product)"
        )

    top_product = expr(
        f"greatest({', '.join(map(build_score_expr, FEATURE_COLUMNS))}).product"
    )
    return df.withColumn("suggested_product_id", coalesce(top_product, fallback))


@job
def unmapped_product_suggest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on mapped trades and suggest a product for those that fall back to the default product.

    Writes predictions for the default-product and holdout trades to ``product_suggestions`` and reports the
    holdout accuracy.
    """
    warehouse = Warehouse(spark, out_dir)
    output_columns = ["rss_trade_sk", "src_last_update_dt", "rss_product_id"]
    trades = load_mapped_trades(Inputs(spark, data_dir)).filter(
        "rss_trade_sk IS NOT NULL AND rss_product_id IS NOT NULL"
    )
    trades = materialize(trades.select(*output_columns, *hash_features()))
    is_mapped = f"rss_product_id <> {DEFAULT_PRODUCT_ID}"
    is_training = expr(f"{is_mapped} AND NOT {holdout_predicate('rss_trade_sk')}")
    train_df = trades.filter(is_training)
    model = warehouse["product_model"].replace(fit_product_model(train_df))
    predictions = with_suggested_product(
        trades.filter(~is_training), model, most_frequent_product(train_df)
    )
    suggestions = warehouse["product_suggestions"].replace(
        predictions.select(*output_columns, "suggested_product_id")
    )
    metrics = evaluate_accuracy(
        suggestions.filter(is_mapped), "rss_product_id", "suggested_product_id"
    )
    warehouse.report("unmapped_product_suggest", metrics)
    return suggestions
