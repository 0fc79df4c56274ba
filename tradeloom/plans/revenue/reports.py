"""Control totals for mapped trades and for trades that match no rule. Aggregation precedes the hierarchy join."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.functions import named, total
from tradeloom.operators.joins import flag_matching, lookup
from tradeloom.plans.dimensions.books import get_primary_book_ids
from tradeloom.plans.products.hierarchy import LEVEL_COLUMNS
from tradeloom.plans.revenue.multipliers import (
    RISK_LOOKUP_KEY,
    risk_schedules,
    with_risk_multipliers,
)
from tradeloom.plans.trades.mapping import load_mapped_trades
from tradeloom.plans.trades.rules import load_trades_with_overrides
from tradeloom.sources import Inputs, materialize


def aggregate_by_product_node(trades: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate trades by product hierarchy node. A trade counts once for its product and once for each ancestor."""
    by_product = trades.groupBy("rss_product_id").agg(
        *named(
            row_count="count(*)",
            total_qty=total("src_trade_qty"),
            revenue=total("src_revenue_grid_amt"),
        )
    )
    by_node = (
        lookup(by_product, products, ["rss_product_id"])
        .selectExpr(
            "*",
            f"explode(array_distinct(array(rss_product_id, {', '.join(LEVEL_COLUMNS)}))) AS node_id",
        )
        .filter("node_id IS NOT NULL")
        .groupBy("node_id")
        .agg(
            *named(
                row_count="sum(row_count)",
                direct_rows="sum(if(node_id = rss_product_id, row_count, 0))",
                total_qty=total("total_qty"),
                revenue=total("revenue"),
            )
        )
    )
    return lookup(by_node, products, {"node_id": "rss_product_id"}).selectExpr(
        "node_id",
        "product_nm AS node_nm",
        "row_count",
        "direct_rows",
        "total_qty",
        "revenue",
    )


def summarize_landed_revenue(trades: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, landed revenue and trade date range for each key."""
    return trades.groupBy(*keys).agg(
        *named(
            row_count="count(*)",
            revenue=total("src_revenue_grid_amt"),
            first_trade_dt="min(src_trade_dt)",
            last_trade_dt="max(src_trade_dt)",
        )
    )


def summarize_unmapped_by_book(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Aggregate unmapped trades by book and flag whether each book exists in ``books``."""
    unmapped = summarize_landed_revenue(
        trades.filter("mapping_rule = 'default'"), "src_book_id"
    )
    return flag_matching(unmapped, books, ["src_book_id"], "known_book")


@job
def product_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row counts, quantities and revenue of mapped trades through the product hierarchy."""
    inputs = Inputs(spark, data_dir)
    return aggregate_by_product_node(load_mapped_trades(inputs), inputs["product_tree"])


@job
def unmapped_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List books whose trades match no rule and fall back to the default product, with the affected revenue."""
    inputs = Inputs(spark, data_dir)
    return summarize_unmapped_by_book(
        load_mapped_trades(inputs), get_primary_book_ids(inputs["ref_data"])
    )


@job
def grid_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products and codes that are traded without a risk multiplier, with the affected revenue.

    These trades match neither a grid rule nor a current risk grid, so they are credited in full. The report covers
    the primary system's staged trades from the lake feed. An empty risk code is treated as a regular grid key.
    """
    inputs = Inputs(spark, data_dir)
    trades = load_trades_with_overrides(inputs).filter("grid_info IS NULL")
    trades = materialize(
        trades.select(*RISK_LOOKUP_KEY, "src_trade_dt", "src_revenue_grid_amt")
    )
    enriched = with_risk_multipliers(trades, risk_schedules(trades, inputs))
    unmatched = enriched.filter(
        "coalesce(risk_multiplier, ccy_multiplier, channel_multiplier) IS NULL"
    )
    return summarize_landed_revenue(
        unmatched, "rss_product_id", "src_risk_cd", "src_ccy_cd"
    )
