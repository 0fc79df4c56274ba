"""Profiling metrics for landed data, each approximated in a single scan."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.functions import elapsed_ms, named
from tradeloom.operators.sketches import (
    MAX_SCAN_TASKS,
    approx_distinct_expr,
    find_heavy_hitters,
)
from tradeloom.plans.landing.feeds import read_landed_rows
from tradeloom.sources import Inputs

# Accuracy for percentile_approx: the rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

JOIN_COLUMNS = ("src_book_id", "src_trade_id", "src_client_id", "src_security_id")


def estimate_monthly_distinct_counts(landed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades, clients and securities per feed and extract month."""
    return (
        landed.coalesce(MAX_SCAN_TASKS)
        .groupBy(
            "feed", *named(extract_month="trunc(CAST(extract_dt AS date), 'month')")
        )
        .agg(
            *named(
                row_count="count(*)",
                trade_count=approx_distinct_expr("rss_trade_sk"),
                client_count=approx_distinct_expr("src_client_id"),
                security_count=approx_distinct_expr("src_security_id"),
            )
        )
    )


def compute_lag_quantiles(landed: DataFrame) -> DataFrame:
    """Estimate quantiles of the update-to-extraction lag in milliseconds, per feed and provider."""
    return (
        landed.withColumn("lag_ms", elapsed_ms("src_last_update_dt", "extract_dt"))
        .filter("lag_ms IS NOT NULL")
        .coalesce(MAX_SCAN_TASKS)
        .groupBy("feed", "src_provider")
        .agg(
            *named(
                row_count="count(*)",
                max_ms="max(lag_ms)",
                lags=f"percentile_approx(lag_ms, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS p50_ms",
            "lags[1] AS p90_ms",
            "lags[2] AS p99_ms",
        )
    )


@job
def feed_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades, clients and securities per feed and month, as a cheap completeness check."""
    columns = ("extract_dt", "rss_trade_sk", "src_client_id", "src_security_id")
    return estimate_monthly_distinct_counts(
        read_landed_rows(Inputs(spark, data_dir), *columns)
    )


@job
def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival lag of trade updates per feed and provider, to help set load cut-offs."""
    return compute_lag_quantiles(
        read_landed_rows(
            Inputs(spark, data_dir), "src_provider", "src_last_update_dt", "extract_dt"
        )
    )


@job
def heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter book, trade, client and security keys that skew joins on the lake feed."""
    return find_heavy_hitters(
        Inputs(spark, data_dir)["landing_lake"], JOIN_COLUMNS
    ).drop("all_rows")
