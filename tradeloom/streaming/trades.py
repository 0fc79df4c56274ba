"""Streaming jobs that deduplicate incoming trades, enrich them and match them with their exceptions."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.operators.wide import with_rest_packed
from tradeloom.plans.trades.mapping import filter_new_issue_notes
from tradeloom.plans.trades.normalise import filter_primary_trades
from tradeloom.plans.trades.stage import stage_trades
from tradeloom.sources import Inputs, Warehouse
from tradeloom.streaming.copies import deduplicate_by_key
from tradeloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    get_or_create_state_layout,
)
from tradeloom.streaming.salting import Salts, choose_salts, salted_join

DELIVERY_KEY = [
    "message_id",
    "src_system_cd",
    "rss_trade_sk",
    "src_last_update_dt",
    "extract_dt",
]

MATCH_WINDOW_DAYS = 7


def match_notes(trades: DataFrame, notes: DataFrame, salts: Salts) -> DataFrame:
    """Join each trade to the notes raised on it within a week before or after its update.

    Timestamps are grouped into two-week buckets, and each note is replicated to the two that its window overlaps.
    With the bucket in the join key, a frequently updated trade is compared only with notes close in time.
    """

    def bucket_expr(timestamp_col: str, offset_days: int = 0) -> str:
        return f"floor((unix_date(CAST({timestamp_col} AS date)) + {offset_days}) / {2 * MATCH_WINDOW_DAYS})"

    trades = trades.selectExpr(
        "src_trade_id",
        "rss_trade_sk",
        "src_last_update_dt",
        f"{bucket_expr('src_last_update_dt')} AS span",
    )
    notes = notes.withColumnRenamed("src_last_update_dt", "noted_dt").selectExpr(
        "*",
        f"explode(array({bucket_expr('noted_dt', -MATCH_WINDOW_DAYS)}, {bucket_expr('noted_dt', MATCH_WINDOW_DAYS)})) AS span",
    )
    within_window = (
        f"abs(noted_dt - src_last_update_dt) <= INTERVAL {MATCH_WINDOW_DAYS} DAYS"
    )
    return (
        salted_join(trades, notes, ["src_trade_id", "span"], salts)
        .filter(within_window)
        .drop("span")
    )


@job
def stream_landing_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate landing messages into ``first_deliveries``, no matter how late a duplicate arrives.

    The table stores full rows; the returned DataFrame contains only the delivery key columns.
    """
    landing_df = Inputs(spark, data_dir).stream("landing_lake", pace.files_per_batch)
    deduplicated_df = with_rest_packed(
        landing_df, DELIVERY_KEY, lambda df: deduplicate_by_key(df, DELIVERY_KEY)
    )
    return append_stream(
        deduplicated_df, Warehouse(spark, out_dir), "first_deliveries", pace
    ).select(*DELIVERY_KEY)


@job
def stream_trade_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich the primary system's trades as they arrive, and append them to ``streamed_stage`` exactly once."""
    inputs = Inputs(spark, data_dir)
    staged_df = stage_trades(
        filter_primary_trades(inputs.stream("landing_lake", pace.files_per_batch)),
        inputs,
    )
    return append_stream(
        staged_df, Warehouse(spark, out_dir), "streamed_stage", pace
    ).select(
        "rss_trade_sk",
        "src_last_update_dt",
        "src_book_id",
        "src_ccy_cd",
        "src_risk_cd",
        "rss_product_id",
        "mapping_type",
        "trade_ind_category",
        "grid_info",
    )


@job
def stream_trade_exception_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match trades with new-issue notes as either arrives, so that a note can trigger the trade's remapping.

    Matches are appended to ``trade_note_matches``. Every trade ID is salted across several state partitions
    in case it becomes hot later; IDs already hot in either table on the first run get more salt buckets.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table_name = "trade_note_matches"
    backlog = filter_primary_trades(inputs["landing_lake"]), filter_new_issue_notes(
        inputs["trade_exception"]
    )
    salts = get_or_create_state_layout(
        warehouse, table_name, lambda: choose_salts(*backlog, "src_trade_id")
    )
    trades = filter_primary_trades(inputs.stream("landing_lake", pace.files_per_batch))
    notes = filter_new_issue_notes(
        inputs.stream("trade_exception", pace.files_per_batch)
    )
    return append_stream(match_notes(trades, notes, salts), warehouse, table_name, pace)
