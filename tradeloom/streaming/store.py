"""Streaming jobs that update stored trades from incoming landing records."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID
from tradeloom.operators.groups import max_row_per_key
from tradeloom.plans.landing.feeds import VERSION_KEY
from tradeloom.plans.store.purge import STORE_TABLE, purge_store
from tradeloom.sources import Inputs, Warehouse
from tradeloom.streaming.runner import AVAILABLE_NOW, Pace, apply_batches, upsert_stream

LANDING_TRADE_KEY = ["src_system_cd", "rss_trade_sk"]
# A trade's current version is the row that sorts highest by these columns, regardless of arrival order.
RECENCY_ORDER = [
    "src_last_update_dt",
    "extract_dt",
    "src_trade_qty",
    "src_trade_status_cd",
    "src_book_id",
]


def get_latest_versions(landing_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each trade."""
    return max_row_per_key(
        landing_df.filter(IS_VALID).dropna(subset=VERSION_KEY),
        LANDING_TRADE_KEY,
        RECENCY_ORDER,
    )


@job
def stream_current_trade_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each trade's latest version into ``current_trades``. An older version never replaces a newer one."""
    latest_df = get_latest_versions(
        Inputs(spark, data_dir).stream("landing_lake", pace.files_per_batch)
    )
    return upsert_stream(
        latest_df, Warehouse(spark, out_dir), "current_trades", LANDING_TRADE_KEY, pace
    )


@job
def stream_superseded_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Purge superseded versions from ``trade_store``, which starts as a copy of the input, as records arrive.

    After the initial copy, each micro-batch writes only its cut-offs, so cost scales with batch size, not store size.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    landing_df = inputs.stream("landing_lake", pace.files_per_batch).select(
        *VERSION_KEY, "error_cd", "src_provider"
    )
    apply_batches(
        landing_df,
        warehouse,
        "store_purge",
        lambda batch_df: purge_store(inputs, warehouse, batch_df),
        pace,
    )
    return warehouse[STORE_TABLE].read(default=inputs["trade_store"])
