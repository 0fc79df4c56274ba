"""Streaming monitoring metrics, updated as control rows and trades arrive."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID
from tradeloom.functions import named, total
from tradeloom.plans.control.admission import admit
from tradeloom.sources import Inputs, Warehouse
from tradeloom.streaming.runner import AVAILABLE_NOW, Pace, upsert_stream

LATE_AFTER_HOURS = 24


def aggregate_daily_counts(landing_df: DataFrame) -> DataFrame:
    """Count total, invalid and late rows, and sum the valid quantity, per source system and update date."""
    return (
        landing_df.filter("src_last_update_dt IS NOT NULL")
        .groupBy("src_system_cd", *named(update_day="CAST(src_last_update_dt AS date)"))
        .agg(
            *named(
                row_count="count(*)",
                bad_rows=f"count_if(({IS_VALID}) IS NOT TRUE)",
                late_rows=f"count_if(extract_dt - src_last_update_dt > INTERVAL {LATE_AFTER_HOURS} HOURS)",
                good_qty=total(f"if({IS_VALID}, src_trade_qty, NULL)"),
            )
        )
    )


@job
def stream_batch_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each source system's admission verdict into ``current_verdicts`` as control rows arrive."""
    verdicts = admit(
        Inputs(spark, data_dir).stream("etl_control", pace.files_per_batch)
    ).select(
        "source_system_code",
        "extract_id",
        "extract_count",
        "ready_count",
        "verdict",
        "error_code",
    )
    return upsert_stream(
        verdicts,
        Warehouse(spark, out_dir),
        "current_verdicts",
        ["source_system_code"],
        pace,
    )


@job
def stream_feed_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain lake feed metrics in ``feed_daily_counts``. Late rows count towards their own update date."""
    counts = aggregate_daily_counts(
        Inputs(spark, data_dir).stream("landing_lake", pace.files_per_batch)
    )
    return upsert_stream(
        counts,
        Warehouse(spark, out_dir),
        "feed_daily_counts",
        ["src_system_cd", "update_day"],
        pace,
    )
