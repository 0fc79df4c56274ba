"""Identify landed rows that no load will process."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID
from tradeloom.functions import first_match, named
from tradeloom.operators.joins import join_aggregates, anti_join, lookup
from tradeloom.plans.control.admission import get_latest_extracts
from tradeloom.plans.landing.feeds import read_conformed_rows, read_landed_rows
from tradeloom.sources import Inputs, Warehouse, materialize

SYSTEM_JOIN_KEY = {"src_system_cd": "source_system_code"}


def with_reject_reason(landed: DataFrame, control: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why a load would skip the row, or null if the row is valid.

    Rows are joined to the unregistered systems rather than to the control table. That list is
    usually small enough to broadcast, which avoids shuffling the wide rows.
    """
    systems = landed.select("src_system_cd").distinct()
    unregistered = materialize(
        anti_join(systems, control, SYSTEM_JOIN_KEY).selectExpr(
            "*", "true AS unregistered"
        )
    )
    reason = first_match(
        {
            "error_code": f"({IS_VALID}) IS NOT TRUE",
            "no_system": "src_system_cd IS NULL",
            "unknown_system": "unregistered",
        }
    )
    return (
        lookup(landed, unregistered, ["src_system_cd"])
        .withColumn("reason", reason)
        .drop("unregistered")
    )


def find_waiting_systems(landed: DataFrame, control: DataFrame) -> DataFrame:
    """Find systems that have valid landed rows but no ready extract."""
    backlog = (
        landed.filter(f"{IS_VALID} AND src_system_cd IS NOT NULL")
        .groupBy("src_system_cd")
        .agg(*named(waiting_rows="count(*)", oldest_extract_dt="min(extract_dt)"))
    )
    return (
        join_aggregates(backlog, get_latest_extracts(control), SYSTEM_JOIN_KEY)
        .filter("coalesce(ready_count, 0) = 0")
        .selectExpr(
            "src_system_cd",
            "waiting_rows",
            "oldest_extract_dt",
            "ready_count IS NOT NULL AS registered",
        )
    )


@job
def landing_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine landed rows with a failing error code or a missing or unknown system, instead of silently dropping them.

    Full rows are written to ``landing_quarantine`` or ``landing_accepted``. Returns the rejected rows
    with their reject reason.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    validated = with_reject_reason(read_conformed_rows(inputs), inputs["etl_control"])
    warehouse.replace_several(
        validated,
        first_match(
            {"landing_accepted": "reason IS NULL"}, otherwise="landing_quarantine"
        ),
        {
            "landing_accepted": validated.drop("reason").columns,
            "landing_quarantine": validated.columns,
        },
    )
    rejected = warehouse["landing_quarantine"].read()
    return rejected.select(
        "feed",
        "src_system_cd",
        "rss_trade_sk",
        "src_last_update_dt",
        "src_trade_id",
        "error_cd",
        "reason",
    )


@job
def landed_systems_not_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find systems with landed trades but no ready extract, which causes their load to exit silently."""
    inputs = Inputs(spark, data_dir)
    return find_waiting_systems(
        read_landed_rows(inputs, "src_system_cd", "error_cd", "extract_dt"),
        inputs["etl_control"],
    )
