"""Trade store history queries: version ordering, point-in-time snapshots and integrity checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.catalog import job
from tradeloom.functions import epoch_micros, named, total
from tradeloom.operators.running import RunningAggregate, with_running_aggregates
from tradeloom.plans.store.purge import STORE_TRADE_KEY, read_current_store
from tradeloom.sources import Inputs, Warehouse

FIRST_QUARTER = date(2019, 4, 1)
LAST_QUARTER = date(2021, 1, 1)


def with_next_start(versions: DataFrame) -> DataFrame:
    """Add ``next_start_dt``, the trade's earliest ``start_dt`` after the current row's; null if either is missing."""
    aggregates = {"next_start_dt": RunningAggregate(F.min, "start_dt", "after")}
    return with_running_aggregates(
        versions, STORE_TRADE_KEY, epoch_micros("start_dt"), aggregates
    )


def find_history_violations(store: DataFrame) -> DataFrame:
    """Return trades whose versions do not form a contiguous, non-overlapping history with exactly one current row."""
    return (
        with_next_start(store.dropna(subset=STORE_TRADE_KEY))
        .groupBy(*STORE_TRADE_KEY)
        .agg(
            *named(
                version_rows="count(*)",
                current_rows="count_if(is_current_ind = 'Y')",
                extra_starts="count(*) - count(DISTINCT start_dt)",
                gap_rows="count_if(end_dt < next_start_dt)",
                overlap_rows="count_if(next_start_dt IS NOT NULL AND (end_dt IS NULL OR end_dt > next_start_dt))",
            )
        )
        .filter("current_rows <> 1 OR extra_starts + gap_rows + overlap_rows > 0")
    )


def quarter_starts(first_day: date, last_day: date) -> list[date]:
    """Return the quarter start dates from ``first_day`` to ``last_day``, inclusive."""
    days = (
        date(year, month, 1)
        for year in range(first_day.year, last_day.year + 1)
        for month in (1, 4, 7, 10)
    )
    return [day for day in days if first_day <= day <= last_day]


def snapshot_books_as_of(store: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each book's trade count and quantity at the start of each date, using the latest effective versions.

    A single aggregation selects the versions for all dates, so a trade is shuffled once rather than once per date.
    """

    def build_version_entry(day: date) -> str:
        is_effective = f"start_dt <= TIMESTAMP_NTZ '{day}' AND (end_dt IS NULL OR end_dt > TIMESTAMP_NTZ '{day}')"
        return f"DATE '{day}', max(struct(start_dt, src_trade_qty, src_book_id)) FILTER (WHERE {is_effective})"

    if not as_of_dates:
        raise ValueError("At least one day is needed")
    return (
        store.dropna(subset=STORE_TRADE_KEY)
        .groupBy(*STORE_TRADE_KEY)
        .agg(
            *named(versions=f"map({', '.join(map(build_version_entry, as_of_dates))})")
        )
        .selectExpr("src_system_cd", "explode_outer(versions) AS (as_of_dt, version)")
        .filter("version IS NOT NULL")
        .groupBy("as_of_dt", "src_system_cd", "version.src_book_id")
        .agg(*named(trade_count="count(*)", total_qty=total("version.src_trade_qty")))
    )


@job
def trade_history_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find stored trades whose history has gaps, overlaps, duplicate start times, or zero or multiple current rows."""
    return find_history_violations(
        read_current_store(Inputs(spark, data_dir), Warehouse(spark, warehouse_dir))
    )


@job
def trade_store_as_of(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_QUARTER,
    last_day: date = LAST_QUARTER,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reconstruct each book's trade count and quantity from the store as of the start of every quarter."""
    store = read_current_store(Inputs(spark, data_dir), Warehouse(spark, warehouse_dir))
    return snapshot_books_as_of(store, quarter_starts(first_day, last_day))
