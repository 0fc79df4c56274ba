"""Backfill landed rows in quarterly deliveries, recording metrics before and after each merge."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID
from tradeloom.functions import named, total
from tradeloom.plans.landing.feeds import VERSION_KEY
from tradeloom.plans.store.history import (
    FIRST_QUARTER,
    LAST_QUARTER,
    snapshot_books_as_of,
    find_history_violations,
    quarter_starts,
)
from tradeloom.plans.store.merge import (
    CORRECTION_ORDER,
    classify_changes,
    merge_into_store,
)
from tradeloom.plans.store.purge import (
    STORE_TABLE,
    read_current_store,
    explain_superseded_rows,
    get_superseding_rows,
)
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, Warehouse, materialize, scratch_scope

ARCHIVE_TABLE = "delivery_archive"
CHANGE_TYPES = ("new", "newer", "replay", "backdated")

DELIVERY_METRICS_SCHEMA = pa.schema(
    {
        "delivery_no": pa.int32(),
        **{f"{change_type}_versions": pa.int64() for change_type in CHANGE_TYPES},
        **dict.fromkeys(
            ["deleted_rows", "inserted_rows", "store_rows", "faulty_trades"], pa.int64()
        ),
        "closing_qty": pa.decimal128(30, 6),
    }
)


def select_delivery_rows(
    landed: DataFrame, since: date | None, until: date | None
) -> DataFrame:
    """Select the merge columns of valid rows extracted in ``[since, until)``. Null times match if ``until`` is None."""
    rows = landed.filter(IS_VALID).select(
        *VERSION_KEY, *CORRECTION_ORDER, "error_cd", "src_provider"
    )
    if since:
        rows = rows.filter(
            f"extract_dt >= TIMESTAMP_NTZ '{since}' OR extract_dt IS NULL"
        )
    return rows.filter(f"extract_dt < TIMESTAMP_NTZ '{until}'") if until else rows


def apply_delivery(
    inputs: Inputs,
    warehouse: Warehouse,
    number: int,
    landed: DataFrame,
    closing_date: date,
) -> dict:
    """Preview, archive, merge and audit one delivery, and return its metrics.

    The preview and the audit each write a report, and the preview records the store version. These act as
    checkpoints, so an interrupted run resumes without repeating completed steps.
    """
    store = warehouse[STORE_TABLE]
    report_prefix = f"deliveries/{closing_date}"
    if not warehouse.reports(f"{report_prefix}/audit"):
        with scratch_scope():
            landed = materialize(landed)
            if not warehouse.reports(f"{report_prefix}/preview"):
                preview = _preview(
                    read_current_store(inputs, warehouse), warehouse, number, landed
                )
                warehouse.report(
                    f"{report_prefix}/preview",
                    {**preview, "store_version": store.version()},
                )
            if (
                warehouse.reports(f"{report_prefix}/preview")[0]["store_version"]
                == store.version()
            ):
                merge_into_store(inputs, warehouse, landed)
            warehouse.report(
                f"{report_prefix}/audit", _audit(store.read(), closing_date)
            )
    (preview,), (audit,) = (
        warehouse.reports(f"{report_prefix}/{step}") for step in ("preview", "audit")
    )
    return {
        "delivery_no": number,
        **preview,
        **audit,
        "closing_qty": Decimal(audit["closing_qty"]),
    }


def _preview(
    store: DataFrame, warehouse: Warehouse, number: int, landed: DataFrame
) -> dict:
    def archive_superseded() -> int:
        superseded = explain_superseded_rows(store, landed).withColumn(
            "delivery_no", lit(number)
        )
        return warehouse[ARCHIVE_TABLE].upsert(superseded, ["delivery_no"]).count()

    count_exprs = named(
        **{
            f"{change_type}_versions": f"count_if(change_type = '{change_type}')"
            for change_type in CHANGE_TYPES
        }
    )
    incoming = (
        get_superseding_rows(landed).select("rss_trade_id", "start_dt").distinct()
    )
    change_counts, deleted_count, inserted_count = run_concurrently(
        warehouse.spark,
        classify_changes(landed, store).agg(*count_exprs).first,
        archive_superseded,
        incoming.count,
    )
    return {
        **change_counts.asDict(),
        "deleted_rows": deleted_count,
        "inserted_rows": inserted_count,
    }


def _audit(store: DataFrame, closing_date: date) -> dict:
    closing_total = snapshot_books_as_of(store, [closing_date]).agg(
        *named(qty=total("total_qty"))
    )
    row_count, violation_count, (qty,) = run_concurrently(
        store.sparkSession,
        store.count,
        lambda: find_history_violations(store).count(),
        closing_total.first,
    )
    return {
        "store_rows": row_count,
        "faulty_trades": violation_count,
        "closing_qty": str(qty or 0),
    }


@job
def trade_store_catch_up(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = FIRST_QUARTER,
    last_day: date = LAST_QUARTER,
) -> DataFrame:
    """Merge the lake feed into the store quarter by quarter, and report change metrics for each delivery.

    A delivery closes at each quarter start from ``first_day`` to ``last_day``; the last also includes later rows
    and null extract times. Deleted rows are archived in ``delivery_archive``. Interrupted runs can be resumed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    closing_dates = quarter_starts(first_day, last_day)
    bounds = [None, *closing_dates[:-1], None]
    metrics = [
        apply_delivery(
            inputs,
            warehouse,
            number,
            select_delivery_rows(inputs["landing_lake"], since, until),
            closing_date,
        )
        for number, (closing_date, since, until) in enumerate(
            zip(closing_dates, bounds, bounds[1:]), 1
        )
    ]
    metrics_df = spark.createDataFrame(
        pa.Table.from_pylist(metrics, DELIVERY_METRICS_SCHEMA)
    )
    return warehouse["delivery_figures"].replace(metrics_df.coalesce(1))
