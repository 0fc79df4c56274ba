"""Orchestrates the trade load: validate, update the run log, publish grids, purge the store, seed rates, stage trades."""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tradeloom.catalog import job
from tradeloom.codes import FEED_TABLES, IS_VALID, PRIMARY_SYSTEM, get_provider_feeds
from tradeloom.functions import AMOUNT, named
from tradeloom.operators.joins import union_all
from tradeloom.plans.control.admission import source_system_filter
from tradeloom.plans.control.preconditions import VERDICT_TABLE, load_verdicts
from tradeloom.plans.control.run_log import (
    LOG_TABLE,
    PLACEHOLDER_LOG_ENTRY,
    upsert_log_entries,
)
from tradeloom.plans.dimensions.currency import seed_identity_rates
from tradeloom.plans.grids.publish import GRID_TABLES, publish_grids
from tradeloom.plans.landing.feeds import ROW_POSITION_COLUMNS, read_conformed_rows
from tradeloom.plans.load.staging import STAGE_TABLE, select_eligible_keys, write_stage
from tradeloom.plans.store.purge import STORE_TABLE, purge_and_count
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, Warehouse
from tradeloom.sources.schemas import Schema, create_empty_df

FINISHED_TABLE = "finished_loads"

# Steps that run after the precondition checks. Placeholder log entries are written first, so an interrupted
# run always leaves them behind. The other steps write to separate tables and run concurrently.
STEPS = ("placeholders", "grids", "purge", "rates", "stage")
# Error codes that operational alerts expect when these steps fail. Other steps use the placeholder's log code.
STEP_ERROR_CODES = {"purge": -30, "rates": -70}

# The subset of stage columns that a load job returns.
NUMBERED_SUMMARY_SCHEMA = {
    "id": "bigint",
    "extract_id": "bigint",
    "src_system_cd": "string",
    "rss_trade_sk": "bigint",
    "src_last_update_dt": "timestamp_ntz",
    "extract_dt": "timestamp_ntz",
    "src_book_id": "string",
    "src_ccy_cd": "string",
    "src_risk_cd": "string",
    "src_trade_qty": AMOUNT,
    "rss_product_id": "bigint",
    "mapping_type": "string",
    "trade_ind_category": "string",
    "grid_info": "string",
}
SUMMARY_SCHEMA = {
    column: data_type
    for column, data_type in NUMBERED_SUMMARY_SCHEMA.items()
    if column not in ("id", "extract_dt")
}


def run_load(
    inputs: Inputs,
    warehouse: Warehouse,
    system: str | None = None,
    provider: str | None = None,
    stop_after: str = STEPS[-1],
) -> DataFrame | None:
    """Load one or all eligible source systems. Return the staged rows, or None if the run ends before staging.

    Each table is updated in a single commit and every step is idempotent, so an interrupted load can simply
    be rerun: its verdicts, grids and stage rows are overwritten, and any changes already applied to the log,
    the store and the rates are no-ops.
    An extract with a placeholder log entry but no row in ``finished_loads`` needs to be rerun.
    """
    inputs.check(*(FEED_TABLES[feed] for feed in get_provider_feeds(provider)))
    verdicts = warehouse[VERDICT_TABLE].upsert(
        load_verdicts(inputs, system, provider), ["source_system_code"]
    )
    extracts = verdicts.filter("may_load")
    primary_extract = extracts.filter(source_system_filter(PRIMARY_SYSTEM)).first()
    if primary_extract is None and extracts.isEmpty():
        return None
    landing_df = _read_candidate_rows(inputs, system, provider, primary_extract)
    write_placeholders = partial(
        _run_and_report,
        warehouse,
        STEPS[0],
        lambda: upsert_log_entries(inputs, warehouse, extracts, PLACEHOLDER_LOG_ENTRY),
    )
    _, eligible_keys = run_concurrently(
        inputs.spark,
        write_placeholders,
        lambda: select_eligible_keys(landing_df, extracts),
    )
    actions = {
        "grids": lambda: publish_grids(inputs, warehouse, extracts),
        "purge": lambda: (
            purge_and_count(inputs, warehouse, eligible_keys)
            if primary_extract
            else None
        ),
        "rates": lambda: seed_identity_rates(inputs, warehouse),
        "stage": lambda: write_stage(
            inputs, warehouse, extracts, landing_df, eligible_keys
        ),
    }
    steps_to_run = STEPS[1 : STEPS.index(stop_after) + 1]
    results = run_concurrently(
        inputs.spark,
        *(
            partial(_run_and_report, warehouse, step, actions[step])
            for step in steps_to_run
        ),
    )
    if stop_after != STEPS[-1]:
        return None
    finished_loads = extracts.selectExpr(
        "source_system_code", "extract_id", "current_timestamp() AS finished_at"
    )
    warehouse[FINISHED_TABLE].upsert(finished_loads, ["source_system_code"])
    return results[-1]


def _run_and_report(
    warehouse: Warehouse, step: str, action: Callable[[], DataFrame | None]
) -> DataFrame | None:
    start_time = time.monotonic()
    error_code = STEP_ERROR_CODES.get(step, PLACEHOLDER_LOG_ENTRY["log_code"])
    try:
        result = action()
        error_code = 0
        return result
    finally:
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        warehouse.report(
            f"trade_load/{step}", {"error_code": error_code, "elapsed_ms": elapsed_ms}
        )


def _read_candidate_rows(
    inputs: Inputs,
    system: str | None,
    provider: str | None,
    primary_extract: Row | None,
) -> DataFrame:
    """Read valid landing rows. Most come from the primary system, so its ineligible rows are filtered at the scan."""
    scan_filter = col("src_system_cd") != PRIMARY_SYSTEM
    if primary_extract is not None:
        scan_filter |= col("feed") == primary_extract.feed
    if system is not None:
        scan_filter &= col("src_system_cd") == system
    position_exprs = (
        f"{expr} AS {name}" for name, expr in ROW_POSITION_COLUMNS.items()
    )
    return (
        read_conformed_rows(inputs, *position_exprs, feeds=get_provider_feeds(provider))
        .filter(IS_VALID)
        .filter(scan_filter)
    )


def _select_summary(
    spark: SparkSession, staged: DataFrame | None, columns: Schema = SUMMARY_SCHEMA
) -> DataFrame:
    return (
        create_empty_df(spark, columns)
        if staged is None
        else staged.selectExpr(*columns)
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each table that a primary system load modifies, with one total for all grid tables."""
    tables = {
        name: warehouse[name].read()
        for name in (STAGE_TABLE, STORE_TABLE, LOG_TABLE, "fx_rates")
    }
    tables["grids"] = union_all(
        warehouse[name].read().select("rss_product_id") for name in GRID_TABLES.values()
    )
    return union_all(
        df.agg(*named(table_nm=f"'{name}'", row_count="count(*)"))
        for name, df in tables.items()
    )


@job
def trade_load_all_systems(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every eligible source system in one run, each from its provider's landing table.

    A verdict is recorded for every system. A rejected system keeps its existing rows and does not block
    the others. Returns the summary columns of the rows that this run wrote to the ``stage`` table.
    """
    return _select_summary(
        spark, run_load(Inputs(spark, data_dir), Warehouse(spark, out_dir))
    )


@job
def trade_load_one_system(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    system: str = PRIMARY_SYSTEM,
    provider: str | None = None,
) -> DataFrame:
    """Load a single source system, such as one with late-arriving data, leaving other systems' rows unchanged.

    ``provider`` selects the landing table and defaults to the provider of the system's latest extract.
    """
    return _select_summary(
        spark,
        run_load(Inputs(spark, data_dir), Warehouse(spark, out_dir), system, provider),
    )


@job
def trade_load_lake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    system: str = PRIMARY_SYSTEM,
    provider: str = "LAKE",
) -> DataFrame:
    """Load one source system from the given provider, overriding the control table, and return its numbered rows.

    Other providers' tables are not read. Reports the deleted row counts, the rows affected by each mapping
    step, and each step's duration in milliseconds.
    """
    staged = run_load(
        Inputs(spark, data_dir), Warehouse(spark, out_dir), system, provider
    )
    return _select_summary(spark, staged, NUMBERED_SUMMARY_SCHEMA)


@job
def trade_load_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_after: str = "purge",
) -> DataFrame:
    """Simulate a recovery: interrupt the primary system's lake load, rerun it, and return table row counts.

    The counts match those of an uninterrupted run for any ``stop_after``. A rejected load returns no rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_load(inputs, warehouse, PRIMARY_SYSTEM, "LAKE", stop_after)
    if run_load(inputs, warehouse, PRIMARY_SYSTEM, "LAKE") is None:
        return create_empty_df(spark, {"table_nm": "string", "row_count": "bigint"})
    return count_table_rows(warehouse)
