"""Finalize a load: publish staged trades as versioned facts, update the store and close the extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeloom.catalog import job
from tradeloom.codes import FEED_TABLES, PRIMARY_SYSTEM
from tradeloom.functions import AMOUNT, TOTAL
from tradeloom.operators.mutations import upsert_by_key
from tradeloom.plans.control.admission import source_system_filter
from tradeloom.plans.control.preconditions import VERDICT_TABLE
from tradeloom.plans.control.run_log import COMPLETION_LOG_ENTRY, upsert_log_entries
from tradeloom.plans.dimensions.members import with_security_id
from tradeloom.plans.grids.publish import read_published_rules
from tradeloom.plans.load.run import run_load
from tradeloom.plans.load.staging import read_system_stage
from tradeloom.plans.revenue.credit import sales_credit
from tradeloom.plans.store.merge import merge_into_store, merge_versions
from tradeloom.plans.store.purge import STORE_TRADE_KEY, get_superseding_rows
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, Warehouse
from tradeloom.sources.schemas import create_empty_df

FACT_TABLE = "trade_facts"
CONTROL_TABLE = "etl_control"
PROCESSED_STATUS = "P"

# If a version has multiple staged rows, the one that sorts highest on these columns is published.
FACT_VALUE_SCHEMA = {
    "extract_id": "bigint",
    "extract_dt": "timestamp_ntz",
    "src_trade_qty": AMOUNT,
    "rss_product_id": "bigint",
    "rss_security_id": "bigint",
    "rss_sales_person_id": "bigint",
    "fx_rate_id": "bigint",
    "revenue_cad": TOTAL,
    "pre_revenue_cad": TOTAL,
}
FACT_SCHEMA = {
    "src_system_cd": "string",
    "rss_trade_id": "bigint",
    "start_dt": "timestamp_ntz",
    "end_dt": "timestamp_ntz",
    "is_current_ind": "string",
    **FACT_VALUE_SCHEMA,
}


def price_staged_trades(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Add keys and CAD sales credit to the primary system's staged trades, using the grids and FX rates the load wrote."""
    pricing_inputs = inputs.with_tables(
        rate_grid=read_published_rules(warehouse), fx_rates=warehouse["fx_rates"].read()
    )
    staged = with_security_id(
        read_system_stage(warehouse, PRIMARY_SYSTEM), inputs["ref_data"]
    )
    staged = staged.withColumn("src_revenue_grid_amt", col("revenue_grid_amt_orig"))
    source_columns = ["src_system_cd", "error_cd", "src_provider"]
    return (
        sales_credit(
            staged,
            pricing_inputs,
            *source_columns,
            "extract_id",
            "src_trade_qty",
            "rss_security_id",
        )
        .withColumnsRenamed(
            {
                "sales_credit_cad": "revenue_cad",
                "pre_sales_credit_cad": "pre_revenue_cad",
            }
        )
        .select(
            *source_columns, "rss_trade_sk", "src_last_update_dt", *FACT_VALUE_SCHEMA
        )
    )


def publish_facts(inputs: Inputs, warehouse: Warehouse) -> None:
    """Merge staged trades into ``trade_facts``, keeping existing versions unless a staged one replaces or predates them."""
    priced = price_staged_trades(inputs, warehouse)
    warehouse[FACT_TABLE].revise(
        get_superseding_rows(priced).select(*STORE_TRADE_KEY),
        lambda facts: merge_versions(facts, priced, list(FACT_VALUE_SCHEMA)),
        initial=create_empty_df(inputs.spark, FACT_SCHEMA),
    )


def close_extract(inputs: Inputs, warehouse: Warehouse, extract_id: int) -> None:
    """Mark the extract as processed in the warehouse copy of ``etl_control``, then log its completion."""
    processed_extract = (
        inputs[CONTROL_TABLE]
        .filter(f"extract_id = {extract_id}")
        .withColumn("status", lit(PROCESSED_STATUS))
    )
    warehouse[CONTROL_TABLE].revise(
        processed_extract.select("extract_id"),
        lambda control: upsert_by_key(control, processed_extract, ["extract_id"]),
        initial=inputs[CONTROL_TABLE],
    )
    upsert_log_entries(inputs, warehouse, processed_extract, COMPLETION_LOG_ENTRY)


@job
def trade_fact_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: str = "LAKE",
) -> DataFrame:
    """Run the primary system's load, then publish facts, update the store and close the extract.

    Returns the ``trade_facts`` table, or an empty DataFrame if the load is rejected. The extract's placeholder
    log entry remains until all other writes complete, and an interrupted run is recovered by rerunning the job.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if run_load(inputs, warehouse, PRIMARY_SYSTEM, provider) is None:
        return create_empty_df(spark, FACT_SCHEMA).drop("src_system_cd")
    extract = (
        warehouse[VERDICT_TABLE]
        .read()
        .filter(source_system_filter(PRIMARY_SYSTEM))
        .first()
    )
    landed = inputs[FEED_TABLES[extract.feed]]
    run_concurrently(
        spark,
        lambda: publish_facts(inputs, warehouse),
        lambda: merge_into_store(inputs, warehouse, landed),
    )
    close_extract(inputs, warehouse, extract.extract_id)
    return warehouse[FACT_TABLE].read().drop("src_system_cd")
