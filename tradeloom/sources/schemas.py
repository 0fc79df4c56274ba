"""Schema definitions for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions import AMOUNT

Schema = Mapping[str, str]

BRANCHES_TYPE = "array<struct<test:string,probe:string,min_rows:bigint,outcome:string>>"

LANDING_DIRECT_SCHEMA = {
    "rss_trade_sk": "bigint",
    "src_system_cd": "string",
    "src_trade_id": "string",
    "src_trade_id_orig": "string",
    "src_last_update_dt": "timestamp_ntz",
    "extract_dt": "timestamp_ntz",
    "error_cd": "string",
    "src_provider": "string",
    "src_trade_dt": "date",
    "src_settlement_dt": "date",
    "src_maturity_dt": "date",
    "src_book_id": "string",
    "src_longnote_3": "string",
    "src_ccy_cd": "string",
    "src_instrument_ccy": "string",
    "src_risk_cd": "string",
    "src_e_trade_ind": "string",
    "src_comment": "string",
    "src_num_dealers": "int",
    "src_allocation_count": "int",
    "src_legal_entity": "string",
    "src_trade_qty": AMOUNT,
    "src_trade_price_amt": AMOUNT,
    "src_trade_proceeds_amt": AMOUNT,
    "src_trade_yield": AMOUNT,
    "src_issue_pvbp": AMOUNT,
    "src_revenue_grid_amt": AMOUNT,
    "src_revenue_sp_markup_amt": AMOUNT,
    "src_revenue_broker_amt": AMOUNT,
    "src_trader_value": AMOUNT,
    "src_security_id": "string",
    "src_security_nm": "string",
    "src_cusip": "string",
    "src_isin": "string",
    "src_client_id": "string",
    "src_client_nm": "string",
    "src_cdr_client_id": "string",
    "src_sub_account_nm": "string",
    "src_assigned_to_salesperson_id": "string",
    "src_coverage_salesperson_id": "string",
    "src_entered_by_salesperson_id": "string",
    "src_trader_id": "string",
    "src_trade_status_cd": "string",
    "src_trade_type": "string",
    "src_trade_subtype": "string",
    "src_orig_trade_src": "string",
    "src_order_id": "string",
    "src_native_book_id": "string",
    "src_settlement_trading_book": "string",
    "src_longnote_2": "string",
    "src_longnote_4": "string",
    "src_longnote_8": "string",
}

LANDING_LAKE_SCHEMA = {
    **LANDING_DIRECT_SCHEMA,
    "src_cpty_legal_entity": "string",
    "src_competitive_flag": "string",
    "src_pre_num_dealers": "int",
    "is_processed_trade": "string",
    "message_id": "string",
    "src_gtm_trade_id": "string",
}

TRADE_STORE_SCHEMA = {
    "rss_trade_id": "bigint",
    "src_system_cd": "string",
    "start_dt": "timestamp_ntz",
    "end_dt": "timestamp_ntz",
    "is_current_ind": "string",
    "src_trade_dt": "date",
    "src_book_id": "string",
    "src_trade_qty": AMOUNT,
}

TRADE_EXCEPTION_SCHEMA = {
    "src_trade_id": "string",
    "src_system_cd": "string",
    "exception_type": "string",
    "note": "string",
    "src_last_update_dt": "timestamp_ntz",
}

ETL_CONTROL_SCHEMA = {
    "extract_id": "bigint",
    "source_system_code": "string",
    "status": "string",
    "src_provider": "string",
    "flow_id": "bigint",
    "extract_dt": "timestamp_ntz",
}

ETL_LOG_SCHEMA = {
    "extract_id": "bigint",
    "log_type": "int",
    "log_code": "int",
    "message": "string",
    "step_nm": "string",
    "row_cnt": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
}

FLOW_STEP_SCHEMA = {
    "step_id": "bigint",
    "flow_id": "bigint",
    "step_nm": "string",
    "skip_cd": "string",
    "sql_branches": BRANCHES_TYPE,
    "sql_else": "string",
    "next_branches": BRANCHES_TYPE,
    "next_else": "string",
}

PRODUCT_TREE_SCHEMA = {
    "rss_product_id": "bigint",
    "product_nm": "string",
    "product_hierarchy_depth": "int",
    "rss_product_lvl1_id": "bigint",
    "rss_product_lvl2_id": "bigint",
    "rss_product_lvl3_id": "bigint",
    "rss_product_lvl4_id": "bigint",
    "rss_product_lvl5_id": "bigint",
}

RATE_GRID_SCHEMA = {
    "grid_nm": "string",
    "src_system_cd": "string",
    "rss_product_id": "bigint",
    "with_children": "string",
    "start_dt": "date",
    "end_dt": "date",
    "cc_code": "string",
    "src_risk_cd": "string",
    "src_ccy_cd": "string",
    "etrade_flag": "string",
    "multiplier": AMOUNT,
}

PRODUCT_XREF_SCHEMA = {
    "xref_type": "string",
    "src_system_cd": "string",
    "src_sys_product_id": "string",
    "rss_product_id": "bigint",
    "start_dt": "date",
    "end_dt": "date",
}

REF_DATA = {
    "ref_type": "string",
    "src_system_cd": "string",
    "src_book_id": "string",
    "transit_number": "bigint",
    "management_id": "bigint",
    "parent_management_id": "bigint",
    "rollup_level": "int",
    "src_e_trade_ind": "string",
    "e_trade_ind_category": "string",
    "processed_trade": "string",
    "member_id": "bigint",
    "member_cd": "string",
    "member_nm": "string",
}

FX_RATES_SCHEMA = {
    "fx_rate_id": "bigint",
    "from_currency_code": "string",
    "to_currency_code": "string",
    "fx_rate_date": "date",
    "fx_rate": AMOUNT,
    "error_cd": "string",
    "producer_last_update_id": "string",
    "src_last_update_dt": "timestamp_ntz",
    "stg_created_by_uid": "string",
    "stg_creation_dt": "timestamp_ntz",
    "stg_last_update_uid": "string",
    "stg_last_update_dt": "timestamp_ntz",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "landing_lake": LANDING_LAKE_SCHEMA,
    "landing_direct": LANDING_DIRECT_SCHEMA,
    "trade_store": TRADE_STORE_SCHEMA,
    "trade_exception": TRADE_EXCEPTION_SCHEMA,
    "etl_control": ETL_CONTROL_SCHEMA,
    "etl_log": ETL_LOG_SCHEMA,
    "flow_step": FLOW_STEP_SCHEMA,
    "product_tree": PRODUCT_TREE_SCHEMA,
    "rate_grid": RATE_GRID_SCHEMA,
    "product_xref": PRODUCT_XREF_SCHEMA,
    "ref_data": REF_DATA,
    "fx_rates": FX_RATES_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items())
    )
