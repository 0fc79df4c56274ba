"""Transforms full landing rows into the staging rows used to compute sales credit."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.functions import AMOUNT
from tradeloom.operators.joins import fits_broadcast
from tradeloom.operators.running import with_row_numbers
from tradeloom.operators.wide import via_distinct_keys, with_rest_packed
from tradeloom.plans.dimensions.books import get_primary_book_ids
from tradeloom.plans.trades.channels import get_channel_rules, classify_channels
from tradeloom.plans.trades.mapping import (
    ProductRules,
    map_products,
    build_product_rules,
)
from tradeloom.plans.trades.normalise import (
    filter_primary_trades,
    redirect_books,
    with_default_codes,
)
from tradeloom.plans.trades.rules import (
    get_product_families,
    with_grid_info,
    with_overrides,
)
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, Warehouse, materialize
from tradeloom.sources.schemas import LANDING_LAKE_SCHEMA

# Landing columns that determine a trade's book and product, then the others read by the channel and grid rules.
MAPPING_KEY = [
    "src_trade_id",
    "src_system_cd",
    "src_book_id",
    "src_longnote_3",
    "src_trade_dt",
]
RULE_COLUMNS = [
    "src_risk_cd",
    "src_ccy_cd",
    "src_instrument_ccy",
    "src_comment",
    "src_e_trade_ind",
    "is_processed_trade",
    "src_num_dealers",
]
STAGE_ORDER = ["rss_trade_sk", "src_last_update_dt", "extract_dt"]

# Landing columns whose values are carried into a different staging column.
EXCLUDED_LANDING_COLUMNS = (
    "src_trade_id_orig",
    "src_instrument_ccy",
    "src_cpty_legal_entity",
    "src_revenue_grid_amt",
)

# Staging columns reserved for downstream credit calculation steps, keyed by their neutral default value.
PLACEHOLDER_COLUMNS = {
    f"CAST(0 AS {AMOUNT})": (
        "src_revenue_grid_amt",
        "haircut_value",
        "position_value",
        "pre_repricing_adj_src_revenue_grid_amt",
        "pre_repricing_adj_src_revenue_sp_markup_amt",
        "pre_repricing_adj_src_revenue_ni_amt",
        "pre_repricing_adj_src_trader_value",
        "grid_after_haircut",
    ),
    f"CAST(1 AS {AMOUNT})": (
        "haircut_multiplier",
        "position_multiplier",
        "other_haircut_multiplier",
        "risk_code_multiplier_not_axe",
        "risk_code_multiplier_axe",
        "position_multiplier_axe",
    ),
    "CAST(NULL AS string)": ("pre_repricing_adj_grid_info",),
    "''": ("src_book_legal_entity", "src_is_processed_trade"),
}

STAGE_COLUMNS = [
    *(
        column
        for column in LANDING_LAKE_SCHEMA
        if column not in EXCLUDED_LANDING_COLUMNS
    ),
    "src_trade_id_orig AS src_trans_id",
    "src_ccy_cd AS src_settlement_ccy",
    "src_revenue_grid_amt AS revenue_grid_amt_orig",
    "src_product_id",
    "mapping_type",
    "rss_product_id",
    "trade_ind_category",
    "grid_info",
    *(
        f"{value} AS {column}"
        for value, columns in PLACEHOLDER_COLUMNS.items()
        for column in columns
    ),
]


def build_stage_lookups(
    inputs: Inputs, trades: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, ProductRules]:
    """Materialize the book, channel rule and product rule lookups, by default for the primary system only."""
    family_flags = get_product_families(inputs["product_tree"])
    books, channel_rules, product_rules = run_concurrently(
        inputs.spark,
        lambda: materialize(get_primary_book_ids(inputs["ref_data"])),
        lambda: materialize(get_channel_rules(inputs["ref_data"])),
        lambda: build_product_rules(
            inputs, trades=trades, flags=family_flags, prepare=materialize
        ),
    )
    return books, channel_rules, product_rules


def stage_trades(trades: DataFrame, inputs: Inputs) -> DataFrame:
    """Enrich the primary system's valid landing rows into staging rows. Supports batch and streaming input.

    The wide rows are not shuffled if every lookup can be broadcast.
    """
    books, channel_rules, product_rules = build_stage_lookups(inputs)

    def with_product(df: DataFrame) -> DataFrame:
        return map_products(redirect_books(df, books), product_rules)

    def label_trades(df: DataFrame) -> DataFrame:
        direct_join = df.isStreaming or all(
            map(fits_broadcast, [books, product_rules.by_book, product_rules.by_trade])
        )
        mapped_df = (
            with_product(df)
            if direct_join
            else via_distinct_keys(df, MAPPING_KEY, with_product)
        )
        return with_grid_info(
            classify_channels(with_default_codes(mapped_df), channel_rules)
        )

    return with_overrides(
        with_rest_packed(trades, [*MAPPING_KEY, *RULE_COLUMNS], label_trades)
    ).selectExpr(*STAGE_COLUMNS)


def with_stage_ids(trades: DataFrame) -> DataFrame:
    """Add ``id``, a 1-based row number per source system, ordered by trade and update time.

    Ties are broken by a hash of the remaining columns, which keeps the ids deterministic.
    """
    other_columns = [column for column in trades.columns if column not in STAGE_ORDER]
    hashed_df = trades.selectExpr(
        "*", f"xxhash64({', '.join(other_columns)}) AS content"
    )
    return with_row_numbers(
        hashed_df, ["src_system_cd"], [*STAGE_ORDER, "content"], "id"
    ).drop("content")


@job
def trade_identity_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate ids to valid trades, independent of input order and partitioning."""
    trades = filter_primary_trades(Inputs(spark, data_dir)["landing_lake"]).select(
        "src_system_cd", *STAGE_ORDER
    )
    return with_stage_ids(trades).drop("src_system_cd")


@job
def trade_stage_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the primary system's full staging table, with ids, from the lake feed, skipping admission and loading.

    The ``stage_preview`` table can be reconciled column by column against a legacy system's staging table.
    """
    inputs = Inputs(spark, data_dir)
    staged_trades = stage_trades(filter_primary_trades(inputs["landing_lake"]), inputs)
    return Warehouse(spark, out_dir)["stage_preview"].replace(
        with_stage_ids(staged_trades)
    )
