"""Row-level business rules for trades: value overrides and the ordered rules that override the rate grids."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tradeloom.catalog import job
from tradeloom.functions import first_match
from tradeloom.plans.products.hierarchy import build_family_flags
from tradeloom.plans.trades.channels import VOICE, get_channel_rules, classify_channels
from tradeloom.plans.trades.mapping import load_mapped_trades
from tradeloom.plans.trades.normalise import (
    VOICE_COMMENT_PREFIX,
    filter_primary_trades,
    with_default_codes,
)
from tradeloom.sources import Inputs


class GridRule(NamedTuple):
    """A rule that sets fixed multipliers on matching trades, overriding the rate grids."""

    label: str
    conditions: tuple[str, ...]
    fixes: Mapping[str, int]


# Product families, risk codes, books and currencies referenced by the grid rules.
FAMILIES = {"under_high_yield": "High Yield", "under_credit": "Credit"}
IS_AXE = "src_risk_cd IN ('A', 'AE', 'SA')"
IN_HIGH_YIELD_BOOK = "src_book_id IN ('ECREHYLD', 'ECREHYAE')"
IN_EUROPEAN_CURRENCY = "src_ccy_cd IN ('EUR', 'GBP')"

# Grid rules in order of precedence, with their cut-over dates. Reports identify each rule by its label.
GRID_RULES = (
    GridRule(
        "RSS-1840: HAIRCUT_MULTIPLIER = 1.0, RISK_CODE_MULTIPLIER_NOT_AXE = 0.0, RISK_CODE_MULTIPLIER_AXE = 1.0",
        conditions=("src_risk_cd = 'B'",),
        fixes={"haircut": 1, "not_axe": 0, "axe": 1},
    ),
    GridRule(
        "CSIP-6112: RISK_CODE_MULTIPLIER_AXE = 1.0, HAIRCUT = 1.0",
        conditions=(
            "src_trade_dt >= DATE '2019-10-18'",
            IS_AXE,
            f"src_e_trade_ind = '{VOICE_COMMENT_PREFIX}'",
            f"({IN_HIGH_YIELD_BOOK} AND {IN_EUROPEAN_CURRENCY}) OR (under_high_yield AND src_ccy_cd = 'USD')",
        ),
        fixes={"axe": 1, "haircut": 1},
    ),
    GridRule(
        "CSIP-5407: RISK_CODE_MULTIPLIER_AXE = 1.0",
        conditions=(
            "src_trade_dt >= DATE '2019-11-01'",
            IS_AXE,
            f"trade_ind_category <> '{VOICE}'",
            f"{IN_HIGH_YIELD_BOOK} OR (under_credit AND {IN_EUROPEAN_CURRENCY})",
            "(src_num_dealers BETWEEN 1 AND 5) IS NOT TRUE",
        ),
        fixes={"axe": 1},
    ),
)

# From the cut-over date onward, a comment with this prefix invalidates the no-risk code.
IS_INVALID_NO_RISK = "src_risk_cd = 'NR' AND src_trade_dt >= DATE '2011-11-01' AND startswith(src_comment, 'TWUD')"


def get_product_families(products: DataFrame) -> DataFrame:
    """Return family membership flags for the products in any family referenced by a grid rule."""
    return build_family_flags(products, FAMILIES)


def with_grid_info(trades: DataFrame) -> DataFrame:
    """Add ``grid_info``, the label of the first matching rule. Requires the channel category and family flags."""
    rules = {
        rule.label: " AND ".join(f"({condition})" for condition in rule.conditions)
        for rule in GRID_RULES
    }
    return trades.withColumn("grid_info", first_match(rules))


def with_overrides(trades: DataFrame) -> DataFrame:
    """Apply the staging overrides for legal entity, risk code and quantity."""
    return trades.withColumns(
        {
            "src_legal_entity": expr(
                "if(src_provider = 'LAKE', src_cpty_legal_entity, src_legal_entity)"
            ),
            "src_risk_cd": expr(f"if({IS_INVALID_NO_RISK}, 'NR-INVALID', src_risk_cd)"),
            "src_trade_qty": expr("coalesce(src_trade_qty, 0)"),
        }
    )


def load_labelled_trades(inputs: Inputs) -> DataFrame:
    """Load the primary system's valid lake feed trades with their product, channel category and grid rule."""
    mapped_trades = load_mapped_trades(
        inputs, get_product_families(inputs["product_tree"])
    )
    return with_grid_info(
        classify_channels(mapped_trades, get_channel_rules(inputs["ref_data"]))
    )


def load_trades_with_overrides(inputs: Inputs) -> DataFrame:
    """Return :func:`load_labelled_trades` with the staging overrides applied. Use these values for pricing."""
    return with_overrides(load_labelled_trades(inputs))


@job
def trade_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the legal entity by provider, flag invalid no-risk codes and default null quantities to zero."""
    trades = with_default_codes(
        filter_primary_trades(Inputs(spark, data_dir)["landing_lake"])
    )
    return with_overrides(trades).select(
        "rss_trade_sk",
        "src_last_update_dt",
        "src_legal_entity",
        "src_risk_cd",
        "src_trade_qty",
    )


@job
def trade_rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid trade with the first matching grid rule in effect on its trade date, if any."""
    return load_labelled_trades(Inputs(spark, data_dir)).select(
        "rss_trade_sk", "src_last_update_dt", "grid_info"
    )
