"""Calculates the salesperson's sales credit from each trade's source grid revenue.

1. The haircut multiplier is the adjustment grid's factor.
2. The position multiplier comes from the most specific risk grid with a matching rule: by channel, then
   by currency, then by risk code alone. Each multiplier defaults to 1 if no rule matches.
3. The trade's grid rule, identified by its label, overrides the multipliers it defines. Axe trades (those
   the desk wants to execute) use the rule's axe multiplier; other trades use its non-axe multiplier. Risk
   code 'B' is non-axe, so its rule reduces the credit to the markup alone.
4. Grid revenue is the source amount times both multipliers, rounded after each. The credit adds the
   salesperson's markup and is converted to CAD; the CAD amount is null if the currency has no FX rate.

The ``pre_`` columns apply the same steps to the pre-repricing grids. A grid with no pre-repricing version
is used in both calculations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from tradeloom.catalog import job
from tradeloom.functions import TOTAL, named, times, total, translate_code
from tradeloom.operators.groups import max_row_per_key
from tradeloom.plans.dimensions.currency import with_reporting_rate
from tradeloom.plans.dimensions.members import with_salesperson_id
from tradeloom.plans.revenue.multipliers import (
    RISK_LOOKUP_KEY,
    adjustment_schedules,
    risk_schedules,
    with_adjustment_factors,
    with_risk_multipliers,
)
from tradeloom.plans.trades.rules import GRID_RULES, IS_AXE, load_trades_with_overrides
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, materialize

# Sort columns for a trade's versions; the row that sorts highest is the latest.
VERSION_ORDER = ["src_last_update_dt", "extract_dt", "src_trade_status_cd"]


def _multiplier_override(multiplier_name: str) -> Column:
    overrides = {
        rule.label: rule.fixes[multiplier_name]
        for rule in GRID_RULES
        if multiplier_name in rule.fixes
    }
    return translate_code("grid_info", overrides)


def build_credit_columns(prefix: str) -> dict[str, Column]:
    """Build the credit column expressions in dependency order. The ``pre_`` prefix selects the pre-repricing grids."""
    position_override = when(F.expr(IS_AXE), _multiplier_override("axe")).otherwise(
        _multiplier_override("not_axe")
    )
    grid_multiplier = F.expr(
        f"coalesce(channel_multiplier, {prefix}ccy_multiplier, risk_multiplier, 1)"
    )
    credit_columns = {
        "haircut_multiplier": coalesce(
            _multiplier_override("haircut"), f"{prefix}factor"
        ),
        "grid_after_haircut": times(
            "revenue_grid_amt_orig", f"{prefix}haircut_multiplier"
        ),
        "haircut_value": F.expr(
            f"CAST(revenue_grid_amt_orig - {prefix}grid_after_haircut AS {TOTAL})"
        ),
        "position_multiplier": coalesce(position_override, grid_multiplier),
        "revenue_grid_amt": times(
            f"{prefix}grid_after_haircut", f"{prefix}position_multiplier"
        ),
        "position_value": F.expr(
            f"CAST({prefix}revenue_grid_amt - {prefix}grid_after_haircut AS {TOTAL})"
        ),
        "sales_credit": F.expr(
            f"CAST({prefix}revenue_grid_amt + markup_amt AS {TOTAL})"
        ),
        "sales_credit_cad": times(f"{prefix}sales_credit", "fx_rate"),
    }
    return {prefix + name: expr for name, expr in credit_columns.items()}


def sales_credit(
    staged_df: DataFrame, inputs: Inputs, *extra_columns: str
) -> DataFrame:
    """Return one row per staged trade with its CAD FX rate and its current and pre-repricing credit columns."""
    passthrough_columns = [
        "rss_trade_sk",
        *VERSION_ORDER,
        "rss_sales_person_id",
        "src_book_id",
        *RISK_LOOKUP_KEY,
        *extra_columns,
    ]
    trades = materialize(
        with_salesperson_id(staged_df, inputs["ref_data"]).selectExpr(
            *passthrough_columns,
            "src_trade_dt",
            "grid_info",
            "coalesce(src_revenue_grid_amt, 0) AS revenue_grid_amt_orig",
            "coalesce(src_revenue_sp_markup_amt, 0) AS markup_amt",
        )
    )
    trades_with_fx, adjustment_lookup, risk_lookup = run_concurrently(
        inputs.spark,
        lambda: with_reporting_rate(trades, inputs["fx_rates"]),
        lambda: adjustment_schedules(trades, inputs),
        lambda: risk_schedules(trades, inputs),
    )
    priced_df = with_risk_multipliers(
        with_adjustment_factors(trades_with_fx, adjustment_lookup), risk_lookup
    )
    credit_columns = build_credit_columns("") | build_credit_columns("pre_")
    for name, expr in credit_columns.items():
        priced_df = priced_df.withColumn(name, expr)
    return priced_df.selectExpr(
        *trades.columns, "fx_rate_id", "fx_rate", *credit_columns
    )


def build_monthly_statements(credits: DataFrame) -> DataFrame:
    """Sum the credit of active trades per salesperson and month, and count those without a CAD FX rate."""
    statement_columns = [
        "src_trade_dt",
        "rss_sales_person_id",
        "sales_credit_cad",
        "pre_sales_credit_cad",
    ]
    return (
        max_row_per_key(
            credits.filter("rss_trade_sk IS NOT NULL"),
            ["rss_trade_sk"],
            [*VERSION_ORDER, *statement_columns],
        )
        .filter("src_trade_status_cd IS DISTINCT FROM 'CANCEL'")
        .groupBy(
            "rss_sales_person_id", *named(trade_month="trunc(src_trade_dt, 'month')")
        )
        .agg(
            *named(
                trade_count="count(*)",
                unconverted_count="count_if(sales_credit_cad IS NULL)",
                credit_cad=total("sales_credit_cad"),
                pre_credit_cad=total("pre_sales_credit_cad"),
            )
        )
    )


@job
def trade_sales_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate sales credit for staged trades by applying grid rules, haircuts and position multipliers.

    Covers the primary system's valid rows in the lake feed, using the risk code assigned during staging.
    Each credit column is also calculated with the pre-repricing grids.
    """
    inputs = Inputs(spark, data_dir)
    return sales_credit(load_trades_with_overrides(inputs), inputs).drop("fx_rate_id")


@job
def sales_credit_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each salesperson's monthly credit in CAD under the current and pre-repricing grids.

    Covers the primary system's trades in the lake feed. Each trade is deduplicated to its latest version
    and excluded if that version is a cancellation.
    """
    return build_monthly_statements(trade_sales_credit(spark, data_dir))
