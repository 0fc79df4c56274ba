"""Looks up trade multipliers in the primary system's grids.

Grids are resolved only for the product and code combinations present in the trades, giving each a schedule of
effective periods. If rules overlap on a date, the smallest multiplier is used, so lookups never fan out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tradeloom.catalog import job
from tradeloom.codes import IS_PRIMARY
from tradeloom.functions import named, times, total
from tradeloom.operators.joins import lookup
from tradeloom.operators.periods import (
    IS_NON_EMPTY_PERIOD,
    compact_periods,
    find_skewed_period_keys,
    active_periods_expr,
    collect_schedule_expr,
)
from tradeloom.plans.grids.reach import (
    RULE_OWNER_KEY,
    select_product_paths,
    prune_direct_rules,
    join_applicable_rules,
)
from tradeloom.plans.grids.resolve import (
    RISK_CODES,
    get_adjustment_rules,
    deduplicate_rules,
    prioritize_rules,
    resolve_rule_precedence,
    get_risk_rules,
)
from tradeloom.plans.trades.channels import get_channel_rules, classify_channels
from tradeloom.plans.trades.mapping import load_mapped_trades
from tradeloom.sources import Inputs, materialize

RISK_LOOKUP_KEY = ["rss_product_id", "src_risk_cd", "src_ccy_cd", "trade_ind_category"]
ADJUSTMENT_LOOKUP_KEY = ["rss_product_id", "src_ccy_cd"]

# Maps each multiplier column to its source grid.
RISK_MULTIPLIERS = {
    "risk_multiplier": "RISK",
    "ccy_multiplier": "RISK_CCY",
    "pre_ccy_multiplier": "RISK_CCY_PRE",
    "channel_multiplier": "RISK_CCY_CHANNEL",
}
ADJUSTMENT_FACTORS = {"factor": "ADJUSTMENT", "pre_factor": "ADJUSTMENT_PRE"}

RULE_MATCHES_TRADE = (
    "(grid_nm = 'RISK' OR grid_ccy = src_ccy_cd) "
    "AND (grid_nm <> 'RISK_CCY_CHANNEL' OR etrade_flag = trade_ind_category)"
)


def risk_schedules(trades: DataFrame, inputs: Inputs) -> DataFrame:
    """Build one schedule per risk multiplier for each traded ``RISK_LOOKUP_KEY`` with matching rules."""
    lookup_keys = _get_distinct_lookup_keys(
        trades, RISK_LOOKUP_KEY, inputs["product_tree"]
    )
    rules = get_risk_rules(
        inputs["rate_grid"].filter(f"{IS_PRIMARY} AND multiplier IS NOT NULL")
    )
    rules = compact_periods(
        prune_direct_rules(lookup_keys, rules),
        [*RULE_OWNER_KEY, "grid_nm", *RISK_CODES],
        "multiplier",
    )
    periods = join_applicable_rules(
        lookup_keys,
        rules.withColumnRenamed("src_ccy_cd", "grid_ccy"),
        ["src_risk_cd"],
        RULE_MATCHES_TRADE,
    )
    return _build_schedules(periods, RISK_LOOKUP_KEY, RISK_MULTIPLIERS)


def adjustment_schedules(trades: DataFrame, inputs: Inputs) -> DataFrame:
    """Build one schedule per adjustment factor for each traded ``ADJUSTMENT_LOOKUP_KEY`` with matching rules."""
    products = inputs["product_tree"]
    lookup_keys = _get_distinct_lookup_keys(
        trades, ADJUSTMENT_LOOKUP_KEY, products
    ).withColumn("cc_code", col("src_ccy_cd"))
    rules = prune_direct_rules(
        lookup_keys,
        get_adjustment_rules(
            inputs["rate_grid"].filter(f"{IS_PRIMARY} AND {IS_NON_EMPTY_PERIOD}")
        ),
    )
    periods = resolve_rule_precedence(
        lookup_keys, prioritize_rules(deduplicate_rules(rules), products), ["cc_code"]
    ).filter("outcome = 'applied'")
    # A product gets its rules from at most six owners, so its period count can only be skewed if an owner's is.
    if (
        find_skewed_period_keys(rules, [*RULE_OWNER_KEY, "grid_nm", "cc_code"])
        is not None
    ):
        periods = compact_periods(
            materialize(periods), [*ADJUSTMENT_LOOKUP_KEY, "grid_nm"], "multiplier"
        )
    return _build_schedules(periods, ADJUSTMENT_LOOKUP_KEY, ADJUSTMENT_FACTORS)


def _get_distinct_lookup_keys(
    trades: DataFrame, key_columns: list[str], products: DataFrame
) -> DataFrame:
    return materialize(
        lookup(
            trades.select(*key_columns).distinct(),
            select_product_paths(products),
            ["rss_product_id"],
        )
    )


def _build_schedules(
    periods: DataFrame, key_columns: list[str], grids: dict[str, str]
) -> DataFrame:
    schedule_exprs = {
        name: f"{collect_schedule_expr('multiplier')} FILTER (WHERE grid_nm = '{grid}')"
        for name, grid in grids.items()
    }
    return periods.groupBy(*key_columns).agg(*named(**schedule_exprs))


def _multiplier_on_trade_date(schedule_col: str) -> Column:
    return expr(
        f"array_min({active_periods_expr(schedule_col, 'src_trade_dt')}.multiplier)"
    )


def with_risk_multipliers(trades: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add the four risk multipliers, null where no rule matches."""
    return lookup(trades, schedules, RISK_LOOKUP_KEY).withColumns(
        {name: _multiplier_on_trade_date(name) for name in RISK_MULTIPLIERS}
    )


def with_adjustment_factors(trades: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add both adjustment factors, defaulting to 1 where no rule provides a value."""
    factors = {
        name: coalesce(_multiplier_on_trade_date(name), lit(1))
        for name in ADJUSTMENT_FACTORS
    }
    return lookup(trades, schedules, ADJUSTMENT_LOOKUP_KEY).withColumns(factors)


def compute_repricing_impact(trades: DataFrame) -> DataFrame:
    """Aggregate revenue per book and month using the trades' current and pre-repricing adjustment factors."""
    amounts = {
        f"{name}_amount": times("src_revenue_grid_amt", name)
        for name in ADJUSTMENT_FACTORS
    }
    return (
        trades.withColumns(amounts)
        .groupBy("src_book_id", *named(trade_month="trunc(src_trade_dt, 'month')"))
        .agg(
            *named(
                row_count="count(*)",
                changed_rows="count_if(factor <> pre_factor)",
                revenue=total("factor_amount"),
                pre_revenue=total("pre_factor_amount"),
            )
        )
    )


@job
def trade_risk_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each mapped trade in the four risk grids by product, risk code, currency, channel and date."""
    inputs = Inputs(spark, data_dir)
    trades = classify_channels(
        load_mapped_trades(inputs), get_channel_rules(inputs["ref_data"])
    )
    trades = materialize(
        trades.select(
            "rss_trade_sk", "src_last_update_dt", "src_trade_dt", *RISK_LOOKUP_KEY
        )
    )
    return with_risk_multipliers(trades, risk_schedules(trades, inputs)).select(
        "rss_trade_sk", "src_last_update_dt", "rss_product_id", *RISK_MULTIPLIERS
    )


@job
def repricing_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of the adjustment grid repricing on source grid revenue, per book and month."""
    inputs = Inputs(spark, data_dir)
    columns = [
        "src_book_id",
        "src_trade_dt",
        "src_revenue_grid_amt",
        *ADJUSTMENT_LOOKUP_KEY,
    ]
    trades = materialize(load_mapped_trades(inputs).select(*columns))
    return compute_repricing_impact(
        with_adjustment_factors(trades, adjustment_schedules(trades, inputs))
    )
