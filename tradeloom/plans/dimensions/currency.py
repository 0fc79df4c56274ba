"""Exchange rates and conversion to the reporting currency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID
from tradeloom.functions import AMOUNT, all_matches, named, times
from tradeloom.operators.joins import lookup
from tradeloom.operators.periods import values_as_of
from tradeloom.plans.dimensions.members import FALLBACK_MEMBER_SPECS, get_fallback_id
from tradeloom.plans.trades.normalise import with_default_codes
from tradeloom.sources import Inputs, Warehouse, sized_lookup

REPORTING_CURRENCY = "CAD"

# Currencies that need an identity rate, mapped to their fallback member role, and the values for seeded rows.
IDENTITY_RATES = {"CAD": "rate_cad", "USD": "rate_usd"}
SEED_VALUES = {
    "fx_rate_date": date(1900, 1, 1),
    "fx_rate": 1,
    "error_cd": "0",
    "producer_last_update_id": "RSS",
}

RATE_KEY = ["src_ccy_cd", "src_trade_dt"]


def with_identity_rates(rates: DataFrame) -> DataFrame:
    """Append any missing identity rates, assigning them the next available ids."""
    missing_codes = all_matches(
        {
            code: f"count_if({FALLBACK_MEMBER_SPECS[role].condition}) = 0"
            for code, role in IDENTITY_RATES.items()
        }
    )
    seed_rows = (
        rates.agg(*named(last_id="coalesce(max(fx_rate_id), 0)", lacking=missing_codes))
        .selectExpr("last_id", "posexplode(lacking) AS (place, code)")
        .selectExpr(
            "last_id + place + 1 AS fx_rate_id",
            "code AS from_currency_code",
            "code AS to_currency_code",
            "localtimestamp() AS src_last_update_dt",
            "localtimestamp() AS stg_creation_dt",
            "localtimestamp() AS stg_last_update_dt",
            "current_user() AS stg_created_by_uid",
            "current_user() AS stg_last_update_uid",
        )
        .withColumns({name: lit(value) for name, value in SEED_VALUES.items()})
    )
    return rates.unionByName(seed_rows)


def seed_identity_rates(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Add any missing identity rates to ``fx_rates``. The table is initialised from the input."""
    rates_table = warehouse["fx_rates"]
    return rates_table.replace(
        with_identity_rates(rates_table.read(default=inputs["fx_rates"]))
    )


def with_reporting_rate(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``fx_rate_id`` and ``fx_rate`` from the latest valid rate to CAD on or before the trade date.

    If no rate matches, the id falls back to the unknown rate's id and the rate is null. The as-of lookup runs
    once per distinct (currency, date) pair, so its result is usually small enough to broadcast.
    """
    quotes = rates.filter(
        f"{IS_VALID} AND to_currency_code = '{REPORTING_CURRENCY}' AND fx_rate IS NOT NULL"
    ).selectExpr(
        "from_currency_code AS src_ccy_cd",
        "fx_rate_date AS src_trade_dt",
        "struct(fx_rate_id, fx_rate) AS quote",
    )
    daily_rates = values_as_of(trades, quotes, ["src_ccy_cd"], "src_trade_dt", "quote")
    is_reporting_currency = col("src_ccy_cd") == REPORTING_CURRENCY
    identity_id = get_fallback_id(
        with_identity_rates(rates), IDENTITY_RATES[REPORTING_CURRENCY]
    )
    resolved_id = coalesce("quote.fx_rate_id", get_fallback_id(rates, "rate"))
    return (
        lookup(trades, sized_lookup(daily_rates), RATE_KEY)
        .withColumns(
            {
                "fx_rate_id": when(is_reporting_currency, identity_id).otherwise(
                    resolved_id
                ),
                "fx_rate": when(is_reporting_currency, lit(1).cast(AMOUNT)).otherwise(
                    col("quote.fx_rate")
                ),
            }
        )
        .drop("quote")
    )


@job
def fx_identity_seed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the ``fx_rates`` table with the CAD to CAD and USD to USD rates if they are missing.

    Inserted rows record the run's timestamp and user in the audit columns, which are omitted from the result.
    """
    rates = seed_identity_rates(Inputs(spark, data_dir), Warehouse(spark, out_dir))
    return rates.select(
        "fx_rate_id", "from_currency_code", "to_currency_code", *SEED_VALUES
    )


@job
def trade_fx_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid trade's grid revenue to CAD using the latest rate as of its trade date."""
    inputs = Inputs(spark, data_dir)
    trades = with_default_codes(inputs["landing_lake"].filter(IS_VALID))
    return with_reporting_rate(trades, inputs["fx_rates"]).select(
        "rss_trade_sk",
        "src_last_update_dt",
        "src_ccy_cd",
        "fx_rate_id",
        "fx_rate",
        times("src_revenue_grid_amt", "fx_rate").alias("revenue_cad"),
    )
