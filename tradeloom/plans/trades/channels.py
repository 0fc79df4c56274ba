"""Classify trades as electronic or voice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tradeloom.catalog import job
from tradeloom.codes import IS_PRIMARY
from tradeloom.functions import first_match, named
from tradeloom.operators.joins import lookup
from tradeloom.plans.trades.normalise import (
    VOICE_COMMENT_PREFIX,
    filter_primary_trades,
    with_default_codes,
)
from tradeloom.sources import Inputs, sized_lookup

# Values of trade_ind_category.
ELECTRONIC, VOICE, UNCLASSIFIED = "E", "V", " "

# Category predicates for the channel reference data. The DX and RBCDX indicators never count as electronic.
IS_VOICE_CHANNEL = "e_trade_ind_category = 'Voice'"
IS_ELECTRONIC_CHANNEL = (
    "e_trade_ind_category IN ('Electronic (Sales)', 'Electronic (Trade Desk)') "
    "AND src_e_trade_ind NOT IN ('DX', 'RBCDX')"
)


def get_channel_rules(ref_data: DataFrame) -> DataFrame:
    """Aggregate the primary system's channel reference data to one row per indicator."""
    return (
        ref_data.filter(f"ref_type = 'CHANNEL' AND {IS_PRIMARY}")
        .groupBy("src_e_trade_ind")
        .agg(
            *named(
                always_voice=f"any({IS_VOICE_CHANNEL})",
                voice_if_processed=f"any({IS_ELECTRONIC_CHANNEL} AND processed_trade = 'Y')",
                electronic_if_processed=f"any({IS_ELECTRONIC_CHANNEL} AND processed_trade = 'N')",
                electronic_if_unprocessed=f"any({IS_ELECTRONIC_CHANNEL})",
            )
        )
    )


def classify_channels(trades: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``trade_ind_category`` and ``meets_voice``. Electronic takes precedence over voice. Supports streaming."""
    is_voice = f"src_e_trade_ind = '{VOICE_COMMENT_PREFIX}' OR always_voice OR (is_processed_trade = 'Y' AND voice_if_processed)"
    is_electronic = (
        "(is_processed_trade = 'N' AND electronic_if_unprocessed) "
        "OR (is_processed_trade = 'Y' AND electronic_if_processed)"
    )
    return (
        lookup(trades, rules, ["src_e_trade_ind"])
        .withColumn("meets_voice", expr(is_voice))
        .withColumn(
            "trade_ind_category",
            first_match(
                {ELECTRONIC: is_electronic, VOICE: "meets_voice"}, UNCLASSIFIED
            ),
        )
        .drop(*rules.columns[1:])
    )


def load_classified_trades(inputs: Inputs) -> DataFrame:
    """Load the primary system's valid trades from the lake feed with their channel category."""
    rules = sized_lookup(get_channel_rules(inputs["ref_data"]))
    return classify_channels(
        with_default_codes(filter_primary_trades(inputs["landing_lake"])), rules
    )


def compute_monthly_channel_mix(trades: DataFrame) -> DataFrame:
    """Count rows per category for each salesperson and month, and compute the electronic share of classified rows."""
    return (
        trades.groupBy(
            "src_assigned_to_salesperson_id",
            *named(trade_month="trunc(src_trade_dt, 'month')"),
        )
        .agg(
            *named(
                electronic_rows=f"count_if(trade_ind_category = '{ELECTRONIC}')",
                voice_rows=f"count_if(trade_ind_category = '{VOICE}')",
                other_rows=f"count_if(trade_ind_category = '{UNCLASSIFIED}')",
            )
        )
        .withColumn(
            "electronic_share",
            expr("try_divide(electronic_rows, electronic_rows + voice_rows)"),
        )
    )


@job
def trade_channel_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid trade as electronic (E), voice (V) or neither, using channel rules and its processed flag."""
    return load_classified_trades(Inputs(spark, data_dir)).select(
        "rss_trade_sk",
        "src_last_update_dt",
        "src_e_trade_ind",
        "is_processed_trade",
        "trade_ind_category",
    )


@job
def channel_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each salesperson's monthly split between electronic, voice and unclassified trades."""
    return compute_monthly_channel_mix(load_classified_trades(Inputs(spark, data_dir)))
