"""Normalise the trade codes used as join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID, IS_PRIMARY
from tradeloom.operators.joins import fits_broadcast, flag_matching, union_all
from tradeloom.plans.dimensions.books import get_primary_book_ids
from tradeloom.sources import Inputs, sized_lookup

# Pass-through books, whose trades carry the actual book ID in src_longnote_3.
IS_PASS_THROUGH = "src_book_id IN ('HKNONCRE', 'KFICCRRA', 'HFICTAIW', 'KFICTAIW', 'KT', 'HKCORPS1', 'NCREASA2')"

# A comment with this prefix marks a voice trade, and the prefix becomes the trade's channel indicator.
VOICE_COMMENT_PREFIX = "VOIX"
HAS_VOICE_COMMENT = f"startswith(src_comment, '{VOICE_COMMENT_PREFIX}')"

SOURCE_PRODUCT_LENGTH = 40


def filter_primary_trades(landed: DataFrame) -> DataFrame:
    """Return the valid landed rows from the primary system."""
    return landed.filter(f"{IS_PRIMARY} AND {IS_VALID}")


def with_default_codes(trades: DataFrame) -> DataFrame:
    """Fill in the risk and currency codes, and override the channel indicator for trades with a voice comment."""
    return trades.withColumns(
        {
            "src_risk_cd": expr("coalesce(src_risk_cd, '')"),
            "src_ccy_cd": expr("coalesce(src_instrument_ccy, src_ccy_cd, '')"),
            "src_e_trade_ind": expr(
                f"if({HAS_VOICE_COMMENT}, '{VOICE_COMMENT_PREFIX}', src_e_trade_ind)"
            ),
        }
    )


def redirect_books(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Reassign trades from a pass-through book to the book in their note, if it exists in ``books``.

    Adds ``redirected`` and ``src_product_id``, which preserves the original book ID. If ``books`` is too large
    to broadcast, only the few pass-through trades are shuffled for the join.
    """

    def flag_known_books(df: DataFrame) -> DataFrame:
        return flag_matching(df, books, {"src_longnote_3": "src_book_id"}, "listed")

    if fits_broadcast(books):
        trades = flag_known_books(trades)
    else:
        trades = union_all(
            [
                flag_known_books(trades.filter(IS_PASS_THROUGH)),
                trades.filter(f"({IS_PASS_THROUGH}) IS NOT TRUE"),
            ]
        )
    return (
        trades.withColumn("redirected", expr(f"(listed AND {IS_PASS_THROUGH}) IS TRUE"))
        .withColumns(
            {
                "src_book_id": expr("if(redirected, src_longnote_3, src_book_id)"),
                "src_product_id": expr(f"left(src_book_id, {SOURCE_PRODUCT_LENGTH})"),
            }
        )
        .drop("listed")
    )


def load_normalised_trades(inputs: Inputs) -> DataFrame:
    """Load the primary system's valid trades from the lake feed with normalised codes."""
    trades = with_default_codes(filter_primary_trades(inputs["landing_lake"]))
    return redirect_books(
        trades, sized_lookup(get_primary_book_ids(inputs["ref_data"]))
    )


@job
def trade_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the join keys of valid trades: redirect pass-through books, fill in codes and flag voice trades."""
    return load_normalised_trades(Inputs(spark, data_dir)).select(
        "rss_trade_sk",
        "src_last_update_dt",
        "src_book_id",
        "src_product_id",
        "src_risk_cd",
        "src_ccy_cd",
        "src_e_trade_ind",
    )
