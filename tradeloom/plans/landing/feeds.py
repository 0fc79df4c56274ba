"""Conform both providers' feeds to a common schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.codes import FEED_TABLES, IS_VALID
from tradeloom.functions import first_match, named
from tradeloom.operators.joins import union_all
from tradeloom.operators.mutations import conform_to_schema
from tradeloom.sources import Inputs, Warehouse
from tradeloom.sources.schemas import LANDING_LAKE_SCHEMA

# A feed without the processed flag contains only unprocessed trades.
FEED_DEFAULTS = {"is_processed_trade": "N"}

VERSION_KEY = ["src_system_cd", "rss_trade_sk", "src_last_update_dt"]
# Landed rows have no primary key, but the source file and row index distinguish even exact duplicates.
ROW_POSITION_COLUMNS = {
    "landed_file": "xxhash64(_metadata.file_path)",
    "landed_row": "_metadata.row_index",
}


def read_landed_rows(
    inputs: Inputs, *columns: str, feeds: Iterable[str] = FEED_TABLES
) -> DataFrame:
    """Union the given shared columns across ``feeds``, with a leading ``feed`` column naming the source."""
    return union_all(
        inputs[FEED_TABLES[feed]].selectExpr(f"'{feed}' AS feed", *columns)
        for feed in feeds
    )


def read_conformed_rows(
    inputs: Inputs, *extra_columns: str, feeds: Iterable[str] = FEED_TABLES
) -> DataFrame:
    """Conform ``feeds`` to the widest feed's schema and union them, prepending ``feed`` and appending ``extra_columns``."""
    return union_all(
        conform_to_schema(
            inputs[FEED_TABLES[feed]], LANDING_LAKE_SCHEMA, FEED_DEFAULTS
        ).selectExpr(f"'{feed}' AS feed", "*", *extra_columns)
        for feed in feeds
    )


def reconcile_feeds(landed: DataFrame) -> DataFrame:
    """Compare the feeds' valid rows per trade version, using a single aggregation instead of an outer join."""
    state = first_match(
        {
            "lake_only": "direct_rows = 0",
            "direct_only": "lake_rows = 0",
            "equal": "lake_qty <=> direct_qty",
        },
        otherwise="different",
    )
    return (
        landed.filter(IS_VALID)
        .dropna(subset=VERSION_KEY)
        .groupBy(*VERSION_KEY)
        .agg(
            *named(
                lake_rows="count_if(feed = 'lake')",
                direct_rows="count_if(feed = 'direct')",
                lake_qty="max(src_trade_qty) FILTER (WHERE feed = 'lake')",
                direct_qty="max(src_trade_qty) FILTER (WHERE feed = 'direct')",
            )
        )
        .withColumn("state", state)
    )


@job
def landing_conform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform both landing tables to a common schema and write them to the ``landing`` table.

    Rows are not filtered or merged. A table that does not match its declared schema is rejected before any write.
    """
    inputs = Inputs(spark, data_dir)
    inputs.check(*FEED_TABLES.values())
    return Warehouse(spark, out_dir)["landing"].replace(read_conformed_rows(inputs))


@job
def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the feeds agree on each trade version, as a check before a system switches providers."""
    return reconcile_feeds(
        read_landed_rows(
            Inputs(spark, data_dir), *VERSION_KEY, "error_cd", "src_trade_qty"
        )
    )
