"""Cross-references from source book and issue codes to products, with checks for ambiguous mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim

from tradeloom.catalog import job
from tradeloom.codes import IS_PRIMARY
from tradeloom.functions import fold_ascii_case, named
from tradeloom.operators.joins import lookup, union_all
from tradeloom.operators.overlaps import find_conflicting_periods
from tradeloom.operators.periods import find_skewed_period_keys, point_in_time_join
from tradeloom.plans.trades.normalise import filter_primary_trades
from tradeloom.sources import Inputs

IS_PLAIN = "xref_type = 'PLAIN'"
IS_DATED = "xref_type = 'DATED'"

CODE_KEY = ["xref_type", "src_system_cd", "src_sys_product_id"]

# Functions that emulate database collations, ordered from strictest to most lenient.
COLLATIONS = {
    "exact": lambda code: code,
    "trimmed": rtrim,
    "folded": lambda code: fold_ascii_case(rtrim(code)),
}


def get_plain_mappings(xref: DataFrame, code_alias: str) -> DataFrame:
    """Return all systems' undated mappings without deduplicating, renaming the code column to ``code_alias``."""
    return xref.filter(IS_PLAIN).selectExpr(
        f"src_sys_product_id AS {code_alias}", "src_system_cd", "rss_product_id"
    )


def get_dated_mappings(xref: DataFrame) -> DataFrame:
    """Return the primary system's effective-dated book mappings without deduplicating."""
    return xref.filter(f"{IS_DATED} AND {IS_PRIMARY}").selectExpr(
        "src_sys_product_id AS src_book_id", "rss_product_id", "start_dt", "end_dt"
    )


def find_ambiguous_codes(xref: DataFrame) -> DataFrame:
    """Return codes that map to multiple products on the same date, with the product count and min and max ids."""
    mappings = xref.dropna(subset=[*CODE_KEY, "rss_product_id"])
    dated_mappings = mappings.filter(IS_DATED)
    dated_conflicts = find_conflicting_periods(
        dated_mappings,
        CODE_KEY,
        "rss_product_id",
        find_skewed_period_keys(dated_mappings, CODE_KEY),
    )
    return (
        union_all([mappings.filter(IS_PLAIN), dated_conflicts])
        .groupBy(*CODE_KEY)
        .agg(
            *named(
                product_count="count(DISTINCT rss_product_id)",
                min_product_id="min(rss_product_id)",
                max_product_id="max(rss_product_id)",
            )
        )
        .filter("product_count > 1")
    )


def find_collation_mismatches(trades: DataFrame, xref: DataFrame) -> DataFrame:
    """Return traded books whose plain mapping varies by collation, with the product id under each collation."""
    books = (
        trades.filter("src_book_id IS NOT NULL")
        .groupBy("src_book_id")
        .agg(*named(row_count="count(*)"))
    )
    mappings = xref.filter(f"{IS_PLAIN} AND {IS_PRIMARY}")
    for name, collate in COLLATIONS.items():
        products = mappings.groupBy(
            collate(col("src_sys_product_id")).alias("collated")
        ).agg(F.min("rss_product_id").alias(f"{name}_product_id"))
        books = lookup(
            books.withColumn("collated", collate(col("src_book_id"))),
            products,
            ["collated"],
        )
    products_match = "exact_product_id <=> trimmed_product_id AND trimmed_product_id <=> folded_product_id"
    return books.drop("collated").filter(f"NOT ({products_match})")


@job
def trade_dated_xref_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid trade to every dated mapping of its source book that is effective on the trade date."""
    inputs = Inputs(spark, data_dir)
    trades = filter_primary_trades(inputs["landing_lake"])
    trades = trades.select(
        "rss_trade_sk", "src_last_update_dt", "src_book_id", "src_trade_dt"
    )
    return point_in_time_join(
        trades,
        get_dated_mappings(inputs["product_xref"]),
        ["src_book_id"],
        "src_trade_dt",
    )


@job
def xref_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-reference codes that map to multiple products at once, for which the load picks the lowest id."""
    return find_ambiguous_codes(Inputs(spark, data_dir)["product_xref"])


@job
def xref_collation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books whose product changes when code comparisons ignore trailing spaces and case.

    Spark compares strings exactly and many databases do not, so these books map differently after a migration.
    """
    inputs = Inputs(spark, data_dir)
    return find_collation_mismatches(
        filter_primary_trades(inputs["landing_lake"]), inputs["product_xref"]
    )
