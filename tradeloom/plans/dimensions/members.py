"""Surrogate key lookups for securities and salespersons, and fallback members for unmatched values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID
from tradeloom.functions import all_matches, named
from tradeloom.operators.joins import lookup, union_all
from tradeloom.sources import Inputs


class FallbackMemberSpec(NamedTuple):
    """The source table and filter condition that identify a fallback member."""

    table: str
    condition: str


def _identity_rate_filter(currency: str) -> str:
    return f"from_currency_code = '{currency}' AND to_currency_code = '{currency}'"


# The names and codes that identify the warehouse's fallback members, keyed by role.
FALLBACK_MEMBER_SPECS = {
    "security": FallbackMemberSpec(
        "ref_data", "ref_type = 'SECURITY' AND member_nm = 'UNKNOWN'"
    ),
    "salesperson": FallbackMemberSpec(
        "ref_data", "ref_type = 'SALESPERSON' AND member_nm = 'UNKNOWN'"
    ),
    "structured_product": FallbackMemberSpec(
        "product_tree", "product_nm = 'Structured Rates'"
    ),
    "product": FallbackMemberSpec("product_tree", "product_nm RLIKE '(?i)UNKNOWN'"),
    "rate": FallbackMemberSpec(
        "fx_rates",
        f"{_identity_rate_filter('RSS')} AND fx_rate_date = DATE '1900-01-01'",
    ),
    "rate_cad": FallbackMemberSpec("fx_rates", _identity_rate_filter("CAD")),
    "rate_usd": FallbackMemberSpec("fx_rates", _identity_rate_filter("USD")),
}
ID_COLUMNS = {
    "ref_data": "member_id",
    "product_tree": "rss_product_id",
    "fx_rates": "fx_rate_id",
}


def get_fallback_id(df: DataFrame, role: str) -> Column:
    """Return a scalar subquery for the smallest id in ``df`` that matches ``role``, or null if none matches."""
    return (
        df.filter(FALLBACK_MEMBER_SPECS[role].condition)
        .agg(F.min(ID_COLUMNS[FALLBACK_MEMBER_SPECS[role].table]))
        .scalar()
    )


def get_fallback_members(inputs: Inputs) -> DataFrame:
    """Return one row per role with the smallest matching id and the number of distinct matching ids."""

    def find_role_matches(table: str) -> DataFrame:
        conditions = {
            role: spec.condition
            for role, spec in FALLBACK_MEMBER_SPECS.items()
            if spec.table == table
        }
        matches = inputs[table].filter(" OR ".join(conditions.values()))
        return matches.select(
            *named(
                member_role=explode(all_matches(conditions)), claimant=ID_COLUMNS[table]
            )
        )

    all_roles = inputs.spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(FALLBACK_MEMBER_SPECS))).alias("member_role")
    )
    return (
        union_all([*map(find_role_matches, ID_COLUMNS), all_roles])
        .groupBy("member_role")
        .agg(*named(member_id="min(claimant)", match_count="count(DISTINCT claimant)"))
    )


def _with_member_id(
    trades: DataFrame, ref_data: DataFrame, role: str, code_col: str, id_col: str
) -> DataFrame:
    members = (
        ref_data.filter(f"ref_type = '{role.upper()}'")
        .groupBy("member_cd")
        .agg(F.min("member_id").alias(id_col))
    )
    return lookup(trades, members, {code_col: "member_cd"}).withColumn(
        id_col, coalesce(id_col, get_fallback_id(ref_data, role))
    )


def with_security_id(trades: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Add ``rss_security_id``: the smallest id for the trade's security, defaulting to the unknown member."""
    return _with_member_id(
        trades, ref_data, "security", "src_security_id", "rss_security_id"
    )


def with_salesperson_id(trades: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Add ``rss_sales_person_id``: the smallest id for the assigned salesperson, defaulting to the unknown member."""
    return _with_member_id(
        trades,
        ref_data,
        "salesperson",
        "src_assigned_to_salesperson_id",
        "rss_sales_person_id",
    )


@job
def unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the fallback ids that the load uses for unknown securities, products, rates and salespersons.

    A ``match_count`` other than 1 means that the member is missing or ambiguous.
    """
    return get_fallback_members(Inputs(spark, data_dir))


@job
def trade_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the security and salesperson ids of each valid lake feed trade, defaulting to the unknown members."""
    inputs = Inputs(spark, data_dir)
    trades = with_security_id(
        inputs["landing_lake"].filter(IS_VALID), inputs["ref_data"]
    )
    return with_salesperson_id(trades, inputs["ref_data"]).select(
        "rss_trade_sk", "src_last_update_dt", "rss_security_id", "rss_sales_person_id"
    )
