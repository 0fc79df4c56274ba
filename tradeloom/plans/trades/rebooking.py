"""Resolve rebooking chains, in which each rebooked trade references the trade it replaces."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID
from tradeloom.functions import named
from tradeloom.operators.paths import find_chain_roots
from tradeloom.sources import Inputs, materialize


def find_original_bookings(trades: DataFrame) -> DataFrame:
    """Return each distinct trade with the root booking of its chain and the number of rebookings since.

    If a trade's versions reference different original trade IDs, the smallest is used.
    """
    node_key = ["src_system_cd", "node"]
    nodes = trades.selectExpr(
        "src_system_cd", "src_trade_id AS node", "src_trade_id_orig"
    ).dropna(subset=node_key)
    edges = materialize(
        nodes.groupBy(*node_key).agg(
            *named(target="min(nullif(src_trade_id_orig, node))")
        )
    )
    roots = edges.filter("target IS NULL").selectExpr(
        *node_key, "node AS root", "0L AS hops"
    )
    return roots.unionByName(
        find_chain_roots(edges.filter("target IS NOT NULL"), ["src_system_cd"])
    ).selectExpr(
        "src_system_cd",
        "node AS src_trade_id",
        "root AS root_trade_id",
        "CAST(hops AS int) AS hops",
    )


@job
def trade_rebooking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every valid trade in the lake feed back through its original trade IDs to the first booking.

    A trade whose chain leads into a cycle has no root.
    """
    return find_original_bookings(
        Inputs(spark, data_dir)["landing_lake"].filter(IS_VALID)
    )
