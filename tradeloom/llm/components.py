"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tradeloom.operators.joins import lookup
from tradeloom.operators.paths import find_chain_roots
from tradeloom.sources.scratch import materialize


def merge_components(labels: DataFrame, component_pairs: DataFrame) -> DataFrame:
    """Merge the components linked by the two-column ``component_pairs`` and return the updated ``labels``.

    A component is identified by its smallest node, and ``labels`` maps every other ``node`` to that ``root``.
    Each iteration hooks components onto their smallest neighbour and contracts the resulting trees. Every
    component merges within two iterations, so the iteration count is logarithmic. Each iteration is materialized.
    """
    edges = _canonicalize_edges(component_pairs.toDF("node", "target"))
    while not edges.isEmpty():
        roots = find_chain_roots(
            edges.groupBy("node").agg(F.min("target").alias("target")), []
        ).select("node", "root")
        labels = materialize(relabel(labels, "root", roots).unionByName(roots))
        edges = _canonicalize_edges(
            relabel(relabel(edges, "node", roots), "target", roots)
        )
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined_df = lookup(
        df, labels.selectExpr("node AS _node", "root AS _root"), {column: "_node"}
    )
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def _canonicalize_edges(df: DataFrame) -> DataFrame:
    edges = df.filter("node <> target").selectExpr(
        "greatest(node, target) AS node", "least(node, target) AS target"
    )
    return materialize(edges.distinct())
