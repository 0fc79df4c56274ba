"""Roll up totals through a hierarchy of any depth that may contain cycles and nodes with multiple parents.

Most of a hierarchy is a forest, where totals are aggregated without building node-ancestor pairs. The forest
ends at junctions: nodes with multiple parents, and nodes on a cycle of single-parent edges. Only junctions are
paired with their reachable nodes. Every table grows with the hierarchy, so none is broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from tradeloom.functions.expressions import Expression, named
from tradeloom.operators.joins import (
    anti_join,
    join,
    semi_join,
    force_shuffle_join,
    union_all,
)
from tradeloom.operators.paths import find_chain_roots, shortest_paths
from tradeloom.session import run_concurrently
from tradeloom.sources.scratch import materialize


def roll_up(
    amounts: DataFrame, edges: DataFrame, aggregates: Mapping[str, Expression]
) -> DataFrame:
    """Aggregate ``amounts`` into each ``node`` and all its ancestors, counting each amount once per node.

    ``edges`` point from a child ``node`` to a parent ``target``. ``aggregates`` maps each other column of
    ``amounts`` to an aggregate that must be able to merge partial results. Iterations are logarithmic in the depth.
    """

    def aggregate_by_node(*dfs: DataFrame) -> DataFrame:
        return union_all(dfs).groupBy("node").agg(*named(**aggregates))

    def propagate(df: DataFrame, paths: DataFrame) -> DataFrame:
        return (
            join(df, force_shuffle_join(paths), ["node"])
            .drop("node")
            .withColumnRenamed("target", "node")
        )

    def aggregate_subtrees() -> DataFrame:
        subtree_totals = aggregate_by_node(amounts)
        for jump_table in jump_tables:
            subtree_totals = materialize(
                aggregate_by_node(subtree_totals, propagate(subtree_totals, jump_table))
            )
        return subtree_totals

    edges = materialize(edges.filter("node <> target").distinct())
    parents = edges.groupBy("node").agg(
        *named(target="min(target)", parents="count(*)")
    )
    jump_tables = _build_jump_tables(parents.filter("parents = 1").drop("parents"))
    subtree_totals, reachable, roots = run_concurrently(
        edges.sparkSession,
        aggregate_subtrees,
        lambda: _find_reachable_nodes(
            anti_join(edges, force_shuffle_join(jump_tables[0]), ["node"]), jump_tables
        ),
        lambda: find_chain_roots(jump_tables[0], []),
    )
    # Avoid double counting: if a junction cycles back to a node in its own tree, its total includes that node's.
    cycle_nodes = semi_join(
        roots, force_shuffle_join(reachable), {"root": "node", "node": "target"}
    )
    return aggregate_by_node(
        anti_join(subtree_totals, force_shuffle_join(cycle_nodes), ["node"]),
        propagate(subtree_totals, reachable),
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    next_hops = edges.selectExpr("node AS via", "target AS beyond")
    return join(paths, force_shuffle_join(next_hops), {"target": "via"}).selectExpr(
        "node", "beyond AS target"
    )


def _build_jump_tables(single_parent_edges: DataFrame) -> list[DataFrame]:
    """Build ancestor tables for 1, 2, 4, ... hops. If the target count stops shrinking, those targets are on cycles."""
    jump_tables = [materialize(single_parent_edges)]
    target_counts = []
    while target_count := jump_tables[-1].agg(count_distinct("target")).first()[0]:
        if target_count in target_counts:
            return _build_jump_tables(
                anti_join(
                    jump_tables[0],
                    force_shuffle_join(jump_tables[-1]),
                    {"node": "target"},
                )
            )
        target_counts.append(target_count)
        jump_tables.append(materialize(_extend_paths(jump_tables[-1], jump_tables[-1])))
    return jump_tables[:-1] or jump_tables


def _find_reachable_nodes(
    junction_edges: DataFrame, jump_tables: Sequence[DataFrame]
) -> DataFrame:
    """Pair each junction with every other node reachable from it, given the junctions' outgoing edges."""
    local_paths = junction_edges
    for jump_table in jump_tables:
        local_paths = materialize(
            local_paths.union(_extend_paths(local_paths, jump_table)).distinct()
        )
    junction_paths = shortest_paths(
        semi_join(local_paths, force_shuffle_join(junction_edges), {"target": "node"})
    )
    return materialize(
        local_paths.union(_extend_paths(junction_paths, local_paths))
        .filter("node <> target")
        .distinct()
    )
