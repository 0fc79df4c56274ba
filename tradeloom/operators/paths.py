"""Graph traversal to any depth over an edge list with ``node`` and ``target`` columns.

Each iteration self-joins the paths found so far, multiplying the depth covered, so the number of
iterations is logarithmic in the longest path. The result is materialized after every iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import join, lookup, force_shuffle_join, union_all
from tradeloom.sources.scratch import materialize

JUMPS_PER_PASS = 3


def _via_join_keys(keys: Sequence[str], column: str) -> dict[str, str]:
    return {column: "via", **{key: key for key in keys}}


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance``, in edges, from each ``node`` to every other reachable ``target``.

    Only paths whose length equals the current depth are extended, so in a tree each pair is derived once.
    """
    paths = materialize(
        edges.filter("node <> target")
        .selectExpr("node", "target", "1 AS distance")
        .distinct()
    )
    depth = 1
    while not (frontier := paths.filter(f"distance = {depth}")).isEmpty():
        next_hops = paths.selectExpr(
            "node AS via", "target AS beyond", "distance AS further"
        )
        extended = join(
            frontier,
            force_shuffle_join(next_hops),
            {"target": "via"},
            where="node <> beyond",
        )
        paths = materialize(
            paths.unionByName(
                extended.selectExpr(
                    "node", "beyond AS target", "distance + further AS distance"
                )
            )
            .groupBy("node", "target")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2
    return paths


def find_chain_roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each node's chain ``root`` and the ``hops`` to it, given one target per key and node.

    A root is a target with no outgoing edge. Both columns are null if the chain leads into a cycle.
    """
    resolved: list[DataFrame] = []
    pending = edges.selectExpr(*keys, "node", "target", "1L AS hops", "false AS ended")
    depth = 1
    while True:
        next_hops = union_all([*resolved, pending]).selectExpr(
            *keys, "node AS via", "struct(target, hops, ended) AS rest"
        )
        for _ in range(JUMPS_PER_PASS):
            pending = lookup(
                pending, force_shuffle_join(next_hops), _via_join_keys(keys, "target")
            ).selectExpr(
                *keys,
                "node",
                "coalesce(rest.target, target) AS target",
                "hops + coalesce(rest.hops, 0) AS hops",
                "coalesce(rest.ended, true) AS ended",
            )
        chains = materialize(pending)
        resolved.append(chains.filter("ended"))
        pending = chains.filter("NOT ended")
        depth *= JUMPS_PER_PASS + 1
        # All chains shorter than depth are resolved. Any longer chain would contain one of depth - 1 edges.
        if resolved[-1].filter(f"hops = {depth - 1}").isEmpty():
            roots = union_all(resolved).selectExpr(
                *keys, "node", "target AS root", "hops"
            )
            return union_all([roots, pending.select(*keys, "node")])


def traverse_chains(
    start_nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every ``node`` on the path from each key's start node, given one target per key and node.

    ``position`` starts at 1. Traversal stops at a node with no outgoing edge or before revisiting a node.
    """
    visited = materialize(start_nodes.selectExpr(*keys, "node", "1 AS position"))
    jumps = edges.select(*keys, "node", "target")
    depth = 1
    while not visited.filter(f"position = {depth}").isEmpty():
        next_hops = jumps.selectExpr(*keys, "node AS via", "target AS beyond")
        successors = join(visited, next_hops, _via_join_keys(keys, "node"))
        visited = materialize(
            visited.unionByName(
                successors.selectExpr(
                    *keys, "beyond AS node", f"position + {depth} AS position"
                )
            )
            .groupBy(*keys, "node")
            .agg(F.min("position").alias("position"))
        )
        doubled = join(jumps, next_hops, _via_join_keys(keys, "target"))
        jumps = materialize(doubled.selectExpr(*keys, "node", "beyond AS target"))
        depth *= 2
    return visited
