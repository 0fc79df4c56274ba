"""Test path and reachability operators against breadth-first search on graphs with long chains and cycles."""

import random
from collections import Counter

import pytest

from tests.support import assert_same_rows
from tradeloom.operators import rollup
from tradeloom.operators.paths import find_chain_roots, shortest_paths, traverse_chains
from tradeloom.sources import materialize


def reference_distances(edges: list[tuple], start) -> dict:
    """Return the shortest path length (at least one edge) from ``start`` to each reachable node."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = (
            {target for node, target in edges if node in frontier}
            - distances.keys()
            - {None}
        )
        distances |= dict.fromkeys(frontier, depth)
    return distances


def trace_path(node, successors: dict) -> list:
    path = [node]
    while path[-1] in successors and successors[path[-1]] not in path:
        path.append(successors[path[-1]])
    return path


def make_chain_graph(length: int) -> dict[int, int]:
    """Build a successor map with a chain, an edge into it, a cycle with a tail, and a self-loop."""
    return {node: node + 1 for node in range(length)} | {
        500: 0,
        600: 601,
        601: 602,
        602: 603,
        603: 601,
        700: 700,
    }


def test_shortest_paths_reach_any_depth_and_exclude_self_pairs(spark):
    rng = random.Random(7)
    edges = [
        *make_chain_graph(37).items(),
        *((rng.randrange(30, 60), rng.randrange(30, 60)) for _ in range(40)),
        (1, None),
    ]
    result_df = shortest_paths(
        spark.createDataFrame([*edges, *edges, (None, 1)], "node int, target int")
    )
    expected = [
        (node, *path)
        for node in dict(edges)
        for path in reference_distances(edges, node).items()
        if path[0] != node
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("length", [3, 4, 16, 70])
def test_chains_resolve_to_root_and_cycles_to_null(spark, length):
    successors = make_chain_graph(length)
    edges = [("one", *edge) for edge in successors.items()] + [("other", length, 0)]
    expected = [("other", length, 0, 1)]
    for node in successors:
        path = trace_path(node, successors)
        expected.append(
            ("one", node, None, None)
            if path[-1] in successors
            else ("one", node, path[-1], len(path) - 1)
        )
    assert_same_rows(
        find_chain_roots(
            spark.createDataFrame(edges, "key string, node int, target int"), ["key"]
        ),
        expected,
    )


def test_traversal_stops_at_chain_end_or_before_revisiting_node(spark):
    successors = make_chain_graph(20)
    start_nodes = [0, 5, 600, 700, 999]
    edges = [(key, *edge) for key in start_nodes for edge in successors.items()]
    edges_df = spark.createDataFrame(edges, ["key", "node", "target"])
    result_df = traverse_chains(
        spark.createDataFrame(zip(start_nodes, start_nodes), ["key", "node"]),
        edges_df,
        ["key"],
    )
    assert_same_rows(
        result_df,
        [
            (key, node, position)
            for key in start_nodes
            for position, node in enumerate(trace_path(key, successors), 1)
        ],
    )


def test_rollup_counts_amount_once_per_ancestor_with_branches_and_cycles(spark):
    rng = random.Random(5)
    edges = [
        *make_chain_graph(20).items(),
        *((rng.randrange(15, 90), rng.randrange(15, 90)) for _ in range(90)),
        (1, None),
    ]
    amounts = [
        (node, rng.randrange(100))
        for node in [*dict(edges), 999, 0]
        if rng.random() < 0.8
    ]
    expected = Counter()
    for node, amount in amounts:
        expected.update(
            dict.fromkeys([node, *reference_distances(edges, node)], amount)
        )
    input_dfs = map(
        spark.createDataFrame,
        (amounts, edges * 2),
        ("node int, n bigint", "node int, target int"),
    )
    assert_same_rows(
        rollup.roll_up(*input_dfs, {"n": "sum(n)"}), list(expected.items())
    )


def test_long_chain_rollup_does_not_materialize_transitive_closure(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        rollup,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    branch_and_cycle_df = spark.sql("VALUES (0, 2), (4999, 4998)")
    edges_df = (
        spark.range(4999)
        .selectExpr("id AS node", "id + 1 AS target")
        .union(branch_and_cycle_df)
    )
    totals_df = rollup.roll_up(
        spark.range(5000).selectExpr("id AS node", "1L AS n"), edges_df, {"n": "sum(n)"}
    )
    assert_same_rows(
        totals_df,
        [(node, node + 1) for node in range(4998)] + [(4998, 5000), (4999, 5000)],
    )
    assert max(df.count() for df in materialized_dfs) <= 5001
