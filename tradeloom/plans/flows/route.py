"""Computes the routes of all source systems through their flows in one batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tradeloom.catalog import job
from tradeloom.functions import first_match, named
from tradeloom.operators.groups import find_skewed_keys, max_row_per_key, split_by_keys
from tradeloom.operators.joins import flag_matching, join, lookup, union_all
from tradeloom.operators.paths import traverse_chains
from tradeloom.plans.flows.gates import (
    END,
    PROBE_COLUMNS,
    START,
    named_steps,
    outcome_of,
    probed_systems,
)
from tradeloom.sources import Inputs, materialize

MAX_PACKED_STEPS = 256
# Row limit for evaluating every step of the long flows for every case. Above it, traverse iteratively first.
MAX_DECIDED_STEPS = 2_000_000

# Routing key: systems with the same values in these columns form one case and follow the same route.
CASE = ["flow_id", *PROBE_COLUMNS.values()]


def route_systems(systems: DataFrame, steps: DataFrame) -> DataFrame:
    """Expand each probed system into one row per ``position`` on its route, with the corresponding ``step_nm``.

    The last row has the terminal step name, and its ``state`` is 'finished', 'missing' (undefined step) or
    'cycle'. Earlier rows have the state 'visited'. Every row includes the terminal state as ``ending``.
    """
    may_have_long_flows = (
        find_skewed_keys(steps, ["flow_id"], MAX_PACKED_STEPS) is not None
    )
    steps = named_steps(steps).select(
        "flow_id", "step_nm", "next_branches", "next_else"
    )
    long_flows = (
        find_skewed_keys(steps, ["flow_id"], MAX_PACKED_STEPS)
        if may_have_long_flows
        else None
    )
    if long_flows is None:
        routes = _traverse_with_map(systems, steps)
    else:
        short_steps, long_steps = split_by_keys(steps, long_flows)
        short_systems, long_systems = split_by_keys(materialize(systems), long_flows)
        routes = _traverse_with_map(short_systems, short_steps).unionByName(
            _traverse_with_joins(long_systems, long_steps)
        )
    return routes.withColumn(
        "state", expr("if(position = length, ending, 'visited')")
    ).drop("length")


def _terminal_state(last_step_expr: str, step_exists_expr: str) -> Column:
    """Classify how a route ends. A route only stops at an existing step when revisiting it, which means a cycle."""
    return first_match(
        {"finished": f"{last_step_expr} = '{END}'", "cycle": step_exists_expr},
        otherwise="missing",
    )


def _traverse_with_map(systems: DataFrame, steps: DataFrame) -> DataFrame:
    """Traverse short flows by collecting each into a map column, which needs one join and no driver-side loop."""
    step_map_expr = "map_from_entries(collect_list(struct(step_nm, struct(next_branches, next_else))))"
    flows = steps.groupBy("flow_id").agg(*named(steps=step_map_expr))
    step_name = "element_at(path, -1)"
    step = f"steps[{step_name}]"
    has_next = f"{step} IS NOT NULL AND array_position(path, {step_name}) = size(path)"
    next_path = f"if({has_next}, array_append(path, {outcome_of(f'{step}.next_branches', f'{step}.next_else')}), path)"
    # The accumulator type is inferred from its initial value; the cast makes the array elements nullable.
    initial_path = f"CAST(array('{START}') AS array<string>)"
    path_expr = f"aggregate(coalesce(map_keys(steps), array()), {initial_path}, (path, turn) -> {next_path})"
    return (
        lookup(systems, flows, ["flow_id"])
        .withColumn("path", expr(path_expr))
        .withColumn("ending", _terminal_state(step_name, f"{step} IS NOT NULL"))
        .selectExpr(
            *systems.columns,
            "ending",
            "size(path) AS length",
            "posexplode_outer(path) AS (place, step_nm)",
        )
        .selectExpr("* EXCEPT (place)", "place + 1 AS position")
    )


def _traverse_with_joins(systems: DataFrame, steps: DataFrame) -> DataFrame:
    """Traverse long flows with joins, keeping one row per step and computing one route per distinct ``CASE`` key."""
    cases = systems.select(*CASE).distinct()
    edges = _resolve_edges(
        cases, materialize(steps.withColumnRenamed("step_nm", "node"))
    )
    visited = traverse_chains(cases.withColumn("node", lit(START)), edges, CASE)
    route_steps = union_all(
        [
            cases.selectExpr(*CASE, "1 AS position", f"'{START}' AS step_nm"),
            join(visited, edges, [*CASE, "node"]).selectExpr(
                *CASE, "position + 1 AS position", "target AS step_nm"
            ),
        ]
    )
    last_steps = max_row_per_key(route_steps, CASE, ["position", "step_nm"]).selectExpr(
        *CASE, "position AS length", "step_nm AS node"
    )
    terminal_states = flag_matching(
        last_steps, edges, [*CASE, "node"], "is_step"
    ).select(*CASE, "length", _terminal_state("node", "is_step").alias("ending"))
    return join(join(systems, terminal_states, CASE), route_steps, CASE)


def _resolve_edges(cases: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each case's (``node``, ``target``) edges, covering at least every node on its route."""
    target = expr(outcome_of("next_branches", "next_else"))
    (edge_count,) = (
        join(cases, steps.groupBy("flow_id").count(), ["flow_id"])
        .selectExpr("coalesce(sum(count), 0)")
        .first()
    )
    hops = []
    frontier = cases.selectExpr("*", f"'{START}' AS node", f"array('{START}') AS path")
    while (
        edge_count > MAX_DECIDED_STEPS
        and len(hops) < MAX_PACKED_STEPS
        and not frontier.isEmpty()
    ):
        current_steps = join(frontier, steps, ["flow_id", "node"])
        hops.append(
            materialize(current_steps.select(*frontier.columns, target.alias("target")))
        )
        unvisited = hops[-1].filter("NOT array_contains(path, target)")
        frontier = unvisited.selectExpr(
            *CASE, "target AS node", "array_append(path, target) AS path"
        )
    remaining_edges = join(frontier.select(*CASE), steps, ["flow_id"]).withColumn(
        "target", target
    )
    edges = union_all(
        df.select(*CASE, "node", "target") for df in [remaining_edges, *hops]
    )
    return materialize(edges.distinct() if hops else edges)


@job
def flow_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every source system through its flow, reporting missing steps and cycles instead of failing."""
    inputs = Inputs(spark, data_dir)
    routes = route_systems(probed_systems(inputs), inputs["flow_step"])
    return routes.select(
        "source_system_code", "flow_id", "position", "step_nm", "state"
    )
