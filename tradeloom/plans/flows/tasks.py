"""Derive per-system task lists, model runner selectors and remaining tasks from flow routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tradeloom.catalog import job
from tradeloom.functions import named
from tradeloom.operators.joins import flag_matching, join, lookup
from tradeloom.operators.mutations import upsert_by_key
from tradeloom.operators.running import RunningAggregate, with_running_aggregates
from tradeloom.plans.control.run_log import DONE, DONE_WITH_WARNING, ERROR, LOG_TABLE
from tradeloom.plans.flows.gates import (
    IS_TASK,
    SKIP,
    named_steps,
    outcome_of,
    probed_systems,
)
from tradeloom.plans.flows.route import route_systems
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, Warehouse, materialize

STEP_KEY = ["flow_id", "step_nm"]
# Log table for flows executed by this library.
TASK_LOG_TABLE = "flow_task_log"


def build_task_lists(routes: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the ordered tasks of each finished route, with the SQL their gates select for the system."""
    sql_text_expr = (
        f"if(skip_cd = 'no', sql_else, {outcome_of('sql_branches', 'sql_else')})"
    )
    tasks = join(
        routes.filter("ending = 'finished'"),
        named_steps(steps).filter(IS_TASK),
        STEP_KEY,
    ).selectExpr(
        "source_system_code",
        "extract_id",
        "position",
        *STEP_KEY,
        f"{sql_text_expr} AS sql_text",
    )
    aggregates = {
        "earlier_tasks": RunningAggregate(F.sum, "1L", "before"),
        "previous": RunningAggregate(F.max, "struct(position, step_nm)", "before"),
    }
    return with_running_aggregates(
        tasks, ["source_system_code"], col("position"), aggregates, sized_by=routes
    ).selectExpr(
        "source_system_code",
        "extract_id",
        "CAST(coalesce(earlier_tasks, 0) + 1 AS int) AS task_no",
        *STEP_KEY,
        "sql_text",
        f"coalesce(sql_text <> '{SKIP}', false) AS runs",
        "previous.step_nm AS depends_on",
    )


def unfinished_walks(routes: DataFrame) -> DataFrame:
    """Return the stopping step and reason for each system whose route does not finish."""
    stopped_routes = routes.filter("state NOT IN ('visited', 'finished')")
    return stopped_routes.select(
        "source_system_code", "flow_id", "position", "step_nm", "state"
    )


def build_system_selections(routes: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the ordered task ``steps`` per system with a finished route. Identical selections share a selector name."""
    finished_routes = lookup(
        routes.filter("ending = 'finished'"),
        named_steps(steps).select(*STEP_KEY, "skip_cd"),
        STEP_KEY,
    )
    return (
        finished_routes.groupBy("source_system_code", "flow_id")
        .agg(
            *named(
                steps=f"sort_array(collect_list(struct(position, step_nm)) FILTER (WHERE {IS_TASK})).step_nm"
            )
        )
        .selectExpr(
            "*", "array_join(steps, ',') AS step_list", "size(steps) AS task_count"
        )
        .withColumn(
            "selector_nm",
            expr("concat_ws('-', 'flow', flow_id, task_count, md5(step_list))"),
        )
    )


def build_distinct_selectors(selections: DataFrame) -> DataFrame:
    """Deduplicate selections, summarizing their systems and adding a JSON ``definition`` that selects models by name."""
    models_expr = (
        "transform(min(steps), step -> struct('fqn' AS method, step AS value))"
    )
    return selections.groupBy("selector_nm", "flow_id", "step_list", "task_count").agg(
        *named(
            system_count="count(*)",
            first_system="min(source_system_code)",
            definition=f"to_json(named_struct('union', {models_expr}))",
        )
    )


def get_remaining_tasks(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Return each system's runnable tasks, starting at the first one not logged as finished for its extract."""
    finished = log.filter(
        f"log_type IN ({DONE}, {DONE_WITH_WARNING}) AND ended_at IS NOT NULL"
    )
    runnable = tasks.filter("runs").select(
        "source_system_code", "extract_id", "task_no", "step_nm"
    )
    flagged = materialize(
        flag_matching(runnable, finished, ["extract_id", "step_nm"], "finished_before")
    )
    restart_points = (
        flagged.filter("NOT finished_before")
        .groupBy("source_system_code")
        .agg(*named(restart_no="min(task_no)"))
    )
    return join(
        flagged,
        restart_points,
        ["source_system_code"],
        "left_semi",
        where="task_no >= restart_no",
    )


def read_current_log(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Read the current run log. For extracts whose flow was run by this library, its task log takes precedence."""
    run_log = warehouse[LOG_TABLE].read(default=inputs[LOG_TABLE])
    if not warehouse[TASK_LOG_TABLE].exists():
        return run_log
    task_log = (
        warehouse[TASK_LOG_TABLE]
        .read()
        .selectExpr(
            "extract_id",
            "step_nm",
            f"if(state = 'done', {DONE}, {ERROR}) AS log_type",
            "CAST(ended_at AS timestamp_ntz)",
        )
    )
    return upsert_by_key(run_log, task_log, ["extract_id"])


def compute_current_routes(inputs: Inputs) -> DataFrame:
    """Compute every system's route from the current tables and materialize the result for reuse."""
    return materialize(route_systems(probed_systems(inputs), inputs["flow_step"]))


@job
def flow_task_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an ordered task list for each system from the step files, with the SQL selected by each gate.

    Task lists are written to ``flow_tasks``. A system whose route does not finish gets no tasks and is
    reported in ``flow_unfinished_walks``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    routes = compute_current_routes(inputs)
    tasks, unfinished_count = run_concurrently(
        spark,
        lambda: warehouse["flow_tasks"].replace(
            build_task_lists(routes, inputs["flow_step"])
        ),
        lambda: warehouse["flow_unfinished_walks"]
        .replace(unfinished_walks(routes))
        .count(),
    )
    warehouse.report("flow_task_plan", {"unfinished_walks": unfinished_count})
    return tasks.drop("extract_id")


@job
def flow_selectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the distinct step selectors so that a model runner executes only the steps each system needs.

    Selectors are written to ``flow_selectors`` and the system-to-selector mapping to ``flow_selector_assignments``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    routes = route_systems(probed_systems(inputs), inputs["flow_step"])
    assignments = warehouse["flow_selector_assignments"].replace(
        build_system_selections(routes, inputs["flow_step"])
    )
    return (
        warehouse["flow_selectors"]
        .replace(build_distinct_selectors(assignments))
        .drop("selector_nm", "definition")
    )


@job
def flow_resume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each system's remaining tasks after an interruption, starting at the first one not logged as finished.

    ``finished_before`` flags tasks that finished but must be rerun because an upstream task did not.
    """
    inputs = Inputs(spark, data_dir)
    log = read_current_log(inputs, Warehouse(spark, warehouse_dir))
    return get_remaining_tasks(
        build_task_lists(compute_current_routes(inputs), inputs["flow_step"]), log
    )
