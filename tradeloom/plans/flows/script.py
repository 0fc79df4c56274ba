"""Run a YAML step file as a script whose steps and conditions can query the work tables of earlier steps."""

from collections.abc import Iterator, Sequence
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tradeloom.catalog import job
from tradeloom.codes import PRIMARY_SYSTEM
from tradeloom.plans.flows.execute import sanitize_folder_name, make_parquet_compatible
from tradeloom.plans.flows.gates import END, SKIP, START
from tradeloom.plans.flows.queries import (
    QUERYABLE_TABLES,
    STEP_ERRORS,
    UnsafeQueryError,
    evaluate_condition,
    run_read_only_query,
    create_step_session,
)
from tradeloom.plans.flows.step_files import read_step_file
from tradeloom.sources import Warehouse

# Bundled script used when no step file is specified.
DEFAULT_SCRIPT = "adjustment_grid.yml"

STEP_LOG_SCHEMA = pa.schema(
    {
        "task_no": pa.int32(),
        "step_nm": pa.string(),
        "table_nm": pa.string(),
        "row_count": pa.int64(),
    }
)


class StepExecutionError(RuntimeError):
    """Raised when a script step or one of its conditions fails to execute."""

    def __init__(self, step: str, reason: object):
        super().__init__(f"Step {step!r} failed: {reason}")
        self.step = step


def run_script(
    steps: Sequence[Row], session: SparkSession, warehouse: Warehouse, system: str
) -> Iterator[dict]:
    """Execute the steps and yield a log entry for each one that writes a table.

    Execution starts at 'initialcheck' if present, otherwise at the first step. Gates are evaluated when reached.
    If step names are duplicated, the first definition is used. Reaching a step twice is an error.
    """

    def evaluate_gate(branches: Sequence[Row], default: str | None) -> str | None:
        matches = (
            branch.outcome
            for branch in branches
            if evaluate_condition(session, branch.test, branch.probe, system)
        )
        return next(matches, default)

    pending_steps = {step.step_nm: step for step in reversed(steps)}
    step_name = START if START in pending_steps or not steps else steps[0].step_nm
    while step_name != END:
        if step_name not in pending_steps:
            raise StepExecutionError(
                step_name, "there is no such step, or it is reached a second time"
            )
        step = pending_steps.pop(step_name)
        try:
            query = (
                SKIP
                if step.skip_cd == "yes"
                else evaluate_gate(step.sql_branches, step.sql_else)
            )
            if query not in (SKIP, None):
                table_df = _write(
                    step,
                    make_parquet_compatible(
                        run_read_only_query(session, query, system)
                    ),
                    warehouse,
                )
                yield {
                    "step_nm": step_name,
                    "table_nm": step.table_nm,
                    "row_count": table_df.count(),
                }
            step_name = evaluate_gate(step.next_branches, step.next_else)
        except STEP_ERRORS as error:
            raise StepExecutionError(step_name, error) from error


def _write(step: Row, df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Create or append to the step's work table and register it as a temp view for later queries."""
    table_name = step.table_nm.lower()
    if table_name in QUERYABLE_TABLES:
        raise UnsafeQueryError(f"A step may not write the input table {table_name}")
    table = warehouse[sanitize_folder_name(table_name)]
    view_name = f"`{table_name.replace('`', '``')}`"
    if step.appends:
        conformed_df = df.to(warehouse.spark.table(view_name).schema)
        table.upsert(
            conformed_df.withColumn("_step_id", lit(step.step_id)), ["_step_id"]
        )
    else:
        table.replace(df.withColumn("_step_id", lit(step.step_id)))
    table_df = table.read().drop("_step_id")
    table_df.createOrReplaceTempView(view_name)
    return table_df


@job
def flow_script_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    system: str = PRIMARY_SYSTEM,
    step_file: str | None = None,
) -> DataFrame:
    """Run a YAML step file as a script for one system and log the output table's row count after each step.

    Without ``step_file``, the default script runs the system's admission checks, selects its landing table and
    resolves its adjustment grid. Each run writes its work tables to a new folder under ``script_runs/<system>``,
    isolating it from earlier runs. The first failure raises ``StepExecutionError`` with the step name.
    """
    session = create_step_session(spark, data_dir)
    warehouse = Warehouse(
        session,
        Warehouse(spark, out_dir).new_export(
            f"script_runs/{sanitize_folder_name(system)}"
        ),
    )
    if step_file is None:
        warehouse.folder.create_text(
            DEFAULT_SCRIPT,
            (files(__package__) / DEFAULT_SCRIPT).read_text(encoding="utf-8"),
        )
        step_file = (warehouse.folder / DEFAULT_SCRIPT).path
    steps = sorted(
        read_step_file(spark, step_file).collect(), key=lambda step: step.step_id
    )
    step_log = [
        {"task_no": task_no, **entry}
        for task_no, entry in enumerate(
            run_script(steps, session, warehouse, system), 1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(step_log, STEP_LOG_SCHEMA))
