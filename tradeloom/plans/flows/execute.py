"""Executes the queries along one source system's route through its flow."""

import hashlib
import logging
import re
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tradeloom.catalog import job
from tradeloom.codes import PRIMARY_SYSTEM
from tradeloom.operators.joins import flag_matching
from tradeloom.plans.control.admission import get_latest_extracts, source_system_filter
from tradeloom.plans.flows.gates import probed_systems
from tradeloom.plans.flows.queries import (
    STEP_ERRORS,
    run_read_only_query,
    create_step_session,
)
from tradeloom.plans.flows.route import route_systems
from tradeloom.plans.flows.step_files import FILE_FLOW_ID, read_step_file, resolve_gates
from tradeloom.plans.flows.tasks import TASK_LOG_TABLE, build_task_lists
from tradeloom.sources import Inputs, Table, Warehouse, materialize

log = logging.getLogger(__name__)

TASK_LOG_SCHEMA = pa.schema(
    {
        "source_system_code": pa.string(),
        "extract_id": pa.int64(),
        "attempt": pa.int32(),
        "task_no": pa.int32(),
        "step_nm": pa.string(),
        "sql_text": pa.string(),
        "state": pa.string(),
        "row_count": pa.int64(),
        "started_at": pa.timestamp("us", "UTC"),
        "ended_at": pa.timestamp("us", "UTC"),
        "message": pa.string(),
    }
)
TASK_LOG_KEY = ["source_system_code", "attempt", "task_no"]
DISPLAY_COLUMNS = ["task_no", "step_nm", "state", "row_count"]

# Replaces a task's query to simulate a failure.
FAULT_INJECTION_SQL = "SELECT CAST(raise_error('Rehearsed fault') AS int)"


def get_step_table(warehouse: Warehouse, system: str, step_name: str) -> Table:
    """Return the output table for a system's step."""
    return warehouse[
        f"flow_results/{sanitize_folder_name(system)}/{sanitize_folder_name(step_name)}"
    ]


def sanitize_folder_name(name: str) -> str:
    """Make a name from the input data safe for use in a path, adding a hash to altered names to avoid collisions."""
    safe_name = re.sub(r"[^A-Za-z0-9_]", "_", name).lstrip("_")[:64]
    return (
        name
        if name and name == safe_name
        else f"{safe_name}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    )


def make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Rename duplicate columns and cast types that Parquet does not support to string."""
    name_counts = Counter(name.lower() for name in df.columns)
    unique_names = [
        name if name_counts[name.lower()] == 1 else f"{name}#{i}"
        for i, name in enumerate(df.columns, 1)
    ]
    df = df.toDF(*(f"column{i}" for i in range(len(unique_names))))
    columns = [
        (
            f"CAST({name} AS string)"
            if re.search(r"\b(void|interval|time)\b(?![: ])", data_type)
            else name
        )
        for name, data_type in df.dtypes
    ]
    return df.selectExpr(*columns).toDF(*unique_names)


def plan_tasks(
    inputs: Inputs, session: SparkSession, system: str, step_file: str | None = None
) -> DataFrame:
    """Eagerly build one system's task list from its latest extract's flow, or from the YAML file ``step_file``."""
    probe_results = probed_systems(inputs, system)
    if step_file is None:
        latest_extract = get_latest_extracts(
            inputs["etl_control"].filter(source_system_filter(system))
        ).first()
        steps = inputs["flow_step"].filter(
            col("flow_id") == (latest_extract and latest_extract.flow_id)
        )
    else:
        probe_results = probe_results.withColumn("flow_id", lit(FILE_FLOW_ID))
        steps = resolve_gates(read_step_file(inputs.spark, step_file), session, system)
    return materialize(
        build_task_lists(materialize(route_systems(probe_results, steps)), steps)
    )


def run_tasks(
    tasks: DataFrame,
    session: SparkSession,
    warehouse: Warehouse,
    system: str,
    resume: bool = False,
) -> DataFrame:
    """Run one system's tasks in order as Spark jobs, stopping at the first failure, and return this attempt's log.

    Each executed task is logged as soon as it finishes. With ``resume``, a task already logged as done with the
    same query reuses its output and is marked 'kept'. Without it, the system's previous log entries are deleted.
    """
    log_table = warehouse[TASK_LOG_TABLE]
    pending_entries = []

    def to_log_df(entries: list[dict]) -> DataFrame:
        return warehouse.spark.createDataFrame(
            pa.Table.from_pylist(entries, TASK_LOG_SCHEMA)
        ).coalesce(1)

    def read_log() -> DataFrame:
        return log_table.read(default=to_log_df([])).filter(
            source_system_filter(system)
        )

    if log_table.exists() and not resume:
        log_table.upsert(to_log_df([]), TASK_LOG_KEY, replaced=read_log())
    attempt = (read_log().agg(F.max("attempt")).first()[0] or 0) + 1
    failed = False
    flagged_tasks = flag_matching(
        tasks,
        read_log().filter("state = 'done'"),
        ["extract_id", "step_nm", "sql_text"],
        "finished",
    )
    for task in flagged_tasks.orderBy("task_no").toLocalIterator():
        result = {"state": "not_run"} if failed else _run_task(task, session, warehouse)
        log.info(
            "Task %d, %s: %s, rows: %s",
            task.task_no,
            task.step_nm,
            result["state"],
            result.get("row_count"),
        )
        failed |= result["state"] == "failed"
        pending_entries.append({**task.asDict(), **result, "attempt": attempt})
        if "ended_at" in result:
            log_table.upsert(to_log_df(pending_entries), TASK_LOG_KEY)
            pending_entries = []
    if pending_entries:
        log_table.upsert(to_log_df(pending_entries), TASK_LOG_KEY)
    return read_log().filter(f"attempt = {attempt}")


def _run_task(task: Row, session: SparkSession, warehouse: Warehouse) -> dict:
    table = get_step_table(warehouse, task.source_system_code, task.step_nm)
    if not task.runs:
        return {"state": "skipped"}
    if task.finished and table.exists():
        return {"state": "kept", "row_count": table.read().count()}
    started_at = datetime.now(UTC)
    try:
        df = make_parquet_compatible(
            run_read_only_query(session, task.sql_text, task.source_system_code)
        )
        result = {"state": "done", "row_count": table.replace(df).count()}
    except STEP_ERRORS as error:
        result = {"state": "failed", "message": str(error)}
    return {**result, "started_at": started_at, "ended_at": datetime.now(UTC)}


@job
def flow_execute(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    system: str = PRIMARY_SYSTEM,
    step_file: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Execute one system's flow: resolve its route, then run the selected queries in order and save their results.

    The flow comes from the system's latest extract, or from the hand-written YAML file ``step_file``.
    Each result overwrites the ``flow_results/<system>/<step>`` table. Tasks after a failure are not run;
    use ``resume`` to continue from the failed task. The ``flow_task_log`` table records each task's state,
    row count, timestamps and any error, for all attempts of the system's latest run.
    """
    session = create_step_session(spark, data_dir)
    tasks = plan_tasks(Inputs(spark, data_dir), session, system, step_file)
    return run_tasks(tasks, session, Warehouse(spark, out_dir), system, resume).select(
        *DISPLAY_COLUMNS
    )


@job
def flow_recover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    system: str = PRIMARY_SYSTEM,
) -> DataFrame:
    """Test recovery by injecting a failure into the middle task of a system's flow, then resuming from the log.

    Returns the log of both attempts. The final step tables match those of an uninterrupted run.
    """
    session = create_step_session(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    tasks = plan_tasks(Inputs(spark, data_dir), session, system)
    middle_task_no = (
        tasks.filter("runs")
        .selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY task_no)")
        .first()[0]
    )
    tasks_with_fault = tasks.withColumn(
        "sql_text",
        when(col("task_no") == middle_task_no, FAULT_INJECTION_SQL).otherwise(
            col("sql_text")
        ),
    )
    run_tasks(tasks_with_fault, session, warehouse, system)
    retry_log = run_tasks(tasks, session, warehouse, system, resume=True)
    return (
        warehouse[TASK_LOG_TABLE]
        .read(default=retry_log)
        .filter(source_system_filter(system))
        .select("attempt", *DISPLAY_COLUMNS)
    )
