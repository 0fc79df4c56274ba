"""Exports task lists as job definitions for an external scheduler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tradeloom.catalog import job
from tradeloom.functions import named
from tradeloom.plans.flows.tasks import compute_current_routes, build_task_lists
from tradeloom.sources import Inputs, Warehouse


def build_job_definitions(tasks: DataFrame) -> DataFrame:
    """Build one JSON ``definition`` per system, containing the ``system`` parameter and all tasks in order.

    Skipped tasks stay in the dependency chain but have no SQL.
    """
    task_struct = "struct(task_no, step_nm AS task_key, depends_on, if(runs, sql_text, NULL) AS sql)"
    job_struct = "struct(job_nm AS name, struct(source_system_code AS system) AS parameters, tasks)"
    return (
        tasks.groupBy("source_system_code", "extract_id")
        .agg(*named(tasks=f"sort_array(collect_list({task_struct}))"))
        .withColumn("job_nm", expr("concat_ws('-', 'load', extract_id)"))
        .selectExpr(
            "* EXCEPT (tasks)",
            "size(tasks) AS task_count",
            f"to_json({job_struct}) AS definition",
        )
    )


@job
def flow_job_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each system's task list as a job definition so that a scheduler can run and retry the tasks.

    Overwrites the ``flow_jobs`` table.
    """
    inputs = Inputs(spark, data_dir)
    tasks = build_task_lists(compute_current_routes(inputs), inputs["flow_step"])
    return Warehouse(spark, out_dir)["flow_jobs"].replace(build_job_definitions(tasks))
