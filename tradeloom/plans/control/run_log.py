"""ETL run log: run status updates and step timing metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from tradeloom.catalog import job
from tradeloom.functions import elapsed_ms, millisecond_text, named
from tradeloom.operators.mutations import upsert_by_key
from tradeloom.plans.control.admission import admit
from tradeloom.sources import Inputs, Warehouse

LOG_TABLE = "etl_log"

# Values of log_type.
DONE, ERROR, DONE_WITH_WARNING = 0, 1, 2

# Written at the start of a run so that a crash leaves an error entry in the log.
PLACEHOLDER_LOG_ENTRY = {
    "log_type": ERROR,
    "log_code": -10000,
    "message": "Unexpected Error",
}
# Replaces the placeholder once the extract is published.
COMPLETION_LOG_ENTRY = {"log_type": DONE, "log_code": 0, "message": "Published"}


def upsert_log_entries(
    inputs: Inputs,
    warehouse: Warehouse,
    extracts: DataFrame,
    entry: Mapping[str, object],
) -> None:
    """Replace each extract's rows in ``etl_log`` with a single ``entry``. The table is initialised from the input."""
    table = warehouse[LOG_TABLE]
    keys = extracts.select("extract_id")
    entries = keys.withColumns({name: lit(value) for name, value in entry.items()})
    table.revise(
        keys,
        lambda log: upsert_by_key(log, entries, keys.columns),
        initial=inputs[LOG_TABLE],
    )


def with_duration(log: DataFrame) -> DataFrame:
    """Add the duration ``actual_ms``, which is null if the step has not ended or its end precedes its start."""
    return log.withColumn(
        "actual_ms",
        when(expr("ended_at >= started_at"), elapsed_ms("started_at", "ended_at")),
    )


def step_timings(log: DataFrame) -> DataFrame:
    """Deduplicate the log rows and aggregate run metrics by step and month."""
    return (
        with_duration(log.dropna(subset=["step_nm", "started_at"]).distinct())
        .groupBy(
            "step_nm", *named(run_month="trunc(CAST(started_at AS date), 'month')")
        )
        .agg(
            *named(
                runs="count(*)",
                errors=f"count_if(log_type = {ERROR})",
                rows_touched="coalesce(sum(row_cnt), 0)",
                total_ms="sum(actual_ms)",
                max_ms="max(actual_ms)",
                first_start="min(started_at)",
            )
        )
        .withColumn("first_start", millisecond_text("first_start"))
    )


@job
def control_log_reset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace each admitted extract's log rows with a single placeholder that marks a run in progress.

    Returns the updated ``etl_log`` table. The job is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    upsert_log_entries(
        inputs,
        warehouse,
        admit(inputs["etl_control"]).filter("may_load"),
        PLACEHOLDER_LOG_ENTRY,
    )
    return warehouse[LOG_TABLE].read()


@job
def log_step_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise runs, errors, rows affected and elapsed milliseconds per load step and month."""
    return step_timings(Inputs(spark, data_dir)["etl_log"])
