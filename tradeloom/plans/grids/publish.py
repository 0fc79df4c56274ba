"""Publish the resolved grids for systems that are ready to load, one table per grid."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeloom.catalog import job
from tradeloom.operators.joins import join, union_all
from tradeloom.plans.control.admission import (
    ADMISSION_CHECKS,
    LANDING_CHECK,
    get_latest_extracts,
    with_landed_counts,
)
from tradeloom.plans.control.checks import with_verdict
from tradeloom.plans.grids.resolve import (
    ADJUSTMENT_GRIDS,
    RISK_CODES,
    RISK_GRIDS,
    resolve_adjustments,
    resolve_risk,
)
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, Warehouse, materialize

GRIDS = {**ADJUSTMENT_GRIDS, **RISK_GRIDS}
GRID_TABLES = {grid: f"grid_{grid.lower()}" for grid in GRIDS}

ROW_KEY = ["src_system_cd", "rss_product_id", "start_dt", "end_dt"]


def publish_grids(
    inputs: Inputs, warehouse: Warehouse, extracts: DataFrame
) -> DataFrame:
    """Overwrite the grid rows for the systems in ``extracts`` and return the new rows.

    Other systems are unchanged. If a system no longer has rules in a grid, its existing rows there are deleted.
    """
    systems = extracts.selectExpr("source_system_code AS src_system_cd", "extract_id")
    rules = materialize(join(inputs["rate_grid"], systems, ["src_system_cd"]))
    products = inputs["product_tree"]

    def publish_grid(grid: str) -> DataFrame:
        resolve = resolve_risk if grid in RISK_GRIDS else resolve_adjustments
        resolved = resolve(rules.filter(col("grid_nm") == grid), products, "extract_id")
        resolved = resolved.selectExpr(
            "extract_id", *ROW_KEY, *GRIDS[grid], "multiplier"
        )
        return (
            warehouse[GRID_TABLES[grid]]
            .upsert(resolved, ["src_system_cd"], systems)
            .withColumn("grid_nm", lit(grid))
        )

    published = union_all(
        run_concurrently(inputs.spark, *[partial(publish_grid, grid) for grid in GRIDS])
    )
    return published.selectExpr(
        "extract_id", "grid_nm", *ROW_KEY, "cc_code", *RISK_CODES, "multiplier"
    )


def read_published_rules(warehouse: Warehouse) -> DataFrame:
    """Read the published grids as direct (non-inheritable) rules in the ``rate_grid`` schema."""
    grids = union_all(
        warehouse[table].read().withColumn("grid_nm", lit(grid))
        for grid, table in GRID_TABLES.items()
    )
    return grids.withColumn("with_children", lit("N")).drop("extract_id")


@job
def grid_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each system's admission and landing checks, then resolve and publish its six rate grids.

    Each system's verdict, error code and message are written to ``grid_verdicts`` first. A rejected system
    keeps its existing grid rows and does not block other systems.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    systems = with_landed_counts(get_latest_extracts(inputs["etl_control"]), inputs)
    verdicts = warehouse["grid_verdicts"].replace(
        with_verdict(systems, (*ADMISSION_CHECKS, LANDING_CHECK)).select(
            "source_system_code",
            "extract_id",
            "may_load",
            "verdict",
            "error_code",
            "message",
        )
    )
    return publish_grids(inputs, warehouse, verdicts.filter("may_load"))
