"""Pre-load validation of control rows, landed rows and fallback dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.catalog import job
from tradeloom.codes import get_provider_feeds
from tradeloom.plans.control.admission import (
    ADMISSION_CHECKS,
    LANDING_CHECK,
    get_latest_extracts,
    source_system_filter,
    with_landed_counts,
)
from tradeloom.plans.control.checks import Check, with_verdict
from tradeloom.plans.dimensions.members import get_fallback_members
from tradeloom.sources import Inputs, Warehouse


def _missing_role_expr(role: str) -> str:
    return f"array_contains(missing_roles, '{role}')"


# All pre-load checks in priority order. Operational alerts match on these codes.
LOAD_CHECKS = (
    *ADMISSION_CHECKS,
    LANDING_CHECK,
    Check(
        "no_unknown_security",
        _missing_role_expr("security"),
        -25,
        "No security is named 'UNKNOWN'.",
    ),
    Check(
        "no_structured_product",
        _missing_role_expr("structured_product"),
        -39,
        "No product is named 'Structured Rates'.",
    ),
    Check(
        "no_unknown_product",
        _missing_role_expr("product"),
        -50,
        "No product has 'UNKNOWN' in its name.",
    ),
    Check(
        "no_unknown_rate",
        _missing_role_expr("rate"),
        -60,
        "There is no rate from 'RSS' to 'RSS' dated 1900-01-01.",
    ),
    Check(
        "no_unknown_salesperson",
        _missing_role_expr("salesperson"),
        -80,
        "No salesperson is named 'UNKNOWN'.",
    ),
)

VERDICT_TABLE = "load_verdicts"


def load_verdicts(
    inputs: Inputs, system: str | None = None, provider: str | None = None
) -> DataFrame:
    """Run all checks for every system, or only ``system``. ``provider`` overrides the control table's provider."""
    control = inputs["etl_control"]
    extracts = get_latest_extracts(
        control if system is None else control.filter(source_system_filter(system))
    )
    if provider is not None:
        extracts = extracts.withColumn("src_provider", lit(provider))
    missing_roles = [
        row.member_role
        for row in get_fallback_members(inputs).filter("member_id IS NULL").collect()
    ]
    systems = with_landed_counts(extracts, inputs, get_provider_feeds(provider))
    systems = systems.withColumn(
        "missing_roles", lit(missing_roles).cast("array<string>")
    )
    return with_verdict(systems, LOAD_CHECKS).select(
        "source_system_code",
        "extract_id",
        "feed",
        "may_load",
        "verdict",
        "error_code",
        "message",
        "failures",
    )


@job
def load_preconditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the nine pre-load checks for every system, and report the failed checks and the first error code.

    The ``load_verdicts`` table also stores the message for each failure.
    """
    verdicts = Warehouse(spark, out_dir)[VERDICT_TABLE].replace(
        load_verdicts(Inputs(spark, data_dir))
    )
    return verdicts.selectExpr(
        "source_system_code",
        "extract_id",
        "array_join(CAST(failures.check_no AS array<string>), ',') AS failed_checks",
        "error_code",
        "may_load",
    )


@job
def load_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all failed checks, with error code and message, for each system that has a ready extract.

    A load stops at its first failure; this report shows everything to fix before retrying.
    """
    verdicts = load_verdicts(Inputs(spark, data_dir))
    return verdicts.filter("error_code <> 0").selectExpr(
        "source_system_code", "extract_id", "inline(failures)"
    )
