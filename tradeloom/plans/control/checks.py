"""Ordered validation checks for DataFrames with one row per source system."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    format_string,
    struct,
    when,
)

ADMITTED = "admitted"


@dataclass(frozen=True)
class Check:
    """A condition that blocks a load. ``%s`` in the message is replaced with the source system code."""

    verdict: str
    fails_if: str
    error_code: int
    message: str = ""

    def failure(self, check_no: int) -> Column:
        """Return a struct column with the failure details, or null for rows that pass the check."""
        record = struct(
            expr(f"{check_no} AS check_no"),
            expr(f"'{self.verdict}' AS verdict"),
            expr(f"{self.error_code} AS error_code"),
            format_string(self.message, expr("rtrim(source_system_code)")).alias(
                "message"
            ),
        )
        return when(expr(self.fails_if), record)


def with_verdict(systems: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add all ``failures`` in check order, and the first failure's ``verdict``, ``error_code`` and ``message``."""
    failures = array_compact(
        array(*[check.failure(check_no) for check_no, check in enumerate(checks, 1)])
    )
    return systems.withColumn("failures", failures).selectExpr(
        "*",
        "size(failures) = 0 AS may_load",
        f"coalesce(get(failures, 0).verdict, '{ADMITTED}') AS verdict",
        "coalesce(get(failures, 0).error_code, 0) AS error_code",
        "coalesce(get(failures, 0).message, '') AS message",
    )
