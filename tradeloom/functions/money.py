"""Exact arithmetic on amounts with six decimal places."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

AMOUNT = "decimal(20,6)"
TOTAL = "decimal(30,6)"


def times(amount: str, factor: str) -> Column:
    """Multiply ``amount`` (up to TOTAL) by ``factor`` (AMOUNT), rounding half away from zero to six decimal places.

    Spark rounds a product to fit its 38-digit precision limit. Multiplying two AMOUNTs would give scale 9 and
    cause double rounding; the wider type gives exactly scale 6.
    """
    return expr(
        f"CAST(CAST({amount} AS {TOTAL}) * CAST({factor} AS {AMOUNT}) AS {TOTAL})"
    )


def total(amount: str) -> Column:
    """Sum ``amount`` over a group, returning 0 if all values are null."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS {TOTAL})")
