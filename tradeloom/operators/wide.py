"""Optimize chains of lookups that read only a few columns of a wide DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.operators.joins import Step, join


def with_rest_packed(rows: DataFrame, used: Sequence[str], step: Step) -> DataFrame:
    """Apply ``step``, which reads only the ``used`` columns, with all others temporarily packed into a struct.

    Joins and projections copy rows field by field, but copy a struct as a whole. Supports streaming DataFrames.
    """
    passthrough_cols = ", ".join(
        column for column in rows.columns if column not in used
    )
    return step(
        rows.selectExpr(*used, f"struct({passthrough_cols}) AS _rest")
    ).selectExpr("* EXCEPT (_rest)", "_rest.*")


def via_distinct_keys(rows: DataFrame, keys: Sequence[str], step: Step) -> DataFrame:
    """Apply ``step``, which reads only ``keys``, shuffling the full rows just once regardless of its join count.

    The step runs on the distinct keys and may modify or drop them. Its results are then joined back to the rows.
    """
    aliases = {key: f"_asked_{key}" for key in keys}
    results = step(
        rows.select(*keys)
        .distinct()
        .withColumns({alias: col(key) for key, alias in aliases.items()})
    )
    return join(
        rows.withColumnsRenamed(aliases),
        results,
        list(aliases.values()),
        null_safe=True,
    ).drop(*aliases.values())
