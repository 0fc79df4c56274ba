"""Idempotent table mutations, expressed as DataFrame transformations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tradeloom.operators.joins import anti_join, union_all


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], defaults: Mapping[str, object]
) -> DataFrame:
    """Select the columns of ``schema``, filling each missing column with its default, or null if it has none."""
    existing = set(df.columns)
    missing = {
        name: lit(defaults.get(name)).cast(schema[name])
        for name in schema
        if name not in existing
    }
    return df.withColumns(missing).selectExpr(*schema)


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching key. Null keys never match."""
    return union_all([anti_join(target, updates, keys), updates])
