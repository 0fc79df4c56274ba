"""Streaming deduplication that avoids task skew from heavily duplicated keys."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle. Null keys compare as equal.

    Only the key columns are serialized to Python; the other columns stay in the JVM.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(batch: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(batch)
        row_indices = pa.array(range(len(batch)), pa.int32())
        grouped = table.append_column("_place", row_indices).group_by(
            table.column_names, use_threads=False
        )
        return pc.is_in(
            row_indices, grouped.aggregate([("_place", "min")])["_place_min"]
        )

    return df.filter(is_first_occurrence.asNondeterministic()(struct(*keys)))


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, adding the map-side deduplication that streaming ``dropDuplicates`` lacks."""
    return deduplicate_within_batches(df, keys).dropDuplicates(list(keys))
