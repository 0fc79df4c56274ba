"""Select rows per group, and detect and handle skewed groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tradeloom.operators.joins import Step, fits_broadcast, join
from tradeloom.session import get_shuffle_partitions
from tradeloom.sources.scratch import materialize

# Expected sample size for a group at the skew threshold, which gives an estimation error of about 6 percent.
ROWS_PER_ESTIMATE = 256
# Up to this many skewed keys are collected to the driver; larger sets are materialized as a table.
MAX_COLLECTED_KEYS = 10_000


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts highest for each key, with nulls sorting lowest.

    Uses an aggregation, so each task shuffles one row per key and streaming DataFrames are supported.
    """
    return (
        df.groupBy(*keys)
        .agg(expr(f"max(struct({', '.join(order_by)})) AS best"))
        .select(*keys, "best.*")
    )


def latest_rows_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows tied for the latest ``time_col`` per key. Rows with a null key or time are dropped."""
    latest = df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return join(df, latest, [*keys, time_col], "left_semi")


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before a transformation that multiplies the row count.

    Adaptive query execution sizes tasks by their input and would coalesce many narrow rows into one task.
    ``key`` must not be skewed, nor be the preceding grouping key, in which case Spark removes the shuffle.
    """
    spark = df.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if fits_broadcast(df)
        else get_shuffle_partitions(spark)
    )
    return df.repartition(num_partitions, key)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Eagerly find the keys with more than roughly ``max_rows`` rows. Return ``None`` if there are none.

    Group size only selects between two exact strategies with the same result. For a high threshold it is
    therefore estimated from a sample, which avoids shuffling every key.
    """
    fraction = min(1.0, ROWS_PER_ESTIMATE / max_rows)
    key_counts = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
    skewed_keys = key_counts.filter(f"count > {round(max_rows * fraction)}").select(
        *keys
    )
    collected = skewed_keys.limit(MAX_COLLECTED_KEYS + 1).toArrow()
    if len(collected) > MAX_COLLECTED_KEYS:
        return materialize(skewed_keys)
    return (
        df.sparkSession.createDataFrame(collected, skewed_keys.schema)
        if len(collected)
        else None
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows against the distinct keys in ``keys_df``."""
    unmatched_df = join(df, keys_df, keys_df.columns, "left_anti", null_safe=True)
    return unmatched_df, join(df, keys_df, keys_df.columns, "left_semi", null_safe=True)


def apply_with_skew_handling(
    df: DataFrame, skewed_keys: DataFrame | None, *, ordinary: Step, crowded: Step
) -> DataFrame:
    """Apply ``crowded`` to the groups matching the distinct ``skewed_keys`` and ``ordinary`` to the rest.

    Both must compute the same result. ``ordinary`` may process a whole group in one task; ``crowded`` must not.
    If there are no skewed keys, the query plan is that of ``ordinary`` alone.
    """
    if skewed_keys is None:
        return ordinary(df)
    regular_df, skewed_df = split_by_keys(df, skewed_keys)
    return ordinary(regular_df).unionByName(crowded(skewed_df))


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int, *, ordinary: Step, crowded: Step
) -> DataFrame:
    """Call :func:`apply_with_skew_handling`, treating groups above roughly ``max_rows`` rows as skewed."""
    return apply_with_skew_handling(
        df, find_skewed_keys(df, keys, max_rows), ordinary=ordinary, crowded=crowded
    )
