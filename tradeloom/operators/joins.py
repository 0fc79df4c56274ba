"""Equi-joins that let adaptive query execution (AQE) split skewed keys.

None of these joins uses a broadcast hint. Spark broadcasts a side that is below its size threshold and
shuffles both sides otherwise.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Column names that both sides share, or a mapping from a SQL expression on the left to a column on the right.
JoinKeys = Sequence[str] | Mapping[str, str]
Step = Callable[[DataFrame], DataFrame]


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the total size of the source tables of ``rows`` is within the session's broadcast threshold.

    This is an upper bound only if no transformation multiplies the rows. A source of unknown size never fits.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    return total_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``rows`` so that neither side is broadcast through the driver.

    Spark estimates a materialized table by its compressed size, but rows of IDs take over ten times that in memory.
    """
    return rows.hint("merge")


def _to_key_mapping(keys: JoinKeys) -> Mapping[str, str]:
    return keys if isinstance(keys, Mapping) else {key: key for key in keys}


def join(
    rows: DataFrame,
    other: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
    *,
    where: str | None = None,
    null_safe: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Join on ``keys`` and an optional extra condition, dropping the join key columns of ``other``.

    Spark splits a skewed join partition only if each side is shuffled for that join alone. It skips this
    when a side was just aggregated by the key, as most lookup tables are, or when the next step groups by
    it. An extra join key that is always 0 ensures that no aggregation shares the join's partitioning, so a
    skewed key is split across as many tasks as it needs. Pass ``hot_keys=False`` to omit the extra key.
    """
    key_mapping = _to_key_mapping(keys)
    aliases = {column: f"_key{i}" for i, column in enumerate(key_mapping.values())}
    equality_op = "<=>" if null_safe else "="
    conditions = [
        f"({left_key}) {equality_op} {aliases[right_key]}"
        for left_key, right_key in key_mapping.items()
    ]
    if hot_keys:
        conditions.append(f"hash({next(iter(key_mapping))}) & 0 = hash(_key0) & 0")
    if where:
        conditions.append(f"({where})")
    return rows.join(
        other.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: JoinKeys,
    *,
    where: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Left join a lookup ``table`` that has at most one match per row. Unmatched rows get nulls."""
    return join(rows, table, keys, "left", where=where, null_safe=null_safe)


def join_aggregates(left: DataFrame, right: DataFrame, keys: JoinKeys) -> DataFrame:
    """Left join two DataFrames aggregated by ``keys``. Neither is skewed, so the join reuses their shuffles."""
    return join(left, right, keys, "left", hot_keys=False)


def flag_matching(
    rows: DataFrame, other: DataFrame, keys: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``other``. Null keys never match."""
    right_keys = (
        other.select(*_to_key_mapping(keys).values())
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup(rows, right_keys, keys).withColumn(
        flag_col, expr(f"{flag_col} IS NOT NULL")
    )


def semi_join(
    rows: DataFrame, other: DataFrame, keys: JoinKeys, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return join(
        rows, _distinct_join_keys(other, keys), keys, "left_semi", null_safe=null_safe
    )


def anti_join(
    rows: DataFrame, other: DataFrame, keys: JoinKeys, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return join(
        rows, _distinct_join_keys(other, keys), keys, "left_anti", null_safe=null_safe
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def _distinct_join_keys(other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Select the right-side keys, deduplicated unless broadcastable: AQE splits only the left of a semi/anti join."""
    right_keys = other.select(*_to_key_mapping(keys).values())
    return right_keys if fits_broadcast(right_keys) else right_keys.distinct()
