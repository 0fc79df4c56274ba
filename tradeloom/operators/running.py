"""Running aggregates and row numbers that avoid putting a skewed key into a single window partition."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tradeloom.functions import named
from tradeloom.operators.groups import apply_with_skew_handling, find_skewed_keys
from tradeloom.operators.joins import lookup, union_all
from tradeloom.sources.scratch import materialize

MAX_WINDOW_ROWS = 100_000

FrameDirection = Literal["before", "up_to", "after"]


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression ``value`` over the rows before, up to or after a row's position.

    ``combine`` must be able to merge its own partial results, as ``F.sum``, ``F.min`` and ``F.max`` can.
    """

    combine: Callable[[str], Column]
    value: str
    reach: FrameDirection


def _build_window_spec(
    groups: Sequence[str], position: str, reach: FrameDirection
) -> WindowSpec:
    order = (
        desc_nulls_first(position) if reach == "after" else asc_nulls_first(position)
    )
    frame_end = Window.currentRow if reach == "up_to" else -1
    return (
        Window.partitionBy(*groups)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    aggregates: Mapping[str, RunningAggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by the bigint ``position``.

    Rows with a null position are excluded from the aggregates and get nulls. A regular key uses one window
    partition. Skewed keys are pre-aggregated by position and range-partitioned evenly, and each range is
    seeded with the aggregate of the preceding or following ranges. If given, ``sized_by`` is used to detect
    skewed keys; it should be cheaper to read than ``rows`` and have at least as many rows per key.
    """
    agg_exprs = {name: spec.combine(name) for name, spec in aggregates.items()}

    def aggregate_by(df: DataFrame, *groups: str) -> DataFrame:
        return df.groupBy(*keys, *groups).agg(*named(**agg_exprs))

    def apply_windows(
        df: DataFrame, window_fn: Callable[[FrameDirection], WindowSpec]
    ) -> DataFrame:
        return df.withColumns(
            {
                name: agg_exprs[name].over(window_fn(spec.reach))
                for name, spec in aggregates.items()
            }
        )

    def aggregate_over_window(df: DataFrame, *groups: str) -> DataFrame:
        return apply_windows(
            df, lambda reach: _build_window_spec([*keys, *groups], "_position", reach)
        )

    def aggregate_over_ranges(df: DataFrame) -> DataFrame:
        df = materialize(df)
        per_position = aggregate_by(df.filter("_position IS NOT NULL"), "_position")
        per_position = materialize(
            per_position.repartitionByRange(*keys, "_position").withColumn(
                "_range", spark_partition_id()
            )
        )
        # Seed each range with an extra row whose null position sorts first in either direction.
        range_seeds = apply_windows(
            aggregate_by(per_position, "_range"),
            lambda reach: _build_window_spec(
                keys, "_range", "after" if reach == "after" else "before"
            ),
        )
        results = (
            aggregate_over_window(union_all([per_position, range_seeds]), "_range")
            .filter("_position IS NOT NULL")
            .drop("_range")
        )
        return lookup(
            df.drop(*aggregates), results, ["_position", *keys], null_safe=True
        )

    inputs = {
        name: expr(f"if(_position IS NULL, NULL, {spec.value})")
        for name, spec in aggregates.items()
    }
    prepared = rows.withColumn("_position", position.cast("bigint")).withColumns(inputs)
    skewed_keys = find_skewed_keys(
        rows if sized_by is None else sized_by, keys, MAX_WINDOW_ROWS
    )
    return apply_with_skew_handling(
        prepared,
        skewed_keys,
        ordinary=aggregate_over_window,
        crowded=aggregate_over_ranges,
    ).drop("_position")


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers per key, starting at 1, ascending by ``order_by`` with nulls first.

    Rows are range-partitioned, sorted and materialized with their position in the range. The row number is that
    position plus the sizes of the preceding ranges, so the only window runs over one row per range. The input
    partition ID breaks ties between range bounds, which lets a large run of equal rows span many ranges.
    """
    partitioned = materialize(
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_source")
        .sortWithinPartitions(*keys, *order_by)
        .drop("_source")
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    range_stats = partitioned.groupBy(*keys, "_range").agg(
        *named(size="count(*)", last_place="max(_place)")
    )
    last_row_number = F.sum("size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = materialize(
        range_stats.select(
            *keys, "_range", (last_row_number - col("last_place")).alias("_shift")
        )
    )
    numbered = lookup(partitioned, offsets, [*keys, "_range"], null_safe=True)
    return numbered.selectExpr(
        f"_place + _shift AS {output_col}", "* EXCEPT (_range, _place, _shift)"
    )
