"""Periods of one key that give different values on the same day. No pair of periods ever becomes a row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tradeloom.functions import named
from tradeloom.operators.groups import apply_with_skew_handling
from tradeloom.operators.joins import join
from tradeloom.operators.periods import IS_NON_EMPTY_PERIOD, collect_schedule_expr

_OVERLAP_CONDITION = "one.start_dt < other.end_dt AND other.start_dt < one.end_dt"


def sweep_conflicts(periods: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count overlaps between periods with different values in one sweep over each key's calendar.

    One row per key and ``day`` on which a period starts or ends. ``open_values`` is the number of distinct
    values that hold from that day on, and ``new_pairs`` the number of pairs of periods with different
    values whose overlap begins on it: all pairs that begin, less those within one value.
    """

    def sweep(changes: DataFrame, groups: Sequence[str]) -> DataFrame:
        so_far = Window.partitionBy(*groups).orderBy("day")
        return changes.withColumn("held", F.sum("change").over(so_far)).withColumn(
            "begun_pairs",
            expr("opened * (held - opened) + opened * (opened - 1) DIV 2"),
        )

    totals = named(opened="sum(opened)", change="sum(change)")
    edges = periods.filter(IS_NON_EMPTY_PERIOD).selectExpr(
        *keys, value, "stack(2, start_dt, 1, 1, end_dt, 0, -1) AS (day, opened, change)"
    )
    per_value = sweep(edges.groupBy(*keys, value, "day").agg(*totals), [*keys, value])
    per_key = per_value.groupBy(*keys, "day").agg(
        *totals,
        *named(
            agreeing_pairs="sum(begun_pairs)",
            value_change="count_if(held > 0) - count_if(held - change > 0)",
        ),
    )
    open_values = F.sum("value_change").over(Window.partitionBy(*keys).orderBy("day"))
    return sweep(per_key, keys).select(
        *keys,
        "day",
        *named(open_values=open_values, new_pairs="begun_pairs - agreeing_pairs"),
    )


def find_conflicting_periods(
    periods: DataFrame, keys: Sequence[str], value: str, large: DataFrame | None
) -> DataFrame:
    """The distinct periods that share a day with a period of the same key and another value.

    ``large`` names the keys that have too many periods to compare within one row; those are swept.
    """

    def swept(many: DataFrame) -> DataFrame:
        from_then_on = Window.partitionBy(*keys).orderBy(desc("day"))
        next_dispute = expr("min(if(open_values > 1, day, NULL))").over(from_then_on)
        days = sweep_conflicts(many, keys, value).select(
            *keys, *named(start_dt="day", next_dispute=next_dispute)
        )
        return join(
            many.distinct(),
            days,
            ["start_dt", *keys],
            "left_semi",
            where="next_dispute < end_dt",
        )

    def in_one_row(few: DataFrame) -> DataFrame:
        disputed = f"filter(periods, one -> exists(periods, other -> one.{value} <> other.{value} AND {_OVERLAP_CONDITION}))"
        return _group_periods_by_key(few, keys, value).selectExpr(
            *keys, f"inline({disputed})"
        )

    return apply_with_skew_handling(
        _filter_valid_periods(periods, keys, value),
        large,
        ordinary=in_one_row,
        crowded=swept,
    )


def count_conflicts(
    periods: DataFrame, keys: Sequence[str], value: str, large: DataFrame | None
) -> DataFrame:
    """Per key with a conflict: the ``pair_count`` of its distinct periods in conflict, and ``first_conflict_dt``.

    ``large`` names the keys that have too many periods to compare within one row; those are swept.
    """

    def swept(many: DataFrame) -> DataFrame:
        return (
            sweep_conflicts(many.distinct(), keys, value)
            .filter("new_pairs > 0")
            .groupBy(*keys)
            .agg(*named(pair_count="sum(new_pairs)", first_conflict_dt="min(day)"))
        )

    def in_one_row(few: DataFrame) -> DataFrame:
        rivals = f"filter(periods, other -> one.{value} < other.{value} AND {_OVERLAP_CONDITION})"
        onsets = f"flatten(transform(periods, one -> transform({rivals}, it -> greatest(one.start_dt, it.start_dt))))"
        # Coming out of a generator, the days are computed once and not again for the filter.
        return (
            _group_periods_by_key(few, keys, value)
            .selectExpr(*keys, f"explode(array({onsets})) AS onsets")
            .filter("size(onsets) > 0")
            .selectExpr(
                *keys,
                "CAST(size(onsets) AS bigint) AS pair_count",
                "array_min(onsets) AS first_conflict_dt",
            )
        )

    return apply_with_skew_handling(
        _filter_valid_periods(periods, keys, value),
        large,
        ordinary=in_one_row,
        crowded=swept,
    )


def _filter_valid_periods(
    periods: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    return periods.filter(f"{IS_NON_EMPTY_PERIOD} AND {value} IS NOT NULL").select(
        *keys, "start_dt", "end_dt", value
    )


def _group_periods_by_key(
    periods: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    return periods.groupBy(*keys).agg(
        *named(periods=f"array_distinct({collect_schedule_expr(value)})")
    )
