"""Point-in-time lookups over periods that are active from ``start_dt`` (inclusive) to ``end_dt`` (exclusive).

A period with a null date, or with ``end_dt <= start_dt``, is never active. Every window here runs over rows
pre-aggregated to one per key and day, so its size is bounded by the number of days regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, last, lead

from tradeloom.functions import named
from tradeloom.operators.groups import apply_with_skew_handling, find_skewed_keys
from tradeloom.operators.joins import join, lookup, union_all

IS_NON_EMPTY_PERIOD = "start_dt < end_dt"

# A row is compared with every period of its key only if the key has at most this many periods.
MAX_COMPARED_PERIODS = 64

# At each level, dates are bucketed into aligned blocks of 2 ** level days.
_LEVELS_EXPR = "explode(sequence(0, 31)) AS level"


def find_skewed_period_keys(
    periods: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the keys with too many periods to compare individually, or ``None`` if there are none."""
    return find_skewed_keys(
        periods.filter(IS_NON_EMPTY_PERIOD), keys, MAX_COMPARED_PERIODS
    )


def point_in_time_join(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to every period with the same key that is active on its ``date_col``.

    For skewed keys, the range condition is evaluated once per distinct date and rows are equi-joined to the matches.
    """

    def range_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return join(
            left, right, keys, where=f"start_dt <= {date_col} AND {date_col} < end_dt"
        )

    return apply_with_skew_handling(
        periods.filter(IS_NON_EMPTY_PERIOD),
        find_skewed_period_keys(periods, keys),
        ordinary=lambda regular_df: range_join(df, regular_df),
        crowded=lambda skewed_df: join(
            df,
            range_join(df.select(*keys, date_col).distinct(), skewed_df),
            [*keys, date_col],
        ),
    )


def flatten(periods: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the fewest non-overlapping periods that give each covered day its minimum active ``value_col``.

    Each period assigns its value to the first and last block it fully contains at each level; together these
    cover the period. Each date then looks up its enclosing block at each level, avoiding pairwise comparisons.
    """
    periods = (
        periods.filter(IS_NON_EMPTY_PERIOD)
        .groupBy(*keys, "start_dt", "end_dt")
        .agg(F.min(value_col).alias(value_col))
    )
    block_keys = ["block", "level", *keys]
    block_minimums = (
        periods.selectExpr("*", _LEVELS_EXPR)
        .withColumns(
            {
                "first_block": expr("shiftright(unix_date(start_dt) - 1, level) + 1"),
                "last_block": expr("shiftright(unix_date(end_dt), level) - 1"),
            }
        )
        .filter("first_block <= last_block")
        .selectExpr(
            *keys,
            value_col,
            "level",
            "explode(array(first_block, last_block)) AS block",
        )
        .groupBy(*block_keys)
        .agg(*named(offers="count(*)", smallest=f"min({value_col})"))
    )
    boundaries = periods.selectExpr(
        *keys, "explode(array(start_dt, end_dt)) AS start_dt"
    ).distinct()
    boundary_blocks = boundaries.selectExpr("*", _LEVELS_EXPR).withColumn(
        "block", expr("shiftright(unix_date(start_dt), level)")
    )
    date_window = Window.partitionBy(*keys).orderBy("start_dt")
    return (
        lookup(boundary_blocks, block_minimums, block_keys, null_safe=True)
        .groupBy(*keys, "start_dt")
        .agg(
            *named(
                held="struct(count(offers) > 0 AS covered, min(smallest) AS smallest)"
            )
        )
        .withColumn("held_before", lag("held").over(date_window))
        .filter("held IS DISTINCT FROM held_before")
        .withColumn("end_dt", lead("start_dt").over(date_window))
        .filter("held.covered")
        .selectExpr(*keys, "start_dt", "end_dt", f"held.smallest AS {value_col}")
    )


def compact_periods(
    periods: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compact each key's periods to fit in one array, preserving the minimum ``value_col`` on every day.

    Skewed keys are flattened to at most one period per day. Other keys keep their periods.
    """
    return apply_with_skew_handling(
        periods.filter(IS_NON_EMPTY_PERIOD).select(
            *keys, "start_dt", "end_dt", value_col
        ),
        find_skewed_period_keys(periods, keys),
        ordinary=lambda regular_df: regular_df,
        crowded=lambda skewed_df: flatten(skewed_df, keys, value_col),
    )


def collect_schedule_expr(*columns: str) -> str:
    """Build SQL that collects a bounded group of periods into a schedule: an array of dates and ``columns``."""
    return f"collect_list(struct(start_dt, end_dt, {', '.join(columns)}))"


def active_periods_expr(schedule: str, date_expr: str) -> str:
    """Build SQL that filters a schedule to the periods active on ``date_expr``."""
    return f"filter({schedule}, period -> period.start_dt <= {date_expr} AND {date_expr} < period.end_dt)"


def values_as_of(
    requests: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """For each distinct key and date in ``requests``, return the latest ``series`` value on or before that date.

    If a date has several values, the maximum is used. Dates before the first value are dropped.
    """
    timeline = union_all(
        [
            requests.selectExpr(*keys, date_col, "true AS asked").distinct(),
            series.select(*keys, date_col, value_col),
        ]
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.dropna(subset=[*keys, date_col])
        .groupBy(*keys, date_col)
        .agg(*named(asked="any(asked)", **{value_col: f"max({value_col})"}))
        .withColumn(value_col, last(value_col, ignorenulls=True).over(running_window))
        .filter(f"asked AND {value_col} IS NOT NULL")
        .drop("asked")
    )
