"""Test period operators against a brute-force daily scan. Key 0 has too many periods for pairwise comparison."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from tests.support import assert_same_rows, collect_rows
from tradeloom.operators.overlaps import count_conflicts, find_conflicting_periods
from tradeloom.operators.periods import (
    find_skewed_period_keys,
    flatten,
    point_in_time_join,
    values_as_of,
)

# The dates span the Unix epoch (1970-01-01), where epoch day numbers change sign.
DAYS = [date(1969, 11, 1) + timedelta(days) for days in range(150)]
KEYS = range(6)


def generate_periods() -> list[tuple]:
    rng = random.Random(3)

    def generate_period(key: int) -> tuple:
        start = rng.choice(DAYS)
        return (
            key,
            start,
            start + timedelta(rng.choice([-2, 0, 1, 2, 3, 9 if key == 0 else 40])),
            rng.choice(rates),
        )

    rates = [1, 2, 3, 4, None]
    edge_cases = [
        (0, None, DAYS[9], 0),
        (1, DAYS[0], None, 0),
        (0, date(1, 1, 1), DAYS[3], 5),
        (0, DAYS[-9], date.max, 5),
    ]
    random_periods = [generate_period(key) for key in [0] * 140 + [1, 2, 3, 4] * 9]
    return random_periods + random_periods[::7] + edge_cases


PERIODS = generate_periods()
DATED = [period for period in PERIODS if None not in period[:3]]
CONFLICTS = [
    (left, right)
    for left, right in combinations(
        {period for period in DATED if period[3] is not None}, 2
    )
    if left[0] == right[0]
    and left[3] != right[3]
    and max(left[1], right[1]) < min(left[2], right[2])
]


def holding(periods: list[tuple], key: int, day: date) -> list[tuple]:
    return [
        period
        for period in periods
        if period[0] == key and period[1] <= day < period[2]
    ]


@pytest.fixture
def periods(spark):
    return spark.createDataFrame(
        PERIODS, "key int, start_dt date, end_dt date, rate int"
    )


def test_point_in_time_join_matches_periods_effective_on_row_date(spark, periods):
    assert_same_rows(find_skewed_period_keys(periods, ["key"]), [(0,)])
    lookups = [(key, day) for key in KEYS for day in DAYS + DAYS[:20]]
    lookups_df = spark.createDataFrame(
        [*lookups, (0, None), (None, DAYS[0])], "key int, day date"
    )
    expected = [
        (key, day, *period[1:])
        for key, day in lookups
        for period in holding(DATED, key, day)
    ]
    assert_same_rows(point_in_time_join(lookups_df, periods, ["key"], "day"), expected)


def test_flatten_returns_non_overlapping_periods_with_minimum_value(periods):
    flattened = sorted(collect_rows(flatten(periods, ["key"], "rate")))
    for key in KEYS:
        for day in [date(1, 1, 1), *DAYS, date(9999, 12, 30)]:
            rates = {period[3] for period in holding(DATED, key, day)}
            expected = [min(rates - {None}, default=None)] if rates else []
            assert [period[3] for period in holding(flattened, key, day)] == expected
    assert all(
        (previous[0], previous[2], previous[3]) != (current[0], current[1], current[3])
        for previous, current in pairwise(flattened)
    )


def test_conflict_counts_match_pairwise_comparison(periods):
    overlap_starts = {
        key: [max(left[1], right[1]) for left, right in CONFLICTS if left[0] == key]
        for key in KEYS
    }
    expected = [
        (key, len(days), min(days)) for key, days in overlap_starts.items() if days
    ]
    assert_same_rows(
        count_conflicts(
            periods, ["key"], "rate", find_skewed_period_keys(periods, ["key"])
        ),
        expected,
    )


def test_conflicting_periods_match_pairwise_comparison(periods):
    expected = list({period for pair in CONFLICTS for period in pair})
    assert_same_rows(
        find_conflicting_periods(
            periods, ["key"], "rate", find_skewed_period_keys(periods, ["key"])
        ),
        expected,
    )


def test_values_as_of_returns_latest_value_on_or_before_date(spark):
    quotes = [
        (1, DAYS[2], 7),
        (1, DAYS[2], 8),
        (1, DAYS[5], 3),
        (1, None, 9),
        (2, DAYS[0], 1),
    ]
    quotes_df = spark.createDataFrame(quotes, "key int, day date, rate int")
    days = [DAYS[1], DAYS[2], DAYS[4], DAYS[4], DAYS[99], None]
    lookups_df = spark.createDataFrame([(1, day) for day in days], "key int, day date")
    result_df = values_as_of(lookups_df, quotes_df, ["key"], "day", "rate")
    assert_same_rows(result_df, [(1, DAYS[2], 8), (1, DAYS[4], 8), (1, DAYS[99], 3)])
