import operator
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, collect_rows, settings
from tradeloom.operators import running
from tradeloom.operators.running import (
    RunningAggregate,
    with_row_numbers,
    with_running_aggregates,
)

FRAME_COMPARATORS = {"before": operator.lt, "up_to": operator.le, "after": operator.gt}


@pytest.fixture
def rows(spark):
    """Yield rows with a hot key and many ties. AQE coalescing is disabled so small range partitions stay separate."""
    rng = random.Random(5)
    keys = ["hot"] * 5 + ["a", "b", None]
    positions = [*range(-20, 20), *[7] * 20, None]
    data = [
        (rng.choice(keys), rng.choice(positions), rng.choice([1, 2, 30, None]))
        for _ in range(500)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(data, "key string, place bigint, amount bigint")


@pytest.mark.parametrize("window_rows", [1, 200, 10_000])
def test_running_sums_match_naive_scan_at_any_hot_key_threshold(
    rows, monkeypatch, window_rows
):
    monkeypatch.setattr(running, "MAX_WINDOW_ROWS", window_rows)
    input_rows = collect_rows(rows)

    def sum_over_frame(key, position, in_frame):
        amounts = [
            row[2]
            for row in input_rows
            if row[0] == key
            and None not in (position, *row[1:])
            and in_frame(row[1], position)
        ]
        return sum(amounts) if amounts else None

    aggregates = {
        frame: RunningAggregate(F.sum, "amount", frame) for frame in FRAME_COMPARATORS
    }
    expected = [
        (
            *row,
            *(
                sum_over_frame(row[0], row[1], in_frame)
                for in_frame in FRAME_COMPARATORS.values()
            ),
        )
        for row in input_rows
    ]
    assert_same_rows(
        with_running_aggregates(rows, ["key"], col("place"), aggregates), expected
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(rows, partitions):
    positions_df = rows.select("key", "place")
    sorted_rows = sorted(
        collect_rows(positions_df),
        key=lambda row: (str(row[0]), row[1] is not None, row[1] or 0),
    )
    rows_by_key = groupby(sorted_rows, operator.itemgetter(0))
    expected = [
        (row_number, *row)
        for _, group in rows_by_key
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        with_row_numbers(
            positions_df.repartition(partitions), ["key"], ["place"], "id"
        ),
        expected,
    )
