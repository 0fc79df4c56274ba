import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.dirty_tables import DST_GAP_TIMESTAMP, ONE_MICROSECOND
from tests.support import collect_rows, settings
from tradeloom.functions import (
    all_matches,
    elapsed_ms,
    epoch_micros,
    first_match,
    fold_ascii_case,
    millisecond_text,
    times,
    translate_code,
)

MILLIONTH = Decimal("0.000001")
HIGH_PRECISION_CONTEXT = Context(prec=60)


def values(df) -> list:
    return [value for (value,) in collect_rows(df)]


@pytest.mark.parametrize("may_lose_digits", ["true", "false"])
def test_decimal_product_rounds_once_half_away_from_zero(spark, may_lose_digits):
    rng = random.Random(1)
    pairs = [
        (rng.randrange(-(10**20), 10**20), rng.randrange(-(10**12), 10**12))
        for _ in range(300)
    ]
    # The first pair catches double rounding: its product would round up if first rounded to nine decimal places.
    pairs += [(1, 499_999), (1, 500_000), (-1, 500_000), (-1, 499_999), (0, 7)]
    pairs = [(amount * MILLIONTH, factor * MILLIONTH) for amount, factor in pairs]
    with settings(
        spark, {"spark.sql.decimalOperations.allowPrecisionLoss": may_lose_digits}
    ):
        df = spark.createDataFrame(
            [*pairs, (None, MILLIONTH)], "amount decimal(20,6), factor decimal(20,6)"
        )
        actual = values(df.select(times("amount", "factor")))
    assert actual == [
        *(
            HIGH_PRECISION_CONTEXT.multiply(*pair).quantize(
                MILLIONTH, ROUND_HALF_UP, HIGH_PRECISION_CONTEXT
            )
            for pair in pairs
        ),
        None,
    ]


def test_timestamp_functions_ignore_session_timezone_dst(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        DST_GAP_TIMESTAMP + 120_999 * ONE_MICROSECOND,
        DST_GAP_TIMESTAMP + timedelta(hours=1),
        DST_GAP_TIMESTAMP - 1999 * ONE_MICROSECOND,
        datetime(1969, 1, 1),
    ]
    arrow_table = pa.table(
        {"moment": timestamps, "origin": [DST_GAP_TIMESTAMP] * len(timestamps)}
    )
    df = spark.createDataFrame(
        arrow_table, "moment timestamp_ntz, origin timestamp_ntz"
    )
    assert values(df.select(elapsed_ms("origin", "moment")))[:4] == [
        0,
        120,
        3_600_000,
        -1,
    ]
    assert values(df.select(epoch_micros("moment"))) == [
        (ts - datetime(1970, 1, 1)) // ONE_MICROSECOND for ts in timestamps
    ]
    assert values(df.select(millisecond_text("moment"))) == [
        ts.isoformat(" ", "milliseconds") for ts in timestamps
    ]


def test_rules_apply_in_order_and_null_matches_nothing(spark):
    df = spark.createDataFrame([(9,), (3,), (0,), (None,)], "size int")
    rules = {"large": "size > 5", "some": col("size") > 0}
    assert values(df.select(first_match(rules, otherwise="none"))) == [
        "large",
        "some",
        "none",
        "none",
    ]
    assert values(df.select(all_matches(rules))) == [
        ["large", "some"],
        ["some"],
        [],
        [],
    ]


def test_code_translation_requires_exact_match_and_case_folding_is_ascii_only(spark):
    df = spark.createDataFrame([("a",), ("A",), ("aé ",), (None,)], "code string")
    assert values(df.select(translate_code("code", {"a": 1}))) == [1, None, None, None]
    assert values(df.select(fold_ascii_case(col("code")))) == ["A", "A", "Aé ", None]
