"""Sketch-based estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.support import append_input_file, collect_rows, run_sql, write_tables
from tradeloom.plans.landing.profile import (
    JOIN_COLUMNS,
    arrival_lag_quantiles,
    feed_distinct_profile,
    heavy_join_keys,
)

FEEDS_SQL = "(SELECT 'lake' AS feed, * FROM landing_lake UNION ALL BY NAME SELECT 'direct' AS feed, * FROM landing_direct)"


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write several files with more distinct values than a sketch can hold, and books at both frequency thresholds."""
    rng = random.Random(13)
    extract_time = datetime(2020, 5, 5)
    books = (
        ["in"] * 600 + ["out"] * 299 + [None] * 9000 + [f"B{i}" for i in range(50_101)]
    )
    rng.shuffle(books)
    rows = [
        {
            "rss_trade_sk": trade_sk,
            "src_book_id": book,
            "src_client_id": f"C{int(rng.paretovariate(0.4))}",
            "extract_dt": extract_time,
            "src_last_update_dt": extract_time
            - timedelta(seconds=rng.lognormvariate(5, 2) - 20),
        }
        for trade_sk, book in enumerate(books)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("varied"))
    for file_index in range(6):
        append_input_file(data_dir, "landing_lake", rows[file_index::6])
    return data_dir


@pytest.fixture(params=["sample_dir", "dirty_dir", "empty_dir", "varied_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_by_key(result) -> dict:
    return {row[:2]: row[2:] for row in collect_rows(result)}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    counts_sql = ", ".join(
        f"count(DISTINCT {column})"
        for column in ("rss_trade_sk", "src_client_id", "src_security_id")
    )
    query = f"SELECT feed, CAST(date_trunc('month', extract_dt) AS date), count(*), {counts_sql} FROM {FEEDS_SQL} GROUP BY ALL"
    exact = collect_by_key(run_sql(data_dir, query))
    approx = collect_by_key(feed_distinct_profile(spark, data_dir))
    assert approx.keys() == exact.keys()
    for group, (row_count, *distinct_counts) in exact.items():
        assert approx[group] == (
            row_count,
            *(
                pytest.approx(count, rel=0.05, abs=2 if count else 0)
                for count in distinct_counts
            ),
        )


def test_quantiles_are_observed_lags_within_half_percent_rank_error(spark, data_dir):
    lag_sql = f"SELECT *, (epoch_us(extract_dt) - epoch_us(src_last_update_dt)) // 1000 AS ms FROM {FEEDS_SQL}"
    query = f"SELECT feed, src_provider, list(ms ORDER BY ms) FROM ({lag_sql}) WHERE ms IS NOT NULL GROUP BY ALL"
    exact = collect_by_key(run_sql(data_dir, query))
    approx = collect_by_key(arrival_lag_quantiles(spark, data_dir))
    assert approx.keys() == exact.keys()
    for group, (lags,) in exact.items():
        row_count, max_lag, *quantiles = approx[group]
        assert (row_count, max_lag) == (len(lags), lags[-1])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(lags)
        tolerance = 0.005 * row_count + 1
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= probability * row_count
                <= bisect_right(lags, lag) + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    landing = run_sql(data_dir, f"SELECT {', '.join(JOIN_COLUMNS)} FROM landing_lake")
    exact = Counter(
        (column, value)
        for column in JOIN_COLUMNS
        for value in landing[column].drop_null().to_pylist()
    )
    approx = collect_by_key(heavy_join_keys(spark, data_dir))
    threshold = landing.num_rows / 100
    assert {
        key for key, row_count in exact.items() if row_count >= threshold
    } <= approx.keys()
    for key, (estimate,) in approx.items():
        assert abs(estimate - exact[key]) <= threshold / 2 <= exact[key]
