"""Verify that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import as_if_large, assert_matches_reference_sql, run_reference_sql
from tradeloom.catalog import get_all_jobs, has_reference_sql

JOBS = {name: job for name, job in get_all_jobs().items() if has_reference_sql(name)}

SCENARIOS = {
    "sample": ("sample_dir", nullcontext),
    "odd": ("odd_dir", nullcontext),
    "dirty": ("dirty_dir", nullcontext),
    "empty": ("empty_dir", nullcontext),
    "large": ("dirty_dir", as_if_large),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Return a completed comparison future per selected job. Jobs run concurrently because planning dominates runtime."""
    data_fixture, scenario_context = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_fixture)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(name: str) -> None:
        assert_matches_reference_sql(JOBS[name](spark, data_dir), data_dir, name)

    with scenario_context(spark), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_reference_sql_returns_rows_for_dirty_data(dirty_dir, name):
    assert run_reference_sql(dirty_dir, name).num_rows > 0
