"""Test helpers for building input tables from plain rows and comparing results as multisets."""

import os
import time
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tradeloom.catalog import build_reference_sql
from tradeloom.functions import AMOUNT
from tradeloom.sources.schemas import BRANCHES_TYPE, TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT: pa.decimal128(20, 6),
    BRANCHES_TYPE: pa.list_(
        pa.struct(
            {
                "test": pa.string(),
                "probe": pa.string(),
                "min_rows": pa.int64(),
                "outcome": pa.string(),
            }
        )
    ),
}

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_LIMITS = {
    "operators.periods.MAX_COMPARED_PERIODS": 2,
    "operators.running.MAX_WINDOW_ROWS": 3,
    "plans.flows.route.MAX_PACKED_STEPS": 6,
    "plans.grids.resolve.MAX_CLAIM_RULES": 1,
}


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling omitted columns with null."""
    column_types = TABLE_SCHEMAS[table]
    assert all(row.keys() <= column_types.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def append_input_file(
    data_dir: Path | str, table: str, rows: list[dict], age: timedelta = timedelta(0)
) -> None:
    """Append a Parquet file to an input table, backdating its modification time by ``age``."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark ignores names that start with an underscore, so a running stream never reads a partially written file.
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(make_arrow_table(table, rows), temp_path)
    os.utime(temp_path, (time.time() - age.total_seconds(),) * 2)
    temp_path.rename(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table in TABLE_SCHEMAS:
        append_input_file(data_dir, table, tables.pop(table, []))
    assert not tables
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB over the input tables."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, build_reference_sql(name))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(result: DataFrame | pa.Table | list[tuple]) -> Counter:
    return Counter(result if isinstance(result, list) else collect_rows(result))


def assert_same_rows(actual, expected) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows such as {list(unexpected)[:3]}, "
        f"{missing.total()} lacking rows such as {list(missing)[:3]}"
    )


def assert_matches_reference_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the reference SQL query ``name``."""
    actual = df.toArrow()
    expected = run_reference_sql(data_dir, name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def as_if_large(spark):
    """Disable automatic broadcast joins and lower group size thresholds so jobs use their large-scale code paths."""
    with pytest.MonkeyPatch.context() as patch, settings(spark, NO_BROADCAST):
        for limit, value in SMALL_LIMITS.items():
            patch.setattr(f"tradeloom.{limit}", value)
        yield


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 200, 0), 200
        )
        return [executions.apply(i) for i in range(executions.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    yield plans
    for execution in get_recent_executions():
        if execution.executionId() > max(previous_ids, default=-1):
            nodes = status_store.planGraph(execution.executionId()).allNodes()
            plans.append("\n".join(nodes.apply(i).desc() for i in range(nodes.size())))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
