"""Executes SQL from step files with read-only access to the input tables."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources import Inputs

QUERYABLE_TABLES = (
    "flow_step",
    "etl_control",
    "landing_lake",
    "landing_direct",
    "trade_store",
    "rate_grid",
    "product_tree",
    "product_xref",
    "ref_data",
    "trade_exception",
)

# Spark SQL plan nodes that let a query launch a process or call Java methods, and therefore modify files.
SIDE_EFFECT_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)
# Catalog tables and global views are shared across sessions. Unlike local temp views, they resolve to qualified names.
QUALIFIED_RELATION_PATTERN = re.compile(
    r'AliasIdentifier","name":("(?:[^"\\]|\\.)*"),"qualifier":"?\[[^\]]'
)


class UnsafeQueryError(ValueError):
    """Raised when a step's query could have side effects or reads a disallowed table or view."""


# Exceptions that a step's query can raise.
STEP_ERRORS = (PySparkException, Py4JJavaError, UnsafeQueryError)


def create_step_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Create a session that inherits the caller's config and has temp views for the queryable input tables only."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    inputs = Inputs(session, data_dir)
    for table in filter(inputs.has, QUERYABLE_TABLES):
        inputs[table].createTempView(table)
    return session


def run_read_only_query(session: SparkSession, sql_text: str, system: str) -> DataFrame:
    """Run a single read-only query with ``:system`` bound to the system code. Any other statement raises an error."""
    params = {"system": system}
    # Spark executes commands eagerly, so validate first: DESCRIBE QUERY accepts only a single query and runs nothing.
    session.sql(f"DESCRIBE QUERY {sql_text}", args=params)
    df = session.sql(sql_text, args=params)
    plan = df._jdf.queryExecution().analyzed().toJSON()
    if match := SIDE_EFFECT_PATTERN.search(plan) or QUALIFIED_RELATION_PATTERN.search(
        plan
    ):
        raise UnsafeQueryError(f"A step may not use {match.group(1)}")
    return df


def evaluate_condition(
    session: SparkSession, condition_type: str, sql_text: str, system: str
) -> bool:
    """Evaluate a condition expressed as a SQL query.

    A 'bool' condition is true if the first column is true in any row. A 'notexist' condition is true if the
    query returns no rows or fails analysis, e.g. on a missing table or column. Syntax errors are still raised.
    """
    try:
        df = run_read_only_query(session, sql_text, system)
    except AnalysisException as error:
        if condition_type == "notexist" and not isinstance(error, ParseException):
            return True
        raise
    if condition_type == "notexist":
        return df.isEmpty()
    renamed_df = df.toDF(*(f"column{i}" for i in range(len(df.columns))))
    return not renamed_df.filter("CAST(column0 AS boolean)").isEmpty()
