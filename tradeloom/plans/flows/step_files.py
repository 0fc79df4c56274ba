"""Parse hand-written YAML step files whose conditions are SQL queries.

A file contains a list of steps. Each has a ``name`` and two gates, ``sql`` and ``next``. A gate is either
``noconditions`` with a fixed ``text``, or ``conditions`` of one of three types::

    bool:     {text: <query>, true: <outcome>, false: <outcome>}
    notexist: {text: <query>, true: <outcome>, false: <outcome>}
    tree:     [{treedict: {text: <query>, true: <outcome>}}, ...]
    catchall: {text: <outcome if no tree entry matches>}

The ``sql`` gate also contains the step's ``skip`` code. When the file runs as a script, a step's output is written
to the work table named by ``creates`` (the step name by default) or appended to the one named by ``appends``.
"""

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, pandas_udf, posexplode

from tradeloom.plans.flows.queries import evaluate_condition
from tradeloom.sources import materialize

_CONDITION_SCHEMA = "struct<text:string,`true`:string,`false`:string>"
_GATE_SCHEMA = (
    "struct<skip:string,noconditions:struct<text:string>,"
    f"conditions:struct<bool:{_CONDITION_SCHEMA},notexist:{_CONDITION_SCHEMA},"
    f"tree:array<struct<treedict:{_CONDITION_SCHEMA}>>,catchall:struct<text:string>>>"
)
FILE_SCHEMA = f"array<struct<name:string,creates:string,appends:string,sql:{_GATE_SCHEMA},next:{_GATE_SCHEMA}>>"

# Flow ID assigned to steps loaded from a file.
FILE_FLOW_ID = 0


def read_step_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a step file into flow step rows, storing each condition's query as its ``probe``. Requires PyYAML."""

    @pandas_udf("string")
    def yaml_to_json(documents: pd.Series) -> pd.Series:
        import yaml

        # BaseLoader keeps all scalars as strings, so 'yes' and 'no' are not parsed as booleans.
        return documents.map(
            lambda document: json.dumps(yaml.load(document, yaml.BaseLoader))
        )

    parsed = from_json(yaml_to_json("value"), FILE_SCHEMA, {"mode": "FAILFAST"})
    steps = spark.read.text(path, wholetext=True).select(
        posexplode(parsed).alias("place", "step")
    )
    return materialize(
        steps.selectExpr(
            "place + 1L AS step_id",
            f"{FILE_FLOW_ID}L AS flow_id",
            "step.name AS step_nm",
            "step.sql.skip AS skip_cd",
            "coalesce(step.appends, step.creates, step.name) AS table_nm",
            "step.appends IS NOT NULL AS appends",
            *_gate_columns(
                "sql",
                is_fixed="step.sql.skip <> 'maybe' OR step.sql.conditions IS NULL",
            ),
            *_gate_columns("next", is_fixed="step.next.conditions IS NULL"),
        )
    )


def _gate_columns(gate: str, is_fixed: str) -> list[str]:
    def build_branch(test: str, condition: str) -> str:
        return f"struct('{test}' AS test, {condition}.text AS probe, 1L AS min_rows, {condition}.`true` AS outcome)"

    conditions = f"step.{gate}.conditions"
    paths = {test: f"{conditions}.{test}" for test in ("bool", "notexist")}
    when_clauses = " ".join(
        f"WHEN {path} IS NOT NULL THEN array({build_branch(test, path)})"
        for test, path in paths.items()
    )
    tree_expr = f"transform({conditions}.tree, entry -> {build_branch('bool', 'entry.treedict')})"
    default_expr = f"coalesce({conditions}.bool.`false`, {conditions}.notexist.`false`, {conditions}.catchall.text)"
    return [
        f"coalesce(CASE WHEN {is_fixed} THEN NULL {when_clauses} ELSE {tree_expr} END, array()) AS {gate}_branches",
        f"if({is_fixed}, step.{gate}.noconditions.text, {default_expr}) AS {gate}_else",
    ]


def resolve_gates(steps: DataFrame, session: SparkSession, system: str) -> DataFrame:
    """Replace each gate in a file's steps with its outcome. Runs one Spark query per distinct condition."""
    conditions = (
        steps.selectExpr("inline(concat(sql_branches, next_branches))")
        .select("test", "probe")
        .distinct()
    )
    matches = [
        f"{test}:{query}"
        for test, query in conditions.collect()
        if evaluate_condition(session, test, query, system)
    ]
    steps = steps.withColumn("holding", lit(matches).cast("array<string>"))
    for gate in ("sql", "next"):
        outcomes_expr = f"filter({gate}_branches, it -> array_contains(holding, concat(it.test, ':', it.probe))).outcome"
        steps = steps.withColumns(
            {
                f"{gate}_else": expr(f"array_append({outcomes_expr}, {gate}_else)[0]"),
                f"{gate}_branches": F.slice(f"{gate}_branches", 1, 0),
            }
        )
    return steps.drop("holding")
