"""Flow serialisation: each flow is a YAML list with one JSON-encoded step per line.

Flows are written and read line by line, regardless of length. The reader also accepts a whole flow as a single
JSON line: ``{"flow_id": ..., "steps": [...]}``.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.operators.joins import anti_join, union_all
from tradeloom.plans.flows.gates import gates_of
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, Warehouse, materialize
from tradeloom.sources.schemas import FLOW_STEP_SCHEMA, to_ddl

STEP_FIELDS = {
    column: data_type
    for column, data_type in FLOW_STEP_SCHEMA.items()
    if column != "flow_id"
}
LINE_SCHEMA = f"{to_ddl(FLOW_STEP_SCHEMA)}, steps array<struct<{to_ddl(STEP_FIELDS)}>>, unparsed string"

DOCUMENT_START, LIST_ITEM = "---", "- "


def build_document_lines(steps: DataFrame) -> DataFrame:
    """Serialise each flow to document lines ordered by ``step_id``. Each document stays within one partition."""
    json_expr = f"to_json(struct(flow_id, {', '.join(STEP_FIELDS)}), map('ignoreNullFields', 'false'))"
    items = steps.selectExpr(
        "flow_id", "step_id", f"concat('{LIST_ITEM}', {json_expr}) AS line"
    )
    headers = steps.selectExpr("flow_id", f"'{DOCUMENT_START}' AS line").distinct()
    return (
        union_all([headers, items])
        .repartition("flow_id")
        .sortWithinPartitions("flow_id", "step_id")
        .select("line")
    )


def read_documents(
    spark: SparkSession, documents_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the steps of a directory's valid documents, and the file, flow id and text of each malformed line."""
    parse_expr = f"from_json(text, '{LINE_SCHEMA}', map('columnNameOfCorruptRecord', 'unparsed'))"
    step_struct = f"struct({', '.join(f'line.{field}' for field in STEP_FIELDS)})"
    fallback_flow_id = (
        """try_cast(regexp_extract(value, '"flow_id": *(-?[0-9]+) *,') AS bigint)"""
    )
    lines = materialize(
        spark.read.text(documents_dir)
        .filter(f"trim(value) NOT IN ('', '{DOCUMENT_START}')")
        .selectExpr(
            "value",
            "_metadata.file_path",
            f"regexp_replace(value, '^{LIST_ITEM}', '') AS text",
        )
        .selectExpr("*", f"{parse_expr} AS line")
        .selectExpr(
            "file_path",
            f"coalesce(line.flow_id, {fallback_flow_id}) AS flow_id",
            f"if(text = value, line.steps, array({step_struct})) AS steps",
            "if(line.unparsed IS NULL, NULL, value) AS unparsed",
        )
    )
    rejects = materialize(lines.filter("unparsed IS NOT NULL").drop("steps"))
    valid_lines = anti_join(
        lines.filter("unparsed IS NULL"), rejects, ["file_path", "flow_id"]
    )
    return (
        valid_lines.selectExpr("flow_id", "inline(steps)").selectExpr(
            *FLOW_STEP_SCHEMA
        ),
        rejects,
    )


def build_gate_edges(steps: DataFrame) -> DataFrame:
    """Explode each gate into one row per branch, numbered from 1, plus a row numbered 0 for its else value."""
    step_cols = ["flow_id", "step_id", "step_nm", "skip_cd"]
    else_branch = (
        "struct(NULL AS test, NULL AS probe, NULL AS min_rows, otherwise AS outcome)"
    )
    edges = f"posexplode(concat(array({else_branch}), coalesce(branches, array()))) AS (branch_no, edge)"
    return (
        gates_of(steps, *step_cols)
        .selectExpr(*step_cols, "gate", edges)
        .selectExpr("* EXCEPT (edge)", "edge.*")
    )


@job
def flow_file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    documents_dir: str | None = None,
) -> DataFrame:
    """Parse nested step documents with an explicit schema and flatten them into the ``flow_edges`` table.

    If ``documents_dir`` is omitted, the input flows are first exported as documents and then read back.
    A document with a malformed line is skipped, and that line is written to ``flow_document_rejects``.
    """
    warehouse = Warehouse(spark, out_dir)
    if documents_dir is None:
        documents_dir = warehouse.new_export("flow_documents")
        build_document_lines(Inputs(spark, data_dir)["flow_step"]).write.text(
            documents_dir
        )
    steps, rejects = read_documents(spark, documents_dir)
    edges, reject_count = run_concurrently(
        spark,
        lambda: warehouse["flow_edges"].replace(build_gate_edges(steps)),
        lambda: warehouse["flow_document_rejects"].replace(rejects).count(),
    )
    warehouse.report(
        "flow_file_load",
        {"documents_dir": documents_dir, "unparsed_lines": reject_count},
    )
    return edges
