"""Tests for flow planning, export and execution. All flows and queries are synthetic test data."""

import json
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    run_sql,
)
from tradeloom.plans.flows.documents import flow_file_load
from tradeloom.plans.flows.execute import flow_execute, flow_recover, get_step_table
from tradeloom.plans.flows.export import flow_job_export
from tradeloom.plans.flows.queries import (
    UnsafeQueryError,
    evaluate_condition,
    run_read_only_query,
    create_step_session,
)
from tradeloom.plans.flows.route import flow_route
from tradeloom.plans.flows.script import StepExecutionError, flow_script_run
from tradeloom.plans.flows.tasks import flow_resume, flow_selectors, flow_task_plan
from tradeloom.sources import Warehouse

FLOW_YAML = """
- name: initialcheck
  sql: {skip: yes}
  next:
    conditions:
      notexist:
        text: SELECT * FROM etl_control WHERE source_system_code = :system AND status = 'Y'
        true: fin
        false: tidy
- name: tidy
  sql:
    skip: maybe
    conditions:
      notexist: {text: SELECT * FROM leftovers, true: skip, false: SELECT 1}
  next:
    noconditions: {text: choose}
- name: choose
  sql:
    skip: maybe
    conditions:
      tree:
        - treedict: {text: SELECT count(*) > 0 FROM landing_direct, true: SELECT * FROM landing_direct}
        - treedict: {text: SELECT count(*) > 0 FROM landing_lake, true: SELECT * FROM landing_lake}
        - treedict: {text: SELECT true, true: skip}
      catchall: {text: skip}
  next:
    conditions:
      bool: {text: SELECT CAST(NULL AS boolean), true: fin, false: last}
- name: last
  sql:
    skip: no
    noconditions:
      text: |
        SELECT 'é'
        UNION SELECT :system
  next:
    conditions:
      tree:
        - treedict: {text: SELECT 1 = 0, true: tidy}
      catchall: {text: fin}
"""


def make_extract(system: str, extract_id: int = 1, status: str = "Y") -> dict:
    return {
        "extract_id": extract_id,
        "source_system_code": system,
        "status": status,
        "flow_id": 1,
    }


def make_linear_flow(sql_by_step: dict[str, str]) -> list[dict]:
    """Build a flow that runs the queries sequentially, one per named step."""
    return [
        {
            "step_id": step_id,
            "flow_id": 1,
            "step_nm": name,
            "skip_cd": "no" if name in sql_by_step else "yes",
            "sql_else": sql_by_step.get(name),
            "next_else": next_step,
        }
        for step_id, (name, next_step) in enumerate(
            pairwise(["initialcheck", *sql_by_step, "fin"])
        )
    ]


@pytest.fixture(scope="module")
def session(spark, dirty_dir):
    return create_step_session(spark, dirty_dir)


def test_task_plan_branches_on_each_systems_data(spark, make_inputs):
    names = [
        "ready",
        "single",
        "tidy",
        "source",
        "landed",
        *(f"grid{i}" for i in range(7)),
    ]
    steps = make_linear_flow(dict.fromkeys(names, "SELECT 1"))
    steps[1]["next_branches"] = [
        {"test": "notexist", "probe": "ready", "outcome": "fin"}
    ]
    steps[5]["next_branches"] = [
        {"test": "notexist", "probe": "landing_lake", "outcome": "fin"}
    ]
    control_rows = [
        make_extract("idle", 1, "P"),
        make_extract("empty", 2),
        make_extract("full", 3),
    ]
    data_dir = make_inputs(
        flow_step=steps,
        etl_control=control_rows,
        landing_lake=[{"src_system_cd": "full"}],
    )
    counts_df = flow_task_plan(spark, data_dir).groupBy("source_system_code").count()
    assert_same_rows(counts_df, [("idle", 1), ("empty", 5), ("full", 12)])


def test_long_flow_route_finishes_or_detects_cycle(spark, make_inputs):
    steps = make_linear_flow({f"step{i}": "SELECT 1" for i in range(700)})
    steps[-2]["next_branches"] = [
        {"test": "notexist", "probe": "ready", "outcome": "step3"}
    ]
    data_dir = make_inputs(
        flow_step=steps,
        etl_control=[make_extract("ready"), make_extract("idle", 2, "P")],
    )
    assert_matches_reference_sql(flow_route(spark, data_dir), data_dir, "flow_route")


@pytest.mark.parametrize("single_steps", [1, 6])
def test_route_with_initial_stepwise_traversal_matches_reference(
    spark, dirty_dir, monkeypatch, single_steps
):
    monkeypatch.setattr("tradeloom.plans.flows.route.MAX_DECIDED_STEPS", 0)
    monkeypatch.setattr("tradeloom.plans.flows.route.MAX_PACKED_STEPS", single_steps)
    assert_matches_reference_sql(flow_route(spark, dirty_dir), dirty_dir, "flow_route")


def test_every_system_has_selector_or_is_reported_unfinished(spark, dirty_dir, out_dir):
    flow_task_plan(spark, dirty_dir, out_dir)
    flow_selectors(spark, dirty_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    routes = collect_rows(run_reference_sql(dirty_dir, "flow_route"))
    unfinished_routes = [row for row in routes if row[4] in ("missing", "cycle")]
    assert_same_rows(warehouse["flow_unfinished_walks"].read(), unfinished_routes)
    selectors_df = (
        warehouse["flow_selectors"].read().select("selector_nm", "definition")
    )
    assignments = (
        warehouse["flow_selector_assignments"]
        .read()
        .join(selectors_df, "selector_nm")
        .collect()
    )
    finished_systems = [row[0] for row in routes if row[4] == "finished"]
    assert sorted(row.source_system_code for row in assignments) == sorted(
        finished_systems
    )
    for row in assignments:
        assert json.loads(row.definition) == {
            "union": [{"method": "fqn", "value": step} for step in row.steps]
        }


@pytest.mark.parametrize("tables", ["dirty_dir", "sample_dir"])
def test_exported_job_definitions_match_task_plan(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    jobs = flow_job_export(spark, data_dir).collect()
    tasks = []
    assert (
        len({job.job_nm for job in jobs})
        == len(jobs)
        == len({job.source_system_code for job in jobs})
    )
    for job in jobs:
        definition = json.loads(job.definition)
        assert [task["task_no"] for task in definition["tasks"]] == list(
            range(1, job.task_count + 1)
        )
        for task in definition["tasks"]:
            fields = map(task.get, ("task_no", "task_key", "sql", "depends_on"))
            tasks.append((definition["parameters"]["system"], *fields))
    expected = [
        (system, task_no, step, query if should_run else None, depends_on)
        for system, task_no, _, step, query, should_run, depends_on in collect_rows(
            run_reference_sql(data_dir, "flow_task_plan")
        )
    ]
    assert_same_rows(tasks, expected)


def test_long_task_list_exports_as_single_job_with_valid_dependencies(
    spark, make_inputs
):
    names = [f"step{i}" for i in range(1002)]
    data_dir = make_inputs(
        flow_step=make_linear_flow(dict.fromkeys(names, "SELECT 1")),
        etl_control=[make_extract("long")],
    )
    (job,) = flow_job_export(spark, data_dir).collect()
    tasks = json.loads(job.definition)["tasks"]
    assert [(task.get("depends_on"), task["task_key"]) for task in tasks] == list(
        pairwise([None, *names])
    )


def test_large_flow_with_sparse_ids_exports_as_single_document(
    spark, make_inputs, out_dir
):
    step_ids = range(0, 70_000 * 50_000, 50_000)
    edges_df = flow_file_load(
        spark,
        make_inputs(
            flow_step=[{"flow_id": 1, "step_id": step_id} for step_id in step_ids[::-1]]
        ),
        out_dir,
    )
    (text,) = filter(
        None,
        (path.read_text() for path in Path(out_dir).glob("flow_documents/*/part-*")),
    )
    header, *step_lines = text.splitlines()
    assert header == "---" and [
        json.loads(line[2:])["step_id"] for line in step_lines
    ] == list(step_ids)
    assert edges_df.count() == 2 * len(step_ids)


def test_exports_one_yaml_document_per_flow(spark, sample_dir, out_dir):
    yaml = pytest.importorskip("yaml")
    flow_file_load(spark, sample_dir, out_dir)
    files = Path(out_dir).glob("flow_documents/*/part-*")
    documents = [
        document
        for path in files
        for document in yaml.safe_load_all(path.read_text(encoding="utf-8"))
    ]
    flows_sql = "SELECT list(flow_step ORDER BY step_id) FROM flow_step GROUP BY flow_id ORDER BY flow_id"
    assert (
        sorted(documents, key=lambda steps: steps[0]["flow_id"])
        == run_sql(sample_dir, flows_sql)[0].to_pylist()
    )


def test_malformed_step_rejects_entire_document(spark, empty_dir, tmp_path):
    # The third line is intentionally truncated.
    lines = [
        "---",
        '- {"flow_id":1,"step_id":1}',
        '- {"flow_id":1,"step_',
        "---",
        '- {"flow_id":2,"step_id":3}',
    ]
    (tmp_path / "flows.yml").write_text("\n".join(lines))
    edges_df = flow_file_load(
        spark, empty_dir, documents_dir=str(tmp_path / "flows.yml")
    )
    assert_same_rows(edges_df.select("flow_id", "step_id"), [(2, 3)] * 2)


def test_malformed_document_is_reported_without_blocking_others(
    spark, empty_dir, tmp_path, out_dir
):
    # The second document is intentionally truncated.
    malformed_json = '{"flow_id": 2, "steps": [{"step_id'
    valid_json = '{"flow_id": 1, "steps": [{"step_id": 7, "next_else": "no"}]}'
    (tmp_path / "flows.json").write_text(f"{valid_json}\n{malformed_json}\n")
    edges_df = flow_file_load(spark, empty_dir, out_dir, str(tmp_path / "flows.json"))
    assert_same_rows(
        edges_df.select("step_id", "gate", "outcome"),
        [(7, "sql", None), (7, "next", "no")],
    )
    warehouse = Warehouse(spark, out_dir)
    assert warehouse["flow_document_rejects"].read().first().unparsed == malformed_json
    assert warehouse.reports("flow_file_load")[0]["unparsed_lines"] == 1


def test_sample_flow_row_counts_match_reference_engine(spark, sample_dir):
    expected = []
    for system, task_no, _, step, query, should_run, _ in collect_rows(
        run_reference_sql(sample_dir, "flow_task_plan")
    ):
        if system == "TOME":
            row_count = (
                run_sql(sample_dir, query.replace(":system", "'TOME'")).num_rows
                if should_run
                else None
            )
            expected.append(
                (task_no, step, "done" if should_run else "skipped", row_count)
            )
    assert expected
    assert_same_rows(flow_execute(spark, sample_dir), expected)


def test_execute_binds_system_persists_results_and_stops_on_failure(
    spark, make_inputs, out_dir
):
    system = "O'HARA' OR '1' = '1"
    sql_by_step = {
        "../own": "SELECT rss_trade_sk FROM landing_lake WHERE src_system_cd = :system; ",
        "idle": "skip",
        "odd": "-- a remark\nSELECT ':system' AS a, NULL AS a, INTERVAL 1 DAY",
        "broken": "SELECT raise_error('no luck') FROM landing_lake",
        "late": "SELECT 1",
    }
    landing_rows = [{"rss_trade_sk": 1, "src_system_cd": system}] * 2 + [
        {"rss_trade_sk": 2, "src_system_cd": "other"}
    ]
    data_dir = make_inputs(
        flow_step=make_linear_flow(sql_by_step),
        etl_control=[make_extract(system)],
        landing_lake=landing_rows,
    )
    expected_states = [
        ("done", 2),
        ("skipped", None),
        ("done", 1),
        ("failed", None),
        ("not_run", None),
    ]
    for _ in range(2):
        result_df = flow_execute(spark, data_dir, out_dir, system)
        assert [row[2:] for row in sorted(collect_rows(result_df))] == expected_states
    warehouse = Warehouse(spark, out_dir)
    step_table = get_step_table(warehouse, system, "../own")
    assert_same_rows(step_table.read(), [(1,), (1,)])
    assert (
        Path(step_table.folder.path).resolve().parents[1]
        == Path(out_dir).resolve() / "flow_results"
    )
    (failure,) = (
        warehouse["flow_task_log"].read().filter("message IS NOT NULL").collect()
    )
    assert "no luck" in failure.message and failure.started_at <= failure.ended_at


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW landing_lake",
        "INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM one",
        "FROM ref_data INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT *",
        "SELECT 1; DROP VIEW landing_lake",
        "BEGIN DROP VIEW landing_lake; END",
        "EXECUTE IMMEDIATE 'DROP VIEW landing_lake'",
        "SELECT TRANSFORM (ref_type) USING 'touch {target}' FROM ref_data",
        "SELECT (SELECT reflect('java.lang.System', 'nanoTime'))",
        "SELECT * FROM parquet.`{data_dir}/fx_rates.parquet`",
    ],
)
def test_step_can_only_read_allowlisted_tables(session, dirty_dir, tmp_path, text):
    with pytest.raises((PySparkException, UnsafeQueryError)):
        run_read_only_query(
            session,
            text.format(target=tmp_path / "written", data_dir=dirty_dir),
            "TOME",
        )
    assert session.catalog.tableExists("landing_lake")
    assert not (tmp_path / "written").exists()


@pytest.mark.parametrize(
    ("test", "text", "holds"),
    [
        ("bool", "SELECT 1", True),
        ("bool", "SELECT :system = 'other'", False),
        ("bool", "SELECT true WHERE false", False),
        ("notexist", "SELECT false", False),
        ("notexist", "SELECT 1 WHERE false", True),
        ("notexist", "SELECT no_such_column", True),
    ],
)
def test_evaluates_sql_conditions(session, test, text, holds):
    assert evaluate_condition(session, test, text, "TOME") is holds


def test_notexist_condition_raises_on_syntax_error(session):
    with pytest.raises(PySparkException):
        evaluate_condition(session, "notexist", "SELEKT 1 FROM", "TOME")


def test_yaml_flow_evaluates_conditions_and_executes_steps(
    spark, make_inputs, tmp_path
):
    pytest.importorskip("yaml")
    path = tmp_path / "procedure.yml"
    path.write_text(FLOW_YAML, encoding="utf-8")
    data_dir = make_inputs(
        etl_control=[make_extract("TOME"), make_extract("idle", 2, "P")],
        landing_lake=[{}] * 3,
    )
    expected = [
        (1, "tidy", "skipped", None),
        (2, "choose", "done", 3),
        (3, "last", "done", 2),
    ]
    assert_same_rows(flow_execute(spark, data_dir, step_file=str(path)), expected)
    assert flow_execute(spark, data_dir, system="idle", step_file=str(path)).isEmpty()


def test_step_referencing_catalog_table_or_global_view_fails(
    spark, make_inputs, tmp_path
):
    spark.range(1).createOrReplaceGlobalTempView("shared_view")
    spark.range(1).write.option("path", str(tmp_path / "table")).saveAsTable(
        "shared_table"
    )
    for query in (
        "SELECT * FROM global_temp.shared_view",
        "SELECT (SELECT max(id) FROM shared_table AS ref_data)",
    ):
        data_dir = make_inputs(
            flow_step=make_linear_flow({"peek": query}),
            etl_control=[make_extract("TOME")],
        )
        assert_same_rows(flow_execute(spark, data_dir), [(1, "peek", "failed", None)])


def test_failed_run_resumes_from_task_log(spark, make_inputs, out_dir):
    sql_by_step = {
        "first": "SELECT 1",
        "second": "SELECT 1 / count(*) FROM landing_lake",
        "third": "SELECT 3",
    }
    tables = {
        "flow_step": make_linear_flow(sql_by_step),
        "etl_control": [make_extract("TOME")],
    }
    data_dir = make_inputs(**tables)
    flow_execute(spark, data_dir, out_dir)
    assert_same_rows(
        flow_resume(spark, data_dir, out_dir).select("step_nm"),
        [("second",), ("third",)],
    )
    resumed_df = flow_execute(
        spark, make_inputs(**tables, landing_lake=[{}]), out_dir, resume=True
    )
    assert_same_rows(
        resumed_df,
        [(1, "first", "kept", 1), (2, "second", "done", 1), (3, "third", "done", 1)],
    )
    assert flow_resume(spark, data_dir, out_dir).isEmpty()


@pytest.mark.parametrize(
    ("texts", "first_states", "second_states"),
    [
        ("", "", ""),
        ("skip", "skipped", "skipped"),
        ("run skip run run", "done skipped failed not_run", "kept skipped done done"),
        ("run run run run", "done failed not_run not_run", "kept done done done"),
    ],
)
def test_recovery_injects_failure_in_middle_task_and_writes_each_table_once(
    spark, make_inputs, out_dir, texts, first_states, second_states
):
    sql_by_step = {
        f"s{task_no}": action.replace("run", "SELECT 1")
        for task_no, action in enumerate(texts.split(), 1)
    }
    result_df = flow_recover(
        spark,
        make_inputs(
            flow_step=make_linear_flow(sql_by_step), etl_control=[make_extract("TOME")]
        ),
        out_dir,
    )
    expected = [
        (
            attempt,
            task_no,
            f"s{task_no}",
            state,
            1 if state in ("done", "kept") else None,
        )
        for attempt, states in enumerate([first_states, second_states], 1)
        for task_no, state in enumerate(states.split(), 1)
    ]
    assert_same_rows(result_df, expected)
    for step, query in sql_by_step.items():
        assert get_step_table(Warehouse(spark, out_dir), "TOME", step).exists() == (
            query != "skip"
        )
        assert len(
            list(Path(out_dir).glob(f"flow_results/TOME/{step}/*/commit.json"))
        ) == (query != "skip")


def test_script_ignores_work_tables_from_previous_run(spark, make_inputs, out_dir):
    def run_script(provider: str) -> list[tuple]:
        control_rows = [make_extract("TOME") | {"src_provider": provider}]
        landing_rows = [{"src_system_cd": "TOME"}]
        return collect_rows(
            flow_script_run(
                spark,
                make_inputs(etl_control=control_rows, landing_direct=landing_rows),
                out_dir,
            )
        )

    assert [step[1] for step in run_script("OTIS")] == [
        "admit",
        "pick",
        "direct",
        "inherit",
        "screen",
    ]
    assert run_script("other") == [(1, "admit", "batch", 1)]


@pytest.mark.parametrize(
    ("second", "culprit"),
    [
        ("creates: REF_DATA, next: {noconditions: {text: fin}}", "second"),
        ("appends: absent, next: {noconditions: {text: fin}}", "second"),
        (
            "next: {conditions: {bool: {text: SELECT 1 / (n - 1) > 0 FROM first, true: fin, false: fin}}}",
            "second",
        ),
        ("next: {noconditions: {text: first}}", "first"),
    ],
)
def test_script_fails_fast_and_reports_failed_step(
    spark, empty_dir, tmp_path, second, culprit
):
    sql_yaml = "sql: {skip: no, noconditions: {text: SELECT 1 AS n}}"
    path = tmp_path / "script.yml"
    first = "next: {noconditions: {text: second}}"
    path.write_text(
        f"- {{name: first, {sql_yaml}, {first}}}\n- {{name: second, {sql_yaml}, {second}}}"
    )
    with pytest.raises(StepExecutionError) as exc_info:
        flow_script_run(spark, empty_dir, step_file=str(path))
    assert exc_info.value.step == culprit
