"""Test load output tables after a single run, after a failure, and after later runs for other source systems."""

import re
from datetime import datetime

import pytest

from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_multiset,
    run_reference_sql,
    append_input_file,
    get_final_plan,
    run_sql,
)
from tradeloom.catalog import build_reference_sql
from tradeloom.plans.grids.publish import GRID_TABLES, GRIDS, grid_publish
from tradeloom.plans.load import facts, run
from tradeloom.plans.load.run import (
    SUMMARY_SCHEMA,
    trade_load_all_systems,
    trade_load_lake,
    trade_load_one_system,
)
from tradeloom.plans.load.staging import read_system_stage
from tradeloom.plans.load.trace import STEP_PREDICATES
from tradeloom.plans.trades.stage import STAGE_ORDER
from tradeloom.sources import Inputs, Warehouse

TABLES = [
    "load_verdicts",
    "etl_log",
    "trade_store",
    "fx_rates",
    "stage",
    *GRID_TABLES.values(),
]
AUDIT_TIMESTAMP_COLUMNS = [
    "src_last_update_dt",
    "stg_creation_dt",
    "stg_last_update_dt",
]


def snapshot_warehouse(warehouse: Warehouse) -> dict:
    tables = {name: warehouse[name].read().drop("failures") for name in TABLES}
    return {
        name: to_multiset(
            df.drop(*AUDIT_TIMESTAMP_COLUMNS) if name == "fx_rates" else df
        )
        for name, df in tables.items()
    }


@pytest.fixture(scope="module")
def loaded(spark, dirty_dir, tmp_path_factory) -> Warehouse:
    out_dir = str(tmp_path_factory.mktemp("loaded"))
    trade_load_all_systems(spark, dirty_dir, out_dir)
    return Warehouse(spark, out_dir)


def test_load_stages_purges_and_validates_every_system(loaded, dirty_dir):
    assert_matches_reference_sql(
        loaded["stage"].read().select(*SUMMARY_SCHEMA),
        dirty_dir,
        "trade_load_all_systems",
    )
    assert_matches_reference_sql(
        loaded["trade_store"].read(), dirty_dir, "superseded_trades_delete"
    )
    validation_df = loaded["load_verdicts"].read()
    columns = ["source_system_code", "error_code", "may_load"]
    assert_same_rows(
        validation_df.select(*columns),
        run_reference_sql(dirty_dir, "load_preconditions").select(columns),
    )
    assert validation_df.filter("(error_code <> 0) <> (message <> '')").isEmpty()


def test_system_stage_has_sequential_ids_and_uses_partition_pruning(loaded):
    stage_df = read_system_stage(loaded, "KESTO")
    assert_same_rows(
        stage_df,
        loaded["stage"]
        .read()
        .filter("src_system_cd = 'KESTO'")
        .select(*stage_df.columns),
    )
    assert sorted(row.id for row in stage_df.collect()) == list(
        range(1, stage_df.count() + 1)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*\(key_bucket#\d+ = \d+\)", get_final_plan(stage_df)
    )


def test_log_has_one_placeholder_per_loaded_extract_and_preserves_other_rows(
    spark, loaded, dirty_dir
):
    extract_ids = [
        row.extract_id
        for row in loaded["load_verdicts"].read().filter("may_load").collect()
    ]
    unaffected_rows = [
        row
        for row in to_multiset(Inputs(spark, dirty_dir)["etl_log"]).elements()
        if row[0] not in extract_ids
    ]
    placeholders = [
        (extract_id, 1, -10000, "Unexpected Error", None, None, None, None)
        for extract_id in extract_ids
    ]
    assert_same_rows(loaded["etl_log"].read(), unaffected_rows + placeholders)


def test_seeded_rates_have_consistent_audit_timestamp_and_user(loaded):
    seeded_rates = (
        loaded["fx_rates"].read().filter("producer_last_update_id = 'RSS'").collect()
    )
    assert seeded_rates
    assert (
        len(
            {
                rate[column]
                for rate in seeded_rates
                for column in AUDIT_TIMESTAMP_COLUMNS
            }
            - {None}
        )
        == 1
    )
    assert all(
        rate.stg_created_by_uid and rate.stg_created_by_uid == rate.stg_last_update_uid
        for rate in seeded_rates
    )


@pytest.mark.parametrize("grid", GRIDS)
def test_each_grid_table_has_expected_columns_and_rows(loaded, dirty_dir, grid):
    grid_df = loaded[GRID_TABLES[grid]].read()
    assert grid_df.columns[5:] == [*GRIDS[grid], "multiplier"]
    query = f"SELECT {', '.join(grid_df.columns)} FROM ({build_reference_sql('grid_publish')}) WHERE grid_nm = '{grid}'"
    assert_same_rows(grid_df, run_sql(dirty_dir, query))


def test_load_retried_after_step_failures_matches_uninterrupted_load(
    spark, loaded, dirty_dir, out_dir
):
    def fail(*_):
        raise OSError("lost the cluster")

    warehouse = Warehouse(spark, out_dir)
    for step in ("write_stage", "publish_grids", "purge_and_count"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="lost the cluster"
        ):
            patch.setattr(run, step, fail)
            trade_load_all_systems(spark, dirty_dir, out_dir)
        assert_same_rows(warehouse["etl_log"].read(), loaded["etl_log"].read())
        assert warehouse["stage"].exists() == (step != "write_stage")
        assert not warehouse["finished_loads"].exists()
    trade_load_all_systems(spark, dirty_dir, out_dir)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)
    assert [
        report["error_code"] for report in warehouse.reports("trade_load/purge")
    ] == [0, 0, -30, 0]
    eligible_df = loaded["load_verdicts"].read().filter("may_load")
    assert_same_rows(
        warehouse["finished_loads"].read().select("extract_id"),
        eligible_df.select("extract_id"),
    )


def test_single_system_loads_match_all_systems_load(spark, loaded, dirty_dir, out_dir):
    warehouse = Warehouse(spark, out_dir)
    trade_load_one_system(spark, dirty_dir, out_dir, system="KESTO")
    assert not warehouse["trade_store"].exists()
    assert_same_rows(
        warehouse["stage"].read().select("is_processed_trade").distinct(), [("N",)]
    )
    trade_load_one_system(spark, dirty_dir, out_dir, system="TOME")
    for table in ("stage", "grid_risk"):
        assert_same_rows(
            warehouse[table].read(),
            loaded[table].read().filter("src_system_cd IN ('KESTO', 'TOME')"),
        )


def test_primary_system_loads_and_purges_using_direct_feed(
    spark, dirty_dir, make_inputs, out_dir
):
    tables = generate_dirty_tables(seed=1)
    lake_rows = [{**row, "is_processed_trade": "N"} for row in tables["landing_direct"]]
    reference_dir = make_inputs(**tables | {"landing_lake": lake_rows})
    staged_df = trade_load_one_system(spark, dirty_dir, out_dir, provider="OTIS")
    assert_matches_reference_sql(staged_df, reference_dir, "trade_load_one_system")
    assert_matches_reference_sql(
        Warehouse(spark, out_dir)["trade_store"].read(),
        reference_dir,
        "superseded_trades_delete",
    )


def test_missing_fallback_member_rejects_all_systems_before_modifying_data(
    spark, make_inputs, out_dir
):
    data_dir = make_inputs(**generate_dirty_tables(seed=2) | {"fx_rates": []})
    assert trade_load_all_systems(spark, data_dir, out_dir).isEmpty()
    warehouse = Warehouse(spark, out_dir)
    assert [table for table in TABLES if warehouse[table].exists()] == ["load_verdicts"]
    assert (
        warehouse["load_verdicts"]
        .read()
        .filter("source_system_code = 'TOME'")
        .first()
        .error_code
        == -60
    )


def test_publish_removes_deleted_rules_and_preserves_rejected_system_rows(
    spark, make_inputs, out_dir
):
    def publish(statuses: dict[str, str], systems_with_rules: str) -> None:
        control_rows = [
            {
                "extract_id": extract_id,
                "source_system_code": system,
                "status": status,
                "src_provider": "LAKE",
            }
            for extract_id, (system, status) in enumerate(statuses.items())
        ]
        landing_rows = [{"src_system_cd": system} for system in statuses]
        rules = [
            {"grid_nm": "RISK", "src_system_cd": system, "with_children": "N"}
            for system in systems_with_rules
        ]
        grid_publish(
            spark,
            make_inputs(
                etl_control=control_rows, landing_lake=landing_rows, rate_grid=rules
            ),
            out_dir,
        )

    publish({"A": "Y", "B": "Y"}, systems_with_rules="AB")
    publish({"A": "Y", "B": "E", "C": "Y"}, systems_with_rules="C")
    assert_same_rows(
        Warehouse(spark, out_dir)["grid_risk"].read().select("src_system_cd"),
        [("B",), ("C",)],
    )


def test_lake_load_assigns_ids_and_records_step_row_counts_without_direct_feed(
    spark, dirty_dir, tmp_path, out_dir
):
    for table, rows in generate_dirty_tables(seed=1).items():
        if table != "landing_direct":
            append_input_file(tmp_path, table, rows)
    staged_df = trade_load_lake(spark, str(tmp_path), out_dir)
    warehouse = Warehouse(spark, out_dir)
    assert_matches_reference_sql(staged_df.drop("id"), dirty_dir, "lake_stage")
    assert_matches_reference_sql(
        staged_df.select("id", *STAGE_ORDER), dirty_dir, "trade_identity_assign"
    )
    assert_matches_reference_sql(
        read_system_stage(warehouse, "TOME").drop("id", "extract_id"),
        dirty_dir,
        "stage_rows",
    )
    counts_df = (
        warehouse["load_step_rows"]
        .read()
        .unpivot([], list(STEP_PREDICATES), "step_nm", "row_count")
    )
    assert_matches_reference_sql(counts_df, dirty_dir, "load_step_row_counts")
    assert warehouse.reports("trade_load/step_rows") == [dict(counts_df.collect())]


def test_fact_publish_closes_extract_last_and_preserves_history(
    spark, dirty_dir, make_inputs, out_dir
):
    def fail(*_):
        raise OSError("lost the cluster")

    def get_extract_values(table: str, column: str) -> list:
        extract_ids_df = warehouse["load_verdicts"].read().select("extract_id")
        return [
            row[column]
            for row in warehouse[table]
            .read()
            .join(extract_ids_df, "extract_id")
            .collect()
        ]

    warehouse = Warehouse(spark, out_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(facts, "merge_into_store", fail)
        facts.trade_fact_publish(spark, dirty_dir, out_dir)
    assert (
        get_extract_values("etl_log", "log_code") == [-10000]
        and not warehouse["etl_control"].exists()
    )
    assert_matches_reference_sql(
        facts.trade_fact_publish(spark, dirty_dir, out_dir),
        dirty_dir,
        "trade_fact_publish",
    )
    assert_matches_reference_sql(
        warehouse["trade_store"].read(), dirty_dir, "trade_store_merge"
    )
    assert get_extract_values("etl_log", "log_type") == [0] and get_extract_values(
        "etl_control", "status"
    ) == ["P"]

    initial_facts_df = warehouse["trade_facts"].read()
    trade_id = initial_facts_df.first().rss_trade_id
    updated_at = datetime(2030, 1, 1)
    amended_trade = {
        "src_system_cd": "TOME",
        "error_cd": "0",
        "rss_trade_sk": trade_id,
        "src_last_update_dt": updated_at,
    }
    updated_facts_df = facts.trade_fact_publish(
        spark,
        make_inputs(
            **generate_dirty_tables(seed=1) | {"landing_lake": [amended_trade]}
        ),
        out_dir,
    )
    version_keys = ["rss_trade_id", "start_dt"]
    assert_same_rows(
        updated_facts_df.select(*version_keys),
        [*to_multiset(initial_facts_df.select(*version_keys)), (trade_id, updated_at)],
    )
    assert_same_rows(
        updated_facts_df.filter(
            f"rss_trade_id = {trade_id} AND is_current_ind = 'Y'"
        ).select("start_dt"),
        [(updated_at,)],
    )
