"""Idempotency and row reconciliation tests for jobs that modify a table."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)
from tradeloom.plans.control.run_log import control_log_reset
from tradeloom.plans.dimensions.currency import fx_identity_seed
from tradeloom.plans.landing.screening import landing_quarantine
from tradeloom.plans.load.trace import load_step_row_counts
from tradeloom.plans.store import backlog
from tradeloom.plans.store.history import trade_history_audit, trade_store_as_of
from tradeloom.plans.store.merge import landing_change_types, trade_store_merge
from tradeloom.plans.store.purge import (
    superseded_trades_audit,
    superseded_trades_delete,
)
from tradeloom.sources import Inputs, Warehouse


@pytest.mark.parametrize(
    "job",
    [control_log_reset, fx_identity_seed, superseded_trades_delete, trade_store_merge],
)
def test_job_is_idempotent(spark, dirty_dir, out_dir, job):
    job(spark, dirty_dir, out_dir)
    assert_matches_reference_sql(
        job(spark, dirty_dir, out_dir), dirty_dir, job.__name__
    )


@pytest.mark.parametrize("job", [superseded_trades_delete, trade_store_merge])
def test_next_delivery_is_applied_to_persisted_store(
    spark, dirty_dir, make_inputs, out_dir, job
):
    store_rows = job(spark, dirty_dir, out_dir).toArrow().to_pylist()
    landing_rows = generate_dirty_tables(seed=2)["landing_lake"][:150]
    result_df = job(spark, make_inputs(landing_lake=landing_rows), out_dir)
    assert_matches_reference_sql(
        result_df,
        make_inputs(landing_lake=landing_rows, trade_store=store_rows),
        job.__name__,
    )


@pytest.mark.parametrize(
    ("trades", "parts", "written"),
    [(1, {"rows", "replaced"}, 2), (3000, {"rows"}, 6000)],
)
def test_delivery_is_written_once_as_delta_or_full_rewrite(
    spark, make_inputs, out_dir, trades, parts, written
):
    """The trades are synthetic test data."""

    def make_delivery(trade_count: int, updated_at: datetime) -> str:
        base_row = {
            "src_system_cd": "TOME",
            "error_cd": "0",
            "src_last_update_dt": updated_at,
        }
        return make_inputs(
            landing_lake=[
                {**base_row, "rss_trade_sk": trade_id}
                for trade_id in range(trade_count)
            ]
        )

    booked_at = datetime(2020, 1, 1)
    amended_at = datetime(2020, 2, 1)
    trade_store_merge(spark, make_delivery(3000, booked_at), out_dir)
    store_df = trade_store_merge(spark, make_delivery(trades, amended_at), out_dir)
    expected = [
        (trade_id, booked_at, amended_at if trade_id < trades else None)
        for trade_id in range(3000)
    ]
    expected += [(trade_id, amended_at, None) for trade_id in range(trades)]
    assert_same_rows(store_df.select("rss_trade_id", "start_dt", "end_dt"), expected)
    latest_version_dir = max(Path(out_dir, "trade_store").iterdir())
    assert {
        path.name for path in latest_version_dir.iterdir() if path.is_dir()
    } == parts
    assert spark.read.parquet(str(latest_version_dir / "rows")).count() == written


def test_archived_and_retained_rows_reconcile_with_original_store(
    spark, dirty_dir, out_dir
):
    warehouse = Warehouse(spark, out_dir)
    for _ in range(2):
        superseded_trades_audit(spark, dirty_dir, out_dir)
        retained_df = superseded_trades_delete(spark, dirty_dir, out_dir)
    archived_df = warehouse["trade_store_archive"].read().select(*retained_df.columns)
    assert_same_rows(
        retained_df.union(archived_df), Inputs(spark, dirty_dir)["trade_store"]
    )
    assert warehouse.reports("store_purge") == [
        {"deleted_rows": archived_df.count()},
        {"deleted_rows": 0},
    ]


def test_accepted_and_quarantined_rows_reconcile_with_landing(
    spark, dirty_dir, out_dir
):
    landing_quarantine(spark, dirty_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    combined_df = (
        warehouse["landing_accepted"]
        .read()
        .union(warehouse["landing_quarantine"].read().drop("reason"))
    )
    assert_same_rows(combined_df, run_reference_sql(dirty_dir, "landing_conform"))


def test_trace_reports_row_counts_and_elapsed_time(spark, dirty_dir, out_dir):
    counts_df = load_step_row_counts(spark, dirty_dir, out_dir)
    (report,) = Warehouse(spark, out_dir).reports("load_step_row_counts")
    assert report["rows"] == dict(counts_df.collect())
    assert report["elapsed_ms"] > 0


def test_second_delivery_is_audited_against_updated_store(
    spark, dirty_dir, make_inputs, out_dir
):
    tables = generate_dirty_tables(seed=1)
    for landing_rows in (tables["landing_lake"][:40], tables["landing_lake"][40:]):
        data_dir = make_inputs(
            landing_lake=landing_rows, trade_store=tables["trade_store"]
        )
        assert not superseded_trades_audit(spark, data_dir, out_dir).isEmpty()
        retained_df = superseded_trades_delete(spark, data_dir, out_dir)
    archived_df = (
        Warehouse(spark, out_dir)["trade_store_archive"]
        .read()
        .select(*retained_df.columns)
    )
    assert_same_rows(
        retained_df.union(archived_df), Inputs(spark, dirty_dir)["trade_store"]
    )


def test_store_reports_read_merged_store(spark, dirty_dir, make_inputs, out_dir):
    merged_rows = trade_store_merge(spark, dirty_dir, out_dir).toArrow().to_pylist()
    reference_dir = make_inputs(
        landing_lake=generate_dirty_tables(seed=1)["landing_lake"],
        trade_store=merged_rows,
    )
    for job in (landing_change_types, trade_history_audit, trade_store_as_of):
        assert_matches_reference_sql(
            job(spark, dirty_dir, warehouse_dir=out_dir), reference_dir, job.__name__
        )


def test_catch_up_resumed_after_post_merge_failure_matches_sequential_loads(
    spark, odd_dir, make_inputs, out_dir
):
    def get_delivery_number(row: dict) -> int:
        extract_time = row["extract_dt"] or datetime.max
        return min(
            max((extract_time.year - 2019) * 4 + (extract_time.month + 2) // 3, 1), 8
        )

    landing_rows, store_rows = (
        Inputs(spark, odd_dir)[table].toArrow().to_pylist()
        for table in ("landing_lake", "trade_store")
    )
    expected = []
    for delivery in range(1, 9):
        before_dir = make_inputs(
            landing_lake=[
                row for row in landing_rows if get_delivery_number(row) == delivery
            ],
            trade_store=store_rows,
        )
        change_counts = Counter(
            run_reference_sql(before_dir, "landing_change_types")[
                "change_type"
            ].to_pylist()
        )
        deleted_count = len(run_reference_sql(before_dir, "superseded_trades_audit"))
        previous_count = len(store_rows)
        store_rows = run_reference_sql(before_dir, "trade_store_merge").to_pylist()
        after_dir, closing_date = make_inputs(trade_store=store_rows), date(
            2019 + delivery // 4, delivery % 4 * 3 + 1, 1
        )
        closing_total = sum(
            row[-1]
            for row in collect_rows(run_reference_sql(after_dir, "trade_store_as_of"))
            if row[0] == closing_date
        )
        row_counts = (
            deleted_count,
            len(store_rows) - previous_count + deleted_count,
            len(store_rows),
            len(run_reference_sql(after_dir, "trade_history_audit")),
        )
        expected.append(
            (
                delivery,
                *(change_counts[change_type] for change_type in backlog.CHANGE_TYPES),
                *row_counts,
                closing_total,
            )
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(backlog, "_audit", None)
        backlog.trade_store_catch_up(spark, odd_dir, out_dir)
    for _ in range(2):
        assert_same_rows(
            backlog.trade_store_catch_up(spark, odd_dir, out_dir), expected
        )
    warehouse = Warehouse(spark, out_dir)
    assert warehouse["trade_store"].version() == 8
    assert_same_rows(
        warehouse["trade_store"].read(), [tuple(row.values()) for row in store_rows]
    )
    assert warehouse["delivery_archive"].read().count() == sum(
        row[5] for row in expected
    )
