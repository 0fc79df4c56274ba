"""Streaming results are independent of arrival order, batching and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.dirty_tables import ONE_MICROSECOND, generate_dirty_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_multiset,
    append_input_file,
    executed_plans,
)
from tradeloom.plans.store.purge import purge_store
from tradeloom.sources import Inputs, Table, Warehouse
from tradeloom.streaming.copies import deduplicate_within_batches
from tradeloom.streaming.monitors import (
    stream_batch_admission,
    stream_feed_daily_counts,
)
from tradeloom.streaming.runner import Pace, get_or_create_state_layout
from tradeloom.streaming.store import (
    stream_current_trade_upsert,
    stream_superseded_delete,
)
from tradeloom.streaming.trades import (
    stream_landing_dedup,
    stream_trade_enrich,
    stream_trade_exception_match,
)

STREAMED_TABLES = {
    stream_batch_admission: ["etl_control"],
    stream_current_trade_upsert: ["landing_lake"],
    stream_feed_daily_counts: ["landing_lake"],
    stream_landing_dedup: ["landing_lake"],
    stream_superseded_delete: ["landing_lake"],
    stream_trade_enrich: ["landing_lake"],
    stream_trade_exception_match: ["landing_lake", "trade_exception"],
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_rows_across_restart_match_reference_sql(
    spark, make_inputs, out_dir, job
):
    tables = generate_dirty_tables(seed=3)
    data_dir = make_inputs(
        **tables | {table: tables[table][2::3] for table in STREAMED_TABLES[job]}
    )
    job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)
    for table in STREAMED_TABLES[job]:
        append_input_file(data_dir, table, tables[table][1::3])
        append_input_file(data_dir, table, tables[table][0::3], age=timedelta(days=60))
    assert_matches_reference_sql(
        job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH), data_dir, job.__name__
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_handles_empty_source_and_rerun_without_new_files(
    spark, tmp_path, out_dir, job
):
    tables = generate_dirty_tables(seed=3)
    data_dir = str(tmp_path)
    for table, rows in tables.items():
        (tmp_path / f"{table}.parquet").mkdir()
        if table not in STREAMED_TABLES[job]:
            append_input_file(data_dir, table, rows)
    initial_count = len(tables["trade_store"]) if job is stream_superseded_delete else 0
    for table in STREAMED_TABLES[job]:
        assert job(spark, data_dir, out_dir).count() == initial_count
        append_input_file(data_dir, table, tables[table])
    job(spark, data_dir, out_dir)
    assert_matches_reference_sql(job(spark, data_dir, out_dir), data_dir, job.__name__)


@pytest.mark.parametrize("job", [stream_feed_daily_counts, stream_superseded_delete])
def test_batch_replayed_after_post_write_failure_is_applied_exactly_once(
    spark, make_inputs, out_dir, job
):
    tables = generate_dirty_tables(seed=3)
    data_dir = make_inputs(**tables | {"landing_lake": tables["landing_lake"][:200]})
    append_input_file(data_dir, "landing_lake", tables["landing_lake"][200:])
    original_upsert = Table.upsert

    def upsert_and_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("lost the cluster")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(Table, "upsert", upsert_and_fail)
        job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)
    assert_matches_reference_sql(
        job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH), data_dir, job.__name__
    )


def test_polling_stream_ingests_new_files_until_stopped(spark, make_inputs, out_dir):
    control_rows = generate_dirty_tables(seed=3)["etl_control"]
    data_dir = make_inputs(etl_control=control_rows[::2])
    table = Warehouse(spark, out_dir)["current_verdicts"]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_batch_admission, spark, data_dir, out_dir, Pace(poll_seconds=1)
        )
        while not (table.exists() or future.done()):
            time.sleep(0.2)
        (query,) = spark.streams.active
        try:
            append_input_file(data_dir, "etl_control", control_rows[1::2])
            # The first call may return after a file listing that started before the new file was written.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_reference_sql(future.result(), data_dir, "stream_batch_admission")


def test_deduplicates_before_shuffle_without_losing_keys(spark):
    # Consecutive integers this large would collide if converted to floating point.
    df = spark.range(0, 3000, numPartitions=2).selectExpr(
        f"if(id % 3 = 0, NULL, {2**60} + id) AS key"
    )
    assert_same_rows(
        deduplicate_within_batches(df, ["key"]), [*to_multiset(df), (None,)]
    )


def test_landing_dedup_preserves_full_rows(spark, dirty_dir, out_dir):
    keys_df = stream_landing_dedup(spark, dirty_dir, out_dir)
    landing_df = Inputs(spark, dirty_dir)["landing_lake"]
    deduplicated_rows = to_multiset(
        spark.read.parquet(f"{out_dir}/first_deliveries").select(*landing_df.columns)
    )
    assert (
        deduplicated_rows.total() == keys_df.count()
        and deduplicated_rows <= to_multiset(landing_df)
    )


def test_hot_key_arriving_after_empty_start_is_distributed_across_tasks(
    spark, make_inputs, out_dir
):
    data_dir = make_inputs()
    trade = {
        "src_trade_id": "T1",
        "src_system_cd": "TOME",
        "src_last_update_dt": datetime(2020, 3, 2),
    }
    stream_trade_exception_match(spark, data_dir, out_dir)
    append_input_file(data_dir, "landing_lake", [{**trade, "error_cd": "0"}] * 4000)
    append_input_file(
        data_dir,
        "trade_exception",
        [{**trade, "exception_type": "NEW ISSUE ZERO", "note": "N1"}] * 2,
    )
    matches_df = stream_trade_exception_match(spark, data_dir, out_dir)
    assert_matches_reference_sql(matches_df, data_dir, "stream_trade_exception_match")
    rows_per_task = [
        row["count"]
        for row in matches_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert len(rows_per_task) >= 4 and max(rows_per_task) < sum(rows_per_task) / 2


def test_incremental_purge_does_not_scan_store(spark, sample_dir, out_dir):
    inputs = Inputs(spark, sample_dir)
    warehouse = Warehouse(spark, out_dir)
    purge_store(
        inputs, warehouse, inputs["landing_lake"].filter("rss_trade_sk % 50 > 0")
    )
    with executed_plans(spark) as plans:
        purge_store(
            inputs, warehouse, inputs["landing_lake"].filter("rss_trade_sk % 50 = 0")
        )
    assert plans and not any(re.search("FileScan .*start_dt", plan) for plan in plans)
    assert_matches_reference_sql(
        warehouse["trade_store"].read(), sample_dir, "superseded_trades_delete"
    )


def test_hot_keys_are_salted_and_salts_stay_fixed_when_skew_changes(
    spark, make_inputs, out_dir, monkeypatch
):
    def with_trade_id(table: str, trade_id: str) -> list[dict]:
        return [{**row, "src_trade_id": trade_id} for row in tables[table]]

    monkeypatch.setattr(
        "tradeloom.streaming.salting.MIN_PARTS", {"left": 1, "right": 1}
    )
    tables = generate_dirty_tables(seed=3)
    data_dir = make_inputs(
        landing_lake=tables["landing_lake"] + with_trade_id("landing_lake", "T1"),
        trade_exception=tables["trade_exception"]
        + with_trade_id("trade_exception", "T1")
        + with_trade_id("trade_exception", "T2"),
    )
    stream_trade_exception_match(spark, data_dir, out_dir)
    for table, trade_id in {"landing_lake": "T2", "trade_exception": "T3"}.items():
        append_input_file(data_dir, table, with_trade_id(table, trade_id))
        matches_df = stream_trade_exception_match(spark, data_dir, out_dir)
        assert_matches_reference_sql(
            matches_df, data_dir, "stream_trade_exception_match"
        )
    salts = get_or_create_state_layout(
        Warehouse(spark, out_dir), "trade_note_matches", dict
    )
    assert (salts["left"]["hot"].keys(), salts["right"]["hot"].keys()) == (
        {"T1"},
        {"T1", "T2"},
    )


def test_note_matches_within_inclusive_seven_day_window_across_trade_dates(
    spark, make_inputs
):
    week, trades, notes = timedelta(days=7), [], []
    for day in range(15):
        updated_at = datetime(2020, 3, 1 + day)
        trade = {"src_trade_id": str(day), "src_system_cd": "TOME"}
        trades.append({**trade, "error_cd": "0", "src_last_update_dt": updated_at})
        new_issue = {**trade, "exception_type": "NEW ISSUE ZERO"}
        for offset, note in {
            -week - ONE_MICROSECOND: "far",
            -week: "near",
            week: "near",
            week + ONE_MICROSECOND: "far",
        }.items():
            notes.append(
                {**new_issue, "note": note, "src_last_update_dt": updated_at + offset}
            )
    matches_df = stream_trade_exception_match(
        spark, make_inputs(landing_lake=trades, trade_exception=notes)
    )
    assert [row.note for row in matches_df.collect()] == ["near"] * 30
