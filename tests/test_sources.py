import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.support import make_arrow_table, assert_same_rows, settings
from tradeloom.plans.landing.feeds import landing_conform
from tradeloom.session import SKEW_SETTINGS, TUNING_SETTINGS, run_concurrently, tuned
from tradeloom.sources import SchemaMismatch, Warehouse, materialize, scratch_scope
from tradeloom.sources.scratch import new_scratch_folder

INITIAL_ROWS = [("a", 1), ("a", 2), ("b", 3), (None, 4)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, amount int"
    ).coalesce(1)


@pytest.fixture
def table(spark, out_dir, frame, monkeypatch):
    # Raise the compaction threshold; with so few rows, every change would count as large.
    monkeypatch.setattr("tradeloom.sources.warehouse.MERGE_SHARE", 10)
    amounts_table = Warehouse(spark, out_dir)["amounts"]
    amounts_table.replace(frame(*INITIAL_ROWS))
    return amounts_table


def test_replacing_table_from_itself_preserves_existing_snapshots(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("amount > 2"))
    assert_same_rows(table.read(), [("b", 3), (None, 4)])
    assert_same_rows(snapshot_df, INITIAL_ROWS)


def test_failed_write_leaves_table_unchanged_and_writable(table, frame):
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            table.read().withColumn(
                "amount", expr("if(amount = 4, raise_error('disk full'), 0)")
            )
        )
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.replace(frame(("c", 5)))
    assert_same_rows(table.read(), [("c", 5)])


def test_read_ignores_uncommitted_files(table, frame):
    frame(("c", 5)).write.parquet(f"{table.folder.path}/00000002/rows")
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_upsert_replaces_and_deletes_by_null_safe_key(table, frame):
    table.upsert(frame(("a", 5), (None, 6), ("c", 7)), ["key"])
    assert_same_rows(table.read(), [("a", 5), ("b", 3), ("c", 7), (None, 6)])
    table.upsert(frame(("a", 8)), ["key"], replaced=frame(("a", 0), ("b", 0), ("c", 0)))
    assert_same_rows(table.read(), [("a", 8), (None, 6)])
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(frame(), ["amount"])


def test_small_upserts_are_compacted_without_full_rewrite(spark, out_dir):
    table = Warehouse(spark, out_dir)["amounts"]
    table.replace(spark.range(200_000).selectExpr("id AS key", "hash(id) AS amount"))
    for key in range(70):
        table.upsert(spark.sql(f"SELECT {key}L AS key, 0 AS amount"), ["key"])
    base_folder = table.folder / "00000001"
    assert (
        base_folder.path not in table.obsolete_folders()
        and len(table.obsolete_folders()) >= 64
    )
    assert table.folder.size() < 1.25 * base_folder.size()
    assert_same_rows(
        table.read().selectExpr("count(*)", "count_if(amount = 0)"), [(200_000, 70)]
    )


@pytest.mark.parametrize("share", [0.5, 1.1])
def test_random_upserts_with_and_without_cutoffs_match_in_memory_model(
    spark, out_dir, monkeypatch, share
):
    def make_df(rows: list[tuple]):
        return spark.createDataFrame(
            pa.table([[row[i] for row in rows] for i in (0, 1)], schema=schema)
        ).coalesce(1)

    monkeypatch.setattr("tradeloom.sources.warehouse.MERGE_SHARE", share)
    rng = random.Random(share)
    table = Warehouse(spark, out_dir)["amounts"]
    schema = pa.schema({"key": pa.int64(), "amount": pa.int64()})
    expected = [
        (key, amount) for key in (None, *range(4000)) for amount in (None, 2, 5, 8)
    ]
    table.replace(make_df(expected))
    for _ in range(10):
        key, amount, cutoff_col = (
            rng.choice([None, 0, 1]),
            rng.randrange(10),
            rng.choice([None, "amount", "amount"]),
        )
        table.upsert(
            make_df([(key, amount + 1)]), ["key"], make_df([(key, amount)]), cutoff_col
        )
        expected = [
            row
            for row in expected
            if row[0] != key or (cutoff_col and (row[1] is None or row[1] < amount))
        ]
        expected.append((key, amount + 1))
        assert_same_rows(table.read(), expected)


def test_large_upsert_triggers_full_compaction(spark, table, frame):
    large_df = spark.range(20_000).selectExpr("'a' AS key", "hash(id) AS amount")
    assert_same_rows(
        table.upsert(large_df, ["key"], replaced=frame(("a", 0), (None, 0))), large_df
    )
    assert table.obsolete_folders() == [f"{table.folder.path}/00000001"]
    assert_same_rows(table.read(), large_df.union(frame(("b", 3))))


def test_revise_copies_table_once_then_processes_only_affected_keys(
    spark, out_dir, frame
):
    def double_b_amounts(df):
        return df.withColumn("amount", expr("if(key = 'b', amount * 2, amount)"))

    table = Warehouse(spark, out_dir)["amounts"]
    affected_keys_df = frame(("b", 0)).select("key")
    before_df, _ = table.revise(
        affected_keys_df, double_b_amounts, initial=frame(*INITIAL_ROWS)
    )
    assert_same_rows(before_df, INITIAL_ROWS)
    _, after_df = table.revise(
        affected_keys_df, double_b_amounts, initial=frame(*INITIAL_ROWS)
    )
    assert_same_rows(after_df, [("b", 12)])
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("b", 12), (None, 4)])


def test_scratch_tables_use_shared_folder_and_scope_cleans_up_only_its_own(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tradeloom.sources.scratch.SHARED_FOLDER_SETTING", "tests.shared.folder"
    )
    with settings(spark, {"tests.shared.folder": str(tmp_path)}):
        unscoped_df = materialize(frame(*INITIAL_ROWS))
        with scratch_scope():
            run_concurrently(spark, lambda: materialize(unscoped_df))
            assert len(list(tmp_path.glob("*/scratch-*"))) == 2
    assert len(list(tmp_path.glob("*/scratch-*"))) == 1
    assert_same_rows(unscoped_df, INITIAL_ROWS)


def test_new_scratch_folder_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        "tradeloom.sources.scratch.SHARED_FOLDER_SETTING", "tests.shared.folder"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="whole cluster shares"):
        new_scratch_folder(spark, "scratch")


@pytest.mark.parametrize(
    ("alter", "complaint"),
    [
        (lambda table: table.drop_columns("error_cd"), "error_cd is missing"),
        (lambda table: table.append_column("extra", pa.array([1])), "extra is bigint"),
        (
            lambda table: table.set_column(0, "rss_trade_sk", pa.array(["1"])),
            "rss_trade_sk is string",
        ),
    ],
)
def test_landing_schema_mismatch_raises_before_any_write(
    spark, make_inputs, out_dir, alter, complaint
):
    data_dir = make_inputs()
    (path,) = Path(data_dir).glob("landing_direct.parquet/*")
    pq.write_table(alter(make_arrow_table("landing_direct", [{}])), path)
    with pytest.raises(SchemaMismatch, match=complaint):
        landing_conform(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_tuning_respects_user_config_and_retains_only_skew_settings_on_exit(spark):
    session, (user_key, *other_keys) = spark.newSession(), TUNING_SETTINGS
    session.conf.set(user_key, "1m")
    with tuned(session):
        assert [session.conf.get(key) for key in TUNING_SETTINGS] == [
            "1m",
            *(TUNING_SETTINGS[key] for key in other_keys),
        ]
    assert [session.conf.get(key, None) for key in TUNING_SETTINGS] == [
        "1m",
        *map(SKEW_SETTINGS.get, other_keys),
    ]
