"""End-to-end trade staging tests that check every output column."""

from contextlib import nullcontext

import pytest

from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    as_if_large,
    assert_matches_reference_sql,
    assert_same_rows,
    append_input_file,
)
from tradeloom.plans.trades.stage import STAGE_ORDER, trade_stage_preview
from tradeloom.streaming.trades import stream_trade_enrich


@pytest.mark.parametrize(
    ("tables", "circumstances"),
    [
        ("sample_dir", nullcontext),
        ("dirty_dir", as_if_large),
        ("empty_dir", nullcontext),
    ],
)
def test_preview_has_all_columns_and_assigns_ids_in_trade_order(
    spark, request, tables, circumstances
):
    data_dir = request.getfixturevalue(tables)
    with circumstances(spark):
        preview_df = trade_stage_preview(spark, data_dir)
    assert_matches_reference_sql(preview_df.drop("id"), data_dir, "stage_rows")
    assert_matches_reference_sql(
        preview_df.select("id", *STAGE_ORDER), data_dir, "trade_identity_assign"
    )


def test_corrections_to_same_version_get_stable_ids_regardless_of_arrival_order(
    spark, dirty_dir, make_inputs
):
    tables = generate_dirty_tables(seed=1)
    reversed_rows = tables["landing_lake"][::-1]
    data_dir = make_inputs(**tables | {"landing_lake": reversed_rows[::2]})
    append_input_file(data_dir, "landing_lake", reversed_rows[1::2])
    assert_same_rows(
        trade_stage_preview(spark, data_dir), trade_stage_preview(spark, dirty_dir)
    )


def test_streamed_stage_matches_reference_sql_on_all_columns(spark, dirty_dir, out_dir):
    stream_trade_enrich(spark, dirty_dir, out_dir)
    assert_matches_reference_sql(
        spark.read.parquet(f"{out_dir}/streamed_stage"), dirty_dir, "stage_rows"
    )
