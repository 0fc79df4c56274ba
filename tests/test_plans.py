"""Physical plan checks for when no table is small enough to broadcast."""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NO_BROADCAST,
    assert_matches_reference_sql,
    executed_plans,
    get_final_plan,
    settings,
)
from tradeloom.catalog import get_all_jobs
from tradeloom.plans.revenue.multipliers import (
    RISK_LOOKUP_KEY,
    adjustment_schedules,
    risk_schedules,
)
from tradeloom.plans.store.merge import merge_versions
from tradeloom.plans.store.purge import drop_superseded
from tradeloom.plans.trades.normalise import filter_primary_trades
from tradeloom.plans.trades.rules import trade_overrides
from tradeloom.plans.trades.stage import stage_trades
from tradeloom.sources import Inputs

JOIN_PATTERN = re.compile(r"(?:SortMerge|ShuffledHash|BroadcastHash)Join")


@pytest.fixture(autouse=True)
def no_broadcast(spark):
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def inputs(spark, sample_dir) -> Inputs:
    return Inputs(spark, sample_dir)


def collect_job_plans(spark, data_dir: str, job_name: str) -> list[str]:
    """Run a job and return all of its executed plans, including those of intermediate writes."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}), executed_plans(
        spark
    ) as plans:
        get_all_jobs()[job_name](spark, data_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    assert plans
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "flow_route",
        "grid_adjustment_resolve",
        "grid_conflicts",
        "grid_risk_resolve",
        "management_revenue_rollup",
        "trade_dated_xref_match",
        "trade_identity_assign",
        "trade_rule_label",
        "trade_sales_credit",
        "trade_stage_remap",
    ],
)
def test_job_has_no_forced_broadcast_cartesian_product_or_global_window(
    spark, sample_dir, name
):
    plan = "\n".join(collect_job_plans(spark, sample_dir, name))
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
    assert not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)


@pytest.mark.parametrize("name", ["management_closure", "management_revenue_rollup"])
def test_hierarchy_is_not_broadcast_even_below_threshold(spark, dirty_dir, name):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ), executed_plans(spark) as plans:
        assert_matches_reference_sql(
            get_all_jobs()[name](spark, dirty_dir), dirty_dir, name
        )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_final_plan(trade_overrides(spark, sample_dir))
    assert "EqualTo(src_system_cd,TOME)" in plan and "EqualTo(error_cd,0)" in plan
    assert "src_client_nm" not in plan and "Exchange" not in plan


def test_purge_uses_one_join_and_merge_uses_none(inputs):
    store_df = inputs["trade_store"]
    landing_df = inputs["landing_lake"]
    assert (
        len(JOIN_PATTERN.findall(get_final_plan(drop_superseded(store_df, landing_df))))
        == 1
    )
    assert (
        len(JOIN_PATTERN.findall(get_final_plan(merge_versions(store_df, landing_df))))
        == 0
    )


def test_merge_shuffles_and_sorts_once(inputs):
    plan = get_final_plan(merge_versions(inputs["trade_store"], inputs["landing_lake"]))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


@pytest.mark.parametrize(
    ("grid", "schedules"),
    [("RISK", risk_schedules), ("ADJUSTMENT", adjustment_schedules)],
)
def test_untraded_product_periods_add_no_queries_or_shuffles(
    spark, make_inputs, grid, schedules
):
    """The rules and the trade are synthetic test data."""
    codes = {
        "src_system_cd": "TOME",
        "grid_nm": grid,
        "with_children": "N",
        "src_risk_cd": "A",
        "cc_code": "CAD",
    }
    rule = {
        **codes,
        "start_dt": date(2020, 1, 1),
        "end_dt": date(2021, 1, 1),
        "multiplier": Decimal(2),
    }
    untraded_rules = [
        {**rule, "rss_product_id": 2, "end_dt": rule["end_dt"] + timedelta(days)}
        for days in range(100)
    ]
    trades_df = spark.sql("VALUES (1L, 'A', 'CAD', 'E')").toDF(*RISK_LOOKUP_KEY)

    def count_queries_and_shuffles(extra_rules: list[dict]) -> tuple[int, int]:
        data_dir = make_inputs(rate_grid=[{**rule, "rss_product_id": 1}, *extra_rules])
        with executed_plans(spark) as plans:
            assert [
                row.rss_product_id
                for row in schedules(trades_df, Inputs(spark, data_dir)).collect()
            ] == [1]
        return len(plans), "\n".join(plans).count("Exchange")

    assert count_queries_and_shuffles(untraded_rules) == count_queries_and_shuffles([])


@pytest.mark.parametrize(("limit", "shuffles"), [("4k", 1), ("10m", 0)])
def test_full_landing_rows_are_shuffled_at_most_once(spark, inputs, limit, shuffles):
    """At the lower threshold the small channel list can still be broadcast, but the mapping rules cannot."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        staged_df = stage_trades(filter_primary_trades(inputs["landing_lake"]), inputs)
        plan = spark._jvm.PythonSQLUtils.explainString(
            staged_df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .*_rest#", plan)) == shuffles


@pytest.mark.parametrize(
    ("name", "narrow_scans"), [("trade_load_all_systems", 2), ("landing_quarantine", 1)]
)
def test_full_landing_rows_are_scanned_once(spark, sample_dir, name, narrow_scans):
    scans = re.findall(
        r"FileScan .*landing_lake.*",
        "\n".join(collect_job_plans(spark, sample_dir, name)),
    )
    assert sorted("src_client_nm" in scan for scan in scans) == [
        False
    ] * narrow_scans + [True]


def test_joining_two_aggregates_adds_no_extra_shuffle(spark, sample_dir):
    assert (
        get_final_plan(
            get_all_jobs()["landed_systems_not_ready"](spark, sample_dir)
        ).count("Exchange")
        == 2
    )
