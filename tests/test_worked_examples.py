"""Tests against hand-calculated results, independent of the reference SQL. All trades are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.dirty_tables import ONE_MICROSECOND
from tests.support import assert_same_rows, write_tables
from tradeloom.plans.grids.resolve import grid_adjustment_resolve
from tradeloom.plans.revenue.credit import sales_credit_monthly, trade_sales_credit
from tradeloom.plans.revenue.reports import grid_coverage_gaps
from tradeloom.plans.store.purge import superseded_trades_delete
from tradeloom.plans.trades.mapping import build_product_rules, trade_product_map
from tradeloom.plans.trades.remap import remap_stage, trade_stage_remap
from tradeloom.sources import Inputs, Warehouse

TOME = {"src_system_cd": "TOME"}
NOON = datetime(2020, 3, 2, 12)
PERIOD_2020 = {"start_dt": date(2020, 1, 1), "end_dt": date(2021, 1, 1)}


def make_trade(number: int, **overrides) -> dict:
    time_fields = {
        "src_last_update_dt": NOON,
        "extract_dt": NOON,
        "src_trade_dt": NOON.date(),
    }
    return {
        **TOME,
        **time_fields,
        "rss_trade_sk": number,
        "src_trade_id": f"T{number}",
        "error_cd": "0",
        **overrides,
    }


def rule(
    grid: str, multiplier: str, product: int = 1, with_children: str = "N", **codes
) -> dict:
    rule_fields = {
        "rss_product_id": product,
        "with_children": with_children,
        "multiplier": Decimal(multiplier),
    }
    return {**TOME, **PERIOD_2020, "grid_nm": grid, **rule_fields, **codes}


def make_product_mapping(source_code: str, product: int, **period) -> dict:
    xref_type = "DATED" if period else "PLAIN"
    return {
        **TOME,
        "xref_type": xref_type,
        "src_sys_product_id": source_code,
        "rss_product_id": product,
        **period,
    }


def note(number: int, text: str, raised_at: datetime = NOON) -> dict:
    new_issue = {**TOME, "exception_type": "NEW ISSUE ZERO"}
    return {
        **new_issue,
        "src_trade_id": f"T{number}",
        "note": text,
        "src_last_update_dt": raised_at,
    }


@pytest.fixture(scope="module")
def priced_dir(tmp_path_factory) -> str:
    """Write trades with amount 1,000 and markup 10. EUR has a 0.8 haircut and a 1.5 FX rate; JPY has neither."""
    amounts = {
        "src_revenue_grid_amt": Decimal(1000),
        "src_revenue_sp_markup_amt": Decimal(10),
        "src_ccy_cd": "EUR",
    }
    trade_overrides = [
        {"src_risk_cd": "NR"},
        {"src_risk_cd": "NR", "src_comment": "TWUD late"},
        {"src_risk_cd": "B"},
        {"src_risk_cd": "A"},
        {"src_risk_cd": "A", "src_comment": "VOIX call", "src_book_id": "ECREHYLD"},
        {"src_risk_cd": None},
        {"src_risk_cd": "NR", "src_ccy_cd": "JPY"},
    ]
    risk_rules = [
        rule("RISK", factor, src_risk_cd=code)
        for code, factor in {"NR": "0.5", "B": "3", "A": "2"}.items()
    ]
    rate = {
        "fx_rate_id": 1,
        "from_currency_code": "EUR",
        "to_currency_code": "CAD",
        "error_cd": "0",
    }
    return write_tables(
        tmp_path_factory.mktemp("priced"),
        landing_lake=[
            make_trade(number, **amounts | overrides)
            for number, overrides in enumerate(trade_overrides, 1)
        ],
        rate_grid=[rule("ADJUSTMENT", "0.8", cc_code="EUR"), *risk_rules],
        fx_rates=[
            {**rate, "fx_rate_date": date(2020, 2, 28), "fx_rate": Decimal("1.5")}
        ],
    )


def test_sales_credit(spark, priced_dir):
    columns = [
        "src_risk_cd",
        "grid_after_haircut",
        "revenue_grid_amt",
        "sales_credit_cad",
        "pre_sales_credit_cad",
    ]
    expected = [
        ("NR", 800, 400, 615, 765),
        ("NR-INVALID", 800, 800, 1215, 1515),
        ("B", 1000, 0, 15, 15),
        ("A", 800, 1600, 2415, 3015),
        ("A", 1000, 1000, 1515, 1515),
        ("", 800, 800, 1215, 1515),
        ("NR", 1000, 500, None, None),
    ]
    assert_same_rows(trade_sales_credit(spark, priced_dir).select(*columns), expected)
    assert_same_rows(
        sales_credit_monthly(spark, priced_dir),
        [(None, date(2020, 3, 1), 7, 1, 6990, 8340)],
    )


def test_invalidated_and_empty_risk_codes_are_coverage_gaps(spark, priced_dir):
    gaps_df = grid_coverage_gaps(spark, priced_dir).select(
        "src_risk_cd", "row_count", "revenue"
    )
    assert_same_rows(gaps_df, [("NR-INVALID", 1, 1000), ("", 1, 1000)])


def test_inherits_nearest_ancestor_rules_with_ties_unless_direct_rule_overrides(
    spark, make_inputs
):
    paths = [[10], [10, 20], [10, 20, 30], [10, 20, 31], [10, 21]]
    products = [
        {"rss_product_id": path[-1], "product_hierarchy_depth": len(path)}
        | {
            f"rss_product_lvl{level}_id": product
            for level, product in enumerate(path, 1)
        }
        for path in paths
    ]
    rule_specs = [("1", 10, "Y"), ("2", 20, "Y"), ("3", 20, "Y"), ("4", 31, "N")]
    rules = [rule("ADJUSTMENT", *spec, cc_code="EUR") for spec in rule_specs]
    data_dir = make_inputs(product_tree=products, rate_grid=rules)
    resolved_df = grid_adjustment_resolve(spark, data_dir).select(
        "rss_product_id", "multiplier"
    )
    assert_same_rows(
        resolved_df, [(10, 1), (21, 1), (20, 2), (20, 3), (30, 2), (30, 3), (31, 4)]
    )


def test_mapping_precedence(spark, make_inputs):
    structured_ref_data = [
        {"ref_type": "MANAGEMENT", "management_id": 81311, "rollup_level": 7},
        {"ref_type": "TREE", "management_id": 5, "parent_management_id": 81311},
        {"ref_type": "TRANSIT", "management_id": 5, "transit_number": 6},
        {**TOME, "ref_type": "BOOK", "src_book_id": "RATES", "transit_number": 6},
    ]
    books = ["RATES", "BONDS", "BONDS", "BONDS", "OTHER"]
    trades = [
        make_trade(number, src_book_id=book) for number, book in enumerate(books, 1)
    ]
    trades[3]["src_trade_dt"] = PERIOD_2020["end_dt"]
    data_dir = make_inputs(
        landing_lake=trades,
        ref_data=structured_ref_data,
        product_tree=[{"rss_product_id": 50, "product_nm": "Structured Rates"}],
        product_xref=[
            make_product_mapping("ISSUE", 60),
            make_product_mapping("ISSUE", 61),
            make_product_mapping("BONDS", 70, **PERIOD_2020),
            make_product_mapping("BONDS", 80),
        ],
        trade_exception=[
            note(1, "ISSUE"),
            note(2, "ISSUE"),
            note(3, "ISSUE"),
            note(3, "unmapped", NOON + ONE_MICROSECOND),
        ],
    )
    mapped_df = trade_product_map(spark, data_dir).select(
        "rss_trade_sk", "mapping_type", "rss_product_id"
    )
    assert_same_rows(
        mapped_df,
        [(1, "BDR", 50), (2, "NOTE", 60), (3, None, 70), (4, None, 80), (5, None, 1)],
    )


def test_remap_applies_only_notes_raised_after_extract_and_is_idempotent(
    spark, make_inputs, out_dir
):
    data_dir = make_inputs(
        landing_lake=[
            make_trade(number, src_book_id="BONDS") for number in (1, 2, 2, 3)
        ],
        product_xref=[
            make_product_mapping("ISSUE", 60),
            make_product_mapping("BONDS", 80),
        ],
        trade_exception=[
            note(1, "ISSUE"),
            note(2, "ISSUE", NOON + ONE_MICROSECOND),
            note(3, "ISSUE"),
            note(3, "?", NOON + ONE_MICROSECOND),
        ],
    )
    changes_df = trade_stage_remap(spark, data_dir, out_dir).drop(
        "src_last_update_dt", "extract_dt"
    )
    book_mapping = ("BONDS", None, 80)
    note_mapping = ("ISSUE", "NOTE", 60)
    assert_same_rows(
        changes_df,
        [(2, *book_mapping, *note_mapping)] * 2 + [(3, *note_mapping, *book_mapping)],
    )
    warehouse = Warehouse(spark, out_dir)
    assert remap_stage(
        warehouse, build_product_rules(Inputs(spark, data_dir))
    ).isEmpty()
    stage_df = warehouse["mapped_stage"].read().select("rss_trade_sk", "rss_product_id")
    assert_same_rows(stage_df, [(1, 60), (2, 60), (2, 60), (3, 80)])
    assert warehouse["mapping_changes"].read().count() == 3


def test_purge_deletes_versions_starting_at_or_after_landed_update_time(
    spark, make_inputs
):
    start_times = [None, NOON - ONE_MICROSECOND, NOON, NOON + ONE_MICROSECOND]
    store_rows = [
        {**TOME, "rss_trade_id": number, "start_dt": start}
        for number in (1, 2, 3)
        for start in start_times
    ]
    landing_rows = [
        make_trade(1),
        make_trade(2, src_provider="POTS"),
        make_trade(3, error_cd="00"),
    ]
    retained_df = superseded_trades_delete(
        spark, make_inputs(trade_store=store_rows, landing_lake=landing_rows)
    )
    unaffected_rows = [(number, start) for number in (2, 3) for start in start_times]
    assert_same_rows(
        retained_df.select("rss_trade_id", "start_dt"),
        [(1, None), (1, NOON - ONE_MICROSECOND), *unaffected_rows],
    )
