"""Synthetic input tables with as many edge cases as the schemas allow.

Each column is sampled from a small set of values plus null, so that ties, duplicates, overlaps, cycles, boundary
dates and near-identical codes all occur within a few hundred rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tradeloom.plans.grids.resolve import ADJUSTMENT_GRIDS, RISK_GRIDS
from tradeloom.sources.schemas import LANDING_DIRECT_SCHEMA

SOURCE_SYSTEM_CODES = ["TOME"] * 8 + ["KESTO", "KESTO", "MIRVA", "tome", "TOME ", ""]
BRANCH_SYSTEMS = [f"BR{number}" for number in range(40)] + ["BR1  ", "100% 'odd'"]
BOOKS = [
    "KT",
    "HKNONCRE",
    "ECREHYLD",
    "ECREHYAE",
    "NAGY1",
    "nagy1",
    "b1",
    "B1 ",
    " B1",
    "É1",
    "é1",
    "",
    "𝄞" * 45,
] + [f"B{number}" for number in range(14)]
ISSUE_IDS = ["I1", "I2", "I3", "i1", " ", "Ｉ", "𝄞", "I" * 50]
TRADE_IDS = [f"T{number}" for number in range(120)] + ["", "Ｔ", "𝄞"]
PRODUCT_IDS = list(range(1, 15))
UNIT_IDS = [81311, 81316, *range(1, 14)]
CURRENCIES = ["USD", "USD", "EUR", "GBP", "CAD", "usd", ""]
RISK_CODES = ["A", "A", "AE", "SA", "B", "NR", "a", ""]
INDICATORS = ["VOIX", "DX", "RBCDX", "PHONE", "RFQ", "GATE", "CHAT", "rfq", ""]
PROVIDERS = ["LAKE", "LAKE", "OTIS", "POTS", "lake"]
MEMBERS = ["M1", "M2", "M3", "M4", "m1", ""]
STEP_NAMES = ["initialcheck", "a", "b", "c", "d", "a,b", "", "fin", "yes"]
SQL_TEXTS = ["select 1", "skip", "SKIP", "", "no", "null", 'select "é"\r\n\t\\   𝄞']
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "1",
        "-2.5",
        "0.000001",
        "0.499999",
        "1000000.333333",
        "-0.000005",
    )
]
FACTORS = [Decimal(text) for text in ("0", "0.5", "1", "1.000001", "-0.1", "2.25")]

DAYS = [
    date(2011, 10, 31),
    date(2011, 11, 1),
    date(2019, 10, 17),
    date(2019, 10, 18),
    date(2019, 10, 31),
] + [date(2019, 11, day) for day in range(1, 6)]
# DST gap: 02:00-03:00 on this date does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30)
ONE_MICROSECOND = timedelta(microseconds=1)
TIMESTAMPS = [
    DST_GAP_TIMESTAMP + timedelta(hours=hours) + micros * ONE_MICROSECOND
    for hours in (0, 1, 24, 168)
    for micros in (0, 1, 1999)
] + [
    datetime(1969, 12, 31, 23, 59, 59, 120000),
    datetime(2019, 4, 1),
    datetime(2020, 1, 1) - ONE_MICROSECOND,
    datetime(2020, 7, 1),
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables. The primary system and one direct-feed system are always eligible for loading."""
    rng = random.Random(seed)

    def generate_rows(count: int, **columns) -> list[dict]:
        """Generate rows plus 10% duplicates. Sample lists with occasional nulls and tuples without; other values are constants."""

        def sample_value(choices):
            if isinstance(choices, list) and rng.random() < 0.07:
                return None
            return rng.choice(choices) if isinstance(choices, list | tuple) else choices

        rows = [
            {name: sample_value(choices) for name, choices in columns.items()}
            for _ in range(count)
        ]
        return rows + [dict(row) for row in rng.sample(rows, count // 10)]

    def assign_ids(column: str, rows: list[dict]) -> list[dict]:
        return [{**row, column: row_id} for row_id, row in enumerate(rows, 1)]

    def generate_landing_rows(count: int) -> list[dict]:
        return generate_rows(
            count,
            rss_trade_sk=list(range(-5, 150)),
            src_system_cd=SOURCE_SYSTEM_CODES * 8
            + BRANCH_SYSTEMS[10:]
            + ["UNREGISTERED"],
            src_trade_id=TRADE_IDS,
            src_trade_id_orig=TRADE_IDS + [None] * 300,
            src_last_update_dt=TIMESTAMPS,
            extract_dt=TIMESTAMPS,
            error_cd=["0"] * 20 + ["00", " 0", "1"],
            src_provider=PROVIDERS,
            src_trade_dt=DAYS,
            src_book_id=BOOKS,
            src_longnote_3=BOOKS,
            src_ccy_cd=CURRENCIES,
            src_instrument_ccy=CURRENCIES + [None] * 4,
            src_risk_cd=RISK_CODES,
            src_e_trade_ind=INDICATORS,
            src_comment=[
                "VOIX",
                "VOIX by phone",
                "TWUD late",
                " VOIX",
                "voix",
                "plain",
                "",
            ],
            src_num_dealers=[-1, 0, 1, 5, 6],
            src_legal_entity=["L1", "L2"],
            src_cpty_legal_entity=["C1", "C2"],
            src_trade_qty=AMOUNTS,
            src_revenue_grid_amt=AMOUNTS,
            src_revenue_sp_markup_amt=AMOUNTS,
            src_security_id=MEMBERS,
            src_client_id=MEMBERS,
            src_assigned_to_salesperson_id=MEMBERS,
            src_trade_status_cd=["NEW", "AMEND", "CANCEL"],
            is_processed_trade=["Y", "N", "N", "y"],
            message_id=["m1", "m2"],
        )

    def generate_branch_lists(outcomes: list) -> list[list]:
        probes = ["ready", "landing_lake", "landing_direct", "trade_store", "Ready"]
        condition_types = ["bool", "bool", "notexist", "boolean"]
        branches = (
            generate_rows(
                60,
                test=condition_types,
                probe=probes,
                min_rows=[-1, 0, 1, 2, 5, 900],
                outcome=outcomes,
            )
            + [None] * 3
        )
        return [rng.sample(branches, rng.choice([0, 0, 1, 2, 3])) for _ in range(80)]

    level_columns = {
        f"rss_product_lvl{level}_id": [*PRODUCT_IDS, 99] + [None] * 3 * level
        for level in range(1, 6)
    }
    product_names = [
        "an unknown one",
        "Structured Rates",
        "Credit",
        "High Yield",
        "Structured Rates",
        "credit",
        "Credit",
    ]
    products = assign_ids(
        "rss_product_id",
        generate_rows(
            12, product_hierarchy_depth=[-1, 0, 1, 2, 2, 3, 3, 5, 6], **level_columns
        ),
    )
    for product, name in zip(products, product_names):
        product["product_nm"] = name
        product[f"rss_product_lvl{rng.randint(1, 3)}_id"] = product["rss_product_id"]

    control_rows = generate_rows(
        90,
        source_system_code=BRANCH_SYSTEMS + ["MIRVA", "tome", "TOME ", ""],
        status=["Y", "Y", "P", "y"],
        src_provider=PROVIDERS,
        flow_id=list(range(16)),
    ) + [
        {
            "source_system_code": "TOME",
            "status": "P",
            "src_provider": "OTIS",
            "flow_id": 1,
        },
        {
            "source_system_code": "TOME",
            "status": "Y",
            "src_provider": "LAKE",
            "flow_id": 2,
        },
        {
            "source_system_code": "KESTO",
            "status": "Y",
            "src_provider": "OTIS",
            "flow_id": 3,
        },
    ]
    categories = [
        "Voice",
        "Electronic (Sales)",
        "Electronic (Trade Desk)",
        "Electronic (Sales)",
        "voice",
    ]
    member_columns = {
        "member_id": list(range(50)),
        "member_cd": MEMBERS[1:],
        "member_nm": ["UNKNOWN", "unknown", "name"],
    }
    return {
        "landing_lake": generate_landing_rows(1500),
        "landing_direct": [
            {name: row[name] for name in row if name in LANDING_DIRECT_SCHEMA}
            for row in generate_landing_rows(500)
        ],
        "trade_store": generate_rows(
            700,
            rss_trade_id=list(range(60, 200)),
            src_system_cd=SOURCE_SYSTEM_CODES,
            start_dt=TIMESTAMPS,
            end_dt=TIMESTAMPS + [None] * 4,
            is_current_ind=["Y", "N", "N", "y"],
            src_trade_dt=DAYS,
            src_book_id=BOOKS,
            src_trade_qty=AMOUNTS,
        ),
        "trade_exception": generate_rows(
            200,
            src_trade_id=TRADE_IDS[:30],
            src_system_cd=SOURCE_SYSTEM_CODES,
            exception_type=["NEW ISSUE ZERO"] * 5 + ["OTHER"],
            note=ISSUE_IDS + ["", "B1", "free text"],
            src_last_update_dt=TIMESTAMPS[:2] + TIMESTAMPS[9:11],
        ),
        "etl_control": assign_ids("extract_id", control_rows),
        "etl_log": generate_rows(
            1200,
            extract_id=list(range(1, 110)),
            log_type=[0, 0, 1, 2],
            log_code=[0, -30],
            step_nm=STEP_NAMES,
            row_cnt=[-1, 0, 5, 10**12],
            started_at=TIMESTAMPS,
            ended_at=TIMESTAMPS,
        ),
        "flow_step": assign_ids(
            "step_id",
            generate_rows(
                260,
                step_nm=STEP_NAMES,
                skip_cd=["yes", "no", "maybe", "maybe", "No"],
                sql_branches=generate_branch_lists(SQL_TEXTS),
                sql_else=SQL_TEXTS,
                next_branches=generate_branch_lists(STEP_NAMES + ["fin"] * 3),
                next_else=STEP_NAMES[1:] + ["fin", "fin", "nowhere"],
                flow_id=tuple(range(15)),
            ),
        ),
        "product_tree": products,
        "rate_grid": generate_rows(
            3000,
            src_system_cd=SOURCE_SYSTEM_CODES,
            rss_product_id=[*PRODUCT_IDS, 99],
            with_children=["Y", "Y", "N", "y"],
            start_dt=[DAYS[0], DAYS[3], DAYS[3], DAYS[6]],
            end_dt=[DAYS[3], DAYS[6], DAYS[9], DAYS[9]],
            cc_code=CURRENCIES,
            src_risk_cd=RISK_CODES,
            src_ccy_cd=CURRENCIES,
            etrade_flag=["E", "V", " "],
            multiplier=FACTORS,
            grid_nm=(*ADJUSTMENT_GRIDS, *RISK_GRIDS, "risk"),
        ),
        "product_xref": [
            row
            for xref_type, count in (("PLAIN", 70), ("DATED", 120), ("plain", 10))
            for row in generate_rows(
                count,
                xref_type=xref_type,
                src_system_cd=SOURCE_SYSTEM_CODES,
                src_sys_product_id=BOOKS + ISSUE_IDS * 2,
                rss_product_id=[*PRODUCT_IDS, 99, None, None],
                start_dt=DAYS[:7],
                end_dt=DAYS[2:],
            )
        ],
        "ref_data": [
            *generate_rows(
                40,
                ref_type="BOOK",
                src_system_cd=SOURCE_SYSTEM_CODES,
                src_book_id=BOOKS,
                transit_number=list(range(14)),
            ),
            *generate_rows(
                16,
                ref_type="TRANSIT",
                transit_number=list(range(14)),
                management_id=UNIT_IDS,
            ),
            *generate_rows(
                18,
                ref_type="TREE",
                management_id=UNIT_IDS,
                parent_management_id=UNIT_IDS,
            ),
            *generate_rows(
                2, ref_type="TREE", management_id=UNIT_IDS, parent_management_id=81311
            ),
            *generate_rows(
                10,
                ref_type="MANAGEMENT",
                management_id=UNIT_IDS[:4],
                rollup_level=[6, 7, 7],
            ),
            *generate_rows(
                24,
                ref_type="CHANNEL",
                src_system_cd=SOURCE_SYSTEM_CODES,
                src_e_trade_ind=INDICATORS,
                e_trade_ind_category=categories,
                processed_trade=["Y", "N"],
            ),
            *generate_rows(8, ref_type="SECURITY", **member_columns),
            *generate_rows(8, ref_type="SALESPERSON", **member_columns),
            {"ref_type": "SECURITY", "member_id": 60, "member_nm": "UNKNOWN"},
            {"ref_type": "SALESPERSON", "member_id": 61, "member_nm": "UNKNOWN"},
        ],
        "fx_rates": assign_ids(
            "fx_rate_id",
            generate_rows(
                40,
                from_currency_code=CURRENCIES,
                to_currency_code=["CAD", "CAD", "CAD", "EUR"],
                fx_rate_date=DAYS[1:],
                fx_rate=FACTORS,
                error_cd=["0", "0", "0", "9"],
            )
            + [
                {
                    "from_currency_code": "RSS",
                    "to_currency_code": "RSS",
                    "fx_rate_date": date(1900, 1, 1),
                }
            ],
        ),
    }
