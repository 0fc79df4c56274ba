"""Map each trade to a product.

Rules apply in this order of precedence: a structured book, an exception note that is a mapped issue code,
a dated book mapping, a plain book mapping, the default product. Ties within a rule resolve to the lowest
product ID. The rules are aggregated into two lookup tables, so the trades are joined only twice.

Each rule yields a ``product`` struct, which is null if the rule does not match. This is distinct from a
matching rule with a null product ID, whose struct is non-null and sorts last.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, struct

from tradeloom.catalog import job
from tradeloom.codes import DEFAULT_PRODUCT_ID, IS_PRIMARY, PRIMARY_SYSTEM
from tradeloom.functions import epoch_micros, first_match, named, translate_code
from tradeloom.operators.groups import latest_rows_per_key
from tradeloom.operators.joins import Step, join, lookup, union_all
from tradeloom.operators.periods import (
    compact_periods,
    active_periods_expr,
    collect_schedule_expr,
)
from tradeloom.plans.dimensions.books import BOOK_KEY, get_structured_books
from tradeloom.plans.dimensions.members import get_fallback_id
from tradeloom.plans.products.xref import get_dated_mappings, get_plain_mappings
from tradeloom.plans.trades.normalise import IS_PASS_THROUGH, load_normalised_trades
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, sized_lookup

# Exception type whose note holds the issue code of a new-issue trade.
NEW_ISSUE = "NEW ISSUE ZERO"
# Staged mapping_type codes for products assigned by a rule other than a book cross-reference.
MAPPING_TYPES = {"structured": "BDR", "noted": "NOTE"}

PRECEDENCE = ("structured", "noted", "dated", "plain")
TRADE_KEY = ["src_trade_id", "src_system_cd"]


class ProductRules(NamedTuple):
    """Rule lookup tables, unique by (book, system) and by (trade, system), and the default product."""

    by_book: DataFrame
    by_trade: DataFrame
    default: Column


def filter_new_issue_notes(exceptions: DataFrame) -> DataFrame:
    """Return the primary system's new-issue exceptions with a non-empty note. Supports streaming."""
    notes = exceptions.filter(
        f"{IS_PRIMARY} AND exception_type = '{NEW_ISSUE}' AND note <> ''"
    )
    return notes.select("src_trade_id", "note", "src_last_update_dt")


def get_latest_notes(exceptions: DataFrame) -> DataFrame:
    """Return each trade's latest new-issue notes, including ties and duplicates."""
    return latest_rows_per_key(
        filter_new_issue_notes(exceptions), ["src_trade_id"], "src_last_update_dt"
    )


def build_product_rules(
    inputs: Inputs,
    *,
    trades: DataFrame | None = None,
    flags: DataFrame | None = None,
    prepare: Step = sized_lookup,
) -> ProductRules:
    """Build the mapping rules for the primary system, or for the systems in the given landed ``trades``.

    Plain mappings are system-specific. The other rules are shared, and are replicated only to the systems
    that trade the book or use the trade ID. ``flags`` holds boolean columns keyed by ``rss_product_id``; they
    are embedded in each product struct to avoid a third join on the trades. ``prepare`` is applied to both lookups.
    """
    xref = (
        inputs["product_xref"]
        if trades is not None
        else inputs["product_xref"].filter(IS_PRIMARY)
    )

    def build_book_lookup() -> DataFrame:
        plain = get_plain_mappings(xref, "src_book_id").withColumn("rule", lit("plain"))
        return prepare(
            _aggregate_book_rules(
                _with_product(
                    union_all([_get_shared_book_rules(inputs, trades), plain]), flags
                )
            )
        )

    def build_trade_lookup() -> DataFrame:
        return prepare(
            _aggregate_note_rules(
                build_note_candidates(
                    get_shared_notes(inputs["trade_exception"], trades), xref, flags
                )
            )
        )

    return ProductRules(
        *run_concurrently(
            inputs.spark,
            build_book_lookup,
            build_trade_lookup,
            lambda: _default_product(flags),
        )
    )


def _with_product(rules: DataFrame, flags: DataFrame | None) -> DataFrame:
    fields = ["rss_product_id"] if flags is None else flags.columns
    flagged = rules if flags is None else lookup(rules, flags, ["rss_product_id"])
    return flagged.withColumn(
        "product",
        expr(f"struct(rss_product_id IS NULL AS unnamed, {', '.join(fields)})"),
    )


def _default_product(flags: DataFrame | None) -> Column:
    fields = {"unnamed": "false", "rss_product_id": f"{DEFAULT_PRODUCT_ID}L"}
    if flags is not None:
        default_flags = flags.filter(f"rss_product_id = {DEFAULT_PRODUCT_ID}").first()
        fields |= {
            flag: lit(bool(default_flags and default_flags[flag]))
            for flag in flags.columns[1:]
        }
    return struct(*named(**fields))


def _get_shared_book_rules(inputs: Inputs, trades: DataFrame | None) -> DataFrame:
    product_id = get_fallback_id(inputs["product_tree"], "structured_product")
    structured = get_structured_books(inputs["ref_data"]).withColumn(
        "rss_product_id", product_id
    )
    dated = compact_periods(
        get_dated_mappings(inputs["product_xref"]), ["src_book_id"], "rss_product_id"
    )
    rules = union_all(
        [
            structured.withColumn("rule", lit("structured")),
            dated.withColumn("rule", lit("dated")),
        ]
    )
    if trades is None:
        return rules.withColumn("src_system_cd", lit(PRIMARY_SYSTEM))
    book_ids_expr = (
        f"if({IS_PASS_THROUGH}, array(src_book_id, src_longnote_3), array(src_book_id))"
    )
    traded_books = trades.selectExpr(
        f"explode({book_ids_expr}) AS src_book_id", "src_system_cd"
    )
    return join(traded_books.distinct(), rules, ["src_book_id"])


def get_shared_notes(
    exceptions: DataFrame, trades: DataFrame | None = None
) -> DataFrame:
    """Return the primary system's notes or, given ``trades``, the latest notes for each system using the trade ID."""
    if trades is None:
        return (
            filter_new_issue_notes(exceptions)
            .dropna()
            .withColumn("src_system_cd", lit(PRIMARY_SYSTEM))
        )
    return join(
        trades.select(*TRADE_KEY).distinct(),
        get_latest_notes(exceptions).distinct(),
        ["src_trade_id"],
    )


def _aggregate_book_rules(rules: DataFrame) -> DataFrame:
    return rules.groupBy(*BOOK_KEY).agg(
        *named(
            structured="min(product) FILTER (WHERE rule = 'structured')",
            dated=f"{collect_schedule_expr('product')} FILTER (WHERE rule = 'dated')",
            plain="min(product) FILTER (WHERE rule = 'plain')",
        )
    )


def build_note_candidates(
    notes: DataFrame, xref: DataFrame, flags: DataFrame | None = None
) -> DataFrame:
    """Add ``offer``, a candidate struct that sorts by latest note first, then mapped before unmapped, then product."""
    join_keys = ["note", "src_system_cd"]
    products = (
        _with_product(get_plain_mappings(xref, "note"), flags)
        .groupBy(*join_keys)
        .agg(*named(product="min(product)"))
    )
    mapped = lookup(
        notes.withColumn("age", -epoch_micros("src_last_update_dt")),
        products,
        join_keys,
    )
    return mapped.selectExpr(
        *notes.columns,
        "struct(age, product IS NULL AS unmapped, product, note) AS offer",
    )


def _aggregate_note_rules(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy(*TRADE_KEY)
        .agg(*named(best="min(offer)"))
        .filter("NOT best.unmapped")
        .selectExpr(*TRADE_KEY, "best.product AS noted", "best.note")
    )


def map_products(
    trades: DataFrame, rules: ProductRules, note_join_keys: Sequence[str] = TRADE_KEY
) -> DataFrame:
    """Add ``rss_product_id`` with its flags, ``mapping_type`` and the applied ``mapping_rule``.

    Each rule's result is kept in a column named after the rule. If a note determines the product, it replaces
    ``src_product_id``. Supports streaming.
    """
    applied_rule = first_match(
        {rule: f"{rule} IS NOT NULL" for rule in PRECEDENCE}, otherwise="default"
    )
    return (
        lookup(lookup(trades, rules.by_trade, note_join_keys), rules.by_book, BOOK_KEY)
        .withColumn(
            "dated",
            expr(f"array_min({active_periods_expr('dated', 'src_trade_dt')}.product)"),
        )
        .withColumn("mapping_rule", applied_rule)
        .withColumns(
            {
                "src_product_id": expr(
                    "if(mapping_rule = 'noted', note, src_product_id)"
                ),
                "mapping_type": translate_code("mapping_rule", MAPPING_TYPES),
                "product": coalesce(*PRECEDENCE, rules.default),
            }
        )
        .selectExpr("* EXCEPT (note, product)", "product.* EXCEPT (unnamed)")
    )


def load_mapped_trades(inputs: Inputs, flags: DataFrame | None = None) -> DataFrame:
    """Load the primary system's valid trades from the lake feed with normalised codes, product and product ``flags``."""
    trades_and_rules = run_concurrently(
        inputs.spark,
        lambda: load_normalised_trades(inputs),
        lambda: build_product_rules(inputs, flags=flags),
    )
    return map_products(*trades_and_rules)


@job
def exception_latest_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trade's latest new-issue exception notes, keeping all notes tied on timestamp."""
    return get_latest_notes(Inputs(spark, data_dir)["trade_exception"])


@job
def trade_product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid trade to a product by structured book, exception note, dated or plain mapping, or default."""
    return load_mapped_trades(Inputs(spark, data_dir)).select(
        "rss_trade_sk",
        "src_last_update_dt",
        "src_book_id",
        "src_product_id",
        "mapping_type",
        "rss_product_id",
    )
