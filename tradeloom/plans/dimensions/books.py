"""Trading books and their management hierarchy: book, transit (cost centre), unit, parent unit."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID, IS_PRIMARY
from tradeloom.functions import named, total
from tradeloom.operators.joins import semi_join, force_shuffle_join
from tradeloom.operators.paths import shortest_paths
from tradeloom.operators.rollup import roll_up
from tradeloom.sources import Inputs, materialize

# The structured-rates units, and the prefix of the books under them that still use the standard mapping.
STRUCTURED_UNITS_FILTER = "rollup_level = 7 AND management_id IN (81311, 81316)"
ORDINARY_BOOK_PREFIX = "NAGY"

BOOK_KEY = ["src_book_id", "src_system_cd"]


def _filter_by_ref_type(ref_data: DataFrame, ref_type: str) -> DataFrame:
    return ref_data.filter(f"ref_type = '{ref_type}'")


def get_primary_books(ref_data: DataFrame) -> DataFrame:
    """Return the primary system's book records. A book may appear more than once."""
    return _filter_by_ref_type(ref_data, "BOOK").filter(IS_PRIMARY)


def get_primary_book_ids(ref_data: DataFrame) -> DataFrame:
    """Return the primary system's book ids, without deduplicating them."""
    return get_primary_books(ref_data).select("src_book_id")


def get_structured_books(ref_data: DataFrame) -> DataFrame:
    """Return the distinct books whose transit belongs to a direct child of a structured-rates unit."""
    units = _filter_by_ref_type(ref_data, "MANAGEMENT").filter(STRUCTURED_UNITS_FILTER)
    children = semi_join(
        _filter_by_ref_type(ref_data, "TREE"),
        units,
        {"parent_management_id": "management_id"},
    )
    transits = semi_join(
        _filter_by_ref_type(ref_data, "TRANSIT"), children, ["management_id"]
    )
    books = get_primary_books(ref_data).filter(
        f"NOT startswith(src_book_id, '{ORDINARY_BOOK_PREFIX}')"
    )
    return (
        semi_join(books, transits, ["transit_number"]).select("src_book_id").distinct()
    )


def get_unit_ancestors(ref_data: DataFrame) -> DataFrame:
    """Return all (unit, ancestor) pairs at any depth with their shortest distance, excluding self-pairs."""
    edges = _filter_by_ref_type(ref_data, "TREE").selectExpr(
        "management_id AS node", "parent_management_id AS target"
    )
    return shortest_paths(edges).selectExpr(
        "node AS management_id", "target AS ancestor_id", "distance"
    )


def aggregate_revenue_by_unit(trades: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Aggregate the trades under each unit. A trade counts once per unit, even if multiple paths reach the unit.

    Books, transits and units are nodes of a single graph. Trades are pre-aggregated by book before the rollup.
    """
    book_totals = materialize(
        trades.dropna(subset=BOOK_KEY)
        .groupBy(*BOOK_KEY)
        .agg(
            *named(
                book_count="1L",
                row_count="count(*)",
                revenue=total("src_revenue_grid_amt"),
            )
        )
    )
    book_node = f"concat('book ', to_json(struct({', '.join(BOOK_KEY)})))"
    transit_node = "concat('transit ', transit_number)"
    unit_node = "concat('unit ', management_id)"
    traded_books = semi_join(
        _filter_by_ref_type(ref_data, "BOOK"), force_shuffle_join(book_totals), BOOK_KEY
    )
    edges = (
        traded_books.selectExpr(f"{book_node} AS node", f"{transit_node} AS target")
        .union(
            _filter_by_ref_type(ref_data, "TRANSIT").selectExpr(transit_node, unit_node)
        )
        .union(
            _filter_by_ref_type(ref_data, "TREE").selectExpr(
                unit_node, "concat('unit ', parent_management_id)"
            )
        )
    )
    aggs = {
        "book_count": "sum(book_count)",
        "row_count": "sum(row_count)",
        "revenue": total("revenue"),
    }
    units = roll_up(
        book_totals.selectExpr(f"{book_node} AS node", *aggs), edges, aggs
    ).filter("startswith(node, 'unit ')")
    return units.selectExpr(
        "CAST(split_part(node, ' ', 2) AS bigint) AS management_id", *aggs
    )


@job
def structured_rate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the books that belong to the two structured-rates units via their transit and the management hierarchy."""
    return get_structured_books(Inputs(spark, data_dir)["ref_data"])


@job
def management_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the management hierarchy, for selecting books under a unit at any depth.

    Units may have multiple parents. Cycles are traversed without pairing a unit with itself.
    """
    return get_unit_ancestors(Inputs(spark, data_dir)["ref_data"])


@job
def management_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the revenue of valid landed trades through the management hierarchy, without double counting."""
    inputs = Inputs(spark, data_dir)
    return aggregate_revenue_by_unit(
        inputs["landing_lake"].filter(IS_VALID), inputs["ref_data"]
    )
