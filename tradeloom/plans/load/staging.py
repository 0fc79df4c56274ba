"""Writes numbered rows to the stage table for the source systems eligible to load.

The few landing columns that the rules need are materialized once as a narrow table, which drives the purge,
mapping, row numbering and row counts. Full rows are read only to join in the derived columns and write them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tradeloom.functions import named
from tradeloom.operators.joins import join
from tradeloom.operators.running import with_row_numbers
from tradeloom.plans.landing.feeds import ROW_POSITION_COLUMNS
from tradeloom.plans.load.trace import STEP_PREDICATES
from tradeloom.plans.trades.channels import classify_channels
from tradeloom.plans.trades.mapping import map_products
from tradeloom.plans.trades.normalise import (
    VOICE_COMMENT_PREFIX,
    redirect_books,
    with_default_codes,
)
from tradeloom.plans.trades.rules import with_grid_info, with_overrides
from tradeloom.plans.trades.stage import (
    MAPPING_KEY,
    RULE_COLUMNS,
    STAGE_COLUMNS,
    STAGE_ORDER,
    build_stage_lookups,
)
from tradeloom.session import run_concurrently
from tradeloom.sources import Inputs, Warehouse, materialize
from tradeloom.sources.warehouse import BUCKET_COLUMN

STAGE_TABLE = "stage"
STEP_ROWS_TABLE = "load_step_rows"
# The number of systems grows with the data, so the stage is partitioned by hash bucket rather than by system.
SYSTEM_BUCKETS = 16

# Stage columns that depend on a lookup.
DERIVED_COLUMNS = [
    "src_book_id",
    "src_product_id",
    "mapping_type",
    "rss_product_id",
    "trade_ind_category",
    "grid_info",
]


def read_system_stage(warehouse: Warehouse, system: str) -> DataFrame:
    """Read one system's staged rows, scanning only the partition for its hash bucket."""
    bucket_df = (
        warehouse[STAGE_TABLE].read().filter(col(BUCKET_COLUMN) == _bucket(lit(system)))
    )
    return bucket_df.filter(col("src_system_cd") == system).drop(BUCKET_COLUMN)


def _bucket(system_col: Column) -> Column:
    return pmod(F.hash(system_col), lit(SYSTEM_BUCKETS))


def select_eligible_keys(landing_df: DataFrame, extracts: DataFrame) -> DataFrame:
    """Materialize the key and rule columns of the landing rows that match ``extracts``, adding ``extract_id``."""
    extract_keys = extracts.selectExpr(
        "source_system_code AS src_system_cd", "feed", "extract_id"
    )
    keys = landing_df.select(
        *ROW_POSITION_COLUMNS,
        "feed",
        *STAGE_ORDER,
        *MAPPING_KEY,
        *RULE_COLUMNS,
        "error_cd",
        "src_provider",
    )
    keys = keys.withColumn(
        "src_comment", expr(f"left(src_comment, {len(VOICE_COMMENT_PREFIX)})")
    )
    return materialize(join(keys, extract_keys, ["src_system_cd", "feed"]))


def write_stage(
    inputs: Inputs,
    warehouse: Warehouse,
    extracts: DataFrame,
    landing_df: DataFrame,
    eligible_keys: DataFrame,
) -> DataFrame:
    """Replace the staged rows of the systems in ``extracts`` and return the new rows.

    ``id`` is a 1-based row number per system, ordered by trade and update, then by position in the source files.
    Each mapping step's affected row count is written to ``load_step_rows`` per system, and the totals are reported.
    """
    book_redirects, channel_rules, mapping_rules = build_stage_lookups(
        inputs, eligible_keys
    )
    mapped_df = with_default_codes(
        map_products(redirect_books(eligible_keys, book_redirects), mapping_rules)
    )
    classified_df = with_grid_info(classify_channels(mapped_df, channel_rules)).select(
        *ROW_POSITION_COLUMNS,
        "extract_id",
        "src_system_cd",
        *STAGE_ORDER,
        *DERIVED_COLUMNS,
        *named(**STEP_PREDICATES),
    )
    numbered_df = with_row_numbers(
        classified_df, ["src_system_cd"], [*STAGE_ORDER, *ROW_POSITION_COLUMNS], "id"
    )
    systems = extracts.selectExpr("source_system_code AS src_system_cd")

    def write_stage_rows() -> DataFrame:
        derived_df = numbered_df.select(
            *ROW_POSITION_COLUMNS, "id", "extract_id", *DERIVED_COLUMNS
        )
        enriched_df = join(
            landing_df.drop(*DERIVED_COLUMNS),
            derived_df,
            list(ROW_POSITION_COLUMNS),
            hot_keys=False,
        )
        staged_df = with_overrides(with_default_codes(enriched_df)).selectExpr(
            "id", "extract_id", *STAGE_COLUMNS
        )
        staged_df = staged_df.withColumn(BUCKET_COLUMN, _bucket(col("src_system_cd")))
        return warehouse[STAGE_TABLE].upsert(
            staged_df, systems.columns, replaced=systems
        )

    def write_step_counts() -> None:
        counts = numbered_df.groupBy("src_system_cd").agg(
            *named(**{step: f"count_if({step})" for step in STEP_PREDICATES})
        )
        written_counts = warehouse[STEP_ROWS_TABLE].upsert(
            counts, systems.columns, replaced=systems
        )
        totals = written_counts.agg(
            *named(**{step: f"coalesce(sum({step}), 0)" for step in STEP_PREDICATES})
        )
        warehouse.report("trade_load/step_rows", totals.first().asDict())

    return run_concurrently(inputs.spark, write_stage_rows, write_step_counts)[0]
