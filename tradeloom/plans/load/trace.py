"""Counts the rows affected by each load rule."""

import time

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.functions import named
from tradeloom.plans.trades.channels import (
    ELECTRONIC,
    get_channel_rules,
    classify_channels,
)
from tradeloom.plans.trades.mapping import load_mapped_trades
from tradeloom.plans.trades.normalise import HAS_VOICE_COMMENT
from tradeloom.sources import Inputs, Warehouse

# A procedure that applies the rules as sequential updates rewrites a row when a later rule overrides an
# earlier one, so that row is counted under both steps.
STEP_PREDICATES = {
    "good": "true",
    "book_remap": "redirected",
    "voice_comment": HAS_VOICE_COMMENT,
    "map_book": "mapping_rule = 'structured'",
    "map_note": "mapping_rule = 'noted'",
    "map_plain": "mapping_type IS NULL AND plain IS NOT NULL",
    "map_dated": "mapping_rule = 'dated'",
    "channel_voice": "meets_voice",
    "channel_electronic": f"trade_ind_category = '{ELECTRONIC}'",
}


def count_rows_per_step(trades: DataFrame) -> DataFrame:
    """Count the rows affected by each step in a single pass over mapped and classified trades."""
    counts = trades.agg(
        *named(
            **{
                step: f"count_if({predicate})"
                for step, predicate in STEP_PREDICATES.items()
            }
        )
    )
    return counts.unpivot([], list(STEP_PREDICATES), "step_nm", "row_count")


@job
def load_step_row_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each load rule's affected row count, to reconcile a migrated run against the legacy trace.

    All rules run in a single pass, so the report includes only one elapsed time.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    start_time = time.monotonic()
    trades = classify_channels(
        load_mapped_trades(inputs), get_channel_rules(inputs["ref_data"])
    )
    counts = warehouse["load_step_row_counts"].replace(count_rows_per_step(trades))
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    warehouse.report(
        "load_step_row_counts",
        {"elapsed_ms": elapsed_ms, "rows": dict(counts.collect())},
    )
    return counts
