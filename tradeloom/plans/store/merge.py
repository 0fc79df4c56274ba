"""Merge landed trade versions into the store (SCD Type 2) and classify the changes before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag

from tradeloom.catalog import job
from tradeloom.codes import IS_VALID
from tradeloom.functions import epoch_micros, first_match, named
from tradeloom.operators import running
from tradeloom.operators.groups import apply_by_group_size, max_row_per_key
from tradeloom.operators.joins import lookup, union_all
from tradeloom.operators.running import RunningAggregate, with_running_aggregates
from tradeloom.plans.landing.feeds import VERSION_KEY
from tradeloom.plans.store.purge import (
    IS_PRIMARY_VERSION,
    STORE_TABLE,
    STORE_TRADE_KEY,
    read_current_store,
    get_superseding_rows,
)
from tradeloom.sources import Inputs, Warehouse
from tradeloom.sources.warehouse import MERGE_SHARE

# Deduplication order: when a version has several landed rows, the maximum by these columns is stored.
CORRECTION_ORDER = ["extract_dt", "src_trade_qty", "src_trade_dt", "src_book_id"]


def merge_versions(
    store: DataFrame, landed: DataFrame, value_columns: Sequence[str] = CORRECTION_ORDER
) -> DataFrame:
    """Replace superseded stored versions with landed ones, deduplicated to the maximum row by ``value_columns``.

    For each trade that receives a version, end times and current flags are recomputed from the start times.
    Rows of other trades and rows with a null start pass through unchanged. Stored and landed versions are
    unioned into one sequence per trade, so the purge and the recomputation share a shuffle and need no join.
    """
    incoming = get_superseding_rows(landed).selectExpr(
        *STORE_TRADE_KEY, "start_dt", "start_dt AS landed_dt", *value_columns
    )
    versions = apply_by_group_size(
        union_all([store.filter(IS_PRIMARY_VERSION), incoming]),
        ["rss_trade_id"],
        running.MAX_WINDOW_ROWS,
        ordinary=lambda small_groups: _sequence_with_single_sort(
            small_groups, value_columns
        ),
        crowded=lambda skewed_groups: _sequence_by_ranges(skewed_groups, value_columns),
    )
    # A retained stored row precedes every landed row, so the next start time also exists after the purge.
    end_dt_expr = "CASE WHEN landed_dt IS NOT NULL THEN next_landed_dt WHEN has_newer THEN next_start_dt ELSE end_dt END"
    is_current_expr = "CASE WHEN has_newer THEN 'N' WHEN landed_dt IS NOT NULL THEN 'Y' ELSE is_current_ind END"
    merged = (
        versions.filter(
            "landed_dt IS NOT NULL OR cutoff_dt IS NULL OR start_dt < cutoff_dt"
        )
        .withColumn("has_newer", expr("next_landed_dt IS NOT NULL"))
        .withColumns(
            {"end_dt": expr(end_dt_expr), "is_current_ind": expr(is_current_expr)}
        )
    )
    return store.filter(f"({IS_PRIMARY_VERSION}) IS NOT TRUE").unionByName(
        merged.select(*store.columns)
    )


def _sequence_with_single_sort(
    versions: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Keep stored rows and the maximum landed row per start time, adding the trade's cutoff and next start times."""
    trade_window = Window.partitionBy("rss_trade_id")
    dedup_window = trade_window.orderBy(
        *map(desc, ["position", "landed_dt", *value_columns])
    )
    latest_first = trade_window.orderBy(desc("position"))
    later_window = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "cutoff_dt": F.min("landed_dt").over(full_window),
        "next_landed_dt": F.min("landed_dt").over(later_window),
        "next_start_dt": F.min("start_dt").over(later_window),
    }
    return (
        versions.withColumn("position", epoch_micros("start_dt"))
        .withColumn("repeated", col("landed_dt") == lag("landed_dt").over(dedup_window))
        .filter("repeated IS NOT TRUE")
        .select(*versions.columns, *named(**aggregates))
    )


def _sequence_by_ranges(versions: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Deduplicate and sequence skewed trades too large for one task. Rows before the cutoff get a null ``cutoff_dt``."""
    incoming = max_row_per_key(
        versions.filter("landed_dt IS NOT NULL"),
        [*STORE_TRADE_KEY, "start_dt", "landed_dt"],
        value_columns,
    )
    aggregates = {
        "cutoff_dt": RunningAggregate(F.min, "landed_dt", "up_to"),
        "next_landed_dt": RunningAggregate(F.min, "landed_dt", "after"),
        "next_start_dt": RunningAggregate(F.min, "start_dt", "after"),
    }
    deduplicated = union_all([versions.filter("landed_dt IS NULL"), incoming])
    return with_running_aggregates(
        deduplicated, ["rss_trade_id"], epoch_micros("start_dt"), aggregates, versions
    )


def merge_into_store(inputs: Inputs, warehouse: Warehouse, landed: DataFrame) -> None:
    """Merge landed rows into the ``trade_store`` table in one commit, initialising it from the input if needed.

    A delivery close to the store's size causes a full rewrite anyway, so it skips filtering to the affected trades.
    """
    table = warehouse[STORE_TABLE]
    affected_keys = get_superseding_rows(landed).select(*STORE_TRADE_KEY)
    if table.exists() and affected_keys.count() > MERGE_SHARE * table.written_rows():
        table.replace(merge_versions(table.read(), landed))
    else:
        table.revise(
            affected_keys,
            lambda store: merge_versions(store, landed),
            initial=inputs[STORE_TABLE],
        )


def classify_changes(landed: DataFrame, store: DataFrame) -> DataFrame:
    """Classify each distinct valid landed version against the stored history of its trade."""
    stored_keys = store.selectExpr(
        "src_system_cd",
        "rss_trade_id AS rss_trade_sk",
        "start_dt AS src_last_update_dt",
    )
    latest_stored = stored_keys.groupBy("src_system_cd", "rss_trade_sk").agg(
        *named(stored_latest_dt="max(src_last_update_dt)")
    )
    all_keys = union_all(
        [
            landed.filter(IS_VALID).selectExpr(*VERSION_KEY, "true AS landed"),
            stored_keys.selectExpr("*", "true AS stored"),
        ]
    )
    versions = (
        all_keys.dropna(subset=VERSION_KEY)
        .groupBy(*VERSION_KEY)
        .agg(*named(landed="any(landed)", stored="any(stored)"))
        .filter("landed")
    )
    change_type = first_match(
        {
            "new": "stored_latest_dt IS NULL",
            "replay": "stored",
            "newer": "stored_latest_dt < src_last_update_dt",
        },
        otherwise="backdated",
    )
    return lookup(versions, latest_stored, ["src_system_cd", "rss_trade_sk"]).select(
        *VERSION_KEY, "stored_latest_dt", change_type.alias("change_type")
    )


@job
def trade_store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge landed versions into the store: purge superseded rows, insert, and update end times and current flags.

    Returns the updated ``trade_store`` table. The merge is atomic for readers and idempotent when
    rerun with the same rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    merge_into_store(inputs, warehouse, inputs["landing_lake"])
    return warehouse[STORE_TABLE].read()


@job
def landing_change_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify landed versions as new, newer, replayed or backdated relative to the store, before loading them."""
    inputs = Inputs(spark, data_dir)
    return classify_changes(
        inputs["landing_lake"],
        read_current_store(inputs, Warehouse(spark, warehouse_dir)),
    )
