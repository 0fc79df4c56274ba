"""Delete stored versions that a landed row replaces or predates.

A version is deleted if any landed update of its trade is at or before its start time. Only the earliest
update matters, so landed rows are aggregated to one cutoff per trade before the join with the store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tradeloom.catalog import job
from tradeloom.codes import IS_PRIMARY
from tradeloom.functions import epoch_micros, named
from tradeloom.operators.joins import join, union_all
from tradeloom.operators.running import RunningAggregate, with_running_aggregates
from tradeloom.plans.trades.normalise import filter_primary_trades
from tradeloom.sources import Inputs, Warehouse
from tradeloom.sources.schemas import TABLE_SCHEMAS, create_empty_df

# Rows from this provider never supersede stored versions.
PASSIVE_PROVIDER = "POTS"

STORE_TABLE = "trade_store"
STORE_TRADE_KEY = ["src_system_cd", "rss_trade_id"]
# Only stored rows matching this predicate can be superseded or have their end time and current flag updated.
IS_PRIMARY_VERSION = (
    f"{IS_PRIMARY} AND rss_trade_id IS NOT NULL AND start_dt IS NOT NULL"
)


def get_superseding_rows(landed: DataFrame) -> DataFrame:
    """Return landed rows that can supersede stored versions, with key and timestamp renamed to the store schema."""
    return (
        filter_primary_trades(landed)
        .filter(f"src_provider IS DISTINCT FROM '{PASSIVE_PROVIDER}'")
        .withColumnsRenamed(
            {"rss_trade_sk": "rss_trade_id", "src_last_update_dt": "start_dt"}
        )
        .filter("rss_trade_id IS NOT NULL AND start_dt IS NOT NULL")
    )


def read_current_store(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Read ``trade_store`` from the warehouse, falling back to the input if the table does not exist yet."""
    return (
        warehouse[STORE_TABLE].read()
        if warehouse[STORE_TABLE].exists()
        else inputs[STORE_TABLE]
    )


def compute_cutoffs(landed: DataFrame) -> DataFrame:
    """Return each trade's cutoff, the ``start_dt`` at or after which its stored versions are superseded."""
    return (
        get_superseding_rows(landed)
        .groupBy(*STORE_TRADE_KEY)
        .agg(*named(start_dt="min(start_dt)"))
    )


def drop_superseded(store: DataFrame, landed: DataFrame) -> DataFrame:
    """Drop stored rows that the landed rows supersede. Rows that can never be superseded bypass the join."""
    cutoffs = compute_cutoffs(landed).withColumnRenamed("start_dt", "cutoff_dt")
    retained = join(
        store.filter(IS_PRIMARY_VERSION),
        cutoffs,
        STORE_TRADE_KEY,
        "left_anti",
        where="start_dt >= cutoff_dt",
    )
    return store.filter(f"({IS_PRIMARY_VERSION}) IS NOT TRUE").unionByName(retained)


def purge_store(inputs: Inputs, warehouse: Warehouse, landed: DataFrame) -> None:
    """Purge the ``trade_store`` table. The first purge copies the input; later purges only write their cutoffs."""
    store = warehouse[STORE_TABLE]
    if store.exists():
        store.upsert(
            create_empty_df(inputs.spark, TABLE_SCHEMAS[STORE_TABLE]),
            STORE_TRADE_KEY,
            compute_cutoffs(landed),
            since="start_dt",
        )
    else:
        store.replace(drop_superseded(inputs[STORE_TABLE], landed))


def purge_and_count(inputs: Inputs, warehouse: Warehouse, landed: DataFrame) -> None:
    """Purge the ``trade_store`` table and report the deleted row count, which requires a scan of its keys."""
    before_purge = read_current_store(inputs, warehouse)
    purge_store(inputs, warehouse, landed)
    warehouse.report(
        "store_purge",
        {"deleted_rows": before_purge.count() - warehouse[STORE_TABLE].read().count()},
    )


def explain_superseded_rows(store: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the stored rows a purge would delete, with the ``reason`` and a summary of the superseding rows.

    Stored and landed rows are unioned into one sequence per trade, with a running count of the landed rows.
    A join would instead produce a Cartesian product of each trade's stored and landed versions.
    """
    stored = store.filter(IS_PRIMARY_VERSION)
    superseding = get_superseding_rows(landed).selectExpr(
        *STORE_TRADE_KEY, "start_dt", "start_dt AS cause_dt"
    )
    aggregates = {
        "cause_rows": RunningAggregate(F.sum, "if(cause_dt IS NULL, 0L, 1L)", "up_to"),
        "first_cause_dt": RunningAggregate(F.min, "cause_dt", "up_to"),
        "last_cause_dt": RunningAggregate(F.max, "cause_dt", "up_to"),
    }
    return (
        with_running_aggregates(
            union_all([stored, superseding]),
            ["rss_trade_id"],
            epoch_micros("start_dt"),
            aggregates,
        )
        .filter("cause_dt IS NULL AND cause_rows > 0")
        .selectExpr(
            *store.columns,
            "if(last_cause_dt = start_dt, 'same_start', 'later_start') AS reason",
            "cause_rows",
            "first_cause_dt",
        )
    )


@job
def superseded_trades_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the stored versions of the primary system's trades that a landed row replaces or predates.

    Returns the updated ``trade_store`` table. The job is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    purge_and_count(inputs, warehouse, inputs["landing_lake"])
    return warehouse[STORE_TABLE].read()


@job
def superseded_trades_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preview the rows a purge of the current store would delete, distinguishing replays from backdated updates.

    The full rows are archived in ``trade_store_archive``, keyed by the store version they were read from.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    superseded = explain_superseded_rows(
        read_current_store(inputs, warehouse), inputs["landing_lake"]
    )
    versioned = superseded.withColumn(
        "store_version", lit(warehouse[STORE_TABLE].version())
    )
    archived = warehouse["trade_store_archive"].upsert(versioned, ["store_version"])
    return archived.select(
        "rss_trade_id",
        "start_dt",
        "end_dt",
        "src_trade_dt",
        "is_current_ind",
        "reason",
        "cause_rows",
        "first_cause_dt",
    )
