"""Correct the product mappings of staged trades with late-arriving new-issue notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tradeloom.catalog import job
from tradeloom.codes import IS_PRIMARY
from tradeloom.functions import epoch_micros
from tradeloom.operators.joins import semi_join, union_all
from tradeloom.operators.running import RunningAggregate, with_running_aggregates
from tradeloom.plans.trades.mapping import (
    TRADE_KEY,
    ProductRules,
    map_products,
    build_note_candidates,
    build_product_rules,
    get_shared_notes,
)
from tradeloom.plans.trades.normalise import load_normalised_trades
from tradeloom.sources import Inputs, Warehouse, materialize

MAPPED_TABLE = "mapped_stage"
CHANGES_TABLE = "mapping_changes"

VERSION_COLUMNS = ["rss_trade_sk", "src_last_update_dt", "extract_dt"]
MAPPING_OUTPUT_COLUMNS = ["src_product_id", "mapping_type", "rss_product_id"]
# Columns read by the mapping rules. ``landed_product_id`` is the original book ID, the fallback for rows without a note.
MAPPING_INPUT_COLUMNS = [*TRADE_KEY, "src_book_id", "src_trade_dt", "landed_product_id"]


def map_as_of_extraction(inputs: Inputs, rules: ProductRules) -> DataFrame:
    """Map the primary system's valid trades using only the notes available as of each row's extract time.

    Notes and extract times are unioned into one sequence per trade to avoid joining each row to all its trade's notes.
    """
    trades = load_normalised_trades(inputs).withColumn(
        "landed_product_id", col("src_product_id")
    )
    trades = materialize(
        trades.select(*VERSION_COLUMNS, *MAPPING_INPUT_COLUMNS, "src_product_id")
    )
    candidates = build_note_candidates(
        get_shared_notes(inputs["trade_exception"]),
        inputs["product_xref"].filter(IS_PRIMARY),
    )
    as_of_key = [*TRADE_KEY, "extract_dt"]
    note_events = candidates.selectExpr(
        *TRADE_KEY, "src_last_update_dt AS extract_dt", "offer"
    )
    events = materialize(
        union_all([note_events, trades.select(*as_of_key).dropna().distinct()])
    )
    notes_as_of = (
        with_running_aggregates(
            events,
            TRADE_KEY,
            epoch_micros("extract_dt"),
            {"best": RunningAggregate(F.min, "offer", "up_to")},
        )
        .filter("offer IS NULL AND NOT best.unmapped")
        .selectExpr(*as_of_key, "best.product AS noted", "best.note")
    )
    return map_products(trades, rules._replace(by_trade=notes_as_of), as_of_key).select(
        *VERSION_COLUMNS, *MAPPING_INPUT_COLUMNS, *MAPPING_OUTPUT_COLUMNS
    )


def remap_stage(warehouse: Warehouse, rules: ProductRules) -> DataFrame:
    """Remap the ``mapped_stage`` table, upsert the trades whose mapping changed, and return the changed rows.

    Changes are recorded first, keyed by the stage version they apply to, so a failure between the two writes
    neither loses nor duplicates them.
    """
    stage = warehouse[MAPPED_TABLE]
    previous = stage.read().withColumnsRenamed(
        {column: f"old_{column}" for column in MAPPING_OUTPUT_COLUMNS}
    )
    remapped = map_products(
        previous.withColumn("src_product_id", col("landed_product_id")), rules
    )
    remapped = materialize(remapped.select(*previous.columns, *MAPPING_OUTPUT_COLUMNS))
    changed = remapped.filter(
        " OR ".join(
            f"NOT ({column} <=> old_{column})" for column in MAPPING_OUTPUT_COLUMNS
        )
    )
    change_log = changed.drop(*MAPPING_INPUT_COLUMNS).withColumn(
        "stage_version", lit(stage.version())
    )
    recorded = warehouse[CHANGES_TABLE].upsert(change_log, ["stage_version"])
    stage.upsert(
        semi_join(remapped, changed, TRADE_KEY).select(
            *VERSION_COLUMNS, *MAPPING_INPUT_COLUMNS, *MAPPING_OUTPUT_COLUMNS
        ),
        TRADE_KEY,
    )
    return recorded.drop("stage_version")


@job
def trade_stage_remap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage trades with their mappings as of extraction, remap them using all notes, and list old and new mappings.

    Afterwards ``mapped_stage`` is consistent with ``trade_product_map``, and ``mapping_changes`` holds the change log.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    rules = build_product_rules(inputs, prepare=materialize)
    warehouse[MAPPED_TABLE].replace(map_as_of_extraction(inputs, rules))
    return remap_stage(warehouse, rules)
