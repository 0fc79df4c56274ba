"""Runs streaming queries with checkpoints stored alongside their output tables, so that they resume on restart."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.sources import Warehouse, scratch_scope
from tradeloom.sources.files import Folder
from tradeloom.sources.schemas import create_empty_df

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops. With ``poll_seconds`` it polls for new files
    until it is stopped. ``files_per_batch`` limits micro-batches by file count instead of by bytes.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def append_stream(
    df: DataFrame, warehouse: Warehouse, name: str, trigger: Pace
) -> DataFrame:
    """Append the stream to a Parquet sink with exactly-once semantics, and return all rows in the sink."""
    path = (warehouse.folder / name).path
    _run(
        df.writeStream.format("parquet").option("path", path), warehouse, name, trigger
    )
    return warehouse.spark.read.schema(df.schema).parquet(path)


def upsert_stream(
    df: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str], trigger: Pace
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return its rows. Each micro-batch writes only changed keys."""
    table = warehouse[name]
    apply_batches(
        df, warehouse, name, lambda batch_df: table.upsert(batch_df, keys), trigger
    )
    return table.read(default=create_empty_df(warehouse.spark, dict(df.dtypes)))


def apply_batches(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame], object],
    trigger: Pace,
) -> None:
    """Call ``handler`` on each micro-batch. It must be idempotent, as a batch may be replayed after a restart."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df)

    _run(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        name,
        trigger,
    )


def get_or_create_state_layout(
    warehouse: Warehouse, name: str, layout_factory: Callable[[], dict]
) -> dict:
    """Return the layout that a stream's state depends on, creating it in the checkpoint folder on the first run."""
    folder = _checkpoint_folder(warehouse, name)
    if not folder.has_file(LAYOUT_FILE):
        folder.create_text(LAYOUT_FILE, json.dumps(layout_factory()))
    return json.loads(folder.read_text(LAYOUT_FILE))


def _checkpoint_folder(warehouse: Warehouse, name: str) -> Folder:
    return warehouse.folder / "checkpoints" / name


def _run(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, trigger: Pace
) -> None:
    writer = writer.option(
        "checkpointLocation", _checkpoint_folder(warehouse, name).path
    )
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
