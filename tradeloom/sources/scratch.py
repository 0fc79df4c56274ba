"""Intermediate tables stored in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tradeloom.operators.joins import fits_broadcast
from tradeloom.sources.files import Folder, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("scratch_tables")


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder on storage that is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on storage that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeloom-"))
        shared_dir = sc.getCheckpointDir()
    return (
        Folder(spark, shared_dir)
        / f"tradeloom-{sc.applicationId}"
        / f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, a Parquet
    table also gives the planner accurate size statistics and allows column pruning downstream.
    """
    folder = new_scratch_folder(rows.sparkSession, "scratch")
    rows.write.parquet(folder.path)
    _scoped_scratch_folders.get([]).append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def sized_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table so that its size is known at planning time. It must be no larger than its sources.

    Spark cannot estimate the output size of joins and aggregations, and would start shuffling the large side
    before measuring it. Lookups with provably small sources are broadcast; all others are materialized.
    """
    return broadcast(rows) if fits_broadcast(rows) else materialize(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch tables that :func:`materialize` wrote within this scope.

    DataFrames that read from them must not be used afterwards. Tables written outside any scope are retained.
    """
    created_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            fs, path = resolve_hadoop_path(folder.spark, folder.path)
            fs.delete(path, True)
