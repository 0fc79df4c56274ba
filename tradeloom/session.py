"""Helpers to create a Spark session and share it between jobs. Every job also accepts a caller-provided session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

# Rows with the same hot key are similar and compress well, so partition size understates their processing cost.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# Performance defaults. They do not affect results and never override values already set on the session.
TUNING_SETTINGS = {
    # Use a shuffled hash join when every lookup partition is small at runtime, to avoid sorting the trades.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **SKEW_SETTINGS,
    # A task writing to only a few output partitions keeps a writer open for each instead of sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen can produce for wide landing rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the number of keys, so store it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Static settings that can only be set at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression dominates planning time for wide rows.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates several times the 100 classes that the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``TUNING_SETTINGS``. Omit ``master`` under ``spark-submit``, which sets its own."""
    conf = SparkConf().setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master).setAppName("tradeloom")
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    _apply_tuning(spark)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``TUNING_SETTINGS`` to a caller's session.

    Only ``SKEW_SETTINGS`` remain on exit, because returned DataFrames are lazy and still need skew handling.
    """
    applied_keys = _apply_tuning(spark)
    try:
        yield
    finally:
        for key in applied_keys - SKEW_SETTINGS.keys():
            spark.conf.unset(key)


def _apply_tuning(spark: SparkSession) -> set[str]:
    missing_keys = {key for key in TUNING_SETTINGS if spark.conf.get(key, None) is None}
    for key in missing_keys:
        spark.conf.set(key, TUNING_SETTINGS[key])
    return missing_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions as concurrent Spark jobs, and return their results in order.

    Waits for every action to finish. If any fail, raises the first error in argument order.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
