"""Admission checks: whether each source system's latest extract can be loaded, and from which feed."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.catalog import job
from tradeloom.codes import FEED_TABLES, IS_VALID, IS_READY, PROVIDER_FEEDS
from tradeloom.functions import first_match, named, translate_code
from tradeloom.operators.joins import join_aggregates
from tradeloom.plans.control.checks import Check, with_verdict
from tradeloom.plans.landing.feeds import read_landed_rows
from tradeloom.sources import Inputs

# Control table checks in priority order. Operational alerts match on these codes and messages.
ADMISSION_CHECKS = (
    Check("idle", "ready_count = 0", 0),
    Check(
        "latest_not_ready",
        "NOT latest_ready",
        -10,
        "Execution rejected. Last record in ETL_CONTROL_TABLE table for SOURCE_SYSTEM_CODE = '%s' "
        "must be with STATUS = 'Y'.",
    ),
    Check(
        "several_ready",
        "ready_count <> 1",
        -20,
        "Execution rejected. Only one record must exists in ETL_CONTROL_TABLE table with STATUS = 'Y' "
        "for SOURCE_SYSTEM_CODE = '%s'.",
    ),
)
LANDING_CHECK = Check(
    "nothing_landed",
    "row_count = 0",
    -20,
    "The provider has landed no rows of system '%s'.",
)


def get_latest_extracts(control: DataFrame) -> DataFrame:
    """Return the latest extract and extract counts for each source system. Supports streaming input."""
    return (
        control.filter("source_system_code IS NOT NULL")
        .groupBy("source_system_code")
        .agg(
            *named(
                extract_id="max(extract_id)",
                extract_count="count(*)",
                ready_count=f"count_if({IS_READY})",
                latest_ready=f"max_by(({IS_READY}) IS TRUE, extract_id)",
                src_provider="max_by(src_provider, extract_id)",
                flow_id="max_by(flow_id, extract_id)",
            )
        )
    )


def admit(control: DataFrame) -> DataFrame:
    """Return each system's latest extract with its admission verdict. Supports streaming input."""
    return with_verdict(get_latest_extracts(control), ADMISSION_CHECKS)


def source_system_filter(system: str) -> Column:
    """Return a predicate that matches the rows of one source system."""
    return col("source_system_code") == system


def with_landed_counts(
    extracts: DataFrame, inputs: Inputs, feeds: Iterable[str] = FEED_TABLES
) -> DataFrame:
    """Add the ``feed`` of each extract's provider, and the system's ``row_count`` and ``good_count`` in that feed."""
    counts = (
        read_landed_rows(
            inputs, "src_system_cd AS source_system_code", "error_cd", feeds=feeds
        )
        .groupBy("source_system_code", "feed")
        .agg(*named(row_count="count(*)", good_count=f"count_if({IS_VALID})"))
    )
    with_feed = extracts.withColumn(
        "feed", translate_code("src_provider", PROVIDER_FEEDS)
    )
    return join_aggregates(with_feed, counts, ["source_system_code", "feed"]).fillna(
        0, ["row_count", "good_count"]
    )


@job
def batch_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source system's latest extract can be loaded.

    The extract is admitted if it is the system's only ready extract. A system with no ready extract is idle,
    which is not an error.
    """
    verdicts = admit(Inputs(spark, data_dir)["etl_control"])
    return verdicts.select(
        "source_system_code",
        "extract_id",
        "ready_count",
        "verdict",
        "error_code",
        "message",
    )


@job
def landing_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each system's landing table from its latest provider, and check that it has rows for the system."""
    inputs = Inputs(spark, data_dir)
    return with_landed_counts(
        get_latest_extracts(inputs["etl_control"]), inputs
    ).select(
        "source_system_code",
        "src_provider",
        translate_code("feed", FEED_TABLES).alias("landing_table"),
        "row_count",
        "good_count",
        first_match(
            {"unknown_provider": "feed IS NULL", "empty": "row_count = 0"},
            otherwise="ok",
        ).alias("verdict"),
    )
