"""Salted stream-stream joins for skewed keys. Adaptive query execution does not handle skew in these joins."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, pmod, sequence

from tradeloom.functions import translate_code
from tradeloom.operators.sketches import find_heavy_hitters
from tradeloom.session import run_concurrently, get_shuffle_partitions

# Minimum salt buckets per key, since any key may become hot after the state layout is fixed.
MIN_PARTS = {"left": 8, "right": 2}

# Salt bucket counts per join side: ``parts`` is the default, and ``hot`` maps each hot key to a higher count.
Salts = dict[str, dict]


def choose_salts(left: DataFrame, right: DataFrame, key: str) -> Salts:
    """Choose salt counts that split hot values of string column ``key`` into buckets of at most average partition size."""

    def choose_side_salts(df: DataFrame, min_buckets: int) -> dict:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        heavy_hitters = find_heavy_hitters(df, [key]).collect()
        buckets = {
            row.key_value: math.ceil(num_partitions * row.estimated_rows / row.all_rows)
            for row in heavy_hitters
        }
        return {
            "parts": min_buckets,
            "hot": {
                value: count for value, count in buckets.items() if count > min_buckets
            },
        }

    tasks = (
        partial(choose_side_salts, df, min_buckets)
        for df, min_buckets in zip((left, right), MIN_PARTS.values())
    )
    return dict(zip(MIN_PARTS, run_concurrently(left.sparkSession, *tasks)))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salts: Salts
) -> DataFrame:
    """Inner join two file streams on ``keys``, salting the first key to reduce skew.

    Each row is assigned to one of its key's salt buckets, and the other side's rows are replicated to all of them.
    The salt is a hash of the file name and row index, so it also spreads exact duplicates and is stable across retries.
    """

    def add_salt_columns(df: DataFrame, own_side: str) -> DataFrame:
        df = df.dropna(subset=keys)
        position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
        for side, salt_config in salts.items():
            num_buckets = lit(salt_config["parts"])
            if salt_config["hot"]:
                num_buckets = coalesce(
                    translate_code(keys[0], salt_config["hot"]), num_buckets
                )
            all_salts = explode(sequence(lit(0), num_buckets - 1))
            df = df.withColumn(
                f"_{side}_salt",
                pmod(position_hash, num_buckets) if side == own_side else all_salts,
            )
        return df

    salt_cols = [f"_{side}_salt" for side in salts]
    return (
        add_salt_columns(left, "left")
        .join(add_salt_columns(right, "right"), [*keys, *salt_cols])
        .drop(*salt_cols)
    )
