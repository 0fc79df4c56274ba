"""Range-partitions an ordered corpus into shards, minimizing the size of the largest shard.

Rows with the same position form an atomic group, and a shard is a contiguous range of groups. The smallest
feasible capacity is found by binary search, using a greedy pass as the feasibility check.

There are too many groups to collect, so the search runs on a histogram of positions. It assumes a multi-group
bucket can be split anywhere, which gives a lower bound on the capacity. Buckets containing a split point are
then refined until every split falls between two groups, at which point the capacity is optimal.
Histogram size scales with the shard count rather than the corpus size. This suits up to about a thousand
shards, each of which may be written as any number of files.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tradeloom.llm.columns import text_or_empty
from tradeloom.operators.running import with_row_numbers
from tradeloom.sources.scratch import materialize

# Storage overhead per document in bytes, excluding its text.
ROW_OVERHEAD = 16
# Each bucket is refined into at most 2 ** CELL_BITS sub-buckets.
CELL_BITS = 8
# Approximate number of buckets added per pass on each side of a split, so it can move without another pass.
CELLS_BESIDE_CUT = 512


class _PrefixBucket(NamedTuple):
    """A histogram bucket of rows whose positions share a bit prefix. Holds a single group if ``first == last``."""

    first: int
    last: int
    size: int
    rows: int


def estimate_row_size(text: str | Column) -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus ``ROW_OVERHEAD``."""
    return octet_length(text_or_empty(text)).cast("bigint") + ROW_OVERHEAD


def content_position(text: str | Column) -> Column:
    """Hash the text into a deterministic shuffle position that co-locates duplicates. Null is treated as empty."""
    return xxhash64(text_or_empty(text))


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, position: Column, tie_break: Column
) -> DataFrame:
    """Add or replace ``shard`` (0 to ``num_shards - 1``) and ``slot``, a consecutive row index within the shard.

    Rows are ordered by the bigint ``position``, then by ``tie_break``. Null positions default to 0, and sizes that
    are null or below 1 are set to 1. Duplicate rows get separate slots. A group that exceeds the capacity gets its
    own shard, keeping the others balanced. Shards are empty only if there are too few groups.
    """
    if num_shards < 1:
        raise ValueError(f"At least one shard is needed, not {num_shards}")
    sized_df = materialize(
        df.select(
            struct(df.drop("shard", "slot")["*"]).alias("row"),
            greatest(size.cast("bigint"), lit(1)).alias("size"),
            coalesce(position.cast("bigint"), lit(0)).alias("position"),
            tie_break.alias("tie_break"),
        )
    )
    sharded_df = sized_df.withColumn(
        "shard",
        expr(_build_shard_expr(compute_shard_boundaries(sized_df, num_shards), 0)),
    )
    numbered_df = with_row_numbers(
        sharded_df, ["shard"], ["position", "tie_break"], "number"
    )
    return numbered_df.selectExpr("row.*", "shard", "number - 1 AS slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=N`` partition. Reading its files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_boundaries(sized_df: DataFrame, num_shards: int) -> list[int]:
    """Return the starting ``position`` of every shard after the first. Rows must have a positive ``size``."""
    buckets = _aggregate_buckets(sized_df, f"shiftright(position, {64 - CELL_BITS})")
    while buckets:
        offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        splits = _find_optimal_splits(buckets, offsets, num_shards)
        split_indices = [bisect_right(offsets, split) - 1 for split in splits]
        if all(offsets[i] == split for i, split in zip(split_indices, splits)):
            start_indices = _split_largest_shards(split_indices, offsets, num_shards)
            coarse_buckets = {
                bucket for bucket in buckets if bucket.first != bucket.last
            }
            if len(start_indices) == num_shards - 1 or not coarse_buckets:
                return [buckets[i].first for i in start_indices]
        else:
            coarse_buckets = {
                bucket
                for i in split_indices
                for bucket in _find_coarse_buckets_near(buckets, i)
            }
        buckets = sorted(
            [
                *(bucket for bucket in buckets if bucket not in coarse_buckets),
                *_refine_buckets(sized_df, coarse_buckets),
            ]
        )
    return []


def _find_optimal_splits(
    buckets: Sequence[_PrefixBucket], offsets: Sequence[int], num_shards: int
) -> list[int]:
    """Return the greedy split points, as cumulative sizes, for the smallest feasible shard capacity."""
    total_size = offsets[-1]

    def compute_shard_ends(capacity: int) -> list[int]:
        ends = [0]
        while len(ends) <= num_shards and ends[-1] < total_size:
            end = min(ends[-1] + capacity, total_size)
            bucket_idx = bisect_right(offsets, end) - 1
            if (
                end < total_size
                and buckets[bucket_idx].first == buckets[bucket_idx].last
            ):
                end = (
                    offsets[bucket_idx]
                    if offsets[bucket_idx] > ends[-1]
                    else offsets[bucket_idx + 1]
                )
            ends.append(end)
        return ends

    min_capacity = bisect_left(
        range(total_size + 1),
        True,
        lo=1,
        key=lambda capacity: compute_shard_ends(capacity)[-1] == total_size,
    )
    return compute_shard_ends(min_capacity)[1:-1]


def _split_largest_shards(
    split_indices: Sequence[int], offsets: Sequence[int], num_shards: int
) -> list[int]:
    """Repeatedly halve the largest splittable shard, since the greedy pass may use fewer than ``num_shards``."""
    boundaries = [0, *split_indices, len(offsets) - 1]
    while len(boundaries) <= num_shards:
        splittable = [
            (offsets[end] - offsets[start], start, end)
            for start, end in pairwise(boundaries)
            if end > start + 1
        ]
        if not splittable:
            break
        size, start, end = max(splittable)
        boundaries = sorted(
            [
                *boundaries,
                bisect_left(offsets, offsets[start] + size // 2, start + 1, end - 1),
            ]
        )
    return boundaries[1:-1]


def _find_coarse_buckets_near(
    buckets: Sequence[_PrefixBucket], bucket_idx: int
) -> list[_PrefixBucket]:
    coarse_buckets = []
    for indices in (range(bucket_idx, len(buckets)), range(bucket_idx, -1, -1)):
        budget = CELLS_BESIDE_CUT
        for bucket in map(buckets.__getitem__, indices):
            if budget <= 0:
                break
            if bucket.first == bucket.last:
                budget -= 1
            else:
                coarse_buckets.append(bucket)
                budget -= min(bucket.rows, 2**CELL_BITS)
    return coarse_buckets


def _refine_buckets(
    sized_df: DataFrame, coarse_buckets: set[_PrefixBucket]
) -> list[_PrefixBucket]:
    """Subdivide each of ``coarse_buckets`` on the first block of ``CELL_BITS`` bits in which its positions differ."""
    prefixes_by_shift = defaultdict(list)
    for bucket in coarse_buckets:
        shift = -(-(bucket.first ^ bucket.last).bit_length() // CELL_BITS) * CELL_BITS
        prefixes_by_shift[shift].append(f"{bucket.first >> shift}L")
    when_clauses = " ".join(
        f"WHEN shiftright(position, {shift}) IN ({', '.join(prefixes)}) "
        f"THEN shiftleft(shiftright(position, {shift - CELL_BITS}), {shift - CELL_BITS})"
        for shift, prefixes in prefixes_by_shift.items()
    )
    return _aggregate_buckets(sized_df, f"CASE {when_clauses} END")


def _aggregate_buckets(sized_df: DataFrame, bucket_expr: str) -> list[_PrefixBucket]:
    bucketed_df = sized_df.withColumn("cell", expr(bucket_expr)).filter(
        "cell IS NOT NULL"
    )
    bucket_stats = bucketed_df.groupBy("cell").agg(
        F.min("position"), F.max("position"), F.sum("size"), count("*")
    )
    return sorted(_PrefixBucket(*row[1:]) for row in bucket_stats.collect())


def _build_shard_expr(boundaries: Sequence[int], first_shard: int) -> str:
    """Build a SQL expression that maps ``position`` to a shard using a balanced tree of comparisons."""
    if not boundaries:
        return str(first_shard)
    mid = len(boundaries) // 2
    left_expr = _build_shard_expr(boundaries[:mid], first_shard)
    right_expr = _build_shard_expr(boundaries[mid + 1 :], first_shard + mid + 1)
    return f"if(position < {boundaries[mid]}L, {left_expr}, {right_expr})"
