import random
from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import documents
from tradeloom.llm.sharding import (
    assign_shards,
    content_position,
    compute_shard_boundaries,
    estimate_row_size,
    write_shards,
)


def brute_force_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous splits."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def compute_min_capacity(end: int, num_parts: int) -> int:
        if num_parts == 1:
            return prefix_sums[end]
        return min(
            max(
                compute_min_capacity(split, num_parts - 1),
                prefix_sums[end] - prefix_sums[split],
            )
            for split in range(end + 1)
        )

    return compute_min_capacity(len(sizes), num_shards)


def shard_by_content(docs_df, num_shards: int):
    return assign_shards(
        docs_df,
        num_shards,
        estimate_row_size("text"),
        content_position("text"),
        col("doc_id"),
    )


@pytest.mark.parametrize(
    ("span", "hot_rows"), [(2**63, 0), (2**63, 200), (150, 0), (2**20, 200)]
)
def test_minimizes_largest_shard_across_position_distributions(
    spark, monkeypatch, span, hot_rows
):
    monkeypatch.setattr("tradeloom.llm.sharding.CELL_BITS", 2)
    monkeypatch.setattr("tradeloom.llm.sharding.CELLS_BESIDE_CUT", 6)
    rng = random.Random(span + hot_rows)
    rows = [
        (rng.randrange(-span, span), int(rng.paretovariate(1.5) * 20))
        for _ in range(400)
    ] + [(7, 60)] * hot_rows
    boundaries = compute_shard_boundaries(
        spark.createDataFrame(rows, "position bigint, size bigint").coalesce(1).cache(),
        7,
    )
    group_sizes, shard_sizes = Counter(), Counter()
    for position, size in sorted(rows):
        group_sizes[position] += size
        shard_sizes[sum(boundary <= position for boundary in boundaries)] += size
    assert sorted(shard_sizes) == list(range(7))
    assert max(shard_sizes.values()) == brute_force_min_capacity(
        list(group_sizes.values()), 7
    )


def test_colocates_duplicate_texts_and_balances_other_shards_under_skew(spark):
    texts = [None, "", *["flood"] * 1000, *(f"text {i}" for i in range(2000))]
    docs_df = documents(
        spark, texts, ids=[None, *[1] * 500, *range(2, 2503)]
    ).withColumn("shard", lit("old"))
    sharded_rows = shard_by_content(docs_df, 10).orderBy("shard", "slot").collect()
    assert Counter(row.text for row in sharded_rows) == Counter(texts)
    assert {row.size for row in sharded_rows} == {"extra"}
    shards = [list(rows) for _, rows in groupby(sharded_rows, lambda row: row.shard)]
    assert all([row.slot for row in rows] == list(range(len(rows))) for rows in shards)
    *other_counts, hot_shard_count = sorted(map(len, shards))
    assert (
        len(other_counts) == 9
        and hot_shard_count == 1000
        and max(other_counts) <= 2002 / 8 + 2
    )


@pytest.mark.parametrize("groups", [0, 1, 3])
def test_assigns_one_shard_per_group_when_fewer_groups_than_shards(spark, groups):
    sharded_df = shard_by_content(
        documents(spark, ["x" * 10**exponent for exponent in range(groups)] * 2), 5
    )
    assert Counter(row.shard for row in sharded_df.collect()) == dict.fromkeys(
        range(groups), 2
    )


def test_write_shards_writes_all_texts_in_slot_order(spark, texts, tmp_path):
    write_shards(shard_by_content(documents(spark, texts), 4), str(tmp_path / "shards"))
    written_texts = []
    for shard in range(4):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        rows = [row for path in files for row in pq.read_table(path).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_texts += [row["text"] for row in rows]
    assert Counter(written_texts) == Counter(texts)
