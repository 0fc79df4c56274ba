"""Select or exclude a small subset of documents by id without shuffling the text of the others.

The id list may be far too large to broadcast, so it is summarised in a fixed-size Bloom filter. Only rows that
pass the filter go through the exact join. A saturated filter gives more false positives but no false negatives.
Throughout this module, ``ids`` is a single-column DataFrame and id comparisons are null-safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tradeloom.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words (8 MiB).
BITMAP_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, row_id: Column, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose id is definitely not in ``ids`` and rows whose id may be."""
    word_index, mask = _bloom_index_and_mask(ids[0])
    bitmap = broadcast(
        materialize(
            ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
        )
    )
    word_index, mask = _bloom_index_and_mask(row_id)
    might_contain = (bitmap["word"] == word_index) & (
        bitmap["bits"].bitwiseAND(mask) == mask
    )
    return df.join(bitmap, might_contain, "left_anti"), df.join(
        bitmap, might_contain, "left_semi"
    )


def filter_by_ids(df: DataFrame, row_id: Column, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in ``ids``."""
    _, candidates = split_by_bloom_filter(df, row_id, ids)
    return _join_ids(candidates, row_id, ids, "left_semi")


def exclude_by_ids(df: DataFrame, row_id: Column, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``ids``."""
    unmatched, candidates = split_by_bloom_filter(df, row_id, ids)
    return unmatched.union(_join_ids(candidates, row_id, ids, "left_anti"))


def _bloom_index_and_mask(row_id: Column) -> tuple[Column, Column]:
    id_hash = xxhash64(row_id)

    def bit_mask(shift: int) -> Column:
        return call_function(
            "shiftleft",
            expr("1L"),
            shiftright(id_hash, shift).bitwiseAND(63).cast("int"),
        )

    return pmod(id_hash, lit(BITMAP_WORDS)), bit_mask(52).bitwiseOR(bit_mask(58))


def _join_ids(df: DataFrame, row_id: Column, ids: DataFrame, how: str) -> DataFrame:
    listed_ids = ids.toDF("listed_id")
    return df.join(listed_ids, row_id.eqNullSafe(listed_ids["listed_id"]), how)
