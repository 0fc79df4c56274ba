"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Texts are duplicates if they are identical after collapsing whitespace; null is treated as an empty string.
For most of a corpus only hashes are shuffled. A text is shuffled only if its hash occurs more than once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, substring

from tradeloom.functions import named, with_computed
from tradeloom.llm.columns import collapse_whitespace, text_or_empty
from tradeloom.llm.membership import split_by_bloom_filter
from tradeloom.operators.joins import join, lookup
from tradeloom.sources.scratch import materialize

ContentHash = Callable[[Column], Column]


def leading_128_bits(sha256: Column) -> Column:
    """Truncate a SHA-256 digest to the 128-bit content hash used as the grouping key."""
    return substring(sha256, 1, 16)


def find_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: ContentHash = leading_128_bits,
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and the normalised ``text_sha256``.

    Each duplicate group keeps its smallest id; a null id is kept only if the group has no other. Identical rows
    each count toward ``group_size`` and get the same ``kept`` flag. Other columns are ignored.
    """
    fingerprints = materialize(
        _normalise_and_hash(docs, id_column, text_column).select("id", "sha256")
    )
    hashed = fingerprints.withColumn("hash", content_hash(col("sha256")))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    _, candidates = split_by_bloom_filter(
        docs,
        docs[id_column],
        join(hashed, duplicate_hashes, ["hash"], "left_semi").select("id"),
    )

    texts = materialize(
        _normalise_and_hash(candidates, id_column, text_column).withColumn(
            "hash", content_hash(col("sha256"))
        )
    )
    groups = texts.groupBy("hash", "text").agg(
        *named(keep_id="min(id)", group_size="count(*)")
    )
    duplicates = (
        join(texts, groups.filter("group_size > 1"), ["hash", "text"])
        .drop("hash", "text")
        .distinct()
    )
    keep_id = "if(group_size IS NULL, id, keep_id)"
    return lookup(fingerprints, duplicates, ["id", "sha256"], null_safe=True).select(
        col("id").alias(id_column),
        *named(
            keep_id=keep_id,
            group_size="coalesce(group_size, 1)",
            kept=f"id <=> {keep_id}",
            text_sha256="lower(hex(sha256))",
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate ``docs`` by normalised text, keeping exactly one row per group with all its columns."""
    groups = find_duplicate_groups(
        docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")), "id"
    )
    keep_flags = materialize(
        groups.filter("group_size > 1").select("id", "text_sha256", "kept").distinct()
    )
    unique_docs, candidates = split_by_bloom_filter(
        docs, docs[id_column], keep_flags.select("id")
    )
    digest = sha2(collapse_whitespace(text_or_empty(text_column)), 256)
    keyed_docs = candidates.select(
        *named(row=struct("*"), id=col(id_column), text_sha256=digest)
    )
    retained_docs = lookup(
        keyed_docs, keep_flags, ["id", "text_sha256"], null_safe=True
    ).filter("kept IS NOT FALSE")
    return unique_docs.union(
        retained_docs.dropDuplicates(["text_sha256"]).select("row.*")
    )


def _normalise_and_hash(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    raw_df = docs.select(*named(id=col(id_column), raw=text_or_empty(text_column)))
    normalised_df = with_computed(
        raw_df, text=collapse_whitespace(col("raw")).cast("binary")
    )
    return normalised_df.selectExpr("id", "text", "unhex(sha2(text, 256)) AS sha256")
