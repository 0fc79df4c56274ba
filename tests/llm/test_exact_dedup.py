import hashlib
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import substring

from tests.llm.corpora import documents, read_sample_rows
from tests.support import NO_BROADCAST, assert_same_rows, settings
from tradeloom.catalog import build_reference_sql
from tradeloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    leading_128_bits,
)
from tradeloom.llm.jobs import exact_duplicates
from tradeloom.llm.membership import (
    split_by_bloom_filter,
    filter_by_ids,
    exclude_by_ids,
)


def one_byte(sha256):
    return substring(sha256, 1, 1)


@pytest.mark.parametrize("content_hash", [leading_128_bits, one_byte])
def test_groups_by_exact_text_despite_hash_collisions(spark, texts, content_hash):
    normalised = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = [
        (
            doc_id,
            canonical_id,
            normalised.count(text),
            canonical_id == doc_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (text, canonical_id) in enumerate(
            zip(normalised, map(normalised.index, normalised))
        )
    ]
    with settings(spark, NO_BROADCAST):
        assert_same_rows(
            find_duplicate_groups(documents(spark, texts), content_hash=content_hash),
            expected,
        )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.Table.from_pylist(read_sample_rows(sample_dir, "documents"))
        )
        expected = pa.table(connection.sql(build_reference_sql("exact_duplicates")))
    assert_same_rows(exact_duplicates(spark, sample_dir), expected)


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (9, "a  b"),
        (9, "own"),
        (None, "a b"),
        (None, "alone"),
        (2, None),
        (1, ""),
    ]
    docs = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, "a b"), (9, "own"), (None, "alone"), (1, "")],
    )


def test_bloom_filter_prunes_join_input_and_loses_no_rows_when_saturated(
    spark, monkeypatch
):
    df = spark.range(5000)
    ids_df = spark.range(0, 5000, 10)
    assert 500 <= split_by_bloom_filter(df, df["id"], ids_df)[1].count() < 510
    monkeypatch.setattr("tradeloom.llm.membership.BITMAP_WORDS", 1)
    assert_same_rows(filter_by_ids(df, df["id"], ids_df), ids_df)
    assert_same_rows(exclude_by_ids(df, df["id"], ids_df), df.filter("id % 10 > 0"))
