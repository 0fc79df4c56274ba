import pytest
from pyspark.sql.functions import col, lit, nvl

from tests.support import NO_BROADCAST, assert_same_rows, get_final_plan, settings
from tradeloom.operators.groups import (
    find_skewed_keys,
    max_row_per_key,
    latest_rows_per_key,
)
from tradeloom.operators.joins import (
    anti_join,
    fits_broadcast,
    flag_matching,
    semi_join,
    lookup,
)
from tradeloom.operators.mutations import conform_to_schema, upsert_by_key
from tradeloom.operators.wide import via_distinct_keys, with_rest_packed
from tradeloom.sources import Inputs


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, amount int"
    )


@pytest.fixture
def members(spark):
    return spark.createDataFrame([("a",), ("a",), (None,)], "key string")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS amount"
    )


def test_existence_joins_preserve_duplicates_without_fanout_or_default_null_matches(
    rows, members
):
    assert_same_rows(semi_join(rows, members, ["key"]), [("a", 1), ("a", 1)])
    assert_same_rows(anti_join(rows, members, ["key"]), [("b", 2), (None, 3)])
    assert_same_rows(anti_join(rows, members, ["key"], null_safe=True), [("b", 2)])
    flagged_df = flag_matching(rows, members, ["key"], "known").select(
        "amount", "known"
    )
    assert_same_rows(flagged_df, [(1, True), (1, True), (2, False), (3, False)])


def test_lookup_uses_aqe_skew_join_after_aggregation(spark, skewed):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    counts_df = skewed.groupBy("key").count()
    with settings(spark, NO_BROADCAST | skew_join_conf):
        assert "skew=true" in get_final_plan(
            lookup(skewed, counts_df, ["key"]).selectExpr("sum(amount * count)")
        )
        assert "skew=true" not in get_final_plan(
            skewed.join(counts_df, "key", "left").selectExpr("sum(amount * count)")
        )


def test_fits_broadcast_requires_known_size_within_threshold(spark, dirty_dir):
    products_df = Inputs(spark, dirty_dir)["product_tree"]
    assert fits_broadcast(products_df.distinct())
    assert not fits_broadcast(
        products_df.union(spark.createDataFrame(products_df.rdd, products_df.schema))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert not fits_broadcast(products_df)


def test_find_skewed_keys_returns_only_keys_above_threshold(skewed):
    assert_same_rows(find_skewed_keys(skewed, ["key"], 50_000), [(0,)])
    assert find_skewed_keys(skewed, ["key"], 200_000) is None


def test_latest_rows_keep_ties_and_max_row_ranks_nulls_lowest(spark):
    notes_df = spark.createDataFrame(
        [("a", 1, "z"), ("a", 2, None), ("a", 2, "x"), ("a", 2, "x"), ("b", None, "y")],
        "key string, at int, note string",
    )
    assert_same_rows(
        latest_rows_per_key(notes_df, ["key"], "at"),
        [("a", 2, None), ("a", 2, "x"), ("a", 2, "x")],
    )
    assert_same_rows(
        max_row_per_key(notes_df, ["key"], ["at", "note"]),
        [("a", 2, "x"), ("b", None, "y")],
    )


def test_upsert_by_key_is_idempotent(spark, rows):
    updates_df = spark.createDataFrame([("a", 9), ("c", 8)], rows.schema)
    upserted_df = upsert_by_key(rows, updates_df, ["key"])
    assert_same_rows(upserted_df, [("a", 9), ("b", 2), ("c", 8), (None, 3)])
    assert_same_rows(upsert_by_key(upserted_df, updates_df, ["key"]), upserted_df)


def test_conform_to_schema_adds_typed_columns_and_preserves_existing_nulls(rows):
    schema = {"flag": "string", "key": "string", "size": "bigint"}
    conformed_df = conform_to_schema(
        rows.filter("amount > 1"), schema, {"flag": "N", "key": "unused"}
    )
    assert conformed_df.dtypes == list(schema.items())
    assert_same_rows(conformed_df, [("N", "b", None), ("N", None, None)])


@pytest.mark.parametrize("detour", [via_distinct_keys, with_rest_packed])
def test_wide_row_optimization_matches_direct_transform(rows, detour):
    def transform(df):
        filtered_df = df.filter("key IS DISTINCT FROM 'b'")
        return filtered_df.withColumns({"key": nvl("key", lit("?")), "was": col("key")})

    assert_same_rows(
        detour(rows, ["key"], transform).select("key", "amount", "was"), transform(rows)
    )
