from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clerkwork.operators.batches import split_by_range
from clerkwork.operators.joins import lookup_join, many_to_many_join
from clerkwork.operators.rows import apply_changes, with_columns_once, union_all
from tests.support import assert_rows, physical_plan


def make_skewed_df(spark):
    key_expr = "CASE WHEN id < 400 THEN 0 WHEN id >= 600 THEN id END AS key"
    return spark.range(1000).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_lookup_join_matches_unsalted_join(strained_spark, how):
    skewed_df = make_skewed_df(strained_spark)
    lookup_df = strained_spark.range(1600).selectExpr("id div 2 AS key", "id AS found")
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert "_shard" in physical_plan(salted_df)
    assert_rows(salted_df, skewed_df.join(lookup_df, "key", how))


def test_small_lookup_is_broadcast_without_salting(spark):
    joined_df = lookup_join(
        make_skewed_df(spark), spark.range(5).toDF("key"), ["key"], spread_by=["id"]
    )
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert "_shard" not in physical_plan(joined_df)


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    left_df = make_skewed_df(spark)
    right_df = make_skewed_df(spark).withColumnRenamed("id", "other")
    joined_df = many_to_many_join(left_df, right_df, ["key"], rows_per_shard=10)
    assert_rows(joined_df, left_df.join(right_df, "key"))
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 400 * 400 or spark.sparkContext.defaultParallelism == 1


def test_apply_changes_updates_only_matching_row_versions(spark):
    schema = "objid int, version int, text string"
    target_df = spark.createDataFrame(
        [(1, 1, "a"), (2, 2, "b"), (3, 1, "c"), (4, 1, "d")], schema
    )
    changes_df = spark.createDataFrame(
        [(1, 1, "A"), (2, 1, "B"), (3, 1, None), (9, 1, "Z")], schema
    )
    updated_df = apply_changes(target_df, changes_df, ["objid", "version"])
    assert_rows(updated_df, [(1, 1, "A"), (2, 2, "b"), (3, 1, None), (4, 1, "d")])
    assert_rows(apply_changes(updated_df, changes_df, ["objid", "version"]), updated_df)


def test_with_columns_once_prevents_inlining_into_filters(spark):
    hashed_df = with_columns_once(
        spark.range(9), digest=F.expr("sha2(string(id), 256)")
    )
    assert (
        physical_plan(hashed_df.where("digest > '1' AND digest < 'e'")).count("sha2")
        == 1
    )


def test_split_by_range_returns_ascending_non_overlapping_batches(spark):
    df = make_skewed_df(spark).where("key IS NOT NULL")
    batches = split_by_range(df, F.col("key"), 5)
    assert_rows(union_all(batches), df)
    ranges = [batch.agg(F.min("key"), F.max("key")).first() for batch in batches]
    assert len(ranges) > 2
    assert all(earlier[1] < later[0] for earlier, later in zip(ranges, ranges[1:]))
