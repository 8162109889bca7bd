"""Test that skew-tolerant joins and ranking match Spark's built-ins and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, spark_partition_id, when

from shelfkin.operators.joins import lookup_join, filter_by_keys, tiled_join
from shelfkin.operators.ranking import with_dense_rank, with_running_total, top_k
from shelfkin.session import configured
from shelfkin.sources.literal import create_literal_df
from tests.support import LARGE_SCALE_SETTINGS, to_multiset, get_final_plan, to_tuples


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        yield


def make_skewed_df(spark, num_rows):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 97)
    return spark.range(num_rows, numPartitions=4).withColumn("key", key)


def test_lookup_join_enables_aqe_skew_join_after_aggregation(spark):
    df = make_skewed_df(spark, 20_000)
    counts = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(counts, "key", "left"))
    assert "skew=true" in get_final_plan(lookup_join(df, counts, ["key"]))
    assert to_multiset(lookup_join(df, counts, ["key"])) == to_multiset(
        df.join(counts, "key", "left")
    )


def test_filter_by_keys_is_null_safe(spark):
    df = create_literal_df(
        spark, [(1, "a"), (None, "b"), (2, "c")], "key int, value string"
    )
    keys = create_literal_df(spark, [(None,), (2,)], "key int")
    assert to_tuples(filter_by_keys(df, keys, "left_anti")) == [(1, "a")]


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left = make_skewed_df(spark, 300)
    right = make_skewed_df(spark, 200).toDF("other", "key")
    joined = tiled_join(left, right, ["key"], tile_rows=10)
    partition_sizes = [
        count for _, count in to_tuples(joined.groupBy(spark_partition_id()).count())
    ]
    assert to_multiset(joined.select("key", "id", "other")) == to_multiset(
        left.join(right, "key")
    )
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_dense_rank_matches_window_when_groups_span_partitions(spark):
    df = make_skewed_df(spark, 3000).withColumn("value", col("id") * 7 % 500)
    expected = dense_rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert to_multiset(
        with_dense_rank(df, ["key"], [desc("value")], "number")
    ) == to_multiset(df.withColumn("number", expected))


def test_dense_rank_without_grouping_keys(spark):
    assert to_multiset(
        with_dense_rank(spark.range(500), [], [desc("id")], "number")
    ) == to_multiset((n, 500 - n) for n in range(500))


def test_running_total_matches_window_when_groups_span_partitions(spark):
    df = make_skewed_df(spark, 3000)
    value = col("id") % 7
    expected = F.sum(value).over(Window.partitionBy("key").orderBy("id")) - value
    assert to_multiset(
        with_running_total(df, ["key"], ["id"], value, "before")
    ) == to_multiset(df.withColumn("before", expected))


def test_top_k_applies_partial_group_limit_before_shuffle(spark):
    top_rows = top_k(make_skewed_df(spark, 1000), ["key"], [desc("id")], 2)
    assert "2, Partial" in get_final_plan(top_rows)
    assert to_multiset(top_rows.where("key = 0")) == to_multiset(
        [(998, 0, 1), (996, 0, 2)]
    )
