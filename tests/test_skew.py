"""Tests comparing skew-aware joins and windows with their native Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, zeroifnull

from codelore.operators.materialize import gauge, measure
from codelore.operators.running import (
    compute_global_offsets,
    with_offsets,
    with_running_aggregate,
)
from codelore.operators.skew import (
    hot_key_splits,
    join_many_to_many,
    build_key_filter,
    skew_lookup_join,
    choose_partition_count,
)
from tests.building import at, make_df, collect_sorted_tuples
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a hot key, a hot null key, many cold keys and some null values."""
    keys = [["hot", None, f"cold{n // 6}"][n % 3] for n in range(300)]
    values = [None if n % 7 < 2 else n * 37 % 101 for n in range(300)]
    return make_df(
        spark, "n long, key string, value long", zip(range(300), keys, values)
    )


def test_only_high_frequency_keys_are_detected_as_hot(rows, as_if_large):
    hot_df = rows.where(hot_key_splits(rows, ["key"]) > 1)
    assert collect_sorted_tuples(hot_df.select("key").distinct()) == [(None,), ("hot",)]
    assert hot_key_splits(rows, ["n"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, rows, as_if_large, how):
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("cold3", 3), (None, 4)],
    )
    assert_same_rows(
        skew_lookup_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how),
    )


def test_hot_key_join_is_split_across_tasks(spark, rows, as_if_large):
    joined_df = skew_lookup_join(
        rows, make_df(spark, "key string", [("hot",)]), ["key"]
    )
    rows_per_task = collect_sorted_tuples(
        joined_df.groupBy(spark_partition_id().alias("task")).count()
    )
    assert max(count for _, count in rows_per_task) < 60


def test_many_to_many_join_matches_native_join(spark, rows, any_size):
    keys = ["hot"] * 3 + ["cold3"] * 40 + ["cold4", "unmatched", None]
    right_df = make_df(
        spark, "key string, label int", [(key, n // 2) for n, key in enumerate(keys)]
    )
    assert_same_rows(
        join_many_to_many(rows, right_df, ["key"]), rows.join(right_df, "key")
    )
    assert not join_many_to_many(rows, right_df.limit(0), ["key"]).collect()


@pytest.mark.parametrize("n_left, n_right", [(200, 200), (40, 1000), (1000, 40)])
def test_high_fanout_join_key_is_split_across_tasks(spark, configure, n_left, n_right):
    configure({"hotKeyRows": 2000})
    left_df = spark.range(n_left).selectExpr("'hub' as key", "id as reader")
    right_df = spark.range(n_right).selectExpr("'hub' as key", "id as source")
    joined_df = join_many_to_many(left_df, right_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = [
        count for _, count in collect_sorted_tuples(joined_df.groupBy("task").count())
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) < 15_000


def test_identical_rows_are_split_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 400, numPartitions=16).select(
        lit("hot").alias("key")
    )
    joined_df = skew_lookup_join(
        duplicates_df, make_df(spark, "key string", [("hot",)]), ["key"]
    )
    assert joined_df.select(spark_partition_id()).distinct().count() > 1
    numbered_df = with_offsets(duplicates_df, {"n": lit(1)}, ["key"], ["key"])
    assert collect_sorted_tuples(numbered_df, "n") == list(zip(range(400)))


@pytest.mark.parametrize("aggregate", ["sum", "min", "max"])
def test_skew_aware_running_aggregate_matches_native_window(
    rows, as_if_large, aggregate
):
    partition_by, order_by = ["key"], [desc("n")]
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_running_aggregate(
            rows, aggregate, {"total": col("value")}, order_by, partition_by
        ),
        rows.withColumn("total", getattr(F, aggregate)("value").over(preceding_window)),
    )


@pytest.mark.parametrize("count", [0, 1, 300])
def test_global_offsets_match_unpartitioned_window(rows, any_size, count):
    subset_df = rows.where(col("n") < count)
    order_by = ["key", desc("n")]
    lengths = {"number": lit(1), "start": zeroifnull("value") * 2**33}
    preceding_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sums = {
        name: zeroifnull(F.sum(length).over(preceding_window))
        for name, length in lengths.items()
    }
    assert_same_rows(
        compute_global_offsets(subset_df, lengths, order_by).df,
        subset_df.withColumns(prefix_sums),
    )


def test_key_filter_keeps_only_matching_rows(spark, any_size):
    df = make_df(spark, "time timestamp, n int", [(at(n % 5), n) for n in range(10)])
    keys_df = make_df(spark, "time timestamp", [(at(1),), (at(3),), (at(3),)])
    assert collect_sorted_tuples(build_key_filter(keys_df)(df), "n") == [
        (1,),
        (3,),
        (6,),
        (8,),
    ]
    assert build_key_filter(keys_df.limit(0))(df).isEmpty()


@pytest.mark.parametrize("take_size", [measure, gauge])
def test_single_large_value_prevents_broadcast(spark, configure, take_size):
    configure({"broadcastBytes": 1000})
    schema = "text string, vector array<float>, nested struct<texts: array<string>>"
    assert take_size(make_df(spark, schema, [("short", [1.0], None)])).small
    for row in [
        ("x" * 1000,),
        (None, [1.0] * 250),
        (None, None, {"texts": ["x" * 1000]}),
    ]:
        assert not take_size(make_df(spark, schema, [row])).small


def test_partition_count_scales_with_table_size_up_to_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 200})
    assert [
        choose_partition_count(spark.range(n_rows)) for n_rows in (10, 10**7, 10**12)
    ] == [4, 20, 200]
