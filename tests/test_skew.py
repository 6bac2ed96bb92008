"""Test that skew handling distributes hot keys across partitions without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, lit, spark_partition_id

from tallyloom import limits
from tallyloom.operators import pairs, ranking, skew
from tallyloom.sources.readers import partition_count
from tallyloom.workspace import estimated_bytes, materialize
from tests.support import assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("tight_limits")


def make_keyed_df(spark, value_col, key_counts):
    rows = [(key, n % 7) for key, count in key_counts.items() for n in range(count)]
    return spark.createDataFrame(rows, f"key string, {value_col} int")


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def left(spark):
    return make_keyed_df(
        spark, "l", {"both": 60, "left": 50, "right": 2, "lone": 50, None: 50, "a": 1}
    )


@pytest.fixture
def third_on_one_key(spark, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    return spark.range(9_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS value")


def test_hot_keys_include_null(left):
    hot_keys_df = skew.find_hot_keys(left, "key").table
    assert {row.key for row in hot_keys_df.collect()} == {"both", "left", "lone", None}


def test_all_hot_keys_are_salted(spark):
    df = spark.range(60_000).selectExpr("id % 1000 AS key", "id AS value")
    salted_df = skew.find_hot_keys(df, "key").deal(df, "key")
    salt_counts_df = salted_df.groupBy("key").agg(
        count_distinct(skew.SLICE).alias("slices")
    )
    assert salt_counts_df.filter("slices > 1").count() == 1000


@pytest.mark.parametrize(
    ("count", "value"), [(2_000_000, "7"), (300, "repeat('x', 100000)")]
)
def test_highly_compressed_large_table_is_not_broadcast(spark, configure, count, value):
    configure({limits.SMALL_INPUT_BYTES.setting: limits.SMALL_INPUT_BYTES.default})
    compressed_df = materialize(
        spark.range(0, count, 1, 1).selectExpr("1L AS key", f"{value} AS value")
    )
    assert estimated_bytes(compressed_df) < limits.SMALL_INPUT_BYTES.default
    for join in (skew.lookup_join, skew.salted_join):
        joined_df = join(spark.range(3).toDF("key"), compressed_df, "key", "left")
        assert re.search(r"SortMergeJoin \[key", get_physical_plan(joined_df))


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_standard_join(spark, left, how):
    right = make_keyed_df(
        spark, "r", {"both": 20, "left": 2, "right": 50, "other": 50, None: 20, "b": 1}
    )
    assert_rows(
        skew.salted_join(left, right, "key", how),
        collect_tuples(left.join(right, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_small_join_with_high_fanout_uses_default_parallelism(spark, configure, how):
    configure({limits.SMALL_INPUT_BYTES.setting: limits.SMALL_INPUT_BYTES.default})
    df = spark.range(0, 200, 1, 1).selectExpr("if(id < 150, -1, id) AS key", "id")
    left = df.filter("id != 160").toDF("key", "l")
    right = df.filter("id != 170").toDF("key", "r")
    joined_df = skew.salted_join(left, right, "key", how)
    assert_rows(joined_df, collect_tuples(left.join(right, "key", how)))
    assert partition_count(joined_df) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, left, how):
    lookup_df = make_keyed_df(spark, "r", {"both": 1, "left": 2, "a": 1, None: 1})
    assert_rows(
        skew.lookup_join(left, lookup_df, "key", how),
        collect_tuples(left.join(lookup_df, "key", how)),
    )


def test_group_aggregates_match_window_aggregates(left):
    expected_df = left.withColumn("total", F.sum("l").over(Window.partitionBy("key")))
    assert_rows(
        skew.with_group_aggregates(left, ["key"], total=F.sum("l")),
        collect_tuples(expected_df),
    )


def test_hot_key_is_distributed_across_partitions(third_on_one_key):
    df = third_on_one_key
    keys_df = third_on_one_key.select("key").distinct()
    assert largest_task_share(df.join(keys_df, "key")) > 1 / 3
    assert largest_task_share(skew.lookup_join(df, keys_df, "key")) < 0.12
    assert largest_task_share(skew.salted_join(keys_df, df, "key")) < 0.12
    assert (
        largest_task_share(skew.with_group_aggregates(df, ["key"], size=F.count("*")))
        < 0.12
    )


def test_sorted_ranges_are_balanced_when_duplicates_span_ranges(third_on_one_key):
    sorted_df = pairs.sort_pairs(third_on_one_key.withColumn("value", lit(1)), ranges=9)
    ranges_df = sorted_df.groupBy("range_no").agg(F.min("sort_position"), F.count("*"))
    assert_rows(ranges_df, [(n + 1, 1000 * n + 1, 1000) for n in range(9)])


def test_row_numbers_are_consecutive_across_ranges(third_on_one_key):
    ranked_df, count = ranking.numbered(
        third_on_one_key, ["key", desc("value")], "position"
    )
    sorted_rows = sorted(
        collect_tuples(third_on_one_key), key=lambda row: (row[0], -row[1])
    )
    assert count == 9_000
    assert_rows(
        ranked_df,
        [(*row, position) for position, row in enumerate(sorted_rows, start=1)],
    )


def test_top_n_applies_partial_limit_before_shuffle(third_on_one_key):
    plan = get_physical_plan(
        ranking.top_n_per_group(third_on_one_key, "key", ["value"], 3)
    )
    assert "3, Partial" in plan


@pytest.mark.parametrize("rare_rows", [5, 1_000])
def test_key_aggregates_match_window_aggregates(left, configure, rare_rows):
    configure({limits.ROWS_PER_RARE_KEY.setting: rare_rows})
    aggregates = {"count": F.count("*"), "total": F.sum("l")}
    windowed = {
        name: expr.over(Window.partitionBy("key")) for name, expr in aggregates.items()
    }
    assert_rows(
        skew.with_key_aggregates(left, "key", **aggregates),
        collect_tuples(left.withColumns(windowed)),
    )
    assert skew.with_key_aggregates(left.limit(0), "key", **aggregates).isEmpty()


def test_key_aggregates_shuffle_once_and_keep_hot_key_distributed(third_on_one_key):
    result_df = skew.with_key_aggregates(third_on_one_key, "key", count=F.count("*"))
    assert get_physical_plan(result_df).count("hashpartitioning") == 1
    assert largest_task_share(result_df) < 0.25
