"""Test the key-value operators and the jobs that use them on small inputs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyloom.jobs.pairs import sort_ratings, summarize_pairs
from tallyloom.operators import pairs
from tallyloom.sources.memory import from_rows
from tallyloom.sources.readers import partition_count
from tallyloom.sources.sinks import write_text
from tests.support import assert_rows, write_lines

SCHEMA = "key string, value int"
LETTERS = [("a", 1), ("b", 2), ("c", 3), ("a", 1), ("b", 2)]


@pytest.fixture
def letters(spark):
    return from_rows(spark, LETTERS, SCHEMA, partitions=4)


def read_part_files(directory):
    return [
        part.read_text().splitlines() for part in sorted(Path(directory).glob("part-*"))
    ]


def test_reduce_and_group_by_key(letters):
    totals_df = pairs.reduce_by_key(letters, total=F.sum, size=count)
    assert_rows(totals_df, [("a", 2, 2), ("b", 4, 2), ("c", 3, 1)])
    assert_rows(
        pairs.group_values_by_key(letters), [("a", [1, 1]), ("b", [2, 2]), ("c", [3])]
    )
    assert_rows(
        pairs.count_occurrences(letters),
        [("a", 1, 2, 2), ("b", 2, 2, 2), ("c", 3, 1, 1)],
    )


def test_map_values_and_lookup(letters):
    scaled_df = pairs.map_values(letters, lambda value: value * 10)
    assert_rows(pairs.lookup(scaled_df, "a"), [(10,), (10,)])
    assert_rows(pairs.lookup(scaled_df, "absent"), [])


def test_last_value_by_key_does_not_skip_nulls(spark):
    rows = [("a", 5, 2), ("a", 9, 1), ("b", 1, 3), ("b", None, 4)]
    df = from_rows(spark, rows, SCHEMA + ", n int")
    assert_rows(pairs.last_value_by_key(df, "n"), [("a", 5), ("b", None)])
    assert_rows(pairs.find_extremes(df.dropna(), "n"), [("a", 9, "a", 5, "b", 1)])


@pytest.mark.parametrize("descending", [False, True])
def test_sort_pairs_orders_rows_across_partitions(letters, descending):
    sorted_df = pairs.sort_pairs(letters, descending=descending)
    assert partition_count(sorted_df) == 5
    actual = [(row.key, row.value) for row in sorted_df.collect()]
    assert actual == sorted(LETTERS, reverse=descending)


@pytest.mark.parametrize(
    ("mode", "unmatched"),
    [("inner", []), ("left", [("c", 3, None)]), ("right", [("d", None, 4)])],
)
def test_joins_fan_out_on_duplicate_keys(spark, mode, unmatched):
    left_df = from_rows(spark, LETTERS[:3], SCHEMA)
    right_df = from_rows(spark, [*LETTERS[:2] * 2, ("d", 4)], SCHEMA)
    joined_df = pairs.join_pairs(left_df, right_df, mode).select(
        "key", "left_value", "right_value"
    )
    assert_rows(joined_df, [("a", 1, 1), ("b", 2, 2)] * 2 + unmatched)


def test_writes_one_text_file_per_partition(letters, tmp_path):
    write_text(letters, pairs.format_pair(letters), str(tmp_path / "out"))
    expected = [["('a', 1)"], ["('b', 2)"], ["('c', 3)"], ["('a', 1)", "('b', 2)"]]
    assert read_part_files(tmp_path / "out") == expected


def test_format_pair_escapes_special_characters(spark):
    df = from_rows(spark, [("it's\n\\", None)], SCHEMA)
    assert_rows(df.select(pairs.format_pair(df)), [(r"('it\'s\n\\', None)",)])


def test_summarize_pairs_overwrites_previous_output(spark, tmp_path):
    header = "book_id,user_id,rating"
    output_dir = str(tmp_path / "out")
    summarize_pairs(
        spark, write_lines(tmp_path / "old.csv", header, "17,1,1"), output_dir
    )
    ratings_path = write_lines(
        tmp_path / "new.csv", header, "17,1,4", "17,,4", "-2,1,0", "3,1,"
    )
    summary_df = summarize_pairs(spark, ratings_path, output_dir)["summary"]
    assert_rows(summary_df, [(17, 8, 2, 2), (-2, 0, 1, 1)])
    assert read_part_files(f"{output_dir}/pairs") == [["(17, 4)", "(17, 4)", "(-2, 0)"]]


def test_sort_ratings_writes_five_range_partitions(spark, small_tables, tmp_path):
    sort_ratings(spark, f"{small_tables}/book_ratings.parquet", str(tmp_path))
    partition_dirs = sorted(
        path.name for path in (tmp_path / "sorted").glob("range_no=*")
    )
    assert partition_dirs == [f"range_no={n}" for n in range(1, 6)]
