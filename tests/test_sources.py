"""Test readers, sinks, and the ingestion and export jobs built on them."""

from pathlib import Path

import pytest

from tallyloom.jobs.exports import ingest_posts, profile_lines
from tallyloom.jobs.posts import export_posts, report_posts
from tallyloom.jobs.routes import export_lanes
from tallyloom.sources import readers
from tallyloom.sources.schemas import (
    MONTHLY_SALES,
    PAGE_POSTS,
    PEOPLE,
    POST_EXPORT_SCHEMA,
    RATED_REVIEWS,
)
from tallyloom.sources.sinks import publish_tables, write_once
from tests.support import assert_rows, write_lines

HEADER = ",".join(POST_EXPORT_SCHEMA.names)


def make_post_line(status_id, reactions, status_type="photo"):
    return f"{status_id},{status_type},1/{status_id}/2020 3:04,{reactions}" + ",0" * 8


def test_csv_columns_are_strings_unless_schema_is_inferred_or_provided(spark, tmp_path):
    path = write_lines(tmp_path / "t.csv", "a,b", "1,2.5")
    assert dict(readers.read_csv(spark, path).dtypes) == {"a": "string", "b": "string"}
    assert dict(readers.read_csv(spark, path, infer=True).dtypes) == {
        "a": "int",
        "b": "double",
    }
    assert_rows(readers.read_csv(spark, path, "a bigint, b string"), [(1, "2.5")])


def test_headers_are_normalized_and_invalid_values_become_null(spark, tmp_path):
    path = write_lines(
        tmp_path / "t.csv", "extra,AGE, Id", "x,12.0, a", "x,1.2K,b", "x,3.5,c"
    )
    assert_rows(
        readers.read_table(spark, path, PEOPLE), [(" a", 12), ("b", None), ("c", None)]
    )


def test_missing_column_or_unknown_format_raises(spark, tmp_path):
    path = write_lines(tmp_path / "t.csv", "name,age", "a,1")
    with pytest.raises(ValueError, match="no column 'id'"):
        readers.read_table(spark, path, PEOPLE)
    with pytest.raises(ValueError, match="unknown input format"):
        readers.read_table(spark, path, PEOPLE, "xls")


def test_missing_ids_are_generated_from_row_position(spark, tmp_path):
    write_lines(tmp_path / "sales" / "b.csv", "Year,Sales", "2020-03,3")
    write_lines(tmp_path / "sales" / "a.csv", "Year,Sales", "2020-02,2", "2020-01,1")
    sales_df = readers.read_table(spark, str(tmp_path / "sales"), MONTHLY_SALES, "csv")
    assert_rows(
        sales_df, [(1, 1, "2020-02", 2), (1, 2, "2020-01", 1), (2, 1, "2020-03", 3)]
    )

    path = write_lines(
        tmp_path / "r.csv", "Review Text,Rating", '"two', 'lines, ""so""",5', "ok,3"
    )
    reviews_df = readers.read_table(spark, path, RATED_REVIEWS, "multiline_csv")
    assert_rows(reviews_df, [(1, 'two\nlines, "so"', "5"), (2, "ok", "3")])


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    lines = [str(n) * (n % 3) for n in range(500)]
    write_lines(tmp_path / "a b+c.txt", *lines)
    assert readers.partition_count(readers.read_line_texts(spark, str(tmp_path))) > 4
    expected = [
        ("a b+c.txt", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows(
        readers.read_lines(spark, str(tmp_path), skip_header=True), expected[1:]
    )


def test_write_once_retries_only_incomplete_writes(spark, tmp_path):
    def fail_write(path):
        Path(path).mkdir()
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up"):
        write_once(spark, str(tmp_path), fail_write)
    committed_path = write_once(
        spark, str(tmp_path), lambda path: Path(path).write_text("done")
    )
    assert write_once(spark, str(tmp_path), fail_write) == committed_path
    assert Path(committed_path).read_text() == "done"


def test_publish_does_not_overwrite_externally_written_table(spark, tmp_path):
    existing_path = write_lines(tmp_path / "people" / "input.csv", "id")
    with pytest.raises(FileExistsError):
        publish_tables(str(tmp_path), people=spark.range(1))
    assert Path(existing_path).exists()


def test_post_report_parses_counters_as_numbers(spark, tmp_path):
    lines = [
        make_post_line(n + 1, reactions)
        for n, reactions in enumerate([9, 529, 4000, 3100, "n/a"])
    ]
    path = write_lines(tmp_path / "posts.csv", HEADER, *lines)
    outputs = report_posts(spark, path, str(tmp_path / "out"), view_name="shop_posts")
    date_range = "1/1/2020 3:04", "1/5/2020 3:04"
    assert_rows(
        outputs["report"], [(5, 5, 1, *date_range, 9, 4000, 7638, 7638, 1909.5, 2)]
    )
    all_rows = [tuple(row) for row in spark.sql("SELECT * FROM shop_posts").collect()]
    assert_rows(outputs["train"].union(outputs["test"]), all_rows)
    assert_rows(
        spark.read.csv(str(tmp_path / "out/export"), PAGE_POSTS.schema), all_rows
    )


def test_export_overwrites_previous_output(spark, small_tables, tmp_path):
    paths = PAGE_POSTS.path(small_tables), str(tmp_path)
    counts = [export_posts(spark, *paths)["export"].count() for _ in range(2)]
    assert counts == [readers.load(spark, small_tables, PAGE_POSTS).count()] * 2


@pytest.mark.parametrize("text", ["a\rb", "a\r\nb", "\r", '\r"', "a\r"])
def test_export_preserves_carriage_returns_in_first_row(spark, tmp_path, text):
    rows = [(1, text, "x", text, *[None] * 9), (2, "y", None, "z\n", *range(9))]
    spark.createDataFrame(rows, PAGE_POSTS.schema).coalesce(1).write.parquet(
        str(tmp_path / "in")
    )
    assert_rows(
        export_posts(spark, str(tmp_path / "in"), str(tmp_path))["export"], rows
    )


@pytest.fixture
def drop_folder(tmp_path):
    # The malformed lines are synthetic test data.
    write_lines(
        tmp_path / "drop" / "1.csv",
        HEADER,
        make_post_line(1, "007", "link"),
        "",
        make_post_line(2, "1.2K"),
    )
    write_lines(tmp_path / "drop" / "2.csv", HEADER, "3,link")
    return str(tmp_path / "drop")


def test_profile_lines_summarizes_directory(spark, drop_folder, tmp_path):
    summary_df = profile_lines(spark, drop_folder, str(tmp_path / "out"))["summary"]
    assert_rows(summary_df, [(6, 5, 2, 51, 2)])
    summary_df = profile_lines(
        spark, drop_folder, str(tmp_path / "out"), min_partitions=5
    )["summary"]
    assert_rows(summary_df, [(6, 5, 2, 51, 5)])


def test_ingestion_is_idempotent(spark, drop_folder, tmp_path):
    for _ in range(2):
        outputs = ingest_posts(spark, drop_folder, str(tmp_path / "out"))
    assert_rows(
        outputs["posts"].select("status_id", "num_reactions", "line_no"), [("1", 7, 2)]
    )
    rejected = [
        ("1.csv", 4, "bad_number", make_post_line(2, "1.2K")),
        ("2.csv", 2, "field_count", "3,link"),
    ]
    assert_rows(outputs["quarantine"], rejected)


def test_lane_export_appends_unless_replace_is_set(spark, tmp_path):
    routes = ["A,B"] * 6 + ["B,C"] * 8 + ["C,D"] * 5 + ["A,"] * 7
    path = write_lines(
        tmp_path / "r.csv", "source_airport,destination_airport", *routes
    )
    lanes = [f"{lane},#3358FF,#FF3F33" for lane in ("B,C,8", "A,,7", "A,B,6")]
    expected_lines = ["src,dst,count,source_color,destination_color", *lanes]
    for replace, file_count in ((False, 1), (False, 2), (True, 1)):
        outputs = export_lanes(spark, path, str(tmp_path), replace=replace)
        files = (tmp_path / "lanes").glob("*.csv")
        assert [file.read_text().splitlines() for file in files] == [
            expected_lines
        ] * file_count
        assert outputs["lanes"].count() == 3
    assert_rows(outputs["graph_size"], [(4, 19)])
