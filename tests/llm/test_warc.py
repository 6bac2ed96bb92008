"""Test WARC round trips and gzip compatibility, and check the capture index against a sort."""

import gzip
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from tallyloom.llm import warc
from tallyloom.llm.capture_index import (
    CAPTURES_PER_RANGE,
    capture_histories,
    merge_with_loser_tree,
    to_surt_key,
)
from tallyloom.sources.memory import from_rows
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import assert_rows

# All pages are synthetic. One has a payload and a URL that mimic WARC headers.
SHARED = "é" * 50
FORGED = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
PAGES = [
    (9, "http://example.com/a", SHARED),
    (3, "http://example.com/b", SHARED),
    (3, "http://example.com/b", SHARED),
    (None, "http://example.com/c", SHARED),
    (4, "http://example.com/d", "x" * 99),
    (5, "http://example.com/d", "x" * 99),
    (6, None, None),
    (7, "http://example.com/ é\r\nWARC-Type: revisit", FORGED),
    (8, "", " ".join(generate_words(1, 300_000))),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = with_conflicting_columns(
        from_rows(spark, PAGES, "page_id long, url string, html string")
    )
    warc.write_archives(
        pages_df.coalesce(1), str(path), timestamp_seconds("page_id"), 100, 1_000
    )
    return path


def test_round_trip_preserves_pages(spark, configure, folder):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(folder)), "payload"
    )
    urls = {6: "about:blank", 7: "http://example.com/%20é%0D%0AWARC-Type:%20revisit"}
    urls[8] = urls[6]
    expected = [
        (
            id_,
            urls.get(id_, url),
            (html or "").encode(),
            id_ or 0,
            3 if id_ == 9 else None,
        )
        for id_, url, html in PAGES
    ]
    actual_df = records_df.select(
        "page_id", "url", "payload", unix_seconds("captured_at"), "refers_to"
    )
    assert_rows(actual_df, expected)


def test_archives_are_plain_gzip_and_records_can_be_fetched_by_offset(spark, folder):
    files = list(folder.glob("*.warc.gz"))
    assert len(files) > 1
    for file in files:
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )

    (revisit,) = (
        warc.read_archives(spark, str(folder))
        .filter("record_type = 'revisit'")
        .collect()
    )
    member = (folder / Path(revisit.archive).name).read_bytes()[revisit.offset :][
        : revisit.length
    ]
    header, block = (
        gzip.decompress(member).decode().removesuffix("\r\n\r\n").split("\r\n\r\n", 1)
    )
    fields = dict(line.split(": ", 1) for line in header.splitlines()[1:])
    assert fields["WARC-Refers-To-Target-URI"] == "http://example.com/b"
    assert fields["WARC-Refers-To-Date"] == "1970-01-01T00:00:03Z"
    assert int(fields["Content-Length"]) == len(block) and block.endswith(
        "Length: 100\r\n\r\n"
    )


def test_truncated_archive_raises(spark, folder, tmp_path):
    # Deliberately truncate the archive.
    (tmp_path / "cut.warc.gz").write_bytes(
        next(folder.glob("*.warc.gz")).read_bytes()[:-20]
    )
    with pytest.raises(PythonException, match="ends inside"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_converts_urls_to_surt_keys(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.org:443/A/b?y=2&x=1#top": "org,example)/a/b?x=1&y=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org?": "org,example)/",
        None: "",
    }
    urls_df = from_rows(spark, [(url,) for url in expected_keys], "url string")
    assert_rows(urls_df.select("url", to_surt_key("url")), expected_keys.items())


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), min_size=1, max_size=12))
@settings(deadline=None, database=None)
def test_loser_tree_merges_any_number_of_runs(runs):
    keys = sum(runs, [])
    order = list(
        merge_with_loser_tree(keys, list(accumulate(map(len, runs), initial=0)))
    )
    assert sorted(order) == list(range(len(keys))) and [
        keys[i] for i in order
    ] == sorted(keys)


def test_capture_history_can_span_multiple_ranges(spark, configure):
    configure({CAPTURES_PER_RANGE.setting: 40})
    rng = random.Random(1)
    paths = ["hot"] * 4 + ["", "a", "a\0", "a/b", "hot!", "é" * 900]
    rows = [(rng.choice(paths), *rng.choices(range(-6, 6), k=2)) for _ in range(600)]
    captures_df = from_rows(
        spark, rows, "page string, second int, page_id long"
    ).selectExpr(
        "*",
        "'http://example.com/' || page AS url",
        "timestamp_seconds(second) AS captured_at",
    )
    capture_counts, expected = Counter(), []
    for position, row in enumerate(sorted(rows), start=1):
        capture_counts[row[0]] += 1
        expected.append((*row, "mine", position, capture_counts[row[0]]))
    index_df = capture_histories(with_conflicting_columns(captures_df))
    assert_rows(
        index_df.select(*captures_df.columns[:3], "key", "position", "capture_no"),
        expected,
    )


@pytest.mark.parametrize("zone", ["Etc/UTC", "Asia/Kolkata"])
def test_capture_histories_preserve_timestamps_across_time_zones(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    captures_df = spark.range(3).selectExpr(
        "id AS page_id",
        "'http://example.org' AS url",
        "timestamp_seconds(9 - id) AS captured_at",
    )
    index_df = capture_histories(captures_df).select(
        "capture_no", unix_seconds("captured_at")
    )
    assert sorted(map(tuple, index_df.collect())) == [(1, 7), (2, 8), (3, 9)]
