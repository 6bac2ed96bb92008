"""Streaming results match batch results for any batch size and after restarts and replays."""

import shutil
import threading
import time
from collections import Counter
from datetime import timezone
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom import limits
from tallyloom.filesystem import list_names
from tallyloom.jobs import chat, exports, reviews, routes
from tallyloom.plans.chat import stream_clock_window_word_count
from tallyloom.plans.exports import stream_export_ledger
from tallyloom.sources.positions import with_line_order, with_file_split
from tallyloom.sources.schemas import AIRLINE_ROUTES, CHAT_LINES
from tallyloom.streaming.counts import summed_counts
from tallyloom.streaming.runner import FILE_BY_FILE, FILE_LOG_SETTINGS, TriggerConfig
from tallyloom.streaming.sources import chat_lines, numbered
from tallyloom.streaming.tables import StreamTable
from tests.support import assert_matches_sql, assert_rows, read_table_rows, write_lines


class FileStreamHarness:
    """Feed a table to a file stream in chunks and hold the stream's source and output paths."""

    def __init__(self, data_dir, name, base_dir, num_chunks=3):
        self.source = base_dir / "source"
        self.output_dir = base_dir / "out"
        self.paths = str(self.source), str(self.output_dir)
        self.source.mkdir()
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        self._waiting = [table[start::num_chunks] for start in range(num_chunks)]

    def land(self, num_chunks):
        for _ in range(num_chunks):
            pq.write_table(
                self._waiting.pop(), self.source / f"{len(self._waiting)}.parquet"
            )

    def interrupted(self, job):
        """Run a job on two chunks, delete its last commit to simulate a crash, then add a third and resume."""
        self.land(2)
        job(*self.paths)
        delete_last_commit(self.output_dir)
        self.land(1)
        return job(*self.paths)


def get_committed_batch_ids(output_dir):
    return sorted(
        int(file.name) for file in Path(output_dir).glob("checkpoint/commits/[0-9]")
    )


def delete_last_commit(output_dir):
    for file in list(
        Path(output_dir).glob(
            f"checkpoint/commits/*{get_committed_batch_ids(output_dir)[-1]}*"
        )
    ):
        file.unlink()


def test_late_events_are_quarantined_regardless_of_time_zone(
    spark, configure, awkward_tables, statements, tmp_path
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    harness = FileStreamHarness(awkward_tables, "chat_lines", tmp_path)
    outputs = harness.interrupted(partial(chat.count_words_by_send_time, spark))
    on_time_sql = statements["stream_event_time_word_count"]
    assert_matches_sql(outputs["counts"], awkward_tables, on_time_sql)
    late_sql = "FROM chat_lines WHERE sent_at IS NULL OR received_at > sent_at + INTERVAL 10 MINUTE"
    assert_matches_sql(outputs["set_aside"], awkward_tables, late_sql)


def test_ledger_recovers_from_crash_and_counts_multipart_export_once(spark, tmp_path):
    def ingest_export(name, *ids):
        write_lines(
            tmp_path / "drop" / name, "header", " ", *(id_ + "," * 11 for id_ in ids)
        )
        return exports.keep_export_ledger(
            spark, str(tmp_path / "drop"), str(tmp_path / "out")
        )

    ingest_export("b.csv", "1", "2", "2", "", "3,surplus")
    delete_last_commit(tmp_path / "out")
    ingest_export("a.csv.part1", "2", "3")
    ingest_export("a.csv.part2", "2", "3", "4")
    expected = [
        ("b.csv", 1, 5, 3, 2, 0, 2),
        ("a.csv", 2, 5, 5, 2, 1, 4),
        ("c", 3, 0, 0, 0, 0, 4),
    ]
    assert_rows(ingest_export("c")["ledger"], expected)


def test_large_archived_exports_are_replayed_in_parts(
    spark, configure, small_tables, statements
):
    configure({limits.LINES_PER_PART.setting: 90})
    ledger_df = stream_export_ledger(spark, small_tables)
    assert_matches_sql(ledger_df, small_tables, statements["stream_export_ledger"])


def test_date_counts_include_malformed_csv_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    header = "status_id,status_type,status_published"
    long_line = "1,x,1/2/2020 3:04" + ",n/a" * 20
    lines = [long_line, "", "   ", "cut", "1,x,", "1,x, 3:04", '"1,x,1/2/2020', "#,,#"]
    path = write_lines(tmp_path / "a,b.csv", header, *lines, header)
    counts_df = exports.count_posts_per_date(spark, path, str(tmp_path / "out"))[
        "counts"
    ]
    assert_rows(
        counts_df,
        [("1/2/2020", 2), (None, 2), ("", 1), ("#", 1), ("status_published", 1)],
    )


def test_csv_stream_validates_headers(spark, tmp_path):
    paths = (str(tmp_path / "in"), str(tmp_path / "out"))
    columns = AIRLINE_ROUTES.schema.names
    write_lines(tmp_path / "in" / "1.csv", ",".join(columns), *["XY,A,B,,0,"] * 6)
    assert_rows(routes.track_lanes(spark, *paths)["lanes"], [("A", "B", 6, 1)])
    write_lines(tmp_path / "in" / "2.csv", ",".join(reversed(columns)), ",0,,B,A,XY")
    with pytest.raises(StreamingQueryException, match="header"):
        routes.track_lanes(spark, *paths)


def test_each_review_is_scored_once_by_saved_model(spark, awkward_tables, tmp_path):
    training_path = Path(
        shutil.copy(f"{awkward_tables}/rated_reviews.parquet", tmp_path)
    )

    def score_and_delete_training_data(*paths):
        outputs = reviews.score_arriving_reviews(spark, str(training_path), *paths)
        training_path.unlink(missing_ok=True)
        return outputs["predictions"].collect()

    harness = FileStreamHarness(awkward_tables, "rated_reviews", tmp_path)
    scored = harness.interrupted(score_and_delete_training_data)
    rows = read_table_rows(awkward_tables, "rated_reviews")
    texts = {
        row["review_id"]: (row["review_text"] or "").strip(" ").lower() for row in rows
    }
    assert sorted(row.review_id for row in scored) == sorted(
        id_ for id_ in texts if texts[id_]
    )
    text_predictions = {(texts[row.review_id], row.prediction) for row in scored}
    assert len(text_predictions) == len(dict(text_predictions))


def test_each_word_falls_in_two_processing_time_windows(spark, tmp_path):
    # The chat lines are synthetic test data.
    paths = (str(tmp_path / "in"), str(tmp_path / "out"))
    started_at = time.time()
    write_lines(tmp_path / "in" / "1.txt", "hello hello", "")
    chat.count_words_by_clock(spark, *paths)
    delete_last_commit(tmp_path / "out")
    write_lines(tmp_path / "in" / "2.txt", "hello again")
    totals = Counter()
    for *window, word, count in chat.count_words_by_clock(spark, *paths)[
        "counts"
    ].collect():
        start, end = (bound.replace(tzinfo=timezone.utc) for bound in window)
        assert start.timestamp() % 5 == 0 and (end - start).total_seconds() == 10
        assert started_at < end.timestamp() and start.timestamp() <= time.time()
        totals[word] += count
    assert totals == {"hello": 6, "again": 2, "": 2}


def test_processing_time_query_counts_each_word_twice(spark, small_tables, statements):
    totals_df = (
        stream_clock_window_word_count(spark, small_tables)
        .groupBy("word")
        .sum("word_count")
    )
    halved_df = totals_df.toDF("word", "twice").selectExpr(
        "word", "twice / 2 AS word_count"
    )
    assert_matches_sql(halved_df, small_tables, statements["stream_word_count"])


def test_batch_writes_only_updated_lanes(spark, tmp_path):
    header = ",".join(AIRLINE_ROUTES.schema.names)
    for name, lines in (("1", ["XY,A,B,,0,", "XY,,D,,0,"] * 6), ("2", ["ZZ,,D,,0,"])):
        write_lines(tmp_path / "in" / name, header, *lines)
        lanes_df = routes.track_lanes(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )["lanes"]
    assert_rows(lanes_df, [("A", "B", 6, 1), (None, "D", 7, 2)])
    latest_batch_dir = max((tmp_path / "out" / "lanes").iterdir())
    assert_rows(spark.read.parquet(str(latest_batch_dir)), [(None, "D", 7, 2)])
    assert not (tmp_path / "out" / "checkpoint" / "state").exists()


def test_closed_windows_retain_counts_and_drop_late_events(spark, tmp_path):
    # The chat lines are synthetic test data.
    paths = (str(tmp_path / "in"), str(tmp_path / "out"))
    header = ",".join(CHAT_LINES.schema.names)
    options = {"window": "1 hour", "slide": "1 hour", "close_after": "1 hour"}
    with pytest.raises(ValueError, match="update mode"):
        chat.count_words_by_arrival(spark, *paths, **options)
    options |= {"source_format": "csv", "output_mode": "update"}
    for name in ("1.csv", "2.csv"):
        lines = "1,2024-01-01T08:10:00,,early", "2,2024-01-01T12:10:00,,late"
        write_lines(tmp_path / "in" / name, header, *lines)
        counts_df = chat.count_words_by_arrival(spark, *paths, **options)["counts"]
    assert_rows(counts_df.select("word", "word_count"), [("early", 1), ("late", 2)])


def test_stream_with_trigger_interval_publishes_until_stopped(spark, tmp_path, capsys):
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    write_lines(tmp_path / "in" / "1.txt", "tick tick")
    options = {"pace": TriggerConfig(interval="100 milliseconds"), "shown_rows": 5}
    job_thread = threading.Thread(
        target=chat.count_words, args=(spark, *paths), kwargs=options
    )
    job_thread.start()
    while job_thread.is_alive() and not spark.streams.active:
        time.sleep(0.05)
    (query,) = spark.streams.active
    sink_table = StreamTable(
        spark, str(tmp_path / "out/counts"), "word string, word_count long"
    )
    try:
        query.processAllAvailable()
        assert_rows(sink_table.read(), [("tick", 2)])
        Path(write_lines(tmp_path / "2.txt", "tick tock")).rename(
            tmp_path / "in" / "2.txt"
        )
        query.processAllAvailable()
        assert_rows(sink_table.read(), [("tick", 3), ("tock", 1)])
    finally:
        query.stop()
        job_thread.join()
    assert "tock" in capsys.readouterr().out


def test_read_chat_stream_accepts_socket_and_rejects_unknown_format(spark):
    assert chat_lines(spark, "example.invalid:9999", "socket", FILE_BY_FILE).isStreaming
    with pytest.raises(ValueError, match="unknown source format"):
        chat_lines(spark, "anywhere", "pigeon", FILE_BY_FILE)


def test_stream_table_compacts_parts_and_ignores_replayed_batches(spark, tmp_path):
    def open_table():
        return StreamTable(spark, str(tmp_path), "key long, count long", summed_counts)

    def make_batch(batch_id):
        return spark.range(0, 2, 1, 1).selectExpr(
            f"id * {batch_id + 1} AS key", "1L AS count"
        )

    open_table().add(make_batch(0), 0)
    # Simulate a partial file left by a crash during a write.
    write_lines(
        tmp_path / "batches-0000000001-0000000001" / "part-0.parquet", "half a file"
    )
    table = open_table()
    assert_rows(table.read(), [(0, 1), (1, 1)])
    for batch_id in [0, 1, 2, 3, 4, 5, 6, 7, 7, 8]:
        table.add(make_batch(batch_id), batch_id)
    assert_rows(open_table().read(), [(0, 9), *((key, 1) for key in range(1, 10))])
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        open_table().add(make_batch(0), 0)
    # The directories for batches 0 and 1 are retained because other runs created them.
    batch_ranges = sorted(
        tuple(map(int, path.name.split("-")[1:])) for path in tmp_path.iterdir()
    )
    assert batch_ranges == [(0, 0), (0, 7), (1, 1), (8, 8)]


def test_ledger_batch_does_not_scan_historical_posts(spark, tmp_path, monkeypatch):
    row_counts, original_scan = [], StreamTable._scan

    def spy_scan(table, parts):
        row_counts.append(original_scan(table, parts).count())
        return original_scan(table, parts)

    monkeypatch.setattr(StreamTable, "_scan", spy_scan)
    paths = (str(tmp_path / "drop"), str(tmp_path / "out"))
    original_conf = spark.conf.getAll
    for name, ids in (("a +%.csv", range(100)), ("b.csv", range(97, 102))):
        # The first line is treated as the header even though it looks like a data row.
        write_lines(tmp_path / "drop" / name, *(f"{id_}" + "," * 11 for id_ in ids))
        ledger_df = exports.keep_export_ledger(spark, *paths)["ledger"]
    assert_rows(
        ledger_df, [("a +%.csv", 1, 99, 99, 99, 0, 99), ("b.csv", 2, 4, 4, 2, 2, 101)]
    )
    assert max(row_counts) == 2 and spark.conf.getAll == original_conf


def test_line_order_is_preserved_across_splits_and_arrow_batches(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 100})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    texts = [str(number) for number in range(200)]
    scan_df = with_file_split(spark.read.text(write_lines(tmp_path / "a.csv", *texts)))
    lines = dict(with_line_order(scan_df).select("line_no", "value").collect())
    assert lines[1] == "0" and [lines[line_no] for line_no in sorted(lines)] == texts


def test_small_batch_lines_are_numbered_in_one_spark_job(spark, tmp_path):
    df = with_file_split(
        spark.read.text(write_lines(tmp_path / "a +%.csv", "head", "", "last"))
    )
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "numbering")
    try:
        lines = numbered(df.withColumnRenamed("value", "line_text")).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert lines == [
        ("a +%.csv", 1, "head"),
        ("a +%.csv", 2, ""),
        ("a +%.csv", 3, "last"),
    ]
    assert len(tracker.getJobIdsForGroup("numbering")) == 1


def test_small_export_is_aggregated_without_shuffle(spark, tmp_path, monkeypatch):
    plans, original_replace = [], StreamTable.replace

    def spy_replace(table, df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_replace(table, df, batch_id)

    monkeypatch.setattr(StreamTable, "replace", spy_replace)
    for name in ("a.csv", "b.csv"):
        write_lines(tmp_path / "drop" / name, "header", "1,x,1/2/2020 3:04")
    outputs = exports.count_posts_per_date(
        spark, str(tmp_path / "drop"), str(tmp_path / "out")
    )
    assert_rows(outputs["counts"], [("1/2/2020", 2)])
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("files_per_batch", [1, 0])
def test_header_detection_numbers_lines_only_for_multi_file_batches(
    spark, configure, tmp_path, monkeypatch, files_per_batch
):
    configure({"spark.sql.files.maxPartitionBytes": 100})
    if files_per_batch == 1:
        for module in ("jobs.exports", "streaming.sources"):
            monkeypatch.delattr(f"tallyloom.{module}.numbered")
    # The first line is treated as the header even if it is blank or looks like a data row.
    write_lines(tmp_path / "drop" / "a.csv", *["1,x,1/2/2020 3:04"] * 30)
    write_lines(tmp_path / "drop" / "b.csv", "", "1,x,1/3/2020 3:04", " ")
    paths = str(tmp_path / "drop"), str(tmp_path / "out")
    outputs = exports.count_posts_per_date(
        spark, *paths, pace=TriggerConfig(files_per_batch)
    )
    assert_rows(outputs["counts"], [("1/2/2020", 29), ("1/3/2020", 1)])
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_batch_does_not_relist_files_from_earlier_batches(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(
        "tallyloom.streaming.tables.list_names",
        lambda *args: calls.append(args) or list_names(*args),
    )
    paths = str(tmp_path / "drop"), str(tmp_path / "out")
    for index in range(11):
        write_lines(tmp_path / "drop" / f"{index}.csv", "header", "1,x,1/2/2020 3:04")
    assert_rows(
        exports.count_posts_per_date(spark, *paths)["counts"], [("1/2/2020", 11)]
    )
    file_log = (tmp_path / "out/checkpoint/sources/0").glob("[0-9]*")
    assert sum(entry.read_text().count(".csv") for entry in file_log) == 11
    assert len(calls) <= 2

    write_lines(tmp_path / "drop" / "late.csv", "header", "1,x,1/2/2020 3:04")
    assert_rows(
        exports.count_posts_per_date(spark, *paths)["counts"], [("1/2/2020", 12)]
    )


def test_stream_resumes_from_file_log_with_shorter_compaction_interval(
    spark, tmp_path, monkeypatch
):
    def ingest_exports(*names):
        for name in names:
            write_lines(
                tmp_path / "drop" / f"{name}.csv", "header", "1,x,1/2/2020 3:04"
            )
        return exports.count_posts_per_date(
            spark, str(tmp_path / "drop"), str(tmp_path / "out")
        )

    with monkeypatch.context() as patch:
        patch.setitem(FILE_LOG_SETTINGS, *FILE_LOG_SETTINGS, 2)
        ingest_exports("a", "b", "c")
    assert (tmp_path / "out/checkpoint/sources/0/1.compact").exists()
    assert_rows(ingest_exports("d", "e")["counts"], [("1/2/2020", 5)])
