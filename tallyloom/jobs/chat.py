"""Restartable word count jobs over a stream of chat lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    desc,
    lit,
    make_dt_interval,
)

from tallyloom.functions.clock import timestamp_to_ntz
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.sources.sinks import Outputs
from tallyloom.streaming import counts
from tallyloom.streaming.runner import FILE_BY_FILE, TriggerConfig, run_stream
from tallyloom.streaming.sources import chat_lines
from tallyloom.streaming.tables import StreamTable
from tallyloom.workspace import run_concurrently, frees_scratch, materialize

WINDOW_DURATION = "10 seconds"
SLIDE_DURATION = "5 seconds"


@frees_scratch
def count_words(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    source_format: str = "text",
    output_mode: str = "complete",
    shown_rows: int = 0,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Maintain a running count of every word in a stream of lines.

    Writes ``counts``.
    """
    word_counts = counts.word_counts(chat_lines(spark, source, source_format, pace))
    return {
        "counts": counts.write_streaming_counts(
            word_counts, output_dir, pace, output_mode, shown_rows
        )
    }


@frees_scratch
def count_words_by_arrival(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    source_format: str = "parquet",
    window: str = WINDOW_DURATION,
    slide: str = SLIDE_DURATION,
    close_after: str | None = None,
    output_mode: str = "complete",
    shown_rows: int = 0,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Maintain word counts in sliding windows over arrival time.

    Writes ``counts``. By default there is no watermark, so late lines are never dropped. To bound
    the state of a long-running query, use ``update`` mode and set ``close_after`` to a watermark
    delay such as ``1 hour``. Closed windows then remain in the table, but late lines are ignored.
    """
    if close_after and output_mode == "complete":
        raise ValueError(
            "the complete mode keeps every window open; use the update mode"
        )
    lines = chat_lines(spark, source, source_format, pace)
    word_counts = counts.windowed_word_counts(
        lines, col("received_at"), window, slide, close_after
    )
    return {
        "counts": counts.write_streaming_counts(
            word_counts, output_dir, pace, output_mode, shown_rows
        )
    }


@frees_scratch
def count_words_by_clock(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    source_format: str = "text",
    window: str = WINDOW_DURATION,
    slide: str = SLIDE_DURATION,
    shown_rows: int = 0,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Maintain word counts in sliding windows over processing time.

    Writes ``counts``. Batch timestamps are checkpointed, so replayed lines get the same timestamp.
    Processing time only advances, so expired windows are evicted and the state stays bounded.
    """
    lines = chat_lines(spark, source, source_format, pace)
    processing_time = timestamp_to_ntz(current_timestamp())
    # The watermark delay tolerates a restart on a machine whose clock is slightly behind.
    word_counts = counts.windowed_word_counts(
        lines, processing_time, window, slide, watermark="10 minutes"
    )
    return {
        "counts": counts.write_streaming_counts(
            word_counts, output_dir, pace, "update", shown_rows
        )
    }


@frees_scratch
def count_words_by_send_time(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    source_format: str = "parquet",
    window: str = WINDOW_DURATION,
    slide: str = SLIDE_DURATION,
    max_delay_seconds: int = 600,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Maintain word counts in sliding windows over event time (``sent_at``).

    Writes ``counts``, plus ``set_aside`` for lines that arrived too late or have no event time.
    Lateness is evaluated per line. With a watermark, one sender whose clock runs ahead could close
    the windows for all others, so the query is stateless and each batch adds its counts to a table.
    """
    lines = chat_lines(spark, source, source_format, pace)
    min_sent_at = col("received_at") - make_dt_interval(secs=lit(max_delay_seconds))
    is_on_time = coalesce(col("sent_at") >= min_sent_at, lit(False))

    def count_on_time_words(batch_df: DataFrame) -> DataFrame:
        return counts.windowed_word_counts(
            batch_df.filter(is_on_time), col("sent_at"), window, slide
        )

    counts_table = StreamTable(
        spark,
        f"{output_dir}/counts",
        count_on_time_words(lines).schema,
        counts.summed_counts,
    )
    quarantine = StreamTable(spark, f"{output_dir}/set_aside", lines.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: counts_table.add(count_on_time_words(batch_df), batch_id),
            lambda: quarantine.add(batch_df.filter(~is_on_time), batch_id),
        )

    run_stream(lines, output_dir, process_batch, pace)
    return {"counts": counts_table.finish(), "set_aside": quarantine.finish()}


@frees_scratch
def track_trending_words(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    source_format: str = "parquet",
    places: int = 5,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Maintain a per-minute leaderboard of the most frequent content words in a stream of lines.

    Writes ``board``. Counts are stored in a table, so the query is stateless and never drops late
    lines. Counts only increase, so a word can enter the leaderboard only in a batch that contains
    it. Each batch therefore adds its own top words, ranked by cumulative count, and leaves other
    minutes unchanged.
    """
    lines = chat_lines(spark, source, source_format, pace)
    count_per_minute = partial(counts.meaningful_words_per_minute, time="received_at")

    def rank_top_words(candidates: DataFrame) -> DataFrame:
        latest_counts = counts.newest_counts(candidates.drop("place"))
        return top_n_per_group(
            latest_counts, "minute_start", [desc("word_count"), "word"], places
        )

    counts_table = StreamTable(
        spark,
        f"{output_dir}/counts",
        count_per_minute(lines).schema,
        counts.summed_counts,
    )
    leaderboard = StreamTable(
        spark,
        f"{output_dir}/board",
        rank_top_words(counts_table.read()).schema,
        rank_top_words,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(count_per_minute(batch_df))
        counts_table.add(batch_counts, batch_id)
        minute_bounds = batch_counts.agg(
            F.min("minute_start"), F.max("minute_start")
        ).first()
        min_minute, max_minute = (
            lit(minute and str(minute)).cast("timestamp_ntz")
            for minute in minute_bounds
        )
        updated_counts = counts_table.read(batch_counts.drop("word_count"))
        leaderboard.add(
            rank_top_words(
                updated_counts.filter(
                    col("minute_start").between(min_minute, max_minute)
                )
            ),
            batch_id,
        )

    run_stream(lines, output_dir, process_batch, pace)
    counts_table.finish()
    return {"board": leaderboard.finish()}
