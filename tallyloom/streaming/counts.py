"""Word and key counts. The same transformations work on streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, explode_outer, window

from tallyloom.functions.clock import ntz_to_timestamp, timestamp_to_ntz
from tallyloom.functions.text import is_content_word, split_on_spaces
from tallyloom.operators.relational import count_by
from tallyloom.operators.text import with_words
from tallyloom.streaming.runner import TriggerConfig, run_stream
from tallyloom.streaming.tables import StreamTable


def word_counts(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` on single spaces and return the ``word_count`` of each ``word``."""
    words = lines.select(explode(split_on_spaces(col("line_text"))).alias("word"))
    return count_by(words, ["word"], "word_count")


def windowed_word_counts(
    lines: DataFrame,
    time: Column,
    duration: str,
    slide: str,
    watermark: str | None = None,
) -> DataFrame:
    """Compute ``word_counts`` per sliding window over ``time``, a TIMESTAMP_NTZ column in UTC.

    Windows start at multiples of ``slide`` since the Unix epoch and are end-exclusive. With a
    ``watermark``, a stream finalizes windows that are that far behind the latest event time.
    """
    events_df = lines.withColumn("_time", ntz_to_timestamp(time))
    events_df = events_df.withWatermark("_time", watermark) if watermark else events_df
    windowed_df = events_df.select(window("_time", duration, slide), "line_text")
    words = windowed_df.select(
        "window", explode(split_on_spaces(col("line_text"))).alias("word")
    )
    return count_by(words, ["window", "word"], "word_count").select(
        timestamp_to_ntz(col("window.start")).alias("window_start"),
        timestamp_to_ntz(col("window.end")).alias("window_end"),
        "word",
        "word_count",
    )


def meaningful_words_per_minute(lines: DataFrame, time: str) -> DataFrame:
    """Count lowercased words per ``minute_start``, excluding stop words."""
    words = with_words(lines, "line_text").select(
        time, explode_outer("words").alias("word")
    )
    minute_start = window(time, "1 minute")["start"].alias("minute_start")
    return count_by(
        words.filter(is_content_word("word")), [minute_start, "word"], "word_count"
    )


def summed_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts per key. The last column is the count and the others form the key."""
    *key_cols, count_col = counts.columns
    return counts.groupBy(*key_cols).agg(F.sum(count_col).alias(count_col))


def newest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest running count (the last column) per key, assuming counts only increase."""
    *key_cols, count_col = counts.columns
    return counts.groupBy(*key_cols).agg(F.max(count_col).alias(count_col))


def write_streaming_counts(
    counts: DataFrame,
    output_dir: str,
    trigger: TriggerConfig,
    output_mode: str,
    preview_rows: int = 0,
) -> DataFrame:
    """Write streaming counts to the ``counts`` table in ``output_dir`` and return that table.

    In ``complete`` mode each batch writes the full result. In ``update`` mode it writes only the
    changed counts, which suits results that are much larger than a batch. Up to ``preview_rows``
    rows of the table are printed after each batch.
    """
    table = StreamTable(
        counts.sparkSession, f"{output_dir}/counts", counts.schema, newest_counts
    )
    write_batch = table.replace if output_mode == "complete" else table.add

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if preview_rows:
            table.read().show(preview_rows, truncate=False)

    run_stream(counts, output_dir, on_batch, trigger, output_mode)
    return table.finish()
