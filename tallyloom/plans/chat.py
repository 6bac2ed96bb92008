"""Queries on chat lines. Streaming queries return the final result of the stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallyloom.functions.text import split_on_spaces
from tallyloom.jobs import chat
from tallyloom.operators.sketches import estimate_frequent_values
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import CHAT_LINES
from tallyloom.sources.sinks import Outputs
from tallyloom.streaming.runner import ALL_AT_ONCE
from tallyloom.workspace import frees_scratch, scratch_path


def _run_streaming_job(
    job: Callable[..., Outputs], spark: SparkSession, data_dir: str
) -> Outputs:
    paths = CHAT_LINES.path(data_dir), scratch_path(spark, "chat")
    return job(spark, *paths, source_format="parquet", pace=ALL_AT_ONCE)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return _run_streaming_job(chat.count_words, spark, data_dir)["counts"]


def stream_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 10-second arrival-time windows that slide every 5 seconds."""
    return _run_streaming_job(chat.count_words_by_arrival, spark, data_dir)["counts"]


def stream_clock_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in sliding processing-time windows."""
    return _run_streaming_job(chat.count_words_by_clock, spark, data_dir)["counts"]


def stream_event_time_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in sliding event-time windows, dropping lines over 10 minutes late."""
    return _run_streaming_job(chat.count_words_by_send_time, spark, data_dir)["counts"]


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per minute, excluding stop words."""
    return _run_streaming_job(chat.track_trending_words, spark, data_dir)["board"]


@frees_scratch
def approx_frequent_words(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Estimate counts for the most frequent words without counting the full vocabulary."""
    word = explode(split_on_spaces(col("line_text"))).alias("word")
    words = load(spark, data_dir, CHAT_LINES).select(word).filter(col("word") != "")
    return estimate_frequent_values(words, "word", share).withColumnRenamed(
        "total", "total_words"
    )
