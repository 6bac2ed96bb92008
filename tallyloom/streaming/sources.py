"""Streaming readers for tables, export files and chat lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader

from tallyloom.filesystem import is_file
from tallyloom.functions.clock import timestamp_to_ntz
from tallyloom.sources.positions import (
    FILE_NAME_EXPR,
    with_line_numbers,
    with_file_split,
)
from tallyloom.sources.readers import CSV_DIALECT, partition_count
from tallyloom.sources.schemas import CHAT_LINES, POST_LINES, TableSpec
from tallyloom.streaming.runner import TriggerConfig


def _build_stream_reader(
    spark: SparkSession, trigger: TriggerConfig
) -> DataStreamReader:
    options = (
        {"maxFilesPerTrigger": trigger.files_per_batch}
        if trigger.files_per_batch
        else {}
    )
    return spark.readStream.options(**options)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, as file streams accept only directories and globs."""
    if not is_file(spark, path):
        return path
    directory, slash, name = path.rpartition("/")
    return directory + slash + "{" + re.sub(r"([][{},*?\\])", r"\\\1", name) + "}"


def read_table_stream(
    spark: SparkSession,
    source: str,
    table: TableSpec,
    source_format: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Stream rows from a directory of ``parquet``, ``json`` or ``csv`` (with header) files."""
    if source_format not in ("parquet", "json", "csv"):
        raise ValueError(f"unknown source format {source_format!r}")
    reader = (
        _build_stream_reader(spark, trigger).schema(table.schema).format(source_format)
    )
    if source_format == "csv":
        # Fail on a header that doesn't match the schema instead of silently ignoring it.
        reader = reader.options(**CSV_DIALECT, header=True, enforceSchema=False)
    return reader.load(_to_stream_path(spark, source))


def read_export_stream(
    spark: SparkSession, source: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream raw lines from CSV exports. Pass each micro-batch to ``numbered``.

    Spark's CSV reader would skip some malformed lines, which the export jobs must account for.
    """
    lines = _build_stream_reader(spark, trigger).text(_to_stream_path(spark, source))
    return with_file_split(lines).withColumnRenamed("value", "line_text")


def numbered(batch_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for a ``read_export_stream`` batch.

    A single-partition batch is numbered within its task, which avoids a separate counting pass.
    """
    if partition_count(batch_df) == 1:
        line_no_expr = (
            "row_number() OVER (PARTITION BY _file ORDER BY _split_start, _count)"
        )
        indexed_df = batch_df.selectExpr(
            "*", "monotonically_increasing_id() AS _count"
        ).coalesce(1)
        return indexed_df.selectExpr(
            FILE_NAME_EXPR, f"bigint({line_no_expr}) AS line_no", "line_text"
        )
    return with_line_numbers(batch_df, fixed_splits=True).select(
        *POST_LINES.schema.names
    )


def drop_headers(batch_df: DataFrame, trigger: TriggerConfig) -> DataFrame:
    """Drop the first line of each file from a ``read_export_stream`` micro-batch.

    In a single-file batch the header is the first row scanned, so no line numbering is needed.
    """
    if trigger.files_per_batch == 1:
        return batch_df.filter("monotonically_increasing_id() > 0")
    return numbered(batch_df).filter("line_no > 1")


def chat_lines(
    spark: SparkSession, source: str, source_format: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream ``line_text``, ``received_at`` and ``sent_at`` from any ``read_table_stream`` source.

    Raw lines can also come from a directory of ``text`` files or a ``socket`` at ``host:port``.
    These are stamped with processing time. A socket isn't replayable, so it can't be resumed.
    """
    if source_format == "text":
        raw_df = _build_stream_reader(spark, trigger).text(
            _to_stream_path(spark, source)
        )
    elif source_format == "socket":
        host, _, port = source.rpartition(":")
        raw_df = spark.readStream.load(format="socket", host=host, port=port)
    else:
        return read_table_stream(spark, source, CHAT_LINES, source_format, trigger)
    now = timestamp_to_ntz(current_timestamp())
    return raw_df.select(now, now, "value").toDF("received_at", "sent_at", "line_text")
