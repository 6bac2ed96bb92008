"""Line numbering for records from text and CSV scans.

Files are read as splits across many tasks. Each task numbers its own records, and a per-split
offset table converts those ids to line numbers, so no file has to fit in a single task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from tallyloom.operators.ranking import with_row_number, with_running_total
from tallyloom.sources.memory import from_rows
from tallyloom.workspace import materialize

SPLIT_COLUMNS = ["_file", "_split_start"]
FILE_NAME_EXPR = (
    "url_decode(replace(substring_index(_file, '/', -1), '+', '%2B')) AS file_name"
)


def with_file_split(df: DataFrame) -> DataFrame:
    """Add each record's file path and split start offset to a batch or streaming file scan."""
    return df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_split_start": col("_metadata.file_block_start"),
        }
    )


def with_line_numbers(df: DataFrame, fixed_splits: bool = False) -> DataFrame:
    """Add ``file_name`` and a 1-based ``line_no`` to the output of ``with_file_split``.

    The input is read twice. A file scan may be split differently each time it is planned, so
    it is materialized first unless ``fixed_splits`` is set, as it can be for a micro-batch.
    """
    indexed_df = df.withColumn("_count", monotonically_increasing_id())
    if not fixed_splits:
        indexed_df = materialize(indexed_df)
    # Safe to collect: the driver already holds one entry per split to plan the scan.
    splits = (
        indexed_df.groupBy(*SPLIT_COLUMNS).agg(count("*"), F.max("_count")).collect()
    )
    offsets, line_counts = [], Counter()
    for file, split_start, row_count, max_id in sorted(splits):
        line_counts[file] += row_count
        offsets.append(
            (
                file,
                split_start,
                unquote(file.rpartition("/")[2]),
                line_counts[file] - max_id,
            )
        )

    if len(offsets) == 1:
        ((*_, file_name, offset),) = offsets
        offset_df = indexed_df.withColumns(
            {"file_name": lit(file_name), "_shift": lit(offset)}
        )
    else:
        schema = "_file string, _split_start long, file_name string, _shift long"
        offset_df = indexed_df.join(
            from_rows(df.sparkSession, offsets, schema), SPLIT_COLUMNS
        )
    numbered_df = offset_df.withColumn("line_no", col("_count") + col("_shift"))
    return numbered_df.drop("_split_start", "_count", "_shift")


def with_line_order(df: DataFrame) -> DataFrame:
    """Like ``with_line_numbers``, but ``line_no`` may have gaps between the splits of a file.

    Each split is numbered from its byte offset. This takes a single pass, so it works on streams.
    """

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_seen = Counter()
        for batch in batches:
            line_numbers = np.arange(len(batch))
            table = pa.table(batch.select(SPLIT_COLUMNS)).append_column(
                "row", pa.array(line_numbers)
            )
            spans = table.group_by(SPLIT_COLUMNS, False).aggregate(
                [("row", "min"), ("row", "count")]
            )
            for span in spans.to_pylist():
                split = (span["_file"], span["_split_start"])
                start = span["row_min"]
                line_numbers[start : start + span["row_count"]] += (
                    split[1] + rows_seen[split] + 1 - start
                )
                rows_seen[split] += span["row_count"]
            yield batch.append_column("line_no", pa.array(line_numbers))

    schema = df.selectExpr("*", "0L AS line_no").schema
    return df.mapInArrow(add_line_numbers, schema).selectExpr("*", FILE_NAME_EXPR)


def with_positions(df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no``, plus a global ``file_no`` and ``row_no`` ordered by file path."""
    numbered_df = with_line_numbers(df)
    files_df = numbered_df.groupBy("_file").agg(count("*").alias("_size"))
    files_df = with_row_number(files_df, ["_file"], "file_no")
    files_df = with_running_total(files_df, ["_file"], "_size", "_end")
    return (
        numbered_df.join(files_df, "_file")
        .withColumn("row_no", col("_end") - col("_size") + col("line_no"))
        .drop("_file", "_size", "_end")
    )
