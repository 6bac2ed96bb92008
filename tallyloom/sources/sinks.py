"""Batch sinks for CSV and text exports and for the jobs' Parquet output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.filesystem import exists, list_names, touch
from tallyloom.sources.readers import CSV_DIALECT
from tallyloom.workspace import run_concurrently

# A job's output tables, keyed by name.
Outputs = dict[str, DataFrame]

# Cap the file size, because CSV files with quoted line breaks aren't splittable on read.
ROWS_PER_CSV_FILE = 2_000_000
COMPLETION_MARKER = ".complete"


def write_csv(
    rows: DataFrame, path: str, *, header: bool = False, mode: str = "overwrite"
) -> None:
    """Write a directory of CSV files in parallel. Nulls and empty strings become empty fields."""
    writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_CSV_FILE)
    writer.csv(path, mode, header=header, emptyValue="", lineSep="\n")


def write_single_csv(
    report: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    *,
    mode: str = "overwrite",
) -> None:
    """Write a report as one sorted CSV file with a header, for tools that need a single file.

    ``repartition`` keeps the upstream stages parallel; ``coalesce`` would collapse that work
    into the single write task.
    """
    sorted_df = report.repartition(1).sortWithinPartitions(*order_by)
    sorted_df.write.options(**CSV_DIALECT).csv(path, mode, header=True)


def write_text(
    rows: DataFrame, line: Column, path: str, *, mode: str = "overwrite"
) -> None:
    """Write a directory of text files with one ``line`` per row."""
    rows.select(line).write.mode(mode).text(path)


def write_table(
    rows: DataFrame, path: str, *, mode: str = "error", partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(
    spark: SparkSession, directory: str, write_fn: Callable[[str], None]
) -> str:
    """Return the path of the completed output in ``directory``, calling ``write_fn`` if missing.

    Each attempt uses a unique path, so partial output from a crash is never treated as complete.
    """
    for name in list_names(spark, directory):
        if name.endswith(COMPLETION_MARKER):
            return f"{directory}/{name.removesuffix(COMPLETION_MARKER)}"
    path = f"{directory}/{uuid4().hex}"
    write_fn(path)
    touch(spark, path + COMPLETION_MARKER)
    return path


def deliver(
    rows: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a job's output table, overwriting only output from a previous run.

    A marker file next to the table identifies job output, so a mistyped path can't cause data loss.
    """
    spark = rows.sparkSession
    path = f"{output_dir}/{name}"
    marker = f"{output_dir}/_{name}.output"
    if exists(spark, path) and not exists(spark, marker):
        raise FileExistsError(f"{path} wasn't written by a job, so it is not replaced")
    touch(spark, marker)
    return write_table(rows, path, mode="overwrite", partition_by=partition_by)


def publish_tables(output_dir: str, **tables: DataFrame) -> Outputs:
    """Write a job's named output tables concurrently and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(deliver, rows, output_dir, name) for name, rows in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))
