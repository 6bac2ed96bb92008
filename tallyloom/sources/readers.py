"""Batch readers for Parquet tables, CSV files with headers and plain text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyloom.sources.positions import (
    SPLIT_COLUMNS,
    with_line_numbers,
    with_positions,
    with_file_split,
)
from tallyloom.sources.schemas import POST_LINES, TableSpec

# Quotes inside quoted fields are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Load a Parquet table from ``data_dir`` using its declared schema."""
    return spark.read.schema(table.schema).parquet(table.path(data_dir))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    infer: bool = False,
    multi_line: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV with an explicit ``schema``, an inferred schema or, by default, string columns.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    If ``line_end`` is omitted, it is detected from the first line break of each file.
    """
    reader = spark.read.options(**CSV_DIALECT, header=header, inferSchema=infer)
    return reader.csv(path, schema, multiLine=multi_line, lineSep=line_end)


def read_table(
    spark: SparkSession,
    path: str,
    table: TableSpec,
    input_format: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``columns`` (default: all) from a job's input and conform them to the table's schema.

    ``input_format`` is ``parquet``, ``csv`` or ``multiline_csv``; by default a path ending in
    ``.csv`` is read as CSV. Header matching ignores case, spaces and underscores. Values that
    can't be cast become null, and a missing column raises an error.
    """
    input_format = input_format or (
        "csv" if path.rstrip("/").endswith(".csv") else "parquet"
    )
    if input_format == "parquet":
        raw_df = spark.read.parquet(path)
    elif input_format in ("csv", "multiline_csv"):
        raw_df = read_csv(spark, path, multi_line=input_format == "multiline_csv")
    else:
        raise ValueError(f"unknown input format {input_format!r}")

    target_fields = [table.schema[name] for name in columns or table.schema.names]
    source_fields = {_normalize_header(source.name): source for source in raw_df.schema}
    matched = {}
    for target in target_fields:
        source = source_fields.get(_normalize_header(target.name)) or source_fields.get(
            table.aliases.get(target.name)
        )
        if source is not None:
            matched[target.name] = _cast_column(source, target.dataType).alias(
                target.name
            )
        elif input_format == "parquet" or target.name not in table.positions:
            raise ValueError(
                f"{path} has no column {target.name!r}, only {raw_df.columns}"
            )
    if len(matched) == len(target_fields):
        return raw_df.select(*matched.values())

    numbered_df = with_positions(
        with_file_split(raw_df).select(
            *SPLIT_COLUMNS, struct(*matched.values()).alias("row")
        )
    )
    column_map = dict(table.positions) | {name: f"row.{name}" for name in matched}
    return numbered_df.select(
        *(col(column_map[c.name]).cast(c.dataType).alias(c.name) for c in target_fields)
    )


def _normalize_header(header: str) -> str:
    return re.sub(r"[\W_]", "", header.lower())


def _cast_column(field: StructField, data_type: DataType) -> Column:
    column = col(f"`{field.name}`")
    if field.dataType == data_type:
        return column
    if isinstance(field.dataType, StringType) and isinstance(data_type, IntegralType):
        # Spreadsheets export integers as "12.0".
        column = regexp_replace(column, r"\.0*\s*\z", "")
    return column.try_cast(data_type)


def read_lines(
    spark: SparkSession,
    path: str,
    input_format: str = "text",
    skip_header: bool = False,
) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from text files or a table of lines."""
    if input_format == "text":
        raw_df = with_file_split(spark.read.text(path)).withColumnRenamed(
            "value", "line_text"
        )
        lines = with_line_numbers(raw_df).select(*POST_LINES.schema.names)
    else:
        lines = read_table(spark, path, POST_LINES, input_format)
    return lines.filter(col("line_no") != 1) if skip_header else lines


def read_line_texts(
    spark: SparkSession, path: str, input_format: str = "text"
) -> DataFrame:
    """Read only ``line_text``, avoiding the cost of line numbering."""
    if input_format == "text":
        return spark.read.text(path).withColumnRenamed("value", "line_text")
    return read_table(spark, path, POST_LINES, input_format, ["line_text"])


def ensure_min_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Repartition up to ``min_partitions``, skipping the shuffle if there are already enough."""
    return (
        df.repartition(min_partitions)
        if min_partitions > max(1, partition_count(df))
        else df
    )


def partition_count(df: DataFrame) -> int:
    """Return the number of input partitions, including empty ones."""
    return df.rdd.getNumPartitions()
