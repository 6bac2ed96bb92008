"""Operators on raw, unquoted CSV lines with ``file_name``, ``line_no`` and ``line_text`` columns.

Working on raw lines instead of parsed CSV preserves the text and location of malformed records.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructType

from tallyloom.functions import parsing
from tallyloom.functions.arithmetic import sum_counts
from tallyloom.operators.relational import count_by

# Fields that match these patterns are always valid for the type. Longer numbers may be valid too.
FAST_PATH_PATTERNS = {StringType(): "[^,]*+", IntegerType(): "(?:[+-]?[0-9]{1,9}+)?"}


def field_equals(index: int, text: str) -> Column:
    """Check whether a line's field at the zero-based ``index`` is exactly ``text``."""
    line = col("line_text")
    return line.contains(text) & (parsing.field(line, index) == text)


def summarize_lines(lines: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with counts of lines, distinct lines, matches per condition, and fields."""
    occurrences = col("copies")
    return count_by(lines, ["line_text"], "copies").agg(
        sum_counts(occurrences).alias("line_count"),
        count("*").alias("distinct_lines"),
        *(
            sum_counts(when(condition, occurrences)).alias(name)
            for name, condition in conditions.items()
        ),
        sum_counts(occurrences * size(parsing.split_fields(col("line_text")))).alias(
            "field_count"
        ),
    )


def field_frequencies(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each ``field_text`` across all lines and positions."""
    fields = lines.select(
        explode(parsing.split_fields(col("line_text"))).alias("field_text")
    )
    return count_by(fields, ["field_text"], "occurrences")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and the header (first line) of each file."""
    return lines.filter(_is_data_line())


# Cached because every micro-batch needs the same expressions, which take many JVM calls to build.
@cache
def _is_data_line() -> Column:
    return (col("line_no") != 1) & ~parsing.is_blank(col("line_text"))


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate the data lines against a schema of string and 32-bit integer columns.

    Adds a ``reject_reason`` of ``field_count``, ``bad_number``, or null for a valid line.
    """
    return filter_data_lines(lines).withColumn("reject_reason", _reject_reason(schema))


@cache
def _reject_reason(schema: StructType) -> Column:
    if not {column.dataType for column in schema} <= set(FAST_PATH_PATTERNS):
        raise ValueError(
            f"{schema.simpleString()} has columns other than string and int"
        )
    line = col("line_text")
    is_integer = [column.dataType == IntegerType() for column in schema]

    def is_invalid_integer(text: Column, index: Column) -> Column:
        return (
            lit(is_integer)[index] & (text != "") & parsing.parse_integer(text).isNull()
        )

    # A single regex accepts nearly all lines, so only the rest need field-by-field validation.
    fast_path_regex = (
        "^" + ",".join(FAST_PATH_PATTERNS[column.dataType] for column in schema) + r"\z"
    )
    return (
        when(line.rlike(fast_path_regex), None)
        .when(size(parsing.split_fields(line)) != len(schema), "field_count")
        .when(
            size(F.filter(parsing.split_fields(line), is_invalid_integer)) > 0,
            "bad_number",
        )
    )


def with_typed_fields(valid_lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's columns to lines that passed ``validate_lines``. Empty fields are null."""
    split_lines = valid_lines.withColumn(
        "_fields", parsing.split_fields(col("line_text"))
    )
    return split_lines.withColumns(_typed_fields(schema)).drop("_fields")


@cache
def _typed_fields(schema: StructType) -> dict[str, Column]:
    return {
        column.name: nullif(get("_fields", index), lit("")).try_cast(column.dataType)
        for index, column in enumerate(schema)
    }


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in a file's header.

    Header names and values are aggregated together, which avoids joining lines to their header.
    """
    is_header = col("line_no") == 1
    text = col("text")
    is_value = ~is_header & (text != "")
    cells = lines.filter(is_header | ~parsing.is_blank(col("line_text"))).select(
        "file_name",
        "line_no",
        posexplode(parsing.split_fields(col("line_text"))).alias("index", "text"),
    )
    # With the name as a grouping key, this large first step needs only numeric hash aggregates.
    partial_stats = cells.groupBy(
        "file_name", "index", when(is_header, text).alias("column_name")
    ).agg(
        count_if(is_value).alias("value_count"),
        F.max(when(is_value, parsing.infer_type_index(text))).alias("widest"),
    )
    widest_type = get(lit(list(parsing.INFERRED_TYPES)), F.max("widest"))
    return (
        partial_stats.groupBy("file_name", (col("index") + 1).alias("column_position"))
        .agg(
            F.max("column_name").alias("column_name"),
            F.sum("value_count").alias("value_count"),
            coalesce(widest_type, lit("string")).alias("inferred_type"),
        )
        .filter(col("column_name").isNotNull())
    )
