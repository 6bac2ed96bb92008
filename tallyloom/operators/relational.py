"""Common DataFrame operations: casting, splitting, profiling, deduplication and joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.functions.holdout import is_training
from tallyloom.operators.skew import salted_join


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that can't be cast become null."""
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return a DataFrame that reads it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name})


def holdout_split(
    df: DataFrame, *keys: str, tenths: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` deterministically by ``keys`` into training and test sets."""
    is_train = is_training(*keys, tenths=tenths)
    return df.filter(is_train), df.filter(~is_train)


def count_by(
    df: DataFrame, keys: Sequence[Column | str], name: str = "count"
) -> DataFrame:
    """Count the rows for each combination of ``keys``, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row ``summary`` to every row as literals, avoiding a join."""
    summary_row = summary.first()
    return df.withColumns(
        {
            field.name: lit(summary_row[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, min, max, sums and mean of integer columns, one row per ``column_name``.

    All statistics derive from one count per distinct value, so the exact distinct metrics need no
    extra pass. ``min_text`` and ``max_text`` are the lexicographic min and max, as seen by a tool
    that reads the numbers as strings, where ``9`` sorts after ``4000``.
    """
    unpivoted = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    value = col("value").cast("bigint")
    text = col("value").cast("string")
    non_null_count = F.sum(when(value.isNotNull(), col("count")).otherwise(0))
    value_sum = F.sum(value * col("count"))
    return (
        count_by(unpivoted, ["column_name", "value"])
        .groupBy("column_name")
        .agg(
            non_null_count.alias("value_count"),
            (F.sum("count") - non_null_count).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            value_sum.alias("value_sum"),
            F.sum(value).alias("distinct_sum"),
            try_divide(value_sum, non_null_count).alias("mean"),
            F.min(text).alias("min_text"),
            F.max(text).alias("max_text"),
        )
    )


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest record per key by ``order_by``, optionally with the key's row count.

    Uses an aggregate instead of a window, so each input partition shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    # Spark uses a sort-based aggregate here; a leading hash avoids comparing long, similar ids.
    latest = df.groupBy(xxhash64(*keys), *keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest"),
        count("*").alias("_count"),
    )
    columns = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return latest.select(
        *columns, *([col("_count").alias(count_as)] if count_as else [])
    )


def join_tables(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key``, keeping every column of both sides. Null keys never match.

    Columns present on both sides, including the join key, get the suffixes ``_l`` and ``_r``.
    Duplicate keys produce every matching pair, and hot keys are spread across tasks.
    """
    shared_columns = set(left.columns) & set(right.columns)

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        keyed = df.withColumn("_key", col(key))
        return keyed.withColumnsRenamed(
            {name: name + suffix for name in shared_columns}
        )

    return salted_join(
        add_suffix(left, "_l"), add_suffix(right, "_r"), "_key", how
    ).drop("_key")
