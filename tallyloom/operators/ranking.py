"""Top-N and global row numbering without shuffling a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyloom.functions.arithmetic import array_literal
from tallyloom.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows per group sorted by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit before the shuffle as well, so each input partition sends at most
    ``n`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("place"), *other_cols).filter(
        col("place") <= n
    )


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)


def numbered(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Return the rows numbered globally from 1, and the row count. Avoid large ties in ``order_by``."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = partitioned.withColumns(
        {"_range": spark_partition_id(), output_col: row_index_in_partition() + 1}
    )
    return _add_partition_offsets(numbered, output_col)


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add global row numbers like ``numbered``, returning only the DataFrame."""
    return numbered(df, order_by, output_col)[0]


def with_running_total(
    df: DataFrame, order_by: SortOrder, count_col: str, output_col: str
) -> DataFrame:
    """Add an inclusive running total of the non-negative ``count_col``, ordered by ``order_by``."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(output_col, F.sum(count_col).over(window))
    return _add_partition_offsets(local_totals, output_col)[0]


def _add_partition_offsets(
    partitioned: DataFrame, total_col: str
) -> tuple[DataFrame, int]:
    """Convert running totals within sorted range partitions into a global running total.

    Range boundaries are sampled, so the partitions are materialized first to keep them stable.
    Only one total per partition is collected to the driver. The grand total is also returned.
    """
    materialized = materialize(partitioned)
    totals = dict(materialized.groupBy("_range").agg(F.max(total_col)).collect())
    ordered_totals = (
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    )
    offsets = list(accumulate(ordered_totals, initial=0))
    offset = array_literal(offsets, "array<bigint>")[col("_range")]
    return (
        materialized.withColumn(total_col, col(total_col) + offset).drop("_range"),
        offsets[-1],
    )
