"""Number the points of each series and split long series into blocks."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tallyloom import limits
from tallyloom.functions.arithmetic import integer_divide
from tallyloom.operators.relational import count_by
from tallyloom.operators.skew import with_group_aggregates
from tallyloom.workspace import materialize


@dataclass(frozen=True)
class Series:
    """Points with a ``series_id``, a 1-based ``point_no`` and their series' ``point_count``.

    ``value`` is the name of the value column. Tasks process blocks of up to ``block_size``
    consecutive points, so no series has to fit in a single task. ``most_blocks`` is the number of
    blocks in the longest series.
    """

    points: DataFrame
    value: str
    block_size: int
    most_blocks: int

    @classmethod
    def of(cls, df: DataFrame, value_col: str) -> Series:
        """Build a ``Series`` ordered by ``seq_no``, a 32-bit integer unique per ``series_id``."""
        block_size = limits.POINTS_PER_BLOCK.of(df)
        longest = count_by(df, ["series_id"]).orderBy(desc("count")).first()
        max_blocks = math.ceil(longest["count"] / block_size) if longest else 1
        points = (
            _number_in_single_window(df)
            if max_blocks == 1
            else _number_in_chunks(df, block_size)
        )
        return cls(points, value_col, block_size, max_blocks)

    def held_out(self, training_tenths: int) -> Series:
        """Apply a train/test split by position, adding ``training_count`` and ``horizon``.

        The horizon is 0 at each series' last training point and numbers its test points from 1.
        """
        training_count = integer_divide(col("point_count") * training_tenths, 10)
        split_columns = {
            "training_count": training_count,
            "horizon": col("point_no") - training_count,
        }
        return replace(self, points=self.points.withColumns(split_columns))

    def blocks(self, overlap: Column | int) -> DataFrame:
        """Assign each point to a ``block``.

        Each block also gets copies of the preceding ``overlap`` points, flagged as ``lead_in``.
        """
        primary_block = integer_divide(col("point_no") - 1, self.block_size)
        overlap_end = least(col("point_no") + overlap, "point_count")
        block = explode(
            sequence(primary_block, integer_divide(overlap_end - 1, self.block_size))
        )
        return self.points.withColumn("block", block).withColumn(
            "lead_in", col("block") != primary_block
        )

    def values_in_order(self) -> Column:
        """Return an aggregate expression that collects a block's values in ``point_no`` order."""
        point = struct("point_no", col(self.value).cast("double").alias("value"))
        return sort_array(collect_list(point))["value"]

    def with_figures(self, points: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-series aggregates to ``points``, a DataFrame derived from ``self.points``."""
        is_single_block = self.most_blocks == 1
        return with_group_aggregates(
            points, ["series_id"], small_groups=is_single_block, **aggregates
        )

    def differences(self, period: int) -> DataFrame:
        """Add the integer columns ``change``, ``seasonal_change`` and ``double_change``.

        These are the first difference, the seasonal difference, and both applied in sequence.
        """
        block_window = Window.partitionBy("series_id", "block").orderBy("point_no")
        value = col(self.value).cast("bigint")

        def lag(offset: int) -> Column:
            return F.lag(value, offset).over(block_window)

        diff_columns = {
            "change": value - lag(1),
            "seasonal_change": value - lag(period),
            "double_change": value - lag(1) - lag(period) + lag(period + 1),
        }
        differenced = self.blocks(overlap=period + 1).withColumns(diff_columns)
        return differenced.filter(~col("lead_in")).drop("block", "lead_in")


def _number_in_single_window(df: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy("series_id").orderBy("seq_no")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "point_count": count("*").over(unbounded_window),
            "point_no": row_number().over(ordered_window).cast("bigint"),
        }
    )


def _number_in_chunks(df: DataFrame, chunk_size: int) -> DataFrame:
    """Number rows within each ``seq_no`` chunk, offset by the row count of earlier chunks."""
    chunk_keys = ["series_id", "_chunk"]
    series_window = Window.partitionBy("series_id")
    chunked = df.withColumn("_chunk", floor(col("seq_no") / chunk_size))
    offsets = count_by(chunked, chunk_keys).select(
        *chunk_keys,
        (F.sum("count").over(series_window.orderBy("_chunk")) - col("count")).alias(
            "_earlier"
        ),
        F.sum("count").over(series_window).alias("point_count"),
    )
    chunk_row_number = row_number().over(
        Window.partitionBy(*chunk_keys).orderBy("seq_no")
    )
    numbered = chunked.join(offsets, chunk_keys).withColumn(
        "point_no", col("_earlier") + chunk_row_number
    )
    return materialize(numbered.drop("_chunk", "_earlier"))
