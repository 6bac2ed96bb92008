"""Approximate aggregations using mergeable sketches, in one pass with bounded memory per task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)


def estimate_distinct_counts(
    df: DataFrame, group_col: str, value_col: str, precision: int = 14
) -> DataFrame:
    """Return each group's exact ``row_count`` and a ``distinct_estimate`` of its non-null values.

    The HyperLogLog sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    """
    sketches = df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(value_col, precision).alias("sketch"),
    )
    # The self-union makes the estimate depend only on the registers, not on row order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return sketches.select(group_col, "row_count", estimate.alias("distinct_estimate"))


def estimate_quantile_cuts(
    df: DataFrame, columns: Sequence[str], num_bins: int, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the cut points that split each column into ``num_bins`` equal-frequency bins.

    Returns ``column_name``, ``cut_no``, ``cut_value`` and the exact ``value_count``. The rank
    of a cut point is off by at most ``rank_error`` times that count.
    """
    probabilities = lit([cut_no / num_bins for cut_no in range(1, num_bins)])
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            percentile_approx(name, probabilities, math.ceil(1 / rank_error)).alias(
                "cuts"
            ),
            count(name).alias("value_count"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .select(
            "column_name",
            posexplode("cuts").alias("cut_no", "cut_value"),
            "value_count",
        )
        .withColumn("cut_no", col("cut_no") + 1)
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Find a column's heavy hitters: values with a relative frequency of at least ``min_support``.

    Returns the value, its ``count_estimate`` and the exact ``total`` of non-null values. The
    estimation error is below ``0.25 * min_support * total``, so a cutoff at ``0.75 * min_support``
    misses no heavy hitter and includes no value with a frequency below half of ``min_support``.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(12 / min_support)
    sketch = call_function("approx_top_k", col(column), lit(top_k), lit(max_tracked))
    return (
        df.filter(col(column).isNotNull())
        .agg(sketch.alias("top"), count("*").alias("total"))
        .select(inline("top").alias(column, "count_estimate"), "total")
        .filter(col("count_estimate") >= 0.75 * min_support * col("total"))
    )
