"""The augmented Dickey-Fuller (ADF) test, with a constant and a trend, at the 5% level."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    col,
    collect_list,
    flatten,
    floor,
    pandas_udf,
    when,
)

from tallyloom.functions.arithmetic import integer_divide
from tallyloom.kernels.unit_root import block_factor, level_statistic, merged_factor
from tallyloom.operators.timeseries.series import Series

# Quantiles of the test statistic at these probabilities, by sample size (Fuller, 1976).
PROBABILITIES = (0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99)
QUANTILES = {
    25: (-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15),
    50: (-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24),
    100: (-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28),
    250: (-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31),
    500: (-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32),
    100_000: (-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33),
}
SIGNIFICANCE_LEVEL = 0.05
MIN_POINTS = 20
FACTORS_PER_MERGE = 32


def unit_root_tests(series: Series) -> DataFrame:
    """Run the ADF test per series, setting ``should_difference`` if ``statistic > critical_value``.

    ``lag_order`` is the integer cube root of ``point_count - 1``. The statistic and test result
    are null for a series that is too short, has collinear regressors or is fitted perfectly.
    ``p_value`` is interpolated from the quantile table, so it lies between 0.01 and 0.99.
    Each block is reduced to a small triangular factor, and only those factors are merged.
    """

    @pandas_udf("array<double>")
    def block_factor_udf(
        values: pd.Series, block_starts: pd.Series, lags: pd.Series
    ) -> pd.Series:
        return pd.Series(map(block_factor, values, block_starts, lags), dtype=object)

    @pandas_udf("array<double>")
    def merged_factor_udf(stacked: pd.Series, lags: pd.Series) -> pd.Series:
        return pd.Series(map(merged_factor, stacked, lags), dtype=object)

    @pandas_udf("double")
    def statistic_udf(
        factors: pd.Series, counts: pd.Series, lags: pd.Series
    ) -> pd.Series:
        return pd.Series(map(level_statistic, factors, counts, lags), dtype=float)

    series_keys = ["series_id", "point_count"]
    count = col("point_count")
    # The extra 0.5 stops floating-point error from flooring the root of a perfect cube too low.
    lag_order = floor(cbrt(count - 0.5)).cast("int")
    factors = (
        series.blocks(overlap=lag_order + 1)
        .groupBy(*series_keys, "block")
        .agg(series.values_in_order().alias("values"), F.min("point_no").alias("first"))
        .withColumn("factor", block_factor_udf("values", "first", lag_order))
    )
    remaining_blocks = series.most_blocks
    while remaining_blocks > 1:
        factors = (
            factors.groupBy(
                *series_keys,
                integer_divide(col("block"), FACTORS_PER_MERGE).alias("block"),
            )
            .agg(flatten(collect_list("factor")).alias("stacked"))
            .withColumn("factor", merged_factor_udf("stacked", lag_order))
        )
        remaining_blocks = math.ceil(remaining_blocks / FACTORS_PER_MERGE)

    quantile_columns = [f"quantile_{index}" for index in range(len(PROBABILITIES))]
    test_stats = factors.select(
        *series_keys,
        lag_order.alias("lag_order"),
        when(count >= MIN_POINTS, statistic_udf("factor", count, lag_order)).alias(
            "statistic"
        ),
        *(
            _interpolate(count - 1, list(QUANTILES), quantiles_by_size).alias(name)
            for name, quantiles_by_size in zip(
                quantile_columns, zip(*QUANTILES.values()), strict=True
            )
        ),
    )
    statistic = col("statistic")
    critical_value = col(quantile_columns[PROBABILITIES.index(SIGNIFICANCE_LEVEL)])
    result_columns = {
        "critical_value": critical_value,
        "should_difference": statistic > critical_value,
        "p_value": _interpolate(
            statistic, list(map(col, quantile_columns)), PROBABILITIES
        ),
    }
    return test_stats.withColumns(result_columns).drop(*quantile_columns)


def _interpolate(
    x: Column, knots: Sequence[Column | int], values: Sequence[float]
) -> Column:
    """Interpolate linearly between ascending knots, clamping to the end values outside them."""
    result = when(x <= knots[0], values[0])
    for (x0, y0), (x1, y1) in pairwise(zip(knots, values, strict=True)):
        result = result.when(x < x1, y0 + (y1 - y0) * (x - x0) / (x1 - x0))
    return result.when(x >= knots[-1], values[-1])
