"""Per-series seasonal ARIMA models, with one non-seasonal and one seasonal difference.

Each task runs the order search for a batch of series. For a series longer than one block, the
same search runs on cross products that Spark sums over its blocks, producing the same model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    struct,
)

from tallyloom.functions.arithmetic import total
from tallyloom.kernels.arima import (
    MAX_FILTER_LENGTH,
    BatchFitter,
    SegmentBatch,
    forecast,
    search_orders,
)
from tallyloom.operators.relational import get_latest_records, union_by_name
from tallyloom.operators.timeseries.series import Series
from tallyloom.sources.memory import from_rows
from tallyloom.workspace import materialize, shuffle_partitions

MIN_SEASONS = 3
LONG_SERIES_BATCH_SIZE = 200
# The 97.5% quantile of the standard normal distribution.
Z_SCORE_95 = 1.959964
# The four lag polynomials, in the same sequence as a model's orders and coefficients.
POLYNOMIALS = ("ar", "ma", "seasonal_ar", "seasonal_ma")
SEARCH_RESULT_SCHEMA = """
    orders array<int>, coefficients array<double>, standard_errors array<double>, variance double,
    aic double, fits_tried int, fits_failed int, stopped_early boolean"""


def fit_arima(
    series: Series, period: int, max_order: int = 5, max_fits: int = 200
) -> DataFrame:
    """Select a model by AIC and fit it on all training points from ``Series.held_out``.

    Returns one row per series with at least three seasons of training data. A failed candidate
    emits a warning and is counted in ``fits_failed``. A search that reaches ``max_fits``, or whose
    selected fit hasn't converged, also emits a warning and is flagged as ``stopped_early``.
    """

    @pandas_udf(SEARCH_RESULT_SCHEMA)
    def search_orders_udf(blocks: pd.Series) -> pd.DataFrame:
        results = search_orders(blocks.tolist(), period, max_order, max_fits)
        return pd.DataFrame([result.summary() for result in results])

    block_size = max(series.block_size, MAX_FILTER_LENGTH)
    blocks = _build_training_blocks(series, period, block_size)
    is_long = col("training_count") > block_size
    fits = [blocks.where(~is_long).withColumn("model", search_orders_udf("values"))]
    if series.most_blocks * series.block_size > block_size:
        long_blocks = materialize(blocks.where(is_long))
        last_blocks = get_latest_records(long_blocks, ["series_id"], ["block"])
        pending = (
            long_blocks.select("series_id", "training_count")
            .distinct()
            .toLocalIterator()
        )
        while batch := list(islice(pending, LONG_SERIES_BATCH_SIZE)):
            results = _BlockedSeries(long_blocks, batch, period, max_order).search(
                max_fits
            )
            rows = [
                (row[0], result.summary())
                for row, result in zip(batch, results, strict=True)
            ]
            models = from_rows(
                blocks.sparkSession,
                rows,
                f"id long, model struct<{SEARCH_RESULT_SCHEMA}>",
            )
            fits.append(
                last_blocks.join(models.toDF("series_id", "model"), "series_id")
            )
    return materialize(
        union_by_name(fits).select("*", "model.*").drop("block", "lead_in", "model")
    )


def _build_training_blocks(series: Series, period: int, block_size: int) -> DataFrame:
    """Collect each series' training ``values`` into blocks; ``lead_in`` is the overlap length."""
    training_count = col("training_count")
    train_df = series.points.where(
        (training_count >= MIN_SEASONS * period) & (col("horizon") <= 0)
    )
    return (
        replace(series, points=train_df, block_size=block_size)
        .blocks(overlap=MAX_FILTER_LENGTH)
        .where(col("block") * block_size < training_count)
        # This stage is compute-heavy on little data, so partitions must not be coalesced by size.
        .repartition(
            shuffle_partitions(series.points.sparkSession), "series_id", "block"
        )
        .groupBy("series_id", "point_count", "training_count", "block")
        .agg(
            series.values_in_order().alias("values"),
            count_if("lead_in").alias("lead_in"),
        )
    )


class _BlockedSeries(BatchFitter):
    """Distributed fitter for a batch of long series. Each step is one pass over their blocks."""

    def __init__(
        self, blocks: DataFrame, series_rows: Sequence[Row], period: int, max_order: int
    ):
        super().__init__(
            [row["training_count"] - period - 1 for row in series_rows],
            period,
            max_order,
        )
        self._ids = [row["series_id"] for row in series_rows]
        self._shape = (period, max_order)
        self._blocks = blocks.where(col("series_id").isin(self._ids))

    def cross_products(
        self, series_indices: np.ndarray, tables: np.ndarray, active_mask: np.ndarray
    ) -> np.ndarray:
        series_ids = np.take(self._ids, series_indices)
        shape = self._shape
        width = 1 + int(active_mask.sum())

        def compute_block_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_struct_array()):
                segment = SegmentBatch(
                    [block["values"].values], *shape, block["lead_in"].as_py()
                )
                for trial in np.flatnonzero(series_ids == block["series_id"].as_py()):
                    products = segment.cross_products(
                        [0], tables[[trial]], active_mask
                    ).ravel()
                    flat_indices = trial * len(products) + np.arange(len(products))
                    yield pa.record_batch({"cell": flat_indices, "product": products})

        block_products = self._blocks.mapInArrow(
            compute_block_products, "cell long, product double"
        )
        flat_indices, sums = (
            block_products.groupBy("cell").sum("product").toArrow().columns
        )
        return np.bincount(
            flat_indices, sums, len(series_indices) * width**2
        ).reshape(-1, width, width)


def describe_models(models: DataFrame) -> DataFrame:
    """Expand ``fit_arima`` output into named order and coefficient columns for each polynomial.

    Sign convention: AR polynomials are 1 - a1 B - ..., and MA polynomials are 1 + m1 B + ...
    """
    orders = [col("orders")[index] for index in range(len(POLYNOMIALS))]
    coefficients = [
        F.slice("coefficients", total([lit(1), *orders[:index]]), order)
        for index, order in enumerate(orders)
    ]
    return models.select(
        "series_id",
        "training_count",
        *(
            order.alias(f"{name}_order")
            for name, order in zip(POLYNOMIALS, orders, strict=True)
        ),
        *(
            terms.alias(name)
            for name, terms in zip(POLYNOMIALS, coefficients, strict=True)
        ),
        col("variance").alias("error_variance"),
        "aic",
        "fits_tried",
        "fits_failed",
        "stopped_early",
    )


def coefficient_errors(models: DataFrame) -> DataFrame:
    """Return one row per ``fit_arima`` coefficient, with its significance statistics.

    The standard error, z-score, p-value and 95% confidence interval are null when a model's
    coefficients are not identifiable from its data.
    """

    @pandas_udf("double")
    def two_sided_p_value_udf(z_scores: pd.Series) -> pd.Series:
        return (z_scores.abs() / math.sqrt(2)).map(math.erfc)

    term_names_sql = ", ".join(
        f"transform(array_repeat('{name}', orders[{index}]), (term, n) -> (term, n + 1 AS term_no))"
        for index, name in enumerate(POLYNOMIALS)
    )
    terms = models.selectExpr(
        "*", f"posexplode(concat({term_names_sql})) AS (place, name)"
    )
    estimate, std_error = (
        get(name, "place") for name in ("coefficients", "standard_errors")
    )
    return terms.select(
        "series_id",
        "name.*",
        estimate.alias("estimate"),
        std_error.alias("std_error"),
        (estimate / std_error).alias("z_score"),
        two_sided_p_value_udf(estimate / std_error).alias("p_value"),
        (estimate - Z_SCORE_95 * std_error).alias("lower_95"),
        (estimate + Z_SCORE_95 * std_error).alias("upper_95"),
    )


def arima_forecast(series: Series, models: DataFrame, period: int) -> DataFrame:
    """Return all points, with ``predicted`` set for the test points of series that have a model."""

    @pandas_udf("array<double>")
    def forecast_udf(blocks: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [forecast(*args, period) for args in blocks.to_numpy()], dtype=object
        )

    block_size = series.block_size
    offset = col("skipped")
    test_count = col("point_count") - col("training_count")
    blocks = (
        models.where(test_count > 0)
        .withColumn(
            "skipped", explode(sequence(lit(0), test_count - 1, lit(block_size)))
        )
        .withColumn("count", least(test_count - offset, lit(block_size)))
    )
    if series.most_blocks > 1:
        blocks = blocks.repartition(
            shuffle_partitions(models.sparkSession), "series_id", "skipped"
        )
    args = struct("values", "orders", "coefficients", "skipped", "count")
    steps = blocks.select(
        "*", posexplode(forecast_udf(args)).alias("step", "predicted")
    )
    forecasts = steps.selectExpr(
        "series_id", "skipped + step + 1 AS horizon", "predicted"
    )
    return series.points.join(forecasts, ["series_id", "horizon"], "left")
