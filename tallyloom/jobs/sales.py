"""Resampling and forecasting jobs for monthly sales time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyloom.functions.parsing import parse_month_index
from tallyloom.operators.timeseries import (
    Series,
    arima_forecast,
    coefficient_errors,
    describe_models,
    fit_arima,
    gapless_months,
    unit_root_tests,
)
from tallyloom.sources.readers import read_table
from tallyloom.sources.schemas import MONTHLY_SALES
from tallyloom.sources.sinks import Outputs, publish_tables
from tallyloom.workspace import frees_scratch

SEASONAL_PERIOD = 12
TRAINING_TENTHS = 8


def build_sales_series(monthly_sales: DataFrame) -> Series:
    """Build time series in file order from rows with non-null sales and a valid month.

    Duplicate months remain separate observations and gaps aren't filled.
    """
    is_valid = (
        col("sales").isNotNull() & parse_month_index(col("sales_month")).isNotNull()
    )
    return Series.of(monthly_sales.filter(is_valid), "sales")


@frees_scratch
def build_sales_calendar(
    spark: SparkSession,
    sales_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
) -> Outputs:
    """Resample each sales series to a full monthly calendar showing missing and duplicate months.

    Outputs ``calendar``. Rows whose month isn't a valid ``yyyy-MM`` go to ``unreadable``.
    """
    sales = read_table(spark, sales_path, MONTHLY_SALES, input_format)
    month = parse_month_index(col("sales_month"))
    calendar = gapless_months(
        sales.withColumn("month", month).dropna(subset="month"), "sales"
    )
    return publish_tables(
        output_dir,
        calendar=calendar.withColumnRenamed("total", "total_sales"),
        unreadable=sales.filter(month.isNull()),
    )


@frees_scratch
def forecast_sales(
    spark: SparkSession,
    sales_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    season: int = SEASONAL_PERIOD,
    training_tenths: int = TRAINING_TENTHS,
    max_order: int = 5,
    max_fits: int = 200,
) -> Outputs:
    """Fit a seasonal ARIMA model to each series' training period and forecast its test period.

    Outputs the chart-ready ``forecast``, the ``models``, their ``coefficients`` with standard
    errors, and a ``stationarity`` test per series.
    """
    series = build_sales_series(
        read_table(spark, sales_path, MONTHLY_SALES, input_format)
    )
    split_series = series.held_out(training_tenths)
    models = fit_arima(split_series, season, max_order, max_fits)
    segment = when(col("horizon") > 0, "test").otherwise("train").alias("segment")
    forecast = arima_forecast(split_series, models, season)
    return publish_tables(
        output_dir,
        forecast=forecast.select(*MONTHLY_SALES.schema.names, segment, "predicted"),
        models=describe_models(models),
        coefficients=coefficient_errors(models),
        stationarity=unit_root_tests(series),
    )
