"""Queries on monthly sales series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, sqrt

from tallyloom.jobs import sales
from tallyloom.jobs.sales import SEASONAL_PERIOD, TRAINING_TENTHS
from tallyloom.operators import timeseries
from tallyloom.operators.relational import cast_columns
from tallyloom.operators.timeseries import Series
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import MONTHLY_SALES
from tallyloom.workspace import frees_scratch, scratch_path


def _load_series(spark: SparkSession, data_dir: str) -> Series:
    return sales.build_sales_series(load(spark, data_dir, MONTHLY_SALES))


def _run_unit_root_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_columns(
        timeseries.unit_root_tests(_load_series(spark, data_dir)),
        {"point_count": "int"},
    )


def _fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.fit_arima(
        _load_series(spark, data_dir).held_out(TRAINING_TENTHS), SEASONAL_PERIOD
    )


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return MONTHLY_SALES.path(data_dir), scratch_path(spark, "sales")


def sales_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each series to a complete monthly calendar, showing missing and duplicate months."""
    return sales.build_sales_calendar(spark, *_job_paths(spark, data_dir))["calendar"]


@frees_scratch
def sales_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first, seasonal (lag 12) and combined differences of each series."""
    return (
        _load_series(spark, data_dir)
        .differences(SEASONAL_PERIOD)
        .select(
            "series_id",
            "seq_no",
            col("point_no").cast("int"),
            "sales",
            col("change").alias("diff_1"),
            col("seasonal_change").alias("diff_12"),
            col("double_change").alias("diff_both"),
        )
    )


@frees_scratch
def sales_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for a unit root to determine whether it needs differencing."""
    return _run_unit_root_tests(spark, data_dir).drop("p_value")


@frees_scratch
def sales_unit_root_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit root test p-value per series, for use at any significance level."""
    test_results = _run_unit_root_tests(spark, data_dir)
    return test_results.select("series_id", "point_count", "statistic", "p_value")


@frees_scratch
def sales_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout period of each series with a seasonal baseline and report RMSE."""
    split = _load_series(spark, data_dir).held_out(TRAINING_TENTHS)
    error = (col("predicted") - col("sales")).cast("double")
    forecast = timeseries.baseline_forecast(split, SEASONAL_PERIOD)
    return split.with_figures(forecast, mse=avg(error * error)).select(
        "series_id",
        "seq_no",
        col("horizon").cast("int"),
        "sales_month",
        "sales",
        "predicted",
        sqrt("mse").alias("rmse"),
    )


def sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training, test and seasonal ARIMA forecast values of each series in one table."""
    return sales.forecast_sales(spark, *_job_paths(spark, data_dir))["forecast"]


@frees_scratch
def sales_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders, coefficients and AIC of the ARIMA model selected for each series."""
    return timeseries.describe_models(_fit_models(spark, data_dir))


@frees_scratch
def sales_coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coefficient's standard error, z-score, p-value and 95% confidence interval."""
    return timeseries.coefficient_errors(_fit_models(spark, data_dir))
