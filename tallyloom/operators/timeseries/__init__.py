"""Operators for multiple time series stored in long format, with one row per point."""

from tallyloom.operators.timeseries.arima import (
    arima_forecast,
    coefficient_errors,
    describe_models,
    fit_arima,
)
from tallyloom.operators.timeseries.baseline import (
    baseline_forecast,
    extend_monthly_counts,
)
from tallyloom.operators.timeseries.months import gapless_months
from tallyloom.operators.timeseries.series import Series
from tallyloom.operators.timeseries.stationarity import unit_root_tests

__all__ = [
    "Series",
    "arima_forecast",
    "baseline_forecast",
    "coefficient_errors",
    "describe_models",
    "extend_monthly_counts",
    "fit_arima",
    "gapless_months",
    "unit_root_tests",
]
