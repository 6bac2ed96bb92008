"""The simplest seasonal forecast, ARIMA(0,1,0)(0,1,0), on whole numbers.

Its recursion f[t] = f[t-1] + f[t-s] - f[t-s-1] keeps the change over one season constant. So a
forecast is the matching value of the last known season plus that change once per season ahead,
and no step depends on the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, sequence, when

from tallyloom.functions.arithmetic import sum_counts, integer_divide
from tallyloom.functions.parsing import date_to_month_index, month_index_to_date
from tallyloom.operators.relational import count_by
from tallyloom.operators.timeseries.series import Series
from tallyloom.workspace import MaterializedTable

MONTHS_PER_YEAR = 12


def _forecast_from_latest(
    latest_values: Column, horizon: Column, period: int
) -> Column:
    """Forecast from an array of the last ``period + 1`` observed values, oldest first."""
    seasons_ahead = integer_divide(horizon - 1, period) + 1
    seasonal_value = get(latest_values, ((horizon - 1) % period + 1).cast("int"))
    return seasonal_value + seasons_ahead * (latest_values[period] - latest_values[0])


def baseline_forecast(series: Series, period: int) -> DataFrame:
    """Return the test points from ``Series.held_out`` with their ``predicted`` value.

    Series with at most one season of training data are excluded.
    """
    horizon = col("horizon")
    value = col(series.value).cast("bigint")
    latest_values = {
        f"_back_{lag}": F.max(when(horizon == -lag, value))
        for lag in range(period, -1, -1)
    }
    required_points = series.points.filter(
        (col("training_count") > period) & (horizon >= -period)
    )
    return (
        series.with_figures(required_points, **latest_values)
        .filter(horizon > 0)
        .withColumn(
            "predicted", _forecast_from_latest(array(*latest_values), horizon, period)
        )
        .drop(*latest_values)
    )


def extend_monthly_counts(
    events: DataFrame, key: str, date_col: str, num_months: int
) -> DataFrame:
    """Count events per key and month, and forecast ``num_months`` past the latest event overall.

    Returns the key, ``horizon``, ``month_start`` and ``predicted``. A month without events
    counts as 0. The result is empty unless the events span more than a year.
    """
    month, horizon = col("month"), col("horizon")
    valid_events = events.dropna(subset=[key, date_col]).withColumn(
        "month", date_to_month_index(col(date_col))
    )
    counts = MaterializedTable(
        count_by(valid_events, [key, "month"]), first=F.min(month), last=F.max(month)
    )
    first_month, last_month = (
        lit(counts.figures[bound]).cast("int") for bound in ("first", "last")
    )
    latest_values = [
        sum_counts(when(month == last_month - lag, col("count")))
        for lag in range(MONTHS_PER_YEAR, -1, -1)
    ]
    return (
        counts.rows.filter(last_month - first_month >= MONTHS_PER_YEAR)
        .groupBy(key)
        .agg(array(*latest_values).alias("latest"))
        .withColumn("horizon", explode(sequence(lit(1), lit(num_months), lit(1))))
        .select(
            key,
            "horizon",
            month_index_to_date(last_month + horizon).alias("month_start"),
            _forecast_from_latest(col("latest"), horizon, MONTHS_PER_YEAR).alias(
                "predicted"
            ),
        )
    )
