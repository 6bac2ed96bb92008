"""Check the unit-root test and seasonal ARIMA against textbook definitions and held-out data."""

import re
from collections import defaultdict
from functools import partial
from statistics import NormalDist

import numpy as np
import pytest

from tallyloom import limits
from tallyloom.jobs.sales import build_sales_calendar, forecast_sales
from tallyloom.kernels import arima, unit_root
from tallyloom.operators import timeseries
from tallyloom.operators.timeseries.stationarity import PROBABILITIES, QUANTILES
from tallyloom.plans import sales as plans
from tallyloom.sources.memory import from_rows
from tallyloom.workspace import materialize
from tests.support import assert_rows, read_table_rows, write_lines


def read_sales_series(data_dir):
    series = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "monthly_sales"), key=lambda row: row["seq_no"]
    ):
        month_match = re.fullmatch(
            r"[0-9]{4}-(0[1-9]|1[0-2])", row["sales_month"] or ""
        )
        if month_match and row["sales"] is not None:
            series[row["series_id"]].append(row["sales"])
    return {series_id: np.array(values, float) for series_id, values in series.items()}


def dickey_fuller(y, lags):
    if len(y) < 20:
        return None
    dy = np.diff(y, prepend=np.nan)
    indices = range(lags + 1, len(y))
    design = np.array([[y[t - 1], 1, t, *dy[t - lags : t]] for t in indices])
    augmented = np.column_stack([design, dy[indices]])
    if (
        np.linalg.matrix_rank(augmented / np.maximum(abs(augmented).max(axis=0), 1))
        < augmented.shape[1]
    ):
        return None
    coefficients, (rss,), *_ = np.linalg.lstsq(design, dy[indices])
    variance = (
        rss / (len(design) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0]
    )
    return coefficients[0] / np.sqrt(variance)


def assert_unit_root_tests(spark, data_dir):
    sizes = [25, 50, 100, 250, 500, 100_000]
    critical_values = [-3.60, -3.50, -3.45, -3.43, -3.42, -3.41]
    expected = []
    for series_id, y in read_sales_series(data_dir).items():
        lags = max(k for k in range(20) if k**3 <= len(y) - 1)
        statistic = dickey_fuller(y, lags)
        critical = np.interp(len(y) - 1, sizes, critical_values)
        should_difference = None if statistic is None else statistic > critical
        expected.append(
            (series_id, len(y), lags, statistic, critical, should_difference)
        )
    assert_rows(plans.sales_stationarity_test(spark, data_dir), expected)


def test_unit_root_results_match_reference_ols(spark, tables):
    assert_unit_root_tests(spark, tables)


@pytest.mark.usefixtures("tight_limits")
def test_blockwise_unit_root_results_match_reference_ols(spark, awkward_tables):
    assert_unit_root_tests(spark, awkward_tables)


def test_p_values_interpolate_quantiles_and_match_differencing_decision(spark, tables):
    expected = []
    for row in plans.sales_stationarity_test(spark, tables).collect():
        columns = zip(*QUANTILES.values(), strict=True)
        knots = [
            np.interp(row.point_count - 1, list(QUANTILES), column)
            for column in columns
        ]
        p_value = row.statistic and np.interp(row.statistic, knots, PROBABILITIES)
        assert (p_value and p_value > 0.05) == row.should_difference
        expected.append((row.series_id, row.point_count, row.statistic, p_value))
    assert_rows(plans.sales_unit_root_p_values(spark, tables), expected)


def test_unit_root_statistic_is_numerically_stable_with_large_offset():
    def compute_statistic(values):
        return unit_root.level_statistic(
            unit_root.block_factor(values, 1, 3), len(values), 3
        )

    noise = np.random.default_rng(1).integers(3, size=60).astype(float)
    assert compute_statistic(noise + 2e9) == pytest.approx(
        dickey_fuller(noise, 3), rel=1e-10
    )
    assert compute_statistic(np.tile([4.0, 0, 7, 1, 2], 12) + 2e9) is None


def simulate_sarima(shocks, ar=0.5, ma=0.3, seasonal_ma=-0.6):
    """Simulate an ARIMA(1,1,1)(0,1,1)[12] series, prefixed with 13 zeros."""
    e = np.pad(shocks, (13, 0))
    w = np.zeros(len(shocks) + 13)
    y = np.zeros(len(shocks) + 13)
    for t in range(13, len(y)):
        w[t] = (
            ar * w[t - 1]
            + e[t]
            + ma * e[t - 1]
            + seasonal_ma * (e[t - 12] + ma * e[t - 13])
        )
        y[t] = w[t] + y[t - 1] + y[t - 12] - y[t - 13]
    return y


ORDERS = (1, 1, 0, 1)
COEFFICIENTS = np.array([0.5, 0.3, -0.6])
SHOCKS = np.random.default_rng(7).normal(size=2000)


def test_true_model_recovers_shocks_and_forecasts_with_zero_future_shocks():
    series = simulate_sarima(SHOCKS[:90])
    model = (ORDERS, COEFFICIENTS)
    assert arima.SegmentBatch([series], 12, 5).errors(0, *model) == pytest.approx(
        SHOCKS[:90]
    )
    expected = simulate_sarima(np.pad(SHOCKS[:90], (0, 30)))[-30:]
    assert arima.forecast(series, *model, 0, 30, 12) == pytest.approx(expected)
    assert arima.forecast(series, *model, 20, 10, 12) == pytest.approx(expected[20:])


def test_fit_recovers_true_coefficients():
    batch = arima.SegmentBatch([simulate_sarima(SHOCKS)], 12, 5)
    (null_model,) = batch.without_terms()
    (fitted,) = batch.fit([arima.FitCandidate(0, ORDERS, null_model)])
    assert fitted.coefficients == pytest.approx(COEFFICIENTS, abs=0.06)
    assert fitted.variance == pytest.approx(1, abs=0.1)
    (search,) = batch.search(max_fits=50)
    assert (
        search.best.aic <= fitted.aic + 0.1
        and len(search.tried) <= 50
        and not search.failures
    )
    assert search.complete and fitted.converged


def test_search_and_fit_warn_at_iteration_limit(monkeypatch):
    batch = arima.SegmentBatch([simulate_sarima(SHOCKS)], 12, 5)
    with pytest.warns(UserWarning, match="stopped at 2 fits"):
        (search,) = batch.search(max_fits=2)
    assert len(search.tried) == 2 and not search.complete
    monkeypatch.setattr(arima, "MAX_FIT_STEPS", 1)
    with pytest.warns(UserWarning, match="still moved"):
        assert not batch.fit([arima.FitCandidate(0, ORDERS, *batch.without_terms())])[
            0
        ].converged


def test_max_orders_exclude_only_unidentifiable_lags():
    short_batch, long_batch = (
        arima.SegmentBatch([simulate_sarima(SHOCKS[:n])], 12, 5) for n in (24, 61)
    )
    assert short_batch.highest_orders.tolist() == [[5, 5, 1, 1]]
    assert long_batch.highest_orders.tolist() == [[5, 5, 5, 5]]


def test_long_series_model_is_independent_of_block_size(spark, configure):
    shocks = np.random.default_rng(3).normal(size=56_000)
    series = {
        1: simulate_sarima(shocks, ar=0.5, ma=0, seasonal_ma=0),
        2: simulate_sarima(SHOCKS[:90]),
    }
    rows = [
        (id_, n, value)
        for id_, y in series.items()
        for n, value in enumerate(y.tolist())
    ]
    df = materialize(from_rows(spark, rows, "series_id long, seq_no int, sales double"))

    def fit_and_forecast(block_size):
        configure({limits.POINTS_PER_BLOCK.setting: block_size})
        split = timeseries.Series.of(df, "sales").held_out(8)
        models_df = timeseries.fit_arima(split, 12, max_order=1)
        forecasts_df = (
            timeseries.arima_forecast(split, models_df, 12)
            .dropna()
            .orderBy(*df.columns)
        )
        models = models_df.orderBy("series_id").collect()
        model_stats = [
            [*m.orders, *m.coefficients, *m.standard_errors, m.aic] for m in models
        ]
        return sum(model_stats, []) + [row.predicted for row in forecasts_df.collect()]

    assert fit_and_forecast(1_000) == pytest.approx(fit_and_forecast(100_000), rel=1e-6)


def test_batched_order_search_matches_individual_search():
    segments = [
        simulate_sarima(SHOCKS[start : 2 * start]) for start in (40, 300, 70, 55)
    ]
    for values, batched in zip(
        segments, arima.search_orders(segments, 12, 5, 50), strict=True
    ):
        (individual,) = arima.search_orders([values], 12, 5, 50)
        assert individual.tried == batched.tried
        assert individual.best.coefficients == pytest.approx(batched.best.coefficients)


def test_search_warns_and_continues_after_failed_fit(monkeypatch):
    def raise_linalg_error(*_):
        raise np.linalg.LinAlgError("made up for the test")

    monkeypatch.setattr(np.linalg, "solve", raise_linalg_error)
    with pytest.warns(UserWarning, match="failed to fit"):
        _, search = arima.search_orders(
            [simulate_sarima(SHOCKS[:90])] * 2, 12, 5, max_fits=50
        )
    assert (
        search.best.orders == (0, 0, 0, 0)
        and search.failures == len(search.tried) - 1 > 0
    )


def validate_and_score_forecasts(forecasts_pdf, series):
    """Validate a forecast table and return each series' error relative to the baseline error."""
    ratios = {}
    assert set(forecasts_pdf["series_id"]) == set(series)
    for series_id, group in forecasts_pdf.sort_values("seq_no").groupby("series_id"):
        y, predicted = series[series_id], group["predicted"].to_numpy()
        n_train = len(y) * 8 // 10
        assert group["sales"].tolist() == y.tolist()
        assert group["segment"].tolist() == ["train"] * n_train + ["test"] * (
            len(y) - n_train
        )
        assert np.isfinite(predicted).tolist() == [
            t >= n_train >= 36 for t in range(len(y))
        ]
        if n_train >= 36:
            baseline = list(y[:n_train])
            while len(baseline) < len(y):
                baseline.append(baseline[-1] + baseline[-12] - baseline[-13])
            if len(set(y)) == 1:
                assert predicted[n_train:].tolist() == y[n_train:].tolist()
            elif baseline_error := np.linalg.norm(baseline - y):
                ratios[series_id] = (
                    np.linalg.norm((predicted - y)[n_train:]) / baseline_error
                )
    return ratios


def test_forecasts_beat_baseline_on_held_out_months(spark, tables):
    actual_pdf = plans.sales_forecast_job(spark, tables).toPandas()
    ratios = validate_and_score_forecasts(actual_pdf, read_sales_series(tables))
    assert len(ratios) >= 30 and np.median(list(ratios.values())) < 0.95


@pytest.mark.usefixtures("tight_limits")
def test_multi_block_series_forecast_beats_baseline(spark, awkward_tables):
    actual_pdf = plans.sales_forecast_job(spark, awkward_tables).toPandas()
    assert (
        validate_and_score_forecasts(actual_pdf, read_sales_series(awkward_tables))[-2]
        < 0.95
    )


def test_model_summary_reports_consistent_orders_and_aic(spark, tables):
    series = {
        id_: y[: len(y) * 8 // 10] for id_, y in read_sales_series(tables).items()
    }
    models = plans.sales_model_summary(spark, tables).collect()
    eligible_ids = {id_ for id_ in series if len(series[id_]) >= 36}
    assert {model.series_id for model in models} == eligible_ids
    for model in models:
        coefs = model.ar, model.ma, model.seasonal_ar, model.seasonal_ma
        orders = (
            model.ar_order,
            model.ma_order,
            model.seasonal_ar_order,
            model.seasonal_ma_order,
        )
        assert tuple(map(len, coefs)) == orders and max(orders) <= 5
        batch = arima.SegmentBatch([series[model.series_id]], 12, 5)
        residuals = batch.errors(0, orders, np.concatenate(coefs))
        deviance = len(residuals) * (
            np.log(2 * np.pi * max(np.mean(residuals**2), 1e-12)) + 1
        )
        assert model.aic == pytest.approx(deviance + 2 * (sum(orders) + 1))
        assert (
            model.aic <= batch.without_terms()[0].aic + 1e-9 and not model.stopped_early
        )


def test_standard_errors_match_finite_difference_estimates(spark, tables):
    series, expected = read_sales_series(tables), {}
    for model in plans.sales_model_summary(spark, tables).collect():
        coefs = {
            name: model[name] for name in ("ar", "ma", "seasonal_ar", "seasonal_ma")
        }
        terms = [
            (model.series_id, name, n + 1)
            for name in coefs
            for n in range(len(coefs[name]))
        ]
        orders, params = tuple(map(len, coefs.values())), np.concatenate(
            list(coefs.values())
        )
        batch = arima.SegmentBatch(
            [series[model.series_id][: model.training_count]], 12, 5
        )
        residual_fn = partial(batch.errors, 0, orders)
        if terms:
            steps = 1e-6 * np.eye(len(terms))
            jacobian = (
                np.array(
                    [residual_fn(params + h) - residual_fn(params - h) for h in steps]
                )
                / 2e-6
            )
            variances = (
                model.error_variance * np.linalg.inv(jacobian @ jacobian.T).diagonal()
            )
            expected |= zip(terms, np.sqrt(variances), strict=True)

    actual = plans.sales_coefficient_errors(spark, tables).collect()
    assert {row[:3]: row.std_error for row in actual} == pytest.approx(
        expected, rel=0.01
    )
    for *_, estimate, std_err, z_score, p_value, lower, upper in actual:
        assert (z_score, upper - estimate) == pytest.approx(
            (estimate / std_err, estimate - lower)
        )
        assert p_value == pytest.approx(2 * NormalDist().cdf(-abs(z_score)), abs=1e-9)
        assert NormalDist(estimate, std_err).cdf(upper) == pytest.approx(0.975)


def test_csv_with_noiseless_trend_and_seasonality_is_forecast_exactly(spark, tmp_path):
    lines = [
        f"{2017 + t // 12}-{t % 12 + 1:02},{5 * t + (t % 12) ** 2}" for t in range(60)
    ]
    path = write_lines(tmp_path / "sales.csv", "Year,Sales", *lines)
    outputs = forecast_sales(spark, path, str(tmp_path / "out"))
    errors_df = (
        outputs["forecast"].where("segment = 'test'").selectExpr("predicted - sales")
    )
    assert_rows(errors_df, [(0.0,)] * 12)
    assert outputs["models"].count() == outputs["stationarity"].count() == 1


def test_calendar_reports_unparseable_months(spark, tmp_path):
    lines = "Year,Sales", "2019-12,1", "2019/04,2", "2020-02,3", ",4"
    path = write_lines(tmp_path / "sales.csv", *lines)
    outputs = build_sales_calendar(spark, path, str(tmp_path / "out"))
    months_df = outputs["calendar"].select("report_count", "total_sales")
    assert_rows(months_df, [(1, 1), (0, None), (1, 3)])
    assert_rows(outputs["unreadable"].select("sales"), [(2,), (4,)])
