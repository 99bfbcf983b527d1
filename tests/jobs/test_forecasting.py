import itertools
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import forecasting
from tests import brute_force, small_tables
from tests.brute_force import Z, autoregression, holt_winters_additive, months_after
from tests.support import Tables, assert_rows


def best_sse_with_fixed_weights(y, alpha):
    errors = holt_winters_additive(y, alpha, 0.1, 0.1, np.zeros(14))[0]
    jacobian = holt_winters_additive(np.zeros(len(y)), alpha, 0.1, 0.1, np.eye(14))[0]
    return np.sum(
        (errors - jacobian @ np.linalg.lstsq(jacobian, errors, rcond=1e-10)[0]) ** 2
    )


def verify_smoothing_forecast(y, model):
    smoothing_params = model.alpha, model.beta, model.gamma
    errors, forecasts = holt_winters_additive(
        y, *smoothing_params, model.start_state, horizon=36
    )
    assert all(0 <= param <= 1 for param in smoothing_params)
    assert model.sse == pytest.approx(errors @ errors, rel=1e-8, abs=1e-9)
    assert (
        model.sse
        <= min(best_sse_with_fixed_weights(y, alpha) for alpha in (0.1, 0.5, 0.9))
        * (1 + 1e-6)
        + 1e-12
    )
    return forecasts


def test_holt_winters_holdout(tables):
    result = tables.run(forecasting.holt_winters_holdout)
    assert sorted(result.series_id) == [
        key for key, y in tables.monthly.items() if len(y) >= 60
    ]
    for row in result.itertuples():
        training = tables.monthly[row.series_id][:-36]
        test = tables.monthly[row.series_id][-36:]
        errors = test - verify_smoothing_forecast(training, row)
        mse = np.mean(errors**2)
        expected = (
            len(training),
            errors.abs().mean(),
            mse,
            math.sqrt(mse),
            test.mean(),
            test.std(),
        )
        actual = row.n_train, row.mae, row.mse, row.rmse, row.test_mean, row.test_std
        assert actual == pytest.approx(expected, rel=1e-7, abs=1e-9)


def test_holt_winters_forecast(tables):
    result = (
        tables.run(forecasting.holt_winters_forecast)
        .sort_values("step")
        .groupby("series_id")
    )
    assert list(result.groups) == [
        key for key, y in tables.monthly.items() if len(y) >= 24
    ]
    for key, rows in result:
        y = tables.monthly[key]
        assert list(rows.month_date) == list(months_after(y, 36))
        np.testing.assert_allclose(
            rows.forecast, verify_smoothing_forecast(y, rows.iloc[0]), 1e-9, 1e-9
        )


def ar_forecast(y, lags, fit, horizon):
    ar_poly = np.eye(max(lags, default=0) + 1)[0]
    ar_poly[list(lags)] = -fit.coefficients[1:]
    forecasts = brute_force.forecast_recursively(
        y, [], ar_poly, [1], horizon, fit.coefficients[0]
    )
    return forecasts, brute_force.forecast_deviations(
        ar_poly, [1], fit.ssr / fit.rows, horizon
    )


def test_ar_model_summary(tables):
    expected = []
    for (key, y), order in itertools.product(tables.monthly.items(), (1, 2)):
        fit = autoregression(y, range(1, order + 1))
        if len(y) < 8 or not fit or fit.perfect:
            continue
        n, variance = fit.rows, fit.ssr / fit.rows
        loglik = -n * (math.log(2 * math.pi * variance) + 1) / 2
        criteria = [
            (order + 2) * penalty - 2 * loglik
            for penalty in (2, math.log(n), 2 * math.log(math.log(n)))
        ]
        for term, coef, stderr in zip(
            ["const", "lag1", "lag2"], fit.coefficients, fit.unit_errors * variance**0.5
        ):
            z_test = (
                coef / stderr,
                2 * NormalDist().cdf(-abs(coef / stderr)),
                coef - Z * stderr,
                coef + Z * stderr,
            )
            expected.append(
                (
                    key,
                    order,
                    term,
                    coef,
                    stderr,
                    *z_test,
                    n,
                    variance,
                    loglik,
                    *criteria,
                )
            )
    assert_rows(tables.run(forecasting.ar_model_summary), expected, atol=1e-7)


def find_best_lag_subset(y):
    lag_matrix = np.column_stack([y[15 - lag : len(y) - lag] for lag in range(16)])
    r_factor = np.linalg.qr(lag_matrix - lag_matrix.mean(axis=0), mode="r")
    n = len(lag_matrix)
    candidates = []
    for size in range(16):
        subsets = list(itertools.combinations(range(1, 16), size))
        residuals = np.linalg.qr(
            r_factor[:, [(*lags, 0) for lags in subsets]].swapaxes(0, 1), mode="r"
        )[:, -1, -1]
        best_idx = np.argmin(residuals**2)
        candidates.append(
            (
                n * math.log(residuals[best_idx] ** 2 / n) + size * math.log(n),
                subsets[best_idx],
            )
        )
    return list(min(candidates)[1])


def test_ar_model_comparison(tables):
    expected = []
    for key, y in tables.monthly.items():
        training = y.to_numpy()[:-12]
        full_fit = autoregression(training, range(1, 16))
        if len(y) < 48 or not full_fit or full_fit.perfect:
            continue
        for model, lags in {
            "ar1": [1],
            "ar2": [1, 2],
            "selected": find_best_lag_subset(training),
        }.items():
            forecasts, _ = ar_forecast(
                training, lags, autoregression(training, lags), 12
            )
            expected.append((key, model, lags, np.mean((y[-12:] - forecasts) ** 2)))
    assert_rows(tables.run(forecasting.ar_model_comparison), expected, rtol=1e-7)


def test_ar_subset_forecast(tables):
    lags, expected = (1, 2, 3, 12, 13, 14), []
    for key, y in tables.monthly.items():
        fit = autoregression(y, lags)
        if len(y) >= 24 and fit:
            for step, (month, value, stderr) in enumerate(
                zip(months_after(y, 13), *ar_forecast(y, lags, fit, 13)), 1
            ):
                expected.append(
                    (
                        key,
                        step,
                        month,
                        value,
                        stderr,
                        value - Z * stderr,
                        value + Z * stderr,
                    )
                )
    assert_rows(tables.run(forecasting.ar_subset_forecast), expected)


def test_forecast_accuracy_tracking(tables):
    lags, error_rows = (1, 2, 3, 12, 13, 14), []
    records = tables["monthly_series"].dropna(subset="amount")
    observed_keys = set(
        zip(records.series_id, records.month_date.dt.to_period("M").dt.start_time)
    )
    for key, y in tables.monthly.items():
        for n in range(36, len(y)):
            fit = autoregression(y[:n], lags)
            if not fit or fit.perfect:
                continue
            steps = zip(y[n:].items(), *ar_forecast(y[:n], lags, fit, 13))
            for step, ((month, actual), forecast, stderr) in enumerate(steps, 1):
                if (key, month) in observed_keys:
                    error_rows.append(
                        (
                            key,
                            step,
                            forecast - actual,
                            abs(forecast - actual) <= Z * stderr,
                        )
                    )
    expected = [
        (
            *key,
            len(x),
            x.e.mean(),
            x.e.abs().mean(),
            (x.e**2).mean() ** 0.5,
            x.covered.mean(),
        )
        for key, x in pd.DataFrame(
            error_rows, columns=["key", "step", "e", "covered"]
        ).groupby(["key", "step"])
    ]
    assert_rows(
        tables.run(forecasting.forecast_accuracy_tracking),
        expected,
        atol=1e-6,
        rtol=1e-6,
    )


def test_skipped_series_are_reported_with_a_reason(built, tmp_path):
    forecast = built.run(forecasting.ar_subset_forecast, output_dir=str(tmp_path))
    reasons = pd.read_parquet(tmp_path / "skipped").set_index("series_id").skip_reason
    assert reasons[[6, 7, 10, 99]].tolist() == [
        "singular",
        "singular",
        "too_short",
        "no_values",
    ]
    assert sorted([*reasons.index, *forecast.series_id.unique()]) == sorted(
        built["monthly_series"].series_id.unique()
    )


def test_ar_model_refresh(tables):
    expected = []
    cutoff_date = pd.Timestamp("2023-01-01")
    for key, y in tables.monthly.items():
        fit = len(y) >= 8 and autoregression(y, [1, 2])
        model = (
            [*fit.coefficients, ar_forecast(y, [1, 2], fit, 1)[0][0]]
            if fit
            else [None] * 4
        )
        outcome = (
            "kept"
            if y.index[-1] < cutoff_date
            else "inserted" if y.index[0] >= cutoff_date else "updated"
        )
        expected.append((key, len(y), y.index[-1], *model, outcome))
    assert_rows(tables.run(forecasting.ar_model_refresh), expected, atol=1e-7)


def test_best_model_forecast(tables, tmp_path):
    result = tables.run(
        forecasting.best_model_forecast, output_dir=str(tmp_path)
    ).sort_values("step")
    leaderboard = pd.read_parquet(tmp_path / "leaderboard")
    assert set(leaderboard.model) == {
        "random_walk",
        "holt_winters",
        "autoregression",
        "arima",
        "seasonal_arima",
    }
    assert sorted(set(result.series_id)) == [
        key for key, y in tables.monthly.items() if len(y) >= 24
    ]
    for key, rows in result.groupby("series_id"):
        y = tables.monthly[key]
        scores = leaderboard[leaderboard.series_id == key].set_index("model").rmse
        assert list(rows.month_date) == list(months_after(y, 12))
        assert set(rows.backtest_rmse) == {scores[rows.model.iloc[0]]} == {scores.min()}
        assert rows.std_error.is_monotonic_increasing
        assert rows.forecast.between(rows.lower_bound, rows.upper_bound).all()
        if rows.model.iloc[0] == "autoregression":
            lags = forecasting.SEASONAL_LAGS
            np.testing.assert_allclose(
                rows.forecast,
                ar_forecast(y, lags, autoregression(y, lags), 12)[0],
                1e-7,
            )

    best_rmse = result.groupby("series_id").backtest_rmse.first()
    naive_rmse = [
        brute_force.rmse(tables.monthly[key][-12:], tables.monthly[key].iloc[-13])
        for key in best_rmse.index
    ]
    assert (best_rmse <= np.add(naive_rmse, 1e-6)).all()


def test_best_model_forecast_beats_naive_baseline_on_holdout(built, tmp_path):
    seasonal = {key: built.monthly[key] for key in (1, 2, 3)}
    rows = [
        (key, None, month.date(), value)
        for key, y in seasonal.items()
        for month, value in y[:-12].items()
    ]
    small_tables.write(tmp_path, "monthly_series", rows)
    result = (
        Tables(built.spark, str(tmp_path))
        .run(forecasting.best_model_forecast)
        .sort_values("step")
    )
    for key, y in seasonal.items():
        forecasts = result[result.series_id == key].forecast
        assert brute_force.rmse(y[-12:], forecasts) < 0.75 * brute_force.rmse(
            y[-12:], y.iloc[-13]
        )
