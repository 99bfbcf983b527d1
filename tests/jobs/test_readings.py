import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import arima, forecasting, readings
from panelcast.segmented.series import LongSeries
from panelcast.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_rows, get_executed_plan


def readings_by_site(tables):
    return {
        site: group.reset_index() for site, group in tables.readings.groupby("site_id")
    }


def test_long_series_forecast_run(tables, tmp_path):
    actual = tables.run(
        readings.long_series_forecast_run, output_dir=str(tmp_path)
    ).set_index("site_id")
    expected, expected_skipped = [], []
    for site, group in readings_by_site(tables).items():
        y = group.vehicles.to_numpy()
        statistic, p_value, lags, _ = brute_force.dickey_fuller(y)
        fit = brute_force.autoregression(y, [1, 2]) if len(y) >= 8 else None
        refits = (
            (t, brute_force.autoregression(y[:t], [1, 2])) for t in range(90, len(y))
        )
        errors = [
            refit.coefficients @ [1, y[t - 1], y[t - 2]] - y[t]
            for t, refit in refits
            if refit
        ]
        adf_result = (
            statistic,
            p_value,
            lags,
            None if p_value is None else p_value <= 0.05,
        )
        backtest = len(errors), brute_force.rmse(errors, 0) if errors else None
        expected.append(
            (site, len(y), *adf_result, fit and fit.ssr / fit.rows, *backtest)
        )
        expected_skipped += [
            (site, stage)
            for stage, result in (("test", statistic), ("model", fit))
            if result is None
        ]
        if fit:
            intercept, *ar_coefs = fit.coefficients
            forecast = brute_force.forecast_recursively(
                y, [], [1, *-np.array(ar_coefs)], [1], 12, intercept
            )
            np.testing.assert_allclose(actual.coefs[site], fit.coefficients, 1e-8)
            np.testing.assert_allclose(actual.forecasts[site], forecast, 1e-8)
        else:
            assert actual.coefs[site] is None and actual.forecasts[site] is None
    assert_rows(
        actual.reset_index().drop(columns=["coefs", "forecasts"]),
        expected,
        ["site_id"],
        atol=1e-7,
    )
    assert_rows(
        pd.read_parquet(tmp_path / "skipped")[["site_id", "lacks"]], expected_skipped
    )


def criterion(y, lags):
    fit = brute_force.autoregression(y, sorted(lags), skip=24)
    return fit.rows * math.log(fit.ssr / fit.rows) + len(lags) * math.log(fit.rows)


def assert_lags_locally_optimal(y, lags):
    changes = map(set, itertools.combinations_with_replacement(range(1, 25), 2))
    assert criterion(y, lags) < min(
        criterion(y, set(lags) ^ change) for change in changes
    )


def test_long_series_lag_selection(tables):
    actual = tables.run(readings.long_series_lag_selection).set_index("site_id")
    eligible = {
        site: group.vehicles.to_numpy()
        for site, group in readings_by_site(tables).items()
        if len(group) >= 72
    }
    assert sorted(actual.index) == sorted(eligible)
    for site, y in eligible.items():
        if brute_force.autoregression(y, range(1, 25)) is None:
            assert actual.lags[site] is None
        else:
            assert_lags_locally_optimal(y, actual.lags[site])
            assert (actual.n[site], actual.criterion[site]) == (
                len(y),
                pytest.approx(criterion(y, actual.lags[site])),
            )


def test_network_expected_traffic(tables):
    y = tables.readings.set_index("counted_at").vehicles.resample("15min").sum()
    actual = tables.run(readings.network_expected_traffic).sort_values("period_start")
    level = y[:96].mean()
    initial_state = [level, (y[96:192].mean() - level) / 96, *y[:96] - level]
    residuals, _ = brute_force.holt_winters_additive(y, 0.02, 0.001, 0.1, initial_state)
    assert_rows(
        actual.drop(columns="trend"),
        zip(y.index, y, y - residuals, residuals),
        atol=1e-7,
    )
    assert np.abs(residuals).max() < 2 * y.max()
    # At the HP filter optimum, the cycle's double cumulative sum equals lambda times the trend's second difference.
    cycle = y.to_numpy() - actual.trend.to_numpy()
    second_diffs = np.append(np.diff(actual.trend, 2), [0, 0])
    np.testing.assert_allclose(
        cycle.cumsum().cumsum() / 1e9,
        second_diffs,
        atol=1e-4 * np.abs(second_diffs).max(),
    )


def test_long_series_causality(tables):
    def run_granger_tests(group, lags):
        delay = (group.received_at - group.counted_at).dt.total_seconds()
        nobs = len(group) - lags
        lagged = [
            x.to_numpy()[lags - lag : -lag]
            for x in (delay, group.vehicles)
            for lag in range(1, lags + 1)
        ]
        restricted, full = (
            brute_force.least_squares(columns, delay[lags:])
            for columns in (lagged[:lags], lagged)
        )
        if not full or full.perfect:
            return nobs, *[None] * 6
        gain = restricted.ssr / full.ssr - 1
        resid_dof = nobs - 2 * lags - 1
        f = gain * resid_dof / lags
        chi2 = gain * nobs
        lr = math.log1p(gain) * nobs
        chi2_p, lr_p = (
            brute_force.chi_square_tail(statistic, lags) for statistic in (chi2, lr)
        )
        return nobs, f, brute_force.f_tail(f, lags, resid_dof), chi2, chi2_p, lr, lr_p

    cases = itertools.product(readings_by_site(tables).items(), (1, 2, 3))
    expected = [
        (site, lags, *run_granger_tests(group, lags))
        for (site, group), lags in cases
        if len(group) > 3 * lags + 1
    ]
    assert_rows(tables.run(readings.long_series_causality), expected, atol=1e-7)


def test_long_series_trend(tables):
    expected = []
    for group in readings_by_site(tables).values():
        y = group.vehicles.to_numpy()
        components = np.full((len(group), 5), np.nan)
        if len(y) >= 3:
            smoothing = [6.25, 100, 1600, 14400, 129600][
                np.searchsorted([15, 31, 121, 180], len(y), "right")
            ]
            level, slope = y[0], y[1] - y[0]
            for t, trend in enumerate(brute_force.hp_trend(y, smoothing)):
                fitted = level + slope
                new_level = 0.7 * y[t] + 0.3 * (level + slope)
                level, slope = new_level, 0.1 * (new_level - level) + 0.9 * slope
                components[t] = trend, y[t] - trend, fitted, level, slope
        expected += zip(
            group.reading_id, group.site_id, group.counted_at, *components.T
        )
    assert_rows(tables.run(readings.long_series_trend), expected, atol=1e-8)


def test_network_minute_correlogram(tables):
    y = (
        tables.readings.set_index("counted_at")
        .vehicles.resample("min")
        .sum()
        .to_numpy()
    )
    actual = tables.run(readings.network_minute_correlogram).sort_values("lag_no")
    autocovariance = brute_force.autocovariance(y, 10080)
    acf = autocovariance / autocovariance[0]
    white_noise_band = brute_force.Z / math.sqrt(len(y))
    bands = [
        0,
        white_noise_band,
        *white_noise_band * np.sqrt(1 + 2 * np.cumsum(acf[1:-1] ** 2)),
    ]
    assert_rows(
        actual,
        zip(
            range(10081),
            itertools.repeat(len(y)),
            autocovariance,
            acf,
            itertools.repeat(white_noise_band),
            bands,
        ),
    )


def test_long_series_user_functions(tables):
    expected = []
    for site, group in readings_by_site(tables).items():
        filtered = []
        for reading in group.itertuples():
            if not filtered or abs(reading.vehicles - filtered[-1][1]) > 10:
                filtered.append((reading.counted_at.year, reading.vehicles))
        for year in range(filtered[0][0], filtered[-1][0] + 1):
            values = [value for reading_year, value in filtered if reading_year == year]
            drawdowns = (
                earlier - later
                for earlier, later in itertools.combinations_with_replacement(values, 2)
            )
            expected.append((site, year, len(values), max(drawdowns, default=None)))
    assert_rows(tables.run(readings.long_series_user_functions), expected)


def test_user_functions_deduplicate_once_and_keep_null_site_ids(
    spark, tmp_path, monkeypatch
):
    timestamp = dt.datetime(2020, 1, 1)
    inputs = []
    original_of = LongSeries.of
    counts = [(1, 50.0), (2, 55.0), (3, None), (4, math.nan), (5, 20.0), (5, 20.0)]
    rows = [
        (reading_id, site, timestamp, count, timestamp)
        for site in (None, 1)
        for reading_id, count in counts
    ]
    traffic_df = spark.createDataFrame(
        [*rows, (6, 1, None, 90.0, timestamp)], SCHEMAS["traffic_counts"]
    )
    traffic_df.write.parquet(f"{tmp_path}/traffic_counts.parquet")
    monkeypatch.setattr(
        LongSeries,
        "of",
        lambda df, *args, **kwargs: inputs.append(df)
        or original_of(df, *args, **kwargs),
    )
    result = readings.long_series_user_functions(spark, str(tmp_path))
    assert result.orderBy("site_id").collect() == [
        (None, 2020, 2, 30.0),
        (1, 2020, 2, 30.0),
    ]
    assert inputs and not any("Exchange" in get_executed_plan(df) for df in inputs)


def test_ar_lag_search_forecast(tables, tmp_path):
    hourly = brute_force.resample_by_key(
        tables.readings, "site_id", "counted_at", "vehicles", "h"
    )
    all_series = {("monthly", key): y for key, y in tables.monthly.items()}
    all_series |= {("traffic", key): y for key, y in hourly.items()}
    actual = tables.run(
        forecasting.ar_lag_search_forecast, output_dir=str(tmp_path)
    ).sort_values("step")
    results = dict(list(actual.groupby(["source", "series_key"])))
    skipped = set(
        pd.read_parquet(tmp_path / "skipped")[["source", "series_key"]].itertuples(
            index=False
        )
    )
    assert {"monthly", "traffic"} == set(actual.source) and skipped.isdisjoint(results)
    for key, y in all_series.items():
        training, holdout = np.split(y.to_numpy(), [-12])
        full_fit = len(y) >= 84 and brute_force.autoregression(training, range(1, 25))
        if not full_fit or full_fit.perfect:
            assert key in skipped
            continue
        rows = results[key]
        lags = list(results[key].lags.iloc[0])
        assert_lags_locally_optimal(training, lags)
        coefs = np.zeros(25)
        coefs[[0, *lags]] = brute_force.autoregression(training, lags).coefficients
        forecast = brute_force.forecast_recursively(
            training, [], -coefs, [1], 12, coefs[0]
        )
        expected = [
            [criterion(training, lags)] * 12,
            holdout,
            forecast,
            [brute_force.rmse(holdout, forecast) ** 2] * 12,
        ]
        np.testing.assert_allclose(
            rows[["criterion", "actual", "forecast", "mse"]].T, expected, 1e-7, 1e-6
        )


def test_identified_arima_forecast(tables, tmp_path):
    actual = tables.run(
        arima.identified_arima_forecast, output_dir=str(tmp_path)
    ).sort_values("step")
    results = dict(list(actual.groupby("series_id")))
    correlograms = pd.read_parquet(tmp_path / "correlograms")
    skipped = set(pd.read_parquet(tmp_path / "skipped").series_id)
    adf_tests = pd.read_parquet(tmp_path / "unit_root_tests")
    assert results and skipped.isdisjoint(results)
    for key, y in tables.monthly.items():
        training = y.to_numpy()[:-12]
        p_values = (
            [brute_force.dickey_fuller(np.diff(training, d))[1] for d in range(3)]
            if len(y) >= 48
            else []
        )
        d = next(
            (
                d
                for d, p_value in enumerate(p_values)
                if p_value is not None and p_value <= 0.05
            ),
            None,
        )
        if d is None:
            assert key in skipped
            continue
        w, rows, model = np.diff(training, d), results[key], results[key].iloc[0]
        acf, pacf, bands = brute_force.correlogram(w, 4)
        cutoff_lags = (
            np.cumprod(np.abs(r) > band).sum() - 1
            for r, band in [(pacf, bands[1]), (acf, bands)]
        )
        assert [model.p, model.q, model.d] == [*cutoff_lags, d] and (
            d == 0 or model.mu == 0
        )
        assert adf_tests.query("series_id == @key and chosen").differences.item() == d
        np.testing.assert_allclose(
            correlograms.query("series_id == @key").sort_values("lag_no").pacf[:4],
            pacf[1:],
        )

        def loglik(coefficients):
            polynomials = brute_force.lag_polynomials(
                *np.split(coefficients, [model.p])
            )
            return brute_force.exact_fit(w, *polynomials, with_mean=d == 0).loglik

        coefs = np.append(model.ar, model.ma)
        candidates = [
            0 * coefs,
            *(
                coefs + sign * step
                for step in 1e-3 * np.eye(len(coefs))
                for sign in (1, -1)
            ),
        ]
        assert (
            model.loglik == pytest.approx(loglik(coefs), abs=1e-5)
            and model.loglik > max(map(loglik, candidates)) - 1e-4
        )

        covariance = brute_force.arma_covariance(
            *brute_force.lag_polynomials(model.ar, model.ma), len(w) + 12
        )
        forecast = model.mu + covariance[-12:, :-12] @ np.linalg.solve(
            covariance[:-12, :-12], w - model.mu
        )
        for order in reversed(range(d)):
            forecast = np.diff(training, order)[-1] + forecast.cumsum()
        integrated = brute_force.lag_polynomials(
            model.ar, model.ma, differences=[1] * d
        )
        margin = brute_force.Z * brute_force.forecast_deviations(
            *integrated, model.sigma2, 12
        )
        expected = [
            y[-12:],
            forecast,
            forecast - margin,
            forecast + margin,
            [brute_force.rmse(y[-12:], forecast)] * 12,
        ]
        actual_values = rows[
            ["actual", "forecast", "lower_bound", "upper_bound", "rmse"]
        ]
        np.testing.assert_allclose(actual_values.T, expected, 1e-6, 1e-6)
        assert list(rows.month_date) == list(y.index[-12:])


@pytest.mark.parametrize(
    "job",
    [
        readings.long_series_forecast_run,
        readings.long_series_lag_selection,
        readings.long_series_causality,
        readings.long_series_trend,
        readings.network_minute_correlogram,
        readings.long_series_user_functions,
        forecasting.ar_lag_search_forecast,
        arima.identified_arima_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for name in ("traffic_counts", "monthly_series"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_long_series_holt_forecast(tables, tmp_path):
    actual = tables.run(readings.long_series_holt_forecast, output_dir=str(tmp_path))
    models = pd.read_parquet(tmp_path / "models").set_index("site_id")
    counts = {
        site: group.vehicles.to_numpy()
        for site, group in readings_by_site(tables).items()
    }
    assert sorted(models.index) == [site for site, y in counts.items() if len(y) >= 5]
    expected = []
    for site, model in models.iterrows():
        y = counts[site]
        sse, _, _, level, slope = brute_force.fit_holt_initial_state(
            y, model.alpha, model.beta
        )
        assert model.sse == pytest.approx(sse, abs=1e-7)
        baseline_sses = (
            brute_force.fit_holt_initial_state(y, *params)[0]
            for params in [(0, 0), (1, 0), (0.7, 0.1)]
        )
        assert sse <= min(baseline_sses) * (1 + 1e-9) + 1e-7
        expected += [(site, step, level + step * slope) for step in range(1, 13)]
    assert_rows(actual[["site_id", "step", "forecast"]], expected, atol=1e-7)
    assert actual.forecast.between(actual.lower, actual.upper).all()


def test_long_series_pacf(tables):
    expected = []
    for site, group in readings_by_site(tables).items():
        y = group.vehicles.to_numpy()
        for lag in range(1, 25) if len(y) >= 72 else ():
            fit = brute_force.autoregression(y, range(1, lag + 1))
            pacf = fit and fit.coefficients[-1]
            band = brute_force.Z / math.sqrt(len(y))
            expected.append(
                (site, len(y), lag, len(y) - lag, pacf, band, fit and abs(pacf) > band)
            )
    assert_rows(
        tables.run(readings.long_series_pacf),
        expected,
        ["site_id", "lag_no"],
        atol=1e-7,
    )
