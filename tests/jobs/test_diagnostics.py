import itertools
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import diagnostics
from tests import brute_force
from tests.brute_force import (
    Z,
    correlogram,
    dickey_fuller,
    apply_differences,
    is_constant,
)
from tests.support import assert_rows, write_test_tables


def test_stationarity_report(tables):
    expected = []
    for key, y in tables.monthly.items():
        statistic, p_value, lags, n = dickey_fuller(y)
        significance_fields = [None] * 4
        if statistic is not None:
            significance_fields = [
                -3.43035 - 6.5393 / n - 16.786 / n**2 - 79.433 / n**3,
                -2.86154 - 2.8903 / n - 4.234 / n**2 - 40.04 / n**3,
                -2.56677 - 1.5384 / n - 2.809 / n**2,
                p_value <= 0.05,
            ]
        expected.append(
            (key, len(y), statistic, p_value, lags, n, *significance_fields)
        )
    assert_rows(tables.run(diagnostics.stationarity_report), expected, atol=1e-7)


def test_differencing_order(tables):
    expected = []
    for key, y in tables.monthly.items():
        p_values = [dickey_fuller(np.diff(y, d))[1] for d in range(3)]
        stationary_orders = [
            d
            for d, p_value in enumerate(p_values)
            if p_value is not None and p_value <= 0.05
        ]
        expected.append((key, len(y), *p_values, min(stationary_orders, default=None)))
    assert_rows(tables.run(diagnostics.differencing_order), expected, atol=1e-7)


def test_granger_causality(tables):
    complete_rows = tables["signal_panels"].dropna(subset=["sig_a", "sig_d"])
    effects = brute_force.resample_by_key(
        complete_rows, "panel_id", "month_date", "sig_a", "MS"
    )
    causes = brute_force.resample_by_key(
        complete_rows, "panel_id", "month_date", "sig_d", "MS"
    )
    expected = []
    for (key, effect), lags in itertools.product(effects.items(), (1, 2, 3)):
        n = len(effect) - lags
        dof = len(effect) - 3 * lags - 1
        if dof < 1:
            continue
        lagged = [
            x.shift(k)[lags:] for x in (effect, causes[key]) for k in range(1, lags + 1)
        ]
        restricted, full = (
            brute_force.least_squares(columns, effect[lags:])
            for columns in (lagged[:lags], lagged)
        )
        test_results = [None] * 6
        if full and not full.perfect:
            ratio = restricted.ssr / full.ssr
            f, chi2, lr = (ratio - 1) * dof / lags, n * (ratio - 1), n * math.log(ratio)
            chi2_p, lr_p = (
                brute_force.chi_square_tail(statistic, lags) for statistic in (chi2, lr)
            )
            test_results = [f, brute_force.f_tail(f, lags, dof), chi2, chi2_p, lr, lr_p]
        expected.append((key, lags, n, dof, *test_results))
    assert_rows(tables.run(diagnostics.granger_causality), expected)


def test_peak_hour_uplift_test(tables):
    expected = []
    for site, readings in tables.readings.groupby("site_id"):
        if is_constant(readings.vehicles):
            continue
        scaled = (readings.vehicles - readings.vehicles.min()) / np.ptp(
            readings.vehicles
        )
        for hour, hour_values in scaled.groupby(readings.counted_at.dt.hour):
            if len(hour_values) >= 2:
                uplift, lower, upper, p_value = brute_force.uplift(scaled, hour_values)
                is_peak = p_value < 0.05 and lower > 20
                expected.append(
                    (
                        site,
                        hour,
                        len(scaled),
                        len(hour_values),
                        uplift,
                        lower,
                        upper,
                        p_value,
                        is_peak,
                    )
                )
    assert_rows(tables.run(diagnostics.peak_hour_uplift_test), expected)


def test_autocorrelation(tables):
    expected = []
    for site, y in brute_force.resample_by_key(
        tables.readings, "site_id", "counted_at", "vehicles", "h"
    ).items():
        if not is_constant(y):
            acf, _, bands = correlogram(y, min(40, len(y) - 1))
            expected += [
                (site, k, r * np.var(y), r, Z / math.sqrt(len(y)), bands[k])
                for k, r in enumerate(acf)
            ]
    assert_rows(tables.run(diagnostics.autocorrelation), expected)


def test_keyword_cycle_length_detects_simulated_cycles_and_ignores_noise(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    weeks = np.arange(265)

    def make_sine_wave(period):
        return 20 * np.sin(2 * np.pi * (weeks / period + rng.random()))

    generators = {
        "clean": lambda: make_sine_wave(52),
        "noisy": lambda: make_sine_wave(52) + rng.normal(0, 10, 265) + weeks / 10,
        "spiky": lambda: 40 * (weeks % 52 == rng.integers(52)) + rng.normal(0, 2, 265),
        "quarterly": lambda: make_sine_wave(13) + rng.normal(0, 5, 265),
        "noise": lambda: rng.normal(0, 10, 265),
    }
    dates = pd.date_range("2019-01-06", periods=265, freq="W")
    dfs = [
        pd.DataFrame(
            {
                "keyword": f"{kind} {i}",
                "week_date": dates,
                "interest": np.int32(50 + generate()),
            }
        )
        for kind, generate in generators.items()
        for i in range(100)
    ]
    result = write_test_tables(spark, tmp_path, search_interest=pd.concat(dfs)).run(
        diagnostics.keyword_cycle_length
    )
    lengths = dict(list(result.cycle_length.groupby(result.keyword.str.split().str[0])))
    assert (
        lengths["clean"].between(51, 53).all()
        and lengths["noisy"].between(51, 53).all()
    )
    assert set(lengths["spiky"]) == {52} and set(lengths["quarterly"]) == {13}
    assert lengths["noise"].isna().mean() >= 0.97


def test_cycle_strength_equals_autocorrelation_at_cycle_length(tables):
    result = tables.run(diagnostics.keyword_cycle_length)
    assert sorted(result.keyword) == [
        keyword for keyword, y in tables.weekly.items() if not is_constant(np.diff(y))
    ]
    for row in result.dropna().itertuples():
        y = tables.weekly[row.keyword]
        covariances = brute_force.autocovariance(
            y - brute_force.hp_trend(y, 129600), int(row.cycle_length)
        )
        assert (row.n, row.strength) == pytest.approx(
            (len(y), covariances[-1] / covariances[0])
        )


def test_pacf_yule_walker(tables):
    expected = []
    for key, y in tables.births.items():
        if not is_constant(y):
            pacf, band = correlogram(y, min(40, len(y) - 1))[1], Z / math.sqrt(len(y))
            expected += [
                (key, k, pacf[k], band, abs(pacf[k]) > band)
                for k in range(1, len(pacf))
            ]
    assert_rows(tables.run(diagnostics.pacf_yule_walker), expected)


def test_pacf_regression(tables):
    expected = []
    for (key, y), k in itertools.product(tables.births.items(), (1, 2, 3, 4)):
        fit = brute_force.autoregression(y, range(1, k + 1))
        expected.append((key, k, max(len(y) - k, 0), fit and fit.coefficients[-1]))
    assert_rows(tables.run(diagnostics.pacf_regression), expected)


def test_series_diagnostics(tables):
    expected = []
    for key, y in tables.monthly.items():
        for stage, lags in {"level": (), "seasonal": (12,), "both": (12, 1)}.items():
            x = apply_differences(y, *lags)
            if len(x) >= 12 and not is_constant(x):
                acf, pacf, _ = correlogram(x, min(40, len(x) // 2 - 1))
                adf_result = dickey_fuller(x)[:2]
                expected += [
                    (key, stage, k, len(x), acf[k], pacf[k], *adf_result)
                    for k in range(1, len(acf))
                ]
    assert_rows(tables.run(diagnostics.series_diagnostics), expected, atol=1e-7)


def test_suggest_orders(tables):
    def find_cutoff(values, bands, step):
        significant = (
            abs(values[k]) > bands[k] for k in range(step, len(values), step)
        )
        return len(list(itertools.takewhile(bool, significant)))

    expected = []
    for key, y in tables.monthly.items():
        w = apply_differences(y, 12, 1)
        if len(w) >= 26 and not is_constant(w):
            acf, pacf, bands = correlogram(w, min(40, len(w) // 2 - 1))
            correlograms = [(pacf, [Z / math.sqrt(len(w))] * len(pacf)), (acf, bands)]
            expected.append(
                (
                    key,
                    len(w),
                    *(
                        find_cutoff(*pair, step)
                        for step in (1, 12)
                        for pair in correlograms
                    ),
                )
            )
    assert_rows(tables.run(diagnostics.suggest_orders), expected)


def ar2_residuals(tables):
    fits = {
        key: brute_force.autoregression(y, [1, 2])
        for key, y in tables.monthly.items()
        if len(y) >= 8
    }
    return {key: fit.residuals for key, fit in fits.items() if fit and not fit.perfect}


def test_residual_correlogram(tables):
    expected = []
    for key, residuals in ar2_residuals(tables).items():
        acf, _, bands = correlogram(residuals, min(30, len(residuals) - 1))
        expected += [
            (key, k, acf[k], bands[k], abs(acf[k]) > bands[k])
            for k in range(1, len(acf))
        ]
    assert_rows(tables.run(diagnostics.residual_correlogram), expected, atol=1e-7)


def test_residual_normal_quantiles(tables):
    expected = []
    for key, residuals in ar2_residuals(tables).items():
        z, n = np.sort(residuals) / math.sqrt(np.mean(residuals**2)), len(residuals)
        bins = np.digitize(z, np.linspace(z[0], z[-1], 11)[:-1])
        bandwidth = z.std(ddof=1) * n**-0.2
        density = (
            np.exp(-(((z[:, None] - z) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        expected += [
            (
                key,
                i + 1,
                z[i],
                NormalDist().inv_cdf((i + 1) / (n + 1)),
                bins[i],
                density[i],
            )
            for i in range(n)
        ]
    assert_rows(tables.run(diagnostics.residual_normal_quantiles), expected, atol=1e-7)
