import itertools
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import summaries
from tests import brute_force
from tests.brute_force import (
    Z,
    autoregression,
    apply_differences,
    exact_fit,
    is_constant,
    lag_polynomials,
)
from tests.jobs.test_arima import COARSE_GRID, assert_local_maximum, largest_root
from tests.jobs.test_forecasting import find_best_lag_subset
from tests.support import assert_rows

FACTORS = ("ar", "ma", "sar", "sma")


def verify_summary(w, rows):
    """Check a model summary against the dense log-likelihood and its numerical Hessian; return the reference fit."""
    term_types = rows.term.str.rstrip("0123456789").to_numpy()
    estimates = rows.estimate.to_numpy()
    n_coefs = np.isin(term_types, FACTORS).sum()
    with_mean = "mu" in term_types

    def build_polynomials(params):
        return lag_polynomials(
            **{name: params[term_types[: len(params)] == name] for name in FACTORS}
        )

    def loglik(params):
        return brute_force.dense_loglik(
            w, *build_polynomials(params), params[-1], params[term_types == "mu"].sum()
        )

    fit = exact_fit(w, *build_polynomials(estimates), with_mean)
    np.testing.assert_allclose(rows.loglik, loglik(estimates), 1e-6)
    np.testing.assert_allclose(rows.loglik, fit.loglik, 1e-6)
    np.testing.assert_allclose(rows.aic, 2 * len(rows) - 2 * rows.loglik)
    np.testing.assert_allclose(rows.bic, math.log(len(w)) * len(rows) - 2 * rows.loglik)
    np.testing.assert_allclose(
        rows.upper_bound, rows.estimate + Z * rows.std_error, 1e-6, 1e-9
    )
    assert_local_maximum(
        lambda params: exact_fit(w, *build_polynomials(params), with_mean).loglik,
        estimates[:n_coefs],
    )
    if all(
        largest_root(np.r_[1, -estimates[term_types == name]]) < 0.99
        for name in ("ar", "sar")
    ):
        steps = 1e-4 * np.r_[np.ones(n_coefs), [w.std()] * with_mean, estimates[-1]]
        information = -brute_force.hessian(loglik, estimates, steps) * np.outer(
            steps, steps
        )
        if np.linalg.eigvalsh(information).min() > 1e-9:
            np.testing.assert_allclose(
                rows.std_error,
                np.sqrt(np.linalg.inv(information).diagonal()) * steps,
                0.05,
            )
    return fit


def test_sarima_model_summary(tables, tmp_path):
    result = tables.run(
        summaries.sarima_model_summary, output_dir=str(tmp_path)
    ).groupby("series_id")
    fitted_ids = [
        key
        for key, y in tables.monthly.items()
        if len(y) >= 48 and not is_constant(apply_differences(y, 1, 12))
    ]
    assert list(result.groups) == fitted_ids
    assert {*fitted_ids, *pd.read_parquet(tmp_path / "skipped").series_id} == set(
        tables["monthly_series"].series_id
    )
    for key, rows in result:
        w = apply_differences(tables.monthly[key], 1, 12)
        assert list(rows.term) == ["ar1", "ma1", "sar1", "sma1", "sigma2"]
        fit, n = verify_summary(w, rows), len(w)
        candidates = itertools.product([[value] for value in COARSE_GRID], repeat=4)
        assert fit.loglik >= max(
            exact_fit(w, *lag_polynomials(*candidate)).loglik
            for candidate in candidates
        )
        z = (fit.white - fit.white.mean()) / fit.white.std()
        np.testing.assert_allclose(
            rows.ljung_box,
            n * (n + 2) / (n - 1) * (z[1:] @ z[:-1] / n) ** 2,
            1e-5,
            1e-8,
        )
        np.testing.assert_allclose(
            rows.jarque_bera,
            n / 6 * (np.mean(z**3) ** 2 + (np.mean(z**4) - 3) ** 2 / 4),
            1e-5,
        )


def test_sarima_summary_with_custom_order(built):
    result = built.run(summaries.sarima_model_summary, order=(2, 0, 1)).query(
        "series_id == 1"
    )
    assert list(result.term) == ["ar1", "ar2", "ma1", "mu", "sigma2"]
    verify_summary(built.monthly[1].to_numpy(), result)


def test_auto_arima_summary(tables, tmp_path):
    result = tables.run(summaries.auto_arima_summary, output_dir=str(tmp_path)).groupby(
        ["source", "series_id"]
    )
    traces = pd.read_parquet(tmp_path / "trace").groupby(["source", "series_id"])
    skipped = (
        pd.read_parquet(tmp_path / "skipped")
        .set_index(["source", "series_id"])
        .skip_reason
    )
    for source, series in {"births": tables.births, "monthly": tables.monthly}.items():
        for key, y in series.items():
            if (source, key) in skipped:
                assert len(y) < 48 or is_constant(apply_differences(y, 1, 1, 12))
                continue
            rows = result.get_group((source, key))
            trace = traces.get_group((source, key))
            order_cols = ["p", "d", "q", "sp", "sd", "sq"]
            assert list(rows.iloc[0][order_cols]) == list(
                trace.loc[trace.aic.idxmin(), order_cols]
            )
            verify_summary(
                apply_differences(y, *[1] * rows.d.iloc[0], *[12] * rows.sd.iloc[0]),
                rows,
            )


def selected_models(tables):
    for key, y in tables.monthly.items():
        training = y.to_numpy()[:-12]
        full_fit = autoregression(training, range(1, 16))
        if len(y) >= 48 and full_fit and not full_fit.perfect:
            lags = find_best_lag_subset(training)
            yield key, training, lags, autoregression(training, lags)


def test_ar_selected_summary(tables):
    expected = []
    for key, _, lags, fit in selected_models(tables):
        n, variance = fit.rows, fit.ssr / fit.rows
        loglik = -n * (math.log(2 * math.pi * variance) + 1) / 2
        criteria = [
            (len(lags) + 2) * penalty - 2 * loglik
            for penalty in (2, math.log(n), 2 * math.log(math.log(n)))
        ]
        terms = ["const", *(f"lag{lag}" for lag in lags)]
        for term, coef, stderr in zip(
            terms, fit.coefficients, fit.unit_errors * variance**0.5
        ):
            z_test = (
                coef / stderr,
                2 * NormalDist().cdf(-abs(coef / stderr)),
                coef - Z * stderr,
                coef + Z * stderr,
            )
            expected.append(
                (key, term, coef, stderr, *z_test, n, variance, loglik, *criteria)
            )
    assert_rows(
        tables.run(summaries.ar_selected_summary), expected, atol=1e-6, rtol=1e-7
    )


@pytest.mark.parametrize(
    "lags, terms", [([12, 1], {"const", "lag1", "lag12"}), ([], {"const"})]
)
def test_ar_summary_with_explicit_lags(built, lags, terms):
    assert (
        set(built.run(summaries.ar_selected_summary, lags=lags, holdout=0).term)
        == terms
    )


def test_ar_selected_diagnostics(tables):
    expected = []
    for key, y, lags, fit in selected_models(tables):
        n = fit.rows
        residuals = (
            y[-n:]
            - np.column_stack([np.ones(n), *(y[-n - lag : -lag] for lag in lags)])
            @ fit.coefficients
        )
        z = residuals / math.sqrt(np.mean(residuals**2))
        sorted_z, bandwidth = np.sort(z), z.std(ddof=1) * n**-0.2
        bin_edges = np.linspace(z.min(), z.max(), 11)[:-1]
        acf, _, bands = brute_force.correlogram(z, min(30, n - 1))
        charts = {
            "residual": [(None, value, None) for value in z],
            "qq": [
                (NormalDist().inv_cdf(k / (n + 1)), value, None)
                for k, value in enumerate(sorted_z, 1)
            ],
            "density": [
                (x, np.mean(list(map(NormalDist(x, bandwidth).pdf, z))), None)
                for x in sorted_z
            ],
            "histogram": zip(
                bin_edges,
                np.histogram(z, [*(bin_edges - 1e-9), np.inf])[0],
                [None] * 10,
            ),
            "acf": zip([None] * 30, acf[1:], bands[1:]),
        }
        expected += [
            (key, name, k, *point)
            for name, points in charts.items()
            for k, point in enumerate(points, 1)
        ]
    assert_rows(tables.run(summaries.ar_selected_diagnostics), expected, atol=1e-6)
