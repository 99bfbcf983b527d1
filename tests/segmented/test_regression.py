import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from panelcast.functions.distributions import f_sf
from panelcast.kernels.regression import incremental_qr_factors
from panelcast.models import autoregression
from panelcast.models.forecast import forecast_linear
from panelcast.segmented import regression
from panelcast.segmented.backtest import backtest_errors, walk_forward
from panelcast.segmented.regression import LagFactors
from panelcast.segmented.series import LongSeries
from tests import brute_force
from tests.support import as_series, assert_rows, from_pandas, to_pandas


@pytest.fixture(scope="module")
def factors(series):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(regression, "_CELLS_AT_ONCE", 1)
        return LagFactors.of(series, ["x", "y"], max_lag=4)


@pytest.mark.parametrize("lags", [[], [1, 2], [2, 4]])
def test_fits_match_least_squares(factors, by_key, lags):
    models = {row.key: row for row in factors.fit("x", lags).collect()}
    assert models.keys() == by_key.keys()
    for key, group in by_key.items():
        model, expected = models[key], brute_force.autoregression(
            group.x.to_numpy(), lags
        )
        assert (model.n, model.last_period, model.sigma2 is None) == (
            len(group),
            len(group) - 1,
            expected is None,
        )
        if expected:
            estimates = [model.constant, *(model.lag_weights[lag - 1] for lag in lags)]
            np.testing.assert_allclose(estimates, expected.coefficients, rtol=1e-7)
            np.testing.assert_allclose(
                model.std_errors,
                expected.unit_errors * math.sqrt(model.sigma2),
                rtol=1e-6,
            )
            assert model.sigma2 == pytest.approx(
                expected.ssr / expected.rows, rel=1e-10, abs=1e-9
            )
            assert model.last_values == group.x.tolist()[::-1][: max(lags, default=0)]


def test_fit_is_numerically_stable_with_nearly_collinear_lags(spark):
    y = 1e6 + np.random.default_rng(1).normal(0, 1e-3, 20_000).cumsum().cumsum()
    series = LongSeries.of(
        from_pandas(spark, pd.DataFrame({"t": range(len(y)), "y": y})), [], ["t"], ["y"]
    )
    model = LagFactors.of(series, ["y"], 3).fit("y", 3).first()
    ols = brute_force.autoregression(y - 1e6, [1, 2, 3])
    np.testing.assert_allclose(model.lag_weights, ols.coefficients[1:], atol=1e-6)
    assert model.sigma2 == pytest.approx(ols.ssr / ols.rows, rel=1e-6)


def test_adf_matches_brute_force(series, by_key):
    adf_df = LagFactors.of(series, ["x"], for_adf=True).adf_test("x")
    expected = [
        (key, *brute_force.dickey_fuller(group.x)) for key, group in by_key.items()
    ]
    assert_rows(
        to_pandas(adf_df.select("key", "statistic", "p_value", "lags_used", "nobs")),
        expected,
        atol=1e-7,
    )


def test_granger_statistic_matches_nested_regressions(factors, by_key):
    def chi2(group, lags):
        lagged = [
            column.to_numpy()[lags - lag : -lag]
            for column in (group.y, group.x)
            for lag in range(1, lags + 1)
        ]
        restricted, full = (
            brute_force.least_squares(columns, group.y[lags:])
            for columns in (lagged[:lags], lagged)
        )
        return full and (len(group) - lags) * (restricted.ssr / full.ssr - 1)

    cases = [
        (key, lags)
        for key, group in by_key.items()
        for lags in (1, 2, 3)
        if len(group) > 3 * lags + 1
    ]
    actual = to_pandas(factors.granger("y", "x", 3))
    assert_rows(
        actual[["key", "lag_no", "chi2_stat"]],
        [(*c, chi2(by_key[c[0]], c[1])) for c in cases],
        atol=1e-7,
    )
    assert actual.query("key == 'hot' and lag_no == 2").f_p.item() < 1e-6


def test_lag_selection_matches_packed_result(spark, factors, by_key):
    packed = autoregression.select_lags(
        as_series(spark, *(group.x for group in by_key.values())), 4
    )
    expected = dict(zip(by_key, (row.lags for row in packed.orderBy("key").collect())))
    assert {
        row.key: row.lags for row in factors.select_lags("x", 4).collect()
    } == expected


def test_fit_raises_when_order_exceeds_factored_lags(factors):
    with pytest.raises(Exception, match="needs factors of 5 lags"):
        factors.fit("x", 5).collect()


@pytest.mark.parametrize("freedom", [199, 200, 30_001, 10**11])
def test_f_sf_supports_large_degrees_of_freedom(spark, freedom):
    p_values = (
        spark.range(1, 5).select(f_sf(lit(1.7), col("id"), lit(freedom))).collect()
    )
    expected = [brute_force.f_tail(1.7, lags, freedom) for lags in range(1, 5)]
    if freedom > 10**9:
        expected = [
            brute_force.chi_square_tail(1.7 * lags, lags) for lags in range(1, 5)
        ]
    np.testing.assert_allclose(np.ravel(p_values), expected, atol=1e-9)


@pytest.mark.parametrize("count", [0, 1, 3, 4, 50])
def test_incremental_qr_preserves_gram_matrix(count):
    rng = np.random.default_rng(count)
    initial_r = np.triu(rng.normal(size=(3, 3)))
    rows = rng.normal(size=(count, 3))
    factors = incremental_qr_factors(initial_r, rows)
    assert len(factors) == count + 1 and not np.tril(factors, -1).any()
    for n, factor in enumerate(factors):
        np.testing.assert_allclose(
            factor.T @ factor,
            initial_r.T @ initial_r + rows[:n].T @ rows[:n],
            atol=1e-11,
        )


@pytest.mark.parametrize("lags, n_train", [([1, 2], 20), ([40], 0)])
def test_walk_forward_matches_refitting_at_each_step(series, by_key, lags, n_train):
    def predict_at(x, t):
        fit = brute_force.autoregression(x[:t], lags) if t >= n_train else None
        return fit and fit.coefficients @ [1, *(x[t - lag] for lag in lags)]

    expected = [
        (key, t, predict_at(group.x.to_numpy(), t))
        for key, group in by_key.items()
        for t in group.step
    ]
    predictions = walk_forward(series, "x", lags, n_train)
    assert_rows(
        to_pandas(predictions.select("key", "step", "predicted")), expected, rtol=1e-7
    )

    pairs = [
        (by_key[key].x.iloc[t], value)
        for key, t, value in expected
        if key == "hot" and value is not None
    ]
    errors = {
        row.key: (row.n_tested, row.rmse)
        for row in backtest_errors(predictions, ["key"], "x").collect()
    }
    assert errors["hot"] == (
        len(pairs),
        pytest.approx(brute_force.rmse(*zip(*pairs))),
    ) and errors["flat"] == (0, None)


def test_incremental_fits_match_full_refits(spark, by_key):
    x = by_key["stuck"].x.to_numpy()
    lags = [1, 3]
    cols = ["last_period", "sigma2", "aic", "perfect", "forecasts"]
    updated = autoregression.fit_at_origins(
        as_series(spark, x, []), ["key"], lags, lit(list(range(-2, 95)))
    )
    refitted = autoregression.fit(
        as_series(spark, *(x[:n] for n in range(1, 91))), lags
    ).dropna(subset="sigma2")
    updated, refitted = (
        to_pandas(forecast_linear(df, 3).select(cols).orderBy(cols[0]))
        for df in (updated, refitted)
    )
    assert list(updated.last_period) == list(refitted.last_period) and list(
        updated.perfect
    ) == list(refitted.perfect)
    for name in ("sigma2", "aic", "forecasts"):
        np.testing.assert_allclose(
            updated[name].tolist(), refitted[name].tolist(), rtol=1e-7
        )
