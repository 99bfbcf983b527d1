import itertools
import math

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import arima
from tests import brute_force
from tests.brute_force import (
    Z,
    conditional_shocks,
    apply_differences,
    exact_fit,
    is_constant,
    lag_polynomials,
    rmse,
)
from tests.support import write_test_tables

COARSE_GRID = (-0.5, 0, 0.5)


def largest_root(polynomial):
    return np.abs(np.roots(polynomial)).max(initial=0)


def assert_local_maximum(loglik_fn, coefficients, steps=(0.01, 0.001)):
    best_loglik = loglik_fn(coefficients)
    for direction, step, sign in itertools.product(
        np.eye(len(coefficients)), steps, (1, -1)
    ):
        assert loglik_fn(coefficients + sign * step * direction) <= best_loglik + 0.005


def verify_exact_model(w, model, with_mean):
    ar_poly, ma_poly = lag_polynomials(model.ar, model.ma)
    fit = exact_fit(w, ar_poly, ma_poly, with_mean)
    assert (len(model.ar), len(model.ma)) == (model.p, model.q)
    assert largest_root(ar_poly) < 1 and largest_root(ma_poly) <= 1
    assert (model.loglik, model.sigma2) == pytest.approx(
        (fit.loglik, fit.variance), rel=1e-6, abs=1e-6
    )
    assert model.aic == pytest.approx(
        2 * (model.p + model.q + 1 + with_mean) - 2 * model.loglik
    )
    return fit


def test_arima_model_table(tables):
    result = tables.run(arima.arima_model_table)
    eligible_ids = [
        key
        for key, y in tables.monthly.items()
        if len(y) >= 24 and not is_constant(np.diff(y))
    ]
    expected = [
        (key, *order)
        for key in eligible_ids
        for order in [(0, 0, 4), (1, 1, 0), (3, 1, 3)]
    ]
    assert sorted(zip(result.series_id, result.p, result.d, result.q)) == expected
    for model in result.itertuples():
        w, with_mean = np.diff(tables.monthly[model.series_id], model.d), model.d == 0
        regression = brute_force.autoregression(w, range(1, model.p + 1))
        if regression and regression.perfect:
            # Without any noise, the likelihood has no maximum and the covariance matrix is singular.
            assert model.sigma2 < 1e-6 * w.var()
            continue

        def compute_loglik(coefficients):
            return exact_fit(
                w,
                *lag_polynomials(coefficients[: model.p], coefficients[model.p :]),
                with_mean
            ).loglik

        assert model.mu == pytest.approx(verify_exact_model(w, model, with_mean).mean)
        assert model.bic == pytest.approx(
            (model.p + model.q + 1 + with_mean) * math.log(len(w)) - 2 * model.loglik
        )
        assert (
            model.loglik
            >= max(
                compute_loglik([coef]) for coef in np.sin(np.linspace(-1.55, 1.55, 15))
            )
            - 0.001
        )
        assert_local_maximum(compute_loglik, np.r_[model.ar, model.ma])


def test_arima_coefficients_include_significance_statistics(built, tmp_path):
    models = built.run(arima.arima_model_table, output_dir=str(tmp_path))
    terms = pd.read_parquet(tmp_path / "coefficients")
    assert len(terms) == (models.p + models.q + (models.d == 0) + 1).sum()
    ar1 = terms.query("series_id == 1 and p == 1").iloc[0]
    assert ar1.std_error == pytest.approx(
        math.sqrt((1 - ar1.estimate**2) / 109), rel=0.05
    )
    assert (
        ar1.term == "ar1"
        and ar1.p_value < 0.001
        and ar1.lower_bound < ar1.estimate < ar1.upper_bound
    )


def exact_ar_prediction(w, order, with_mean):
    """Return the one-step forecast of an AR model fitted by pattern search on the exact (dense) likelihood."""

    def evaluate_fit(ar):
        return exact_fit(w, *lag_polynomials(ar), with_mean)

    directions = np.array(list(itertools.product((0, -1, 1), repeat=order)))
    params = np.zeros(order)
    step = 0.25
    while step > 1e-5:
        direction = max(
            directions,
            key=lambda direction: evaluate_fit(params + step * direction).loglik,
        )
        params, step = params + step * direction, step if direction.any() else step / 2
    return evaluate_fit(params).next_value


def test_arima_walk_forward(tables):
    models = {
        "arima_110": (1, 1, False, 12),
        "arima_120": (1, 2, False, 15),
        "arima_210_drift": (2, 1, True, 15),
    }
    result = (
        tables.run(arima.arima_walk_forward)
        .sort_values("month_date")
        .groupby(["series_id", "model"])
    )
    eligible_ids = [
        key
        for key, y in tables.monthly.items()
        if len(y) >= 36 and not is_constant(np.diff(y[:-15], 2))
    ]
    assert list(result.groups) == list(itertools.product(eligible_ids, models))
    for (key, name), rows in result:
        y, (order, d, with_mean, months) = tables.monthly[key], models[name]
        assert list(rows.month_date) == list(y.index[-months:])
        np.testing.assert_allclose(rows.actual, y[-months:])
        np.testing.assert_allclose(rows.rmse, rmse(rows.actual, rows.predicted))
        offset = 1 + key % months
        training = y.to_numpy()[:-offset]
        w = np.diff(training, d)
        expected = (
            exact_ar_prediction(w, order, with_mean)
            + training[-1]
            + (d - 1) * (training[-1] - training[-2])
        )
        assert rows.predicted.iloc[-offset] == pytest.approx(
            expected, abs=0.001 * rmse(w, 0)
        )


def office_supplies(tables):
    return (
        tables["store_orders"]
        .query("category == 'Office Supplies'")
        .dropna(subset="amount")
    )


def test_arima_grid_search(tables, tmp_path):
    stores = brute_force.resample_by_key(
        office_supplies(tables), "store_id", "order_date", "amount", "MS"
    )
    result = tables.run(arima.arima_grid_search, output_dir=str(tmp_path))
    assert sorted(set(result.store_id)) == [
        store for store, y in stores.items() if len(y) >= 36
    ]
    assert sorted(pd.read_parquet(tmp_path / "best_orders").rmse) == sorted(
        result.groupby("store_id").rmse.min()
    )
    for store, rows in result.groupby("store_id"):
        y, predictions = stores[store], rows.set_index(["p", "d", "q"]).predictions
        assert set(rows.status) == {"ok"}
        assert list(rows.sort_values(["rmse", "p", "d", "q"]).place) == list(
            range(1, 76)
        )
        np.testing.assert_allclose(
            rows.rmse, [rmse(y[-18:], predicted) for predicted in rows.predictions]
        )
        for d, closed_form in enumerate([y.expanding().mean(), y, y + y.diff()]):
            np.testing.assert_allclose(
                predictions[0, d, 0], closed_form[-19:-1], atol=1e-9
            )
        expected = exact_ar_prediction(y.to_numpy()[:-1], 2, with_mean=True)
        assert predictions[2, 0, 0][-1] == pytest.approx(
            expected, rel=1e-12, abs=0.001 * y.std()
        )


def verify_conditional_forecast(
    training, differences, burn_in, factors, sigma2, grid, horizon
):
    """Check that no grid candidate beats the conditional fit, and return its forecasts and standard errors."""
    w = apply_differences(training, *differences)

    def compute_variance(factors):
        return np.mean(
            conditional_shocks(w, *lag_polynomials(**factors), burn_in)[burn_in:] ** 2
        )

    assert sigma2 == pytest.approx(compute_variance(factors), rel=1e-9, abs=1e-12)
    for candidate in itertools.product(grid, repeat=len(factors)):
        assert sigma2 <= compute_variance(
            {name: [value] for name, value in zip(factors, candidate)}
        ) * (1 + 1e-12)
    residuals = conditional_shocks(w, *lag_polynomials(**factors), burn_in)
    polynomials = lag_polynomials(**factors, differences=differences)
    forecasts = brute_force.forecast_recursively(
        training, residuals, *polynomials, horizon
    )
    return forecasts, brute_force.forecast_deviations(*polynomials, sigma2, horizon)


def assert_forecast_rows(rows, y, holdout, forecasts, std_errors):
    months = brute_force.months_after(y[:-holdout], len(forecasts))
    atol = 1e-9 * y.abs().max()
    assert list(rows.month_date) == list(months) and list(rows.step) == list(
        range(1, len(months) + 1)
    )
    np.testing.assert_allclose(rows.actual, y.reindex(months), atol=atol)
    np.testing.assert_allclose(
        rows.rmse, rmse(y[-holdout:], forecasts[:holdout]), 1e-8, atol
    )
    for column, sign in {"forecast": 0, "lower_bound": -1, "upper_bound": 1}.items():
        np.testing.assert_allclose(
            rows[column], forecasts + sign * Z * std_errors, 1e-8, atol
        )


def test_sarima_grid_search(tables):
    sales = office_supplies(tables).set_index("order_date").groupby("store_id").amount
    stores = {store: amounts.resample("MS").sum() for store, amounts in sales}
    result = tables.run(arima.sarima_grid_search)
    assert sorted(set(result.store_id)) == [
        store for store, y in stores.items() if len(y) >= 54
    ]
    for store, rows in result.groupby("store_id"):
        y = stores[store]
        assert list(rows.sort_values(["rmse", "p", "q", "sp", "sq"]).place) == list(
            range(1, 17)
        )
        for row in rows.itertuples():
            terms = {"ar": (row.p, row.ar1), "ma": (row.q, row.ma1)}
            terms |= {"sar": (row.sp, row.sar1), "sma": (row.sq, row.sma1)}
            assert all(order or value == 0 for order, value in terms.values())
            factors = {name: [value] for name, (order, value) in terms.items() if order}
            forecasts, _ = verify_conditional_forecast(
                y[:-18], (1, 12), 13, factors, row.sigma2, COARSE_GRID, 18
            )
            aic = row.nobs * (
                math.log(2 * math.pi * row.sigma2 or math.nan) + 1
            ) + 2 * (len(factors) + 1)
            expected = len(y) - 44, aic, rmse(y[-18:], forecasts)
            assert (row.nobs, row.aic, row.rmse) == pytest.approx(expected, nan_ok=True)


def test_furniture_sales_forecast(tables):
    orders = (
        tables["store_orders"]
        .query("category == 'Furniture'")
        .dropna(subset="amount")
        .set_index("order_date")
    )
    stores = {
        store: x.resample("D").sum().resample("MS").mean()
        for store, x in orders.groupby("store_id").amount
    }
    result = (
        tables.run(arima.furniture_sales_forecast)
        .sort_values("step")
        .groupby("store_id")
    )
    assert list(result.groups) == [store for store, y in stores.items() if len(y) >= 36]
    for store, rows in result:
        y, model, grid = stores[store], rows.iloc[0], np.arange(-9, 10) / 10
        factors = {"ar": [model.ar1], "ma": [model.ma1]}
        forecast = verify_conditional_forecast(
            y[:-12], (1, 12), 1, factors, model.sigma2, grid, 50
        )
        assert_forecast_rows(rows, y, 12, *forecast)


def test_sarima_saved_model_forecast(tables):
    result = (
        tables.run(arima.sarima_saved_model_forecast)
        .sort_values("step")
        .groupby("series_id")
    )
    assert list(result.groups) == [
        key for key, y in tables.monthly.items() if len(y) >= 84
    ]
    for key, rows in result:
        y, model, grid = tables.monthly[key], rows.iloc[0], (-0.9, *COARSE_GRID, 0.9)
        factors = {"ar": [model.ar1], "ma": [model.ma1], "sar": [model.sar1]}
        forecast = verify_conditional_forecast(
            y[:-48], (1,), 13, factors, model.sigma2, grid, 48
        )
        assert_forecast_rows(rows, y, 48, *forecast)


def test_search_interest_forecast(tables, tmp_path):
    keys = ["export_id", "column_no", "keyword"]
    series = brute_force.resample_by_key(
        tables.cells.query("grain == 'Month'"), keys, "period_date", "interest", "MS"
    )
    result = (
        tables.run(arima.search_interest_forecast, output_dir=str(tmp_path))
        .sort_values("step")
        .groupby(keys)
    )
    leaderboards = pd.read_parquet(tmp_path / "leaderboard").groupby(keys)
    assert list(result.groups) == [
        key for key, y in series.items() if len(y) >= 72 and not is_constant(y)
    ]
    assert (
        pd.read_parquet(tmp_path / "residual_diagnostics").groupby(keys).ngroups
        == result.ngroups
    )
    for key, rows in result:
        y, model, leaderboard = series[key], rows.iloc[0], leaderboards.get_group(key)
        assert len(leaderboard) == 96 and leaderboard.rmse.min() == model.rmse
        assert len(model.coefs) == model.p + model.q + model.sp + model.sq
        factors = dict(
            zip(
                ("ar", "ma", "sar", "sma"),
                np.split(model.coefs, np.cumsum([model.p, model.q, model.sp])),
            )
        )
        loglik = exact_fit(
            apply_differences(y[:-24], 1, 12), *lag_polynomials(**factors)
        ).loglik
        assert set(leaderboard.nobs.dropna()) == {len(y) - 37}
        assert leaderboard.query("place == 1").aic.item() == pytest.approx(
            2 * (len(model.coefs) + 1 - loglik), 1e-4
        )
        burn_in = model.p + 12 * model.sp
        forecast = verify_conditional_forecast(
            y[:-24], (1, 12), burn_in, factors, model.sigma2, (), 50
        )
        assert_forecast_rows(rows, y, 24, *forecast)


def test_sarima_fitted_residuals(tables):
    result = (
        tables.run(arima.sarima_fitted_residuals)
        .sort_values("month_date")
        .groupby("series_id")
    )
    fitted = [
        key
        for key, y in tables.monthly.items()
        if len(y) >= 48 and not is_constant(apply_differences(y, 1, 12))
    ]
    assert list(result.groups) == fitted
    for key, rows in result:
        y = tables.monthly[key]
        coefficients = rows[["ar1", "ma1", "sar1", "sma1"]].to_numpy()[0]

        def evaluate_fit(coefficients):
            return exact_fit(
                apply_differences(y, 1, 12),
                *lag_polynomials(*np.reshape(coefficients, (4, 1)))
            )

        fit = evaluate_fit(coefficients)
        atol = 1e-9 * y.abs().max()
        assert (
            list(rows.month_date) == list(y.index[13:])
            and np.abs(coefficients).max() < 1
        )
        np.testing.assert_allclose(rows.residual, fit.errors, 0, atol)
        np.testing.assert_allclose(rows.fitted, y[13:] - fit.errors, 0, atol)
        assert fit.loglik >= max(
            evaluate_fit(params).loglik
            for params in itertools.product(COARSE_GRID, repeat=4)
        )
        assert_local_maximum(lambda params: evaluate_fit(params).loglik, coefficients)


def assert_stepwise_optimum(model, limits):
    best_order = [getattr(model, name) for name in limits]
    candidates = pd.DataFrame(list(model.tried))
    visited = set(candidates[list(limits)].itertuples(index=False, name=None))
    assert (
        model.aic == candidates.aic.min()
        and not candidates.duplicated([*limits, "with_mean"]).any()
    )
    assert (0,) * len(limits) in visited and all(
        (candidates[name] <= limit).all() for name, limit in limits.items()
    )
    for neighbour in np.vstack(
        [best_order + np.eye(len(limits)), best_order - np.eye(len(limits))]
    ):
        assert (
            tuple(neighbour) in visited
            or neighbour.min() < 0
            or (neighbour > list(limits.values())).any()
        )


def test_auto_arima_daily(tables):
    result = tables.run(arima.auto_arima_daily)
    eligible_ids = [
        key
        for key, y in tables.births.items()
        if len(y) >= 30 and not is_constant(np.diff(y))
    ]
    assert sorted(result.district_id) == eligible_ids
    for model in result.itertuples():
        y, with_mean = tables.births[model.district_id], not math.isnan(model.mu)
        assert model.n == len(y)
        assert model.d == next(
            (d for d in (0, 1) if brute_force.kpss(np.diff(y, d)) <= 0.463), 2
        )
        assert verify_exact_model(
            np.diff(y, model.d), model, with_mean
        ).mean == pytest.approx(np.nan_to_num(model.mu))
        assert_stepwise_optimum(model, {"p": 6, "q": 3})


def test_auto_arima_seasonal(tables):
    result = tables.run(arima.auto_arima_seasonal)
    eligible_ids = [
        key
        for key, y in tables.monthly.items()
        if len(y) >= 36 and not is_constant(np.diff(y))
    ]
    assert sorted(result.series_id) == eligible_ids
    for model in result.itertuples():
        w = apply_differences(
            tables.monthly[model.series_id], *[1] * model.d, *[12] * model.sd
        )
        if not w.any():
            assert (model.p, model.q, model.sp, model.sq, model.sigma2) == (
                0,
                0,
                0,
                0,
                0,
            )
            continue
        fit = exact_fit(
            w,
            *lag_polynomials(model.ar, model.ma, model.sar, model.sma),
            model.with_mean
        )
        assert (model.loglik, model.mu) == pytest.approx(
            (fit.loglik, fit.mean), rel=1e-4
        )
        assert_stepwise_optimum(model, {"p": 4, "q": 3, "sp": 2, "sq": 2})


def test_auto_arima_seasonal_recovers_simulated_order(spark, tmp_path):
    rng = np.random.default_rng(0)
    months = pd.date_range("1990-01", periods=360, freq="MS")
    responses = brute_force.impulse_responses(
        *lag_polynomials(ar=[-0.5], sar=[0.6]), 200
    )
    series = (
        100 + np.convolve(rng.normal(size=559), responses, "valid") for _ in range(12)
    )
    df = pd.concat(
        pd.DataFrame({"series_id": k, "month_date": months, "amount": y})
        for k, y in enumerate(series)
    )
    result = write_test_tables(spark, tmp_path, monthly_series=df).run(
        arima.auto_arima_seasonal, start_p=3, start_q=2
    )
    order_counts = result[["p", "d", "q", "sp", "sd", "sq"]].value_counts()
    assert order_counts.index[0] == (1, 0, 0, 1, 0, 0) and order_counts.iloc[0] >= 5
    assert (result.sp >= 1).all() and (result.p + result.q >= 1).all()
    assert all(
        any((model["p"], model["q"]) == (3, 2) for model in candidates)
        for candidates in result.tried
    )


def is_conditional_minimum(w, factors, burn_in):
    """Return True if no small axis or diagonal step, and no Newton step, lowers the mean squared residual."""
    split_indices = np.cumsum([len(values) for values in factors.values()])[:-1]

    def mse(params):
        polynomials = lag_polynomials(
            **dict(zip(factors, np.split(params, split_indices)))
        )
        return np.mean(conditional_shocks(w, *polynomials, burn_in) ** 2)

    params = np.concatenate(list(factors.values()))
    steps = np.full(len(params), 1e-6)
    gradient = np.array(
        [mse(params + delta) - mse(params - delta) for delta in np.diag(steps)]
    ) / (2 * steps)
    newton_step = np.linalg.lstsq(
        brute_force.hessian(mse, params, 10 * steps), gradient
    )[0]
    deltas = [
        *itertools.product((-1e-4, 0, 1e-4), repeat=len(params)),
        *np.outer([1, 0.01, -0.01], newton_step),
    ]
    return min(mse(params - delta) for delta in deltas) >= mse(params) * (1 - 2e-6)


def test_non_converged_fits_are_reported(spark, tmp_path):
    # Differencing white noise introduces an MA unit root, beyond which the error often keeps decreasing.
    rng = np.random.default_rng(0)
    months = pd.date_range("2019-01", periods=48, freq="MS")
    days = pd.date_range(months[0], months[-1] + pd.offsets.MonthEnd())
    stores = {store: pd.Series(rng.normal(100, 10, 48), months) for store in range(60)}
    orders = pd.concat(
        pd.DataFrame(
            {
                "store_id": store,
                "category": "Furniture",
                "order_date": days,
                "amount": y.asof(days),
            }
        )
        for store, y in stores.items()
    )
    tables = write_test_tables(spark, tmp_path, store_orders=orders)
    models = tables.run(arima.furniture_sales_forecast, output_dir=str(tmp_path)).query(
        "step == 1"
    )
    reported_ids = set(pd.read_parquet(tmp_path / "not_converged").store_id)
    assert 0 < len(reported_ids) < 30
    for model in models.itertuples():
        w = apply_differences(stores[model.store_id][:-12], 1, 12)
        at_boundary = abs(model.ma1) ** (len(w) - 2) > 990
        assert model.store_id in reported_ids or not at_boundary
        assert model.store_id in reported_ids or is_conditional_minimum(
            w, {"ar": [model.ar1], "ma": [model.ma1]}, 1
        )
