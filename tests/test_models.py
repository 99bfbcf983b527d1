import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from panelcast.models import arima, autoregression, holt_winters, search
from panelcast.models.arima import Estimator, Order
from panelcast.models.forecast import forecast_linear, forecast_rows
from panelcast.models.holt_winters import Smoother
from panelcast.models.stepwise import auto_arima
from panelcast.operators.packed import hold_out
from panelcast.session import session_settings
from tests import brute_force
from tests.support import as_series, to_pandas

KEYS = ["key"]


def simulate(n, seed=0, **factors):
    ar_poly, ma_poly = brute_force.lag_polynomials(**factors)
    innovations = np.random.default_rng(seed).normal(size=n + 399)
    return np.convolve(
        innovations, brute_force.impulse_responses(ar_poly, ma_poly, 400), "valid"
    )


def fit(spark, values, order, how=Estimator()):
    return arima.fit(
        arima.with_orders(as_series(spark, values), KEYS, [order]), how=how
    )


@pytest.mark.parametrize("method", ["exact", "conditional", "unconstrained"])
def test_recovers_known_coefficients(spark, method):
    true_params = {
        "ar1": 0.6,
        "ar2": -0.3,
        "ma1": 0.4,
        "sma1": -0.5,
        "mu": 20.0,
        "sigma2": 1.0,
    }
    values = 20 + simulate(900, ar=[0.6, -0.3], ma=[0.4], sma=[-0.5])
    models = fit(
        spark, values, Order(2, 0, 1, 0, 0, 1), Estimator(method, std_errors=True)
    )
    terms = arima.coefficients(models, KEYS).collect()
    assert [row.term for row in terms] == list(true_params)
    for row in terms:
        assert abs(row.estimate - true_params[row.term]) < 3 * row.std_error < 0.2


def test_orders_without_arma_terms_match_closed_form_forecasts(spark):
    y, steps = simulate(40).cumsum(), np.arange(1, 15)
    closed_forms = {
        Order(0, 0, 0): np.full(14, y.mean()),
        Order(0, 1, 0): np.full(14, y[-1]),
        Order(0, 1, 0, with_mean=True): y[-1] + steps * np.diff(y).mean(),
        Order(0, 2, 0): y[-1] + steps * (y[-1] - y[-2]),
        Order(0, 0, 0, 0, 1, 0): np.resize(y[-12:], 14),
    }
    models = arima.fit(arima.with_orders(as_series(spark, y), KEYS, list(closed_forms)))
    forecasts = [
        row.forecasts
        for row in forecast_linear(models, 14).orderBy("order_no").collect()
    ]
    np.testing.assert_allclose(forecasts, list(closed_forms.values()))


def test_exact_forecast_equals_conditional_mean(spark):
    y = 5 + simulate(45, ma=[-0.95], sma=[0.6])
    model = forecast_linear(fit(spark, y, Order(1, 0, 1, 0, 0, 1)), 1).first()
    expected = brute_force.exact_fit(
        y,
        *brute_force.lag_polynomials(model.ar, model.ma, sma=model.sma),
        with_mean=True
    )
    assert (model.loglik, model.forecasts[0]) == pytest.approx(
        (expected.loglik, expected.next_value)
    )


@pytest.mark.parametrize("family", ["arima", "holt_winters"])
def test_prediction_interval_coverage_is_about_95_percent(spark, family):
    series = hold_out(
        as_series(
            spark, *(simulate(300, seed, ma=[-0.5]).cumsum() for seed in range(120))
        ),
        6,
    )
    if family == "arima":
        forecast_df = forecast_linear(
            arima.fit(arima.with_orders(series, KEYS, [Order(0, 1, 1)])), 6
        )
    else:
        forecast_df = holt_winters.forecast(
            holt_winters.fit(series, Smoother()), Smoother(), 6
        )
    pdf = to_pandas(forecast_rows(forecast_df, KEYS))
    assert pdf.actual.between(pdf.lower_bound, pdf.upper_bound).mean() == pytest.approx(
        0.95, abs=0.03
    )


@pytest.mark.parametrize("method", ["exact", "conditional"])
def test_predictions_have_no_leakage_from_future_values_or_other_series(spark, method):
    y = simulate(60, ar=[0.5])
    orders = [Order(4, 1, 4), Order(1, 0, 3), Order(1, 0, 1, 1, 0, 1)]

    def get_predictions(*series):
        ranked = search.walk_forward_search(
            as_series(spark, *series), KEYS, orders, 5, how=Estimator(method)
        )
        return [
            row.forecasts[:3]
            for row in ranked.where("key = 0").orderBy("p", "q").collect()
        ]

    baseline = get_predictions(y)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert (
            get_predictions(
                np.r_[y[:-3], 1e3, -1e3, 0], simulate(150, seed=1), simulate(31, seed=2)
            )
            == baseline
        )


def test_failed_fit_excludes_only_its_order_from_ranking(spark):
    series = as_series(spark, simulate(9), [4.0] * 30, [1.0])
    ranked = (
        search.walk_forward_search(series, KEYS, [Order(0, 1, 0), Order(4, 1, 4)], 3)
        .orderBy("key", "p")
        .collect()
    )
    assert [row.place for row in ranked] == [1, None, 1, 2, None, None]
    assert (ranked[1].status, ranked[1].forecasts, ranked[1].rmse) == (
        "failed",
        None,
        None,
    )
    assert ranked[3].forecasts == [4, 4, 4]


def test_stepwise_search_identifies_model_order(spark):
    series = as_series(
        spark,
        simulate(600, ar=[0.3, 0.2, -0.6]),
        simulate(600, ma=[0.7]).cumsum(),
        [3.0],
        [],
    )
    autoregressive, integrated, single, empty = (
        auto_arima(series, KEYS, max_p=4, max_q=2).orderBy("key").collect()
    )
    assert autoregressive.d == 0 and autoregressive.p >= 3
    assert integrated.d == 1 and integrated.q >= 1
    assert (single.mu, single.aic, empty.mu) == (3, None, None)


@pytest.mark.parametrize(
    "any_subset, expected", [(True, [1, 5]), (False, [1, 2, 3, 4, 5])]
)
def test_lag_selection_recovers_true_lags(spark, any_subset, expected):
    series = as_series(spark, simulate(800, ar=[0.5, 0, 0, 0, -0.4]))
    assert autoregression.select_lags(series, 8, any_subset).first().lags == expected


@pytest.mark.parametrize("trend", ["add", "mul"])
@pytest.mark.parametrize("seasonal", ["add", "mul", None])
def test_holt_winters_extrapolates_matching_trend_and_seasonality(
    spark, trend, seasonal
):
    t = np.arange(70)
    base = 100 + 2 * t if trend == "add" else 100 * 1.02**t
    seasonality = np.sin(t * np.pi / 2 + 1)
    y = {
        "add": base + 20 * seasonality,
        "mul": base * (1 + seasonality / 5),
        None: base,
    }[seasonal]
    model = Smoother(trend, seasonal, season=4)
    row = holt_winters.forecast(
        holt_winters.fit(as_series(spark, y[:61]), model), model, 9
    ).first()
    np.testing.assert_allclose(row.forecasts, y[61:], rtol=0.003)


def test_multiplicative_holt_winters_skips_short_or_non_positive_series(spark):
    series = as_series(spark, range(1, 9), range(8), range(1, 8))
    assert holt_winters.fit(series, Smoother("add", "mul", season=4)).agg(
        collect_list("key")
    ).first()[0] == [0]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Smoother("linear"),
        lambda: Smoother(alpha=1.5),
        lambda: Estimator("fast"),
        lambda: Order(-1, 0, 0),
    ],
)
def test_invalid_settings_fail_fast(build):
    with pytest.raises(ValueError):
        build()
