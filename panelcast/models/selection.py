"""Backtest model families on each series' most recent periods, and forecast with the best one."""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, size

from panelcast.models import arima, autoregression, holt_winters
from panelcast.models.arima import Estimator, Order
from panelcast.models.evaluation import forecast_errors, rank_candidates
from panelcast.models.forecast import forecast_linear
from panelcast.models.holt_winters import Smoother
from panelcast.operators.packed import hold_out
from panelcast.workspace import repartition_across_cores

# Takes packed series, their keys and a horizon. Returns forecasts for the series that it can model.
Forecaster = Callable[[DataFrame, Sequence[str], int], DataFrame]

_FORECAST_COLUMNS = ("forecasts", "responses", "sigma2", "last_period")


def smoothing_forecaster(model: Smoother) -> Forecaster:
    """Build an exponential smoothing forecaster for the series that ``model`` supports."""

    def forecast(series: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
        return holt_winters.forecast(
            holt_winters.fit(repartition_across_cores(series, *keys), model),
            model,
            horizon,
        )

    return forecast


def autoregressive_forecaster(lags: Sequence[int], min_periods: int) -> Forecaster:
    """Build an autoregressive forecaster on the given lags, for series with at least ``min_periods`` periods."""

    def forecast(series: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
        models = autoregression.fit(series.filter(col("n") >= min_periods), lags)
        return forecast_linear(models, horizon).withColumn("converged", lit(True))

    return forecast


def arima_forecaster(
    order: Order, min_periods: int, season: int = 12, how: Estimator = Estimator()
) -> Forecaster:
    """Build an ARIMA forecaster of the given order, for series with at least ``min_periods`` periods."""

    def forecast(series: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
        candidates = arima.with_orders(
            series.filter(col("n") >= min_periods), keys, [order]
        )
        return forecast_linear(arima.fit(candidates, season, how), horizon)

    return forecast


def _run_forecasters(
    series_by_model: Mapping[str, DataFrame],
    keys: Sequence[str],
    forecasters: Mapping[str, Forecaster],
    horizon: int,
) -> DataFrame:
    results = (
        forecasters[name](series, keys, horizon).select(
            *series.columns, "converged", *_FORECAST_COLUMNS
        )
        for name, series in series_by_model.items()
    )
    return functools.reduce(DataFrame.unionByName, results)


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    forecasters: Mapping[str, Forecaster],
    holdout: int,
) -> DataFrame:
    """Return one row per packed series and ``model``, with its errors and rank (``place``) on the last ``holdout`` periods."""
    series_by_model = {
        name: hold_out(series, holdout).withColumn("model", lit(name))
        for name in forecasters
    }
    scored = forecast_errors(
        _run_forecasters(series_by_model, keys, forecasters, holdout)
    ).drop(*_FORECAST_COLUMNS)
    return rank_candidates(scored, keys, "rmse", ["model"])


def forecast_best_models(
    leaderboard: DataFrame,
    keys: Sequence[str],
    forecasters: Mapping[str, Forecaster],
    horizon: int,
) -> DataFrame:
    """Refit the best model of a :func:`backtest` to the whole series and add its forecasts.

    The leaderboard is read once per model family, so persist or checkpoint it first.
    """
    best_models = leaderboard.filter(col("place") == 1).withColumn(
        "values", concat("values", "held_out")
    )
    best_models = best_models.withColumn("n", size("values")).drop(
        "held_out", "converged"
    )
    series_by_model = {
        name: best_models.filter(col("model") == name) for name in forecasters
    }
    return _run_forecasters(series_by_model, keys, forecasters, horizon)
