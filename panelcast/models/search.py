"""Backtest ARIMA orders and rank them. Every series, order and forecast origin is fitted as its own row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, get, sort_array, struct, when

from panelcast.functions.columns import alias_columns
from panelcast.functions.numbers import finite_or_null
from panelcast.models import arima
from panelcast.models.arima import ORDER_COLUMNS, Estimator, Order
from panelcast.models.evaluation import (
    forecast_errors,
    forecast_origins,
    rank_candidates,
)
from panelcast.models.forecast import forecast_linear
from panelcast.operators.packed import hold_out
from panelcast.workspace import task_count


def walk_forward(
    candidates: DataFrame,
    passthrough_columns: Sequence[str],
    test_size: Column | int,
    season: int = 12,
    how: Estimator = Estimator(),
) -> DataFrame:
    """Predict each of the last ``test_size`` periods from a model fitted to the earlier periods only.

    ``candidates`` come from :func:`arima.with_orders`. The result has one row per candidate and
    ``period``, with ``actual`` and ``predicted``, which is NULL where the fit failed.
    """
    forecasts = forecast_linear(
        arima.fit(forecast_origins(candidates, test_size), season, how), horizon=1
    )
    output_columns = alias_columns(
        period=col("last_period") + 1,
        actual=get("held_out", 0),
        predicted=get("forecasts", 0),
    )
    return forecasts.select(*passthrough_columns, *output_columns).withColumn(
        "predicted", finite_or_null("predicted")
    )


def walk_forward_search(
    series: DataFrame,
    keys: Sequence[str],
    orders: Sequence[Order],
    test_size: int,
    season: int = 12,
    how: Estimator = Estimator(),
) -> DataFrame:
    """Rank ``orders`` for each packed series by the ``rmse`` of their one-step ``forecasts``.

    An order that fails at any origin has ``status`` ``failed``, and no forecasts, error or ``place``.
    """
    candidate_keys = [*keys, *ORDER_COLUMNS]
    num_partitions = task_count(series.sparkSession, per_core=3)
    candidates = arima.repartition_by_order(
        arima.with_orders(series, keys, orders), keys, num_partitions
    )
    steps = walk_forward(
        candidates, [*candidate_keys, "order_no"], test_size, season, how
    )
    sorted_steps = sort_array(collect_list(struct("period", "actual", "predicted")))
    backtests = steps.groupBy(*candidate_keys, "order_no").agg(
        *alias_columns(
            held_out=sorted_steps["actual"], forecasts=sorted_steps["predicted"]
        )
    )
    ranked = rank_candidates(forecast_errors(backtests), keys, "rmse", ORDER_COLUMNS)
    forecasts = when(col("rmse").isNotNull(), col("forecasts")).alias("forecasts")
    return ranked.select(*candidate_keys, "status", forecasts, "rmse", "place")


def holdout_search(
    series: DataFrame,
    keys: Sequence[str],
    orders: Sequence[Order],
    holdout: int,
    season: int = 12,
    how: Estimator = Estimator("conditional"),
) -> DataFrame:
    """Rank ``orders`` for each packed series by the ``rmse`` of one forecast over its last ``holdout`` periods.

    The result is a model table with ``status`` and ``place``, so the best model does not need refitting.
    """
    models = arima.fit(
        arima.with_orders(hold_out(series, holdout), keys, orders), season, how
    )
    scored = forecast_errors(forecast_linear(models, holdout)).drop(
        "forecasts", "responses"
    )
    return rank_candidates(scored, keys, "rmse", ORDER_COLUMNS)
