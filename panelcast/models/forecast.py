"""Generate forecasts with Spark expressions, using only a table of fitted models.

Autoregressions and ARIMA models share one linear form: the next value is ``constant``, plus
``lag_weights`` times ``last_values``, plus ``shock_weights`` times ``last_shocks``, plus a new shock of
variance ``sigma2``. History arrays are ordered newest first, and ``last_period`` is their most recent period.

Every model family forecasts by adding the array columns ``forecasts`` and ``responses``. The latter holds the
impulse responses at lags 0, 1, 2, ..., which are used to compute prediction intervals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    reverse,
    size,
    sqrt,
    transform,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once, named_struct
from panelcast.functions.distributions import critical_value


def _apply_ar_recursion(history: Column, inputs: Column) -> Column:
    """Run the AR recursion from ``history``: each output is its input plus the lag-weighted sum of earlier values."""

    def step(acc: Column, value: Column) -> Column:
        lagged_values = F.slice(acc, 1, size("lag_weights"))
        return concat(array(value + arrays.dot("lag_weights", lagged_values)), acc)

    def drop_history(acc: Column) -> Column:
        return reverse(F.slice(acc, 1, size(acc) - size(history)))

    return aggregate(inputs, history, step, drop_history)


def forecast_linear(models: DataFrame, horizon: int) -> DataFrame:
    """Add ``forecasts`` and ``responses`` to models in the linear form, assuming future shocks are zero."""
    steps = arrays.int_range(horizon)
    shock_weights = col("shock_weights")

    def constant_and_ma_terms(step: Column) -> Column:
        return col("constant") + arrays.dot(
            F.slice(shock_weights, step, size(shock_weights)), "last_shocks"
        )

    def ma_response(step: Column) -> Column:
        return when(step == 1, 1.0).otherwise(
            coalesce(get(shock_weights, step - 2), lit(0.0))
        )

    forecasts = _apply_ar_recursion(
        col("last_values"), transform(steps, constant_and_ma_terms)
    )
    responses = _apply_ar_recursion(arrays.empty(), transform(steps, ma_response))
    return models.withColumns({"forecasts": forecasts, "responses": responses})


def normal_bounds(level: float) -> dict[str, Column]:
    """Compute ``lower_bound`` and ``upper_bound`` of a normal interval from ``forecast`` and ``std_error``."""
    margin = critical_value(level) * col("std_error")
    return {
        "lower_bound": col("forecast") - margin,
        "upper_bound": col("forecast") + margin,
    }


def forecast_rows(
    forecasted: DataFrame, keep_columns: Sequence[str], level: float = 0.95
) -> DataFrame:
    """Explode forecasts to one row per ``step``, with its ``period``, ``forecast``, ``std_error`` and bounds.

    If the input has a ``held_out`` column, its values are included as ``actual``.
    """
    has_actuals = "held_out" in forecasted.columns
    forecasted = with_columns_once(forecasted, responses=col("responses"))

    def build_row(forecast: Column, index: Column) -> Column:
        variance = col("sigma2") * arrays.sum_of_squares(
            F.slice("responses", 1, index + 1)
        )
        actual = {"actual": get("held_out", index)} if has_actuals else {}
        return named_struct(
            step=index + 1, **actual, forecast=forecast, std_error=sqrt(variance)
        )

    exploded = forecasted.select(
        *keep_columns, "last_period", inline(transform("forecasts", build_row))
    )
    bounds = normal_bounds(level)
    return exploded.withColumns(
        {"period": col("last_period") + col("step"), **bounds}
    ).drop("last_period")
