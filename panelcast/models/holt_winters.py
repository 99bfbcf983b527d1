"""Holt's and Holt-Winters exponential smoothing of packed series.

Simple exponential smoothing is the recursive form of :func:`panelcast.operators.windows.ewma`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_min, col, get, lit, transform, when

from panelcast.functions import arrays
from panelcast.functions.columns import ColumnOrName, named_struct
from panelcast.kernels import ragged
from panelcast.kernels.ragged import Ragged
from panelcast.kernels.smoothing import Smoother, fit_smoother
from panelcast.operators.packed import last_period, map_batches

COMPONENTS = ("fitted", "level_value", "trend_value", "season_value")

_MODEL_FIELDS = (
    "alpha double, beta double, gamma double, start_state array<double>, last_state array<double>, sse double, "
    "converged boolean"
)


def is_eligible(model: Smoother) -> Column:
    """Check that a series has the two seasons needed for initialisation, and is positive for a multiplicative model."""
    long_enough = col("n") >= 2 * model.phases
    return long_enough if model.is_additive else long_enough & (array_min("values") > 0)


def project_level(
    level: Column, trend: Column, trend_type: str, steps: Column | int = 1
) -> Column:
    """Project the level ``steps`` periods ahead under an ``add`` or ``mul`` trend."""
    return level + steps * trend if trend_type == "add" else level * F.pow(trend, steps)


def _compute_components(
    values: Ragged, model: Smoother, fit_initial_state: bool
) -> pa.StructArray:
    if fit_initial_state or None in model.weights:
        weights, initial_states, _ = fit_smoother(model, values)
    else:
        weights = np.tile(model.weights, (len(values), 1))
        initial_states = None
    outputs = {name: values.blank() for name in COMPONENTS}
    for rows, y, _ in values.tiles(ragged.LARGE_TILE_SIZE):
        trace = []
        initial_state = (
            model.simple_start(y) if initial_states is None else initial_states[rows].T
        )
        fitted = model.run(y, weights[rows].T, initial_state, trace)
        interleaved = np.concatenate([fitted[:, None], trace], axis=1).reshape(
            -1, len(rows)
        )
        interleaved[np.logical_or.accumulate(~np.isfinite(interleaved))] = np.nan
        for index, output in enumerate(outputs.values()):
            output.put(rows, interleaved[index :: len(COMPONENTS)])
    return ragged.to_struct_array(
        **{name: output.to_arrow() for name, output in outputs.items()}
    )


def smooth(
    series: DataFrame, model: Smoother, fit_initial_state: bool = False
) -> DataFrame:
    """Add arrays of each period's one-step-ahead prediction (``fitted``) and updated level, trend and season.

    The state is initialised from the first two seasons, or estimated if ``fit_initial_state`` is set or any
    smoothing weight is unspecified. Ineligible series are dropped. A multiplicative trend can diverge after a
    very large jump; the first value that overflows and all values computed after it are NULL.
    """
    schema = ", ".join(f"{name} array<double>" for name in COMPONENTS)
    eligible = series.filter(is_eligible(model))
    return map_batches(
        eligible,
        lambda values: _compute_components(values, model, fit_initial_state),
        schema,
        "values",
    )


def _fit(values: Ragged, model: Smoother) -> pa.StructArray:
    weights, initial_states, converged = fit_smoother(model, values)
    final_states = np.empty_like(initial_states)
    sse = np.empty(len(values))
    for rows, y, lengths in values.tiles():
        trace = []
        errors = y - model.run(y, weights[rows].T, initial_states[rows].T, trace)
        sse[rows] = np.sum(
            np.where(np.arange(len(y))[:, None] < lengths, errors, 0.0) ** 2, axis=0
        )
        last_season = lengths - np.arange(model.phases, 0, -1)[:, None]
        levels, trends, seasons = (
            np.take_along_axis(path, last_season, 0)
            for path in np.swapaxes(trace, 0, 1)
        )
        final_states[rows] = np.vstack([levels[-1], trends[-1], seasons]).T
    return ragged.to_struct_array(
        **{
            name: ragged.to_double_array(column)
            for name, column in zip(("alpha", "beta", "gamma"), weights.T)
        },
        start_state=ragged.to_list_array(initial_states),
        last_state=ragged.to_list_array(final_states),
        sse=ragged.to_double_array(sse),
        converged=pa.array(converged),
    )


def fit(series: DataFrame, model: Smoother) -> DataFrame:
    """Fit the smoothing weights and ``start_state`` that minimise ``sse``, the sum of squared one-step-ahead errors.

    Returns a model table. State arrays hold the level, the trend and the seasonal terms of the upcoming periods;
    ``last_state`` is the state after the final period. Ineligible series are dropped. ``converged`` is false if the
    error keeps decreasing toward weights that make the recursion unstable.
    """
    models = map_batches(
        series.filter(is_eligible(model)),
        lambda values: _fit(values, model),
        _MODEL_FIELDS,
        "values",
    )
    return models.withColumns(
        {"sigma2": col("sse") / col("n"), "last_period": last_period()}
    )


def forecast(models: DataFrame, model: Smoother, horizon: int) -> DataFrame:
    """Add ``forecasts`` and ``responses`` to a table from :func:`fit`. Responses are NULL for non-additive models."""
    state = col("last_state")
    steps = arrays.int_range(horizon)

    def forecast_at(step: Column) -> Column:
        base = project_level(state[0], state[1], model.trend, step)
        season = get(state, 2 + (step - 1) % model.phases)
        return base * season if model.seasonal == "mul" else base + season

    def impulse_response_at(step: Column) -> Column:
        seasonal = when((step - 1) % model.phases == 0, col("gamma")).otherwise(0.0)
        return when(step == 1, 1.0).otherwise(
            col("alpha") * (1 + (step - 1) * col("beta")) + seasonal
        )

    responses = when(lit(model.is_additive), transform(steps, impulse_response_at))
    return models.withColumns(
        {"forecasts": transform(steps, forecast_at), "responses": responses}
    )


def final_holt_state(values: ColumnOrName, alpha: float, beta: float) -> Column:
    """Return the final ``level_value`` and ``trend_value`` of Holt's additive method; NULL for a single value."""
    first = get(values, 0)

    def update(state: Column, value: Column) -> Column:
        level = state["level_value"]
        trend = state["trend_value"]
        correction = alpha * (value - level - trend)
        return named_struct(
            level_value=level + trend + correction,
            trend_value=trend + beta * correction,
        )

    return aggregate(
        values,
        named_struct(level_value=first, trend_value=get(values, 1) - first),
        update,
    )
