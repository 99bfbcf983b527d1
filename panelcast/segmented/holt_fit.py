"""Fit Holt's linear trend model (smoothing parameters and initial state) to arbitrarily long series, and forecast.

For fixed smoothing parameters, a segment's one-step errors are linear in its initial state, so a small triangular QR
factor encodes their sum of squares for any such state. A tree aggregation merges these factors and the segments' state
transition matrices. The root factor gives the exact least-squares initial state, leaving only alpha and beta to a grid
search: each pass over the data evaluates one grid, and the next pass refines it around the best candidate.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    cbrt,
    col,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from panelcast.functions import arrays
from panelcast.functions.columns import alias_columns
from panelcast.functions.distributions import critical_value
from panelcast.segmented.series import LENGTH, START, LongSeries, numbers, with_keys
from panelcast.segmented.trees import SERIES, SUMMARY, array_udf
from panelcast.workspace import checkpoint

MIN_VALUES = 5  # number of model parameters plus one

# Grids are evenly spaced on a cube-root scale, because long, noisy series need smoothing parameters close to zero.
_POWER = 3
_TRIAL_SCHEMA = (
    "struct<sse: double, alpha: double, beta: double, "
    "start_level: double, start_slope: double, level: double, slope: double>"
)


class _Stretch(NamedTuple):
    """A mergeable summary of consecutive values, with two matrices on ``(level, slope, 1)`` per (alpha, beta) pair.

    ``maps`` takes the initial state to the final state. ``factors`` takes it to a vector whose squared norm is the SSE.
    """

    alphas: np.ndarray
    betas: np.ndarray
    maps: np.ndarray
    factors: np.ndarray

    @classmethod
    def of_segment(
        cls, values: np.ndarray, alpha_grid: np.ndarray, beta_grid: np.ndarray
    ) -> "_Stretch":
        alphas = np.repeat(alpha_grid, len(beta_grid))
        betas = np.tile(beta_grid, len(alpha_grid))
        gains = np.column_stack([alphas, alphas * betas])[:, :, None]
        transition = np.array([[1, 1], [0, 1]]) - gains

        # Compute the state before each value and after the last, as responses to the inputs and to the initial state.
        # Each iteration doubles the number of steps covered (recursive doubling).
        input_response = gains * np.append(0, values)
        state_response = np.tile(np.eye(2), (len(gains), 1, 1))
        power = transition
        stride = 1
        while stride <= len(values):
            input_response[..., stride:] += power @ input_response[..., :-stride]
            state_response = np.concatenate(
                [
                    state_response,
                    power @ state_response[..., : 2 * (len(values) + 1 - stride)],
                ],
                axis=2,
            )
            power, stride = power @ power, 2 * stride
        state_response = state_response.reshape(len(gains), 2, -1, 2)

        transitions = np.tile(np.eye(3), (len(gains), 1, 1))
        errors = np.zeros((len(gains), max(len(values), 3), 3))
        transitions[:, :2, :2], transitions[:, :2, 2] = (
            state_response[:, :, -1],
            input_response[..., -1],
        )
        errors[:, : len(values), :2] = (
            state_response[:, 0, :-1] + state_response[:, 1, :-1]
        )
        errors[:, : len(values), 2] = (
            input_response[:, 0, :-1] + input_response[:, 1, :-1] - values
        )
        return cls(
            alphas, betas, transitions.ravel(), np.linalg.qr(errors, mode="r").ravel()
        )

    @classmethod
    def merged(cls, summaries: Sequence[tuple]) -> "_Stretch":
        return reduce(cls.followed_by, (cls(*summary) for summary in summaries))

    def matrices(self) -> tuple[np.ndarray, np.ndarray]:
        return self.maps.reshape(-1, 3, 3), self.factors.reshape(-1, 3, 3)

    def followed_by(self, other: "_Stretch") -> "_Stretch":
        (transitions, factors), (next_transitions, next_factors) = (
            self.matrices(),
            other.matrices(),
        )
        merged_factors = np.linalg.qr(
            np.concatenate([factors, next_factors @ transitions], axis=1), mode="r"
        )
        return self._replace(
            maps=(next_transitions @ transitions).ravel(),
            factors=merged_factors.ravel(),
        )

    def trials(self) -> list[tuple]:
        """Return a ``_TRIAL_SCHEMA`` tuple for each (alpha, beta) pair with a finite SSE."""
        transitions, factors = self.matrices()
        slopes = -factors[:, 1, 2] / factors[:, 1, 1]
        levels = -(factors[:, 0, 2] + factors[:, 0, 1] * slopes) / factors[:, 0, 0]
        final_states = (
            transitions[:, :2, 0] * levels[:, None]
            + transitions[:, :2, 1] * slopes[:, None]
            + transitions[:, :2, 2]
        )
        trials = np.column_stack(
            [
                factors[:, 2, 2] ** 2,
                self.alphas,
                self.betas,
                levels,
                slopes,
                final_states,
            ]
        )
        return list(map(tuple, trials[np.isfinite(trials).all(axis=1)]))


def fit(
    series: LongSeries,
    value: str,
    alpha: float | None = None,
    beta: float | None = None,
    passes: int = 4,
    zoom: int = 3,
) -> DataFrame:
    """Fit the smoothing parameters and initial state of each series by minimising the sum of squared one-step errors.

    Returns the keys, ``n``, ``last_period``, ``sse``, ``alpha``, ``beta``, ``start_level``, ``start_slope``, the final
    ``level`` and ``slope``, and ``sigma2``, the mean squared error. Series with fewer than five values or with missing
    values are dropped. Ties are broken in favour of smaller smoothing parameters.

    ``alpha`` and ``beta`` are held fixed if given. Otherwise, each of the ``passes`` evaluates the current best value
    and ``zoom`` grid points on either side, with the spacing divided by ``zoom`` each pass. The first grid spans 0 to
    1. More passes never increase the error, but like any local search they can miss the global optimum.
    """
    fixed_params = {"alpha": alpha, "beta": beta}
    if (
        not all(param is None or 0 <= param <= 1 for param in fixed_params.values())
        or passes < 1
        or zoom < 2
    ):
        raise ValueError(
            "weights must lie between 0 and 1, and the search needs a pass and a zoom of 2 or more"
        )

    def build_grid(name: str, spacing: float) -> Column:
        if fixed_params[name] is not None:
            return lit([float(fixed_params[name])])
        roots = (
            cbrt(f"_best.{name}") + step * spacing for step in range(-zoom, zoom + 1)
        )
        return array_distinct(
            array(*(least(greatest(root, lit(0)), lit(1)) ** _POWER for root in roots))
        )

    summarise_udf = array_udf(
        _Stretch.of_segment,
        ", ".join(f"{name} array<double>" for name in _Stretch._fields),
    )
    trials_udf = array_udf(
        lambda summary: _Stretch(*summary).trials(), f"array<{_TRIAL_SCHEMA}>"
    )
    series = series.select(value).at_least(MIN_VALUES)
    lengths = series.extents.select(SERIES, START, LENGTH).distinct()
    best = lengths.select(
        SERIES,
        struct(*(lit(0.5**_POWER).alias(name) for name in fixed_params)).alias("_best"),
    )
    for pass_index in range(passes if None in fixed_params.values() else 1):
        grids = (
            build_grid(name, 0.5 / zoom ** (pass_index + 1)) for name in fixed_params
        )
        series_summaries = (
            series.with_facts(best)
            .segments()
            .reduce(summarise_udf(numbers(value), *grids), _Stretch.merged)
        )
        best = checkpoint(
            series_summaries.select(
                SERIES, array_min(trials_udf(SUMMARY)).alias("_best")
            )
        ).dropna(subset="_best")

    n = col(LENGTH)
    extent_columns = alias_columns(n=n, last_period=col(START) + n - 1)
    sigma2 = (col("_best.sse") / n).alias("sigma2")
    return with_keys(best.join(lengths, SERIES), *extent_columns, "_best.*", sigma2)


def forecast(
    models: DataFrame, keys: Sequence[str], horizon: int, level: float = 0.95
) -> DataFrame:
    """Return ``period``, ``forecast``, ``lower`` and ``upper`` for each model from :func:`fit` and 1-based ``step``.

    The prediction interval assumes known smoothing parameters and independent normal errors (Hyndman et al., 2008).
    """
    step = col("step").cast("double")
    alpha = col("alpha")
    gain = col("alpha") * col("beta")
    variance_factor = 1 + (step - 1) * (
        alpha**2 + alpha * gain * step + gain**2 * step * (2 * step - 1) / 6
    )
    predicted = col("level") + step * col("slope")
    margin = critical_value(level) * sqrt(col("sigma2") * variance_factor)
    period = col("last_period") + col("step")
    steps = models.withColumn("step", explode(arrays.int_range(horizon)))
    return steps.select(
        *keys,
        "step",
        *alias_columns(
            period=period,
            forecast=predicted,
            lower=predicted - margin,
            upper=predicted + margin,
        ),
    )
