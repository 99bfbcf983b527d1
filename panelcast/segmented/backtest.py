"""Linear-time walk-forward backtesting of an autoregression on arbitrarily long series.

A prefix scan gives each segment the triangular QR factor of all preceding rows. The segment then updates that factor
with its own rows one at a time, so each refit needs only an incremental QR update.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from panelcast.functions.columns import alias_columns
from panelcast.kernels.regression import (
    Regression,
    autoregression_matrix,
    incremental_qr_factors,
    triangular_factor,
)
from panelcast.models.autoregression import normalise_lags
from panelcast.segmented.series import FIRST, LEAD, LongSeries, numbers
from panelcast.segmented.trees import array_udf, make_prefix_scan

_FACTOR_SCHEMA = "struct<factor: array<double>, size: double>"


def walk_forward(
    series: LongSeries, value: str, lags: Sequence[int] | int, n_train: int
) -> DataFrame:
    """Return the series' rows with ``predicted``, the one-step forecast of an AR model fitted to all earlier values.

    ``predicted`` is NULL for the first ``n_train`` values and wherever the regression is singular.
    """
    lags = normalise_lags(lags)
    order = max(lags, default=0)
    n_columns = len(lags) + 2

    def build_segment_matrix(values: np.ndarray, overlap: int) -> np.ndarray:
        return autoregression_matrix(values, lags, max(overlap, order))

    def summarise(values: np.ndarray, overlap: int) -> tuple:
        return (
            triangular_factor(build_segment_matrix(values, overlap)).ravel(),
            np.abs(values).max(),
        )

    def merge(summaries: Sequence[tuple]) -> tuple:
        factors, scales = zip(*summaries)
        return triangular_factor(np.reshape(factors, (-1, n_columns))).ravel(), max(
            scales
        )

    def predict(
        values: np.ndarray, overlap: int, offset: int, prefix_summary: tuple | None
    ) -> tuple[np.ndarray]:
        factor, scale = prefix_summary or (np.zeros(n_columns * n_columns), 0.0)
        matrix = build_segment_matrix(values, overlap)
        predicted = np.full(len(values), np.nan)
        indices = np.arange(len(values) - len(matrix), len(values))
        n_preceding = offset - overlap + indices
        scales = np.maximum.accumulate(np.append(scale, np.abs(values)))[indices]
        factors = incremental_qr_factors(factor.reshape(n_columns, n_columns), matrix)[
            :-1
        ]
        fits = Regression.from_factors(factors, n_preceding - order, scales[:, None])
        predicted[indices] = np.where(
            n_preceding >= n_train,
            np.vecdot(fits.coefficients(), matrix[:, :-1]),
            np.nan,
        )
        return (predicted[overlap:],)

    segments = series.segments(order)
    prefix_summaries = segments.sweep(
        array_udf(summarise, _FACTOR_SCHEMA)(numbers(value), LEAD),
        merge,
        make_prefix_scan(merge),
        _FACTOR_SCHEMA,
    )
    return segments.compute(
        predict,
        "predicted array<double>",
        [numbers(value), LEAD, FIRST],
        prefix_summaries,
    ).to_rows()


def backtest_errors(
    predictions: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the count ``n_tested``, ``mae`` and ``rmse`` per series. Both metrics are NULL without predictions."""
    error = col("predicted") - col(value)
    metrics = alias_columns(
        n_tested=count(error), mae=avg(F.abs(error)), rmse=sqrt(avg(error * error))
    )
    return predictions.groupBy(*keys).agg(*metrics)
