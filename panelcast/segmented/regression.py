"""Autoregression, Dickey-Fuller and Granger tests on series of any length, using tall-skinny QR (TSQR).

Each segment reduces its lag matrix to a triangular R factor, and a tree reduction stacks and refactorises these factors
(Demmel, Grigori, Hoemmen and Langou, 2012). The final factor encodes the Gram matrix of the full lag matrix without
forming it explicitly, which would lose half the significant digits. Any regression on those lags can be derived from
it, so all models and tests share a single pass over the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, lit

from panelcast.kernels.regression import Regression, lag_matrix, triangular_factor
from panelcast.models import autoregression, lag_search
from panelcast.operators import causality, stationarity
from panelcast.segmented.series import (
    LEAD,
    LENGTH,
    START,
    LongSeries,
    numbers,
    with_keys,
)
from panelcast.segmented.trees import SUMMARY, array_udf
from panelcast.workspace import checkpoint

_CELLS_AT_ONCE = 1 << 21
_FACTOR_SCHEMA = (
    "struct<start: long, n: long, max_lag: int, "
    "triangle: array<double>, head: array<double>, tail: array<double>, sizes: array<double>>"
)


def _build_lag_matrix(channels: np.ndarray, max_lag: int) -> np.ndarray:
    """Build a matrix of an intercept and lags 0..``max_lag`` of each channel, omitting rows with incomplete lags."""
    lagged = lag_matrix(channels, range(max_lag + 1), max_lag)
    return np.hstack([np.ones((lagged.shape[1], 1)), *lagged])


class _Factor(NamedTuple):
    """R factor of a range's lag matrix, with its first and last ``max_lag`` values and each channel's max magnitude."""

    start: int
    n: int
    max_lag: int
    triangle: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_segment(
        cls, start: int, max_lag: int, lead: int, *channels: np.ndarray
    ) -> "_Factor":
        values = np.stack(channels)[:, max(lead - max_lag, 0) :]
        width = 1 + len(values) * (max_lag + 1)
        chunk_size = max(_CELLS_AT_ONCE // width, width)
        chunks = (
            _build_lag_matrix(values[:, i : i + chunk_size + max_lag], max_lag)
            for i in range(0, values.shape[1], chunk_size)
        )
        r_factor = reduce(triangular_factor, chunks, np.zeros((0, width)))[
            np.triu_indices(width)
        ]
        head_and_tail = (
            values[:, :max_lag].ravel(),
            values[:, ::-1][:, :max_lag].ravel(),
        )
        return cls(
            start,
            len(channels[0]) - lead,
            max_lag,
            r_factor,
            *head_and_tail,
            np.abs(values).max(axis=1),
        )

    @classmethod
    def merged(cls, summaries: Sequence[tuple]) -> "_Factor":
        factors = [cls(*summary) for summary in summaries]
        r_factor = reduce(triangular_factor, (factor.square() for factor in factors))
        return factors[0]._replace(
            n=sum(factor.n for factor in factors),
            triangle=r_factor[np.triu_indices_from(r_factor)],
            tail=factors[-1].tail,
            sizes=np.max([factor.sizes for factor in factors], axis=0),
        )

    def square(self) -> np.ndarray:
        matrix = np.zeros((1 + len(self.sizes) * (self.max_lag + 1),) * 2)
        matrix[np.triu_indices_from(matrix)] = self.triangle
        return matrix

    def regress(
        self,
        skip: int,
        select_columns: Callable[[np.ndarray], list],
        sizes: np.ndarray | float,
    ) -> Regression:
        """Fit a regression on all values except the first ``skip``, which must not exceed ``max_lag``.

        ``select_columns`` receives columns indexed by channel and by lag up to ``skip``. It returns the regressors
        followed by the target, each of which can be any linear combination of those columns.
        """
        if skip > self.max_lag:
            raise ValueError(
                f"this needs factors of {skip} lags, but a series has only {self.max_lag}"
            )
        # Restore the first rows, which the factor omits as their longer lags precede the series. Those lags are unused.
        head = np.pad(
            self.head.reshape(len(self.sizes), -1), ((0, 0), (self.max_lag, 0))
        )
        ones, *lagged = np.vstack(
            [self.square(), _build_lag_matrix(head, self.max_lag)[skip:]]
        ).T
        selected = select_columns(
            np.reshape(lagged, (len(self.sizes), self.max_lag + 1, -1))[:, : skip + 1]
        )
        return Regression.from_factors(
            triangular_factor(np.vstack([ones, *selected]).T), self.n - skip, sizes
        )


@dataclass(frozen=True)
class LagFactors:
    """One compact R factor per series, from which the methods compute the keys, ``n`` and their result columns."""

    table: DataFrame
    channels: tuple[str, ...]

    @classmethod
    def of(
        cls,
        series: LongSeries,
        channels: Sequence[str],
        max_lag: int = 0,
        for_adf: bool = False,
    ) -> "LagFactors":
        """Factorise the lags of ``channels`` up to ``max_lag``; ``for_adf`` adds the lags :meth:`adf_test` needs."""

        def get_max_lag(n: int) -> int:
            return max(max_lag, (stationarity.adf_lag_limit(n) + 1) * for_adf)

        def summarise_segment(start: int, n: int, *segment: np.ndarray) -> _Factor:
            return _Factor.of_segment(start, get_max_lag(n), *segment)

        lookback = get_max_lag(series.longest)
        # Scale the segment size with the lag count so that a factor stays smaller than the data it summarises.
        segments = series.select(*channels).segments(
            lookback, min_size=len(channels) * lookback**2
        )
        summary = array_udf(summarise_segment, _FACTOR_SCHEMA)(
            START, LENGTH, LEAD, *map(numbers, channels)
        )
        return cls(
            checkpoint(segments.reduce(summary, _Factor.merged)), tuple(channels)
        )

    def fit(self, value: str, lags: Sequence[int] | int) -> DataFrame:
        """Fit an autoregression per series; return a model table like :func:`panelcast.models.autoregression.fit`."""
        channel, lags = self.channels.index(value), autoregression.normalise_lags(lags)
        order = max(lags, default=0)

        def fit_model(factor: _Factor) -> tuple | None:
            fit = factor.regress(
                order,
                lambda lagged: [lagged[channel, [*lags, 0]]],
                factor.sizes[channel],
            )
            if np.isnan(fit.ssr):
                return None
            weights = np.zeros(order + 1)
            variance = fit.ssr / fit.rows
            weights[[0, *lags]] = fit.coefficients()
            last_values = factor.tail.reshape(len(factor.sizes), -1)[channel, :order]
            return (
                weights[0],
                weights[1:],
                fit.std_errors(variance),
                variance,
                fit.rows,
                bool(fit.perfect),
                last_values,
            )

        fields = (
            "constant double, lag_weights array<double>, std_errors array<double>, sigma2 double, nobs long, "
            "perfect boolean, last_values array<double>"
        )
        last_period = (col(f"{SUMMARY}.start") + col(f"{SUMMARY}.n") - 1).alias(
            "last_period"
        )
        models_df = self._read(
            fit_model, fields, lit(lags).cast("array<int>").alias("lags"), last_period
        )
        return autoregression.with_fit_statistics(models_df)

    def adf_test(
        self, value: str, significance: float = 0.05, max_lag: int | None = None
    ) -> DataFrame:
        """Run the ADF test as in :func:`panelcast.operators.stationarity.adf_test`, selecting the lag order by AIC."""
        channel = self.channels.index(value)

        def run_test(factor: _Factor) -> tuple | None:
            def fit_regression(lags: int, level_last: bool) -> Regression:
                def select_columns(lagged: np.ndarray) -> list:
                    levels = lagged[channel]
                    diffs = levels[:-1] - levels[1:]
                    return [
                        *[levels[1], *diffs[1:]][:: -1 if level_last else 1],
                        diffs[0],
                    ]

                return factor.regress(lags + 1, select_columns, factor.sizes[channel])

            lag_limit = stationarity.adf_lag_limit(factor.n, max_lag)
            if (
                lag_limit < 0
                or np.isnan(
                    (full_fit := fit_regression(lag_limit, level_last=False)).ssr
                )
                or full_fit.perfect
            ):
                return None
            lags = int(
                np.argmin(
                    full_fit.rows * np.log(full_fit.nested_ssr()[1:] / full_fit.ssr)
                    + 2 * np.arange(lag_limit + 1)
                )
            )
            best_fit = fit_regression(lags, level_last=True)
            return best_fit.last_t_ratio(), lags, best_fit.rows

        statistics_df = self._read(
            run_test, "statistic double, lags_used int, nobs long"
        )
        return stationarity.with_adf_results(statistics_df, significance)

    def granger(self, effect: str, cause: str, max_lag: int) -> DataFrame:
        """Run Granger tests as in :func:`panelcast.operators.causality.granger`, one row per ``lag_no``."""
        effect_channel = self.channels.index(effect)
        cause_channel = self.channels.index(cause)

        def compute_gain(factor: _Factor, lags: int) -> float:
            channels = (
                [effect_channel] * lags + [cause_channel] * lags + [effect_channel]
            )
            lag_indices = [*range(1, lags + 1)] * 2 + [0]
            fit = factor.regress(
                lags,
                lambda lagged: [lagged[channels, lag_indices]],
                factor.sizes[channels],
            )
            # Sum the SSR reduction directly to avoid cancellation: over billions of rows the two SSRs are nearly equal.
            return (
                np.nan
                if fit.perfect
                else np.sum(fit.triangle[lags:-1, -1] ** 2) / fit.ssr
            )

        def compute_gains(factor: _Factor) -> tuple[list[float]]:
            return ([compute_gain(factor, lags) for lags in range(1, max_lag + 1)],)

        trials_df = causality.granger_trials(
            self._read(compute_gains, "_gains array<double>"), max_lag
        )
        return causality.with_granger_tests(
            trials_df, get("_gains", col("lag_no") - 1)
        ).drop("_gains")

    def pacf(self, value: str, max_lag: int) -> DataFrame:
        """Compute the PACF as in :func:`panelcast.operators.autocorrelation.regression_pacf`, one row per ``lag_no``."""
        channel = self.channels.index(value)

        def compute_pacf_at_lag(factor: _Factor, order: int) -> float:
            lag_indices = [*range(1, order + 1), 0]
            fit = factor.regress(
                order,
                lambda lagged: [lagged[channel, lag_indices]],
                factor.sizes[channel],
            )
            return fit.triangle[-2, -1] / fit.triangle[-2, -2]

        def compute_pacf(factor: _Factor) -> tuple[list[tuple]]:
            return (
                [
                    (lag, max(factor.n - lag, 0), compute_pacf_at_lag(factor, lag))
                    for lag in range(1, max_lag + 1)
                ],
            )

        pacf_df = self._read(
            compute_pacf, "_lags array<struct<lag_no: int, nobs: long, pacf: double>>"
        )
        return pacf_df.select("*", inline("_lags")).drop("_lags")

    def select_lags(
        self, value: str, max_lag: int, criterion: str = "bic"
    ) -> DataFrame:
        """Select the best subset of lags 1..``max_lag``; see :func:`panelcast.models.lag_search.search_lags`."""
        channel = self.channels.index(value)

        def build_problem(factor: _Factor) -> tuple | None:
            lag_indices = [*range(1, max_lag + 1), 0]
            fit = factor.regress(
                max_lag,
                lambda lagged: [lagged[channel, lag_indices]],
                factor.sizes[channel],
            )
            return lag_search.to_search_problem(fit)

        keys = with_keys(self.table).columns
        return lag_search.solve_problems(
            self._read(build_problem, lag_search.PROBLEM_FIELDS),
            keys,
            max_lag,
            criterion,
        )

    def _read(
        self,
        kernel: Callable[[_Factor], tuple | None],
        fields: str,
        *extra_columns: Column,
    ) -> DataFrame:
        results = array_udf(lambda summary: kernel(_Factor(*summary)), fields)(SUMMARY)
        return with_keys(
            self.table, f"{SUMMARY}.n", *extra_columns, inline(array(results))
        )
