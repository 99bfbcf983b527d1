"""The KPSS test and differencing order selection on series of any length.

The test compares two sums of squares: one over the cumulative sums of the demeaned values, and one over their rolling
sums, which gives the Bartlett long-run variance. Neither the series mean nor the sum of preceding values is available
within a segment, but the cumulative and rolling sums are linear in both. Each segment therefore stores R factors, which
a tree reduction shifts and merges; the mean is applied at the root. One pass covers all differencing orders.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, posexplode, when

from panelcast.functions.columns import alias_columns
from panelcast.functions.numbers import RELATIVE_TOLERANCE
from panelcast.kernels.regression import triangular_factor
from panelcast.operators.stationarity import KPSS_CRITICAL, kpss_lags
from panelcast.segmented.series import LEAD, LENGTH, LongSeries, numbers, with_keys
from panelcast.segmented.trees import PART, PARTS, SERIES, SUMMARY, array_udf

_SUMS_SCHEMA = (
    "struct<n: long, lags: int, total: double, low: double, high: double, "
    "running: array<double>, moving: array<double>>"
)
_TEST_RESULT_SCHEMA = (
    "struct<n: long, lags_used: int, statistic: double, constant: boolean>"
)


class _Sums(NamedTuple):
    """Partial aggregates for a range. ``running`` is the R factor of [1, cumulative count, cumulative sum] within it.

    ``moving`` is the R factor of the count and sum of each rolling window of size ``lags + 1`` that ends in the range.
    """

    n: int
    lags: int
    total: float
    low: float
    high: float
    running: np.ndarray
    moving: np.ndarray

    @classmethod
    def of_segment(
        cls, values: np.ndarray, lead: int, lags: int, is_last: bool
    ) -> "_Sums":
        segment = values[lead:]
        prefix_sums = np.cumsum(np.append(0, values))
        running = np.column_stack(
            [np.ones(len(segment)), np.arange(1, len(segment) + 1), np.cumsum(segment)]
        )
        # Include the partial windows at the start and end of the series.
        ends = np.arange(lead, len(values) + lags * is_last) + 1
        starts, ends = np.clip([ends - lags - 1, ends], 0, len(values))
        moving = np.column_stack(
            [ends - starts, prefix_sums[ends] - prefix_sums[starts]]
        )
        factors = (triangular_factor(matrix).ravel() for matrix in (running, moving))
        return cls(
            len(segment),
            lags,
            segment.sum(),
            segment.min(initial=np.inf),
            segment.max(initial=-np.inf),
            *factors,
        )

    def followed_by(self, other: "_Sums") -> "_Sums":
        shift = np.array([[1, self.n, self.total], [0, 1, 0], [0, 0, 1]])
        return self._replace(
            n=self.n + other.n,
            total=self.total + other.total,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
            running=triangular_factor(
                self.running.reshape(3, 3), other.running.reshape(3, 3) @ shift
            ).ravel(),
            moving=triangular_factor(
                self.moving.reshape(2, 2), other.moving.reshape(2, 2)
            ).ravel(),
        )

    def test(self, scale: float) -> tuple:
        """Return a full series' ``_TEST_RESULT_SCHEMA`` tuple; ``scale`` is its max magnitude before differencing."""
        mean = self.total / self.n
        is_constant = (
            np.isfinite(scale) and self.high - self.low <= RELATIVE_TOLERANCE * scale
        )
        sum_of_squares = np.sum((self.running.reshape(3, 3) @ [0, -mean, 1]) ** 2)
        long_run = np.sum((self.moving.reshape(2, 2) @ [-mean, 1]) ** 2) / (
            self.lags + 1
        )
        return (
            self.n,
            self.lags,
            None if is_constant else sum_of_squares / (self.n * long_run),
            bool(is_constant),
        )


def kpss_tests(
    series: LongSeries, value: str, max_d: int = 0, significance: float = 0.05
) -> DataFrame:
    """Run KPSS as in :func:`panelcast.operators.stationarity.kpss_test` for differencing orders ``d`` = 0..``max_d``.

    Return one row per series and ``d`` that leaves at least one value, with the count ``n``, ``lags_used``,
    ``statistic`` and ``stationary``. The last two are NULL if the values are constant or any is missing. ``chosen``
    flags the lowest order, if any, at which the series is stationary or constant.
    """
    if significance not in KPSS_CRITICAL or max_d < 0:
        raise ValueError(
            f"significance must be one of {sorted(KPSS_CRITICAL)}, and max_d cannot be negative"
        )

    def summarise_segment(
        values: np.ndarray, lead: int, lags: np.ndarray, is_last: bool
    ) -> list[_Sums]:
        return [
            _Sums.of_segment(np.diff(values, d), max(lead - d, 0), lags[d], is_last)
            for d in range(max_d + 1)
        ]

    def merge_summaries(summaries: Sequence[Sequence[tuple]]) -> list[_Sums]:
        return [
            reduce(_Sums.followed_by, (_Sums(*part) for part in parts))
            for parts in zip(*summaries)
        ]

    def run_tests(summary: Sequence[tuple]) -> list[tuple]:
        sums_by_order = [_Sums(*fields) for fields in summary]
        return [
            sums.test(np.maximum(-sums_by_order[0].low, sums_by_order[0].high))
            for sums in sums_by_order
        ]

    lags = array(
        *(kpss_lags(greatest(col(LENGTH) - d, lit(0))) for d in range(max_d + 1))
    )
    max_lag = series.extents.agg(F.max(lags[0])).first()[0] or 0
    summary = array_udf(summarise_segment, f"array<{_SUMS_SCHEMA}>")(
        numbers(value), LEAD, lags, col(PART) == col(PARTS) - 1
    )
    summaries_df = (
        series.select(value).segments(max_lag + max_d).reduce(summary, merge_summaries)
    )
    results_df = summaries_df.select(
        SERIES,
        posexplode(
            array_udf(run_tests, f"array<{_TEST_RESULT_SCHEMA}>")(SUMMARY)
        ).alias("d", "test"),
    )
    results_df = results_df.select(SERIES, "d", "test.*").filter("n > 0")

    is_stationary = col("statistic") <= KPSS_CRITICAL[significance]
    min_d = F.min(when(col("constant") | is_stationary, col("d"))).over(
        Window.partitionBy(SERIES)
    )
    flag_columns = alias_columns(
        stationary=is_stationary, chosen=col("d").eqNullSafe(min_d)
    )
    return with_keys(results_df, "d", "n", "lags_used", "statistic", *flag_columns)
