"""Shifts, differences and moving averages as window expressions.

Each function takes the ordered window of a series, from :func:`series_window`, and uses row-based offsets.
Expressions over one window share a single shuffle and sort. A window puts a series in one partition, which suits
series whose length is bounded by the calendar; for raw rows, use :mod:`panelcast.operators.long_series`. Missing
values must be NULL, as they are in a panel; convert them with :func:`panelcast.functions.numbers.finite_or_null`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    pmod,
    raise_error,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from panelcast.functions.columns import ColumnOrName, as_column
from panelcast.functions.numbers import finite_or_null, floor_div

# Weights within one block of an exponentially weighted sum span at most this many powers of e (about 1e150).
_MAX_LOG_WEIGHT = 345.0


def series_window(keys: Sequence[str], *order_by: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted by ``order_by``, which defaults to a panel's ``period``."""
    return Window.partitionBy(*keys).orderBy(*(order_by or ["period"]))


def shift(value: ColumnOrName, window: WindowSpec, periods: int = 1) -> Column:
    """Return the value ``periods`` rows earlier, or later if ``periods`` is negative."""
    return lag(value, periods).over(window)


def difference(
    value: ColumnOrName, window: WindowSpec, lags: Sequence[int] = (1,)
) -> Column:
    """Difference once per lag: ``(1, 1)`` is the second difference, ``(12, 1)`` a seasonal and a first difference."""

    def lagged_difference(offset: int, lags: Sequence[int]) -> Column:
        if not lags:
            return shift(value, window, offset) if offset else as_column(value)
        return lagged_difference(offset, lags[:-1]) - lagged_difference(
            offset + lags[-1], lags[:-1]
        )

    return lagged_difference(0, lags)


def _over_full_frame(
    aggregate: Column, value: ColumnOrName, window: WindowSpec, start: int, end: int
) -> Column:
    frame = window.rowsBetween(start, end)
    return when(count(value).over(frame) == end - start + 1, aggregate.over(frame))


def rolling_mean(value: ColumnOrName, window: WindowSpec, size: int) -> Column:
    """Return the mean of the last ``size`` rows; NULL unless all of them exist and are non-null."""
    return _over_full_frame(avg(value), value, window, 1 - size, 0)


def rolling_std(value: ColumnOrName, window: WindowSpec, size: int) -> Column:
    """Return the sample standard deviation of the last ``size`` rows, handling NULLs like :func:`rolling_mean`."""
    return _over_full_frame(stddev_samp(value), value, window, 1 - size, 0)


def centred_mean(value: ColumnOrName, window: WindowSpec, size: int) -> Column:
    """Return the centred moving average of ``size`` rows. An even size adds one row and half-weights both ends."""
    half = size // 2
    total = _over_full_frame(F.sum(value), value, window, -half, half)
    if size % 2 == 0:
        total -= (shift(value, window, half) + shift(value, window, -half)) / 2
    return total / size


def expanding_mean(
    value: ColumnOrName, window: WindowSpec, min_periods: int = 1
) -> Column:
    """Return the cumulative mean, which is NULL until there are ``min_periods`` non-null values."""
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return when(count(value).over(frame) >= min_periods, avg(value).over(frame))


@dataclass(frozen=True)
class Ewm:
    """Parameters of an exponentially weighted mean, whose weights decay by a factor of ``1 - alpha`` per step.

    With ``adjust``, the mean is the weighted sum divided by the sum of weights. Otherwise, it starts at the first
    value and then moves by ``alpha`` toward each new one, which is simple exponential smoothing.
    """

    alpha: float
    adjust: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.alpha <= 1:
            raise ValueError(
                f"the smoothing factor must lie in (0, 1], but is {self.alpha}"
            )

    @classmethod
    def of(
        cls,
        alpha: float | None = None,
        span: float | None = None,
        com: float | None = None,
        halflife: float | None = None,
        adjust: bool = True,
    ) -> "Ewm":
        """Create an instance from exactly one of smoothing factor, span, centre of mass and half-life."""
        provided = [
            param for param in (alpha, span, com, halflife) if param is not None
        ]
        if len(provided) != 1:
            raise ValueError("give exactly one of alpha, span, com and halflife")
        if provided[0] < 0 or halflife == 0:
            raise ValueError(
                "span and halflife must be positive, and com must not be negative"
            )
        if span is not None:
            alpha = 2 / (span + 1)
        elif com is not None:
            alpha = 1 / (com + 1)
        elif halflife is not None:
            alpha = 1 - 0.5 ** (1 / halflife)
        return cls(alpha, adjust)

    @property
    def decay(self) -> float:
        return 1 - self.alpha

    def checked(self, value: ColumnOrName) -> Column:
        """Replace non-finite values with NULL. The recursive form is undefined for missing values, so it raises."""
        if self.adjust:
            return finite_or_null(value)
        return coalesce(
            finite_or_null(value),
            raise_error("fill or drop missing values before a recursive mean"),
        )


def _discounted_sum(term: Column, keys: Sequence[str], decay: float) -> Column:
    """Return the sum of ``term * decay**age`` over a panel's rows up to and including the current one.

    This is a running sum of ``term / decay**period``, rescaled afterwards. To avoid overflow, the exponent
    resets in each block of periods, and each row adds the totals of the two preceding blocks. Anything
    older has a weight of about 1e-300 or less, near the underflow limit of a double.
    """
    if decay == 0:
        return term
    block_size = int(_MAX_LOG_WEIGHT / -math.log(decay))
    block_id = floor_div(col("period"), block_size)
    scale = F.pow(lit(decay), pmod("period", lit(block_size)) - block_size // 2)
    scaled_sum = F.sum(term / scale)
    block_window = Window.partitionBy(*keys, block_id).orderBy("period")
    total = scaled_sum.over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for offset in (1, 2):
        block_total = scaled_sum.over(
            Window.partitionBy(*keys).orderBy(block_id).rangeBetween(-offset, -offset)
        )
        total += coalesce(block_total, lit(0.0)) * decay ** (offset * block_size)
    return total * scale


def ewma(value: ColumnOrName, keys: Sequence[str], ewm: Ewm) -> Column:
    """Return the exponentially weighted moving average of each series in a panel.

    The adjusted form skips NULL values, although earlier weights still decay across them, and returns NULL
    for those rows. The recursive form requires a series without NULLs.
    """
    value = ewm.checked(value)
    if ewm.adjust:
        indicator = when(value.isNotNull(), 1.0)
        weighted_sum, total_weight = (
            _discounted_sum(term, keys, ewm.decay) for term in (value, indicator)
        )
        return when(value.isNotNull(), try_divide(weighted_sum, total_weight))
    is_first = row_number().over(series_window(keys)) == 1
    return _discounted_sum(
        value * when(is_first, 1.0).otherwise(ewm.alpha), keys, ewm.decay
    )
