"""Autocorrelation at thousands of lags for arbitrarily long series."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    first,
    lit,
    posexplode,
    size,
    sqrt,
)

from panelcast.functions import arrays
from panelcast.functions.columns import alias_columns
from panelcast.functions.numbers import is_zero_range
from panelcast.operators.autocorrelation import flat_band
from panelcast.segmented.series import LEAD, LENGTH, LongSeries, numbers, with_keys
from panelcast.segmented.trees import SERIES, array_udf


def correlogram(
    series: LongSeries, value: str, max_lag: int, level: float = 0.95
) -> DataFrame:
    """Return ``n``, ``autocovariance``, ``acf``, ``flat_band`` and ``bartlett_band`` per series and ``lag_no``.

    Follows the conventions of :mod:`panelcast.operators.autocorrelation`: a single mean per series, divisor ``n``,
    lags from 0 to ``min(max_lag, n - 1)``, and no rows for a constant series.

    Each segment computes its lagged products with an FFT, and Spark sums them across segments. The cost per value is
    logarithmic in ``max_lag``.
    """
    if max_lag < 0:
        raise ValueError("max_lag cannot be negative")

    def sum_lagged_products(
        values: np.ndarray, overlap: int, mean: float
    ) -> np.ndarray:
        n_lags = min(max_lag + 1, len(values))
        deviations = np.tile(values - mean, (2, 1))
        deviations[0, :overlap] = 0
        # Zero-pad to avoid wraparound in the circular correlation.
        segment_fft, extended_fft = np.fft.rfft(
            deviations, 1 << (len(values) + n_lags).bit_length()
        )
        return np.fft.irfft(segment_fft * extended_fft.conj())[:n_lags]

    values = numbers(value)
    series = series.select(value).with_totals(
        _mean=F.sum(arrays.total(values)) / F.sum(size(values)),
        _flat=is_zero_range(F.min(array_min(values)), F.max(array_max(values))),
    )
    segments = series.segments(max_lag, min_size=4 * max_lag).rows.filter(~col("_flat"))
    products = posexplode(
        array_udf(sum_lagged_products, "array<double>")(values, LEAD, "_mean")
    )
    products_df = segments.select(
        SERIES, col(LENGTH).alias("n"), products.alias("lag_no", "product")
    )
    acf_df = products_df.groupBy(SERIES, "lag_no", "n").agg(
        (F.sum("product") / col("n")).alias("autocovariance")
    )

    lag_window = Window.partitionBy(SERIES).orderBy("lag_no")
    acf_df = acf_df.withColumn(
        "acf", col("autocovariance") / first("autocovariance").over(lag_window)
    )
    # The sum includes lag 0, so doubling it counts the 1 in Bartlett's formula twice; subtract it once.
    preceding_sum_squares = F.sum(F.pow("acf", 2)).over(
        lag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bartlett = coalesce(
        flat_band(level) * sqrt(2 * preceding_sum_squares - 1), lit(0.0)
    )
    bands = alias_columns(flat_band=flat_band(level), bartlett_band=bartlett)
    return with_keys(acf_df, "lag_no", "n", "autocovariance", "acf", *bands)
