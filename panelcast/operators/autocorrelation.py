"""Autocorrelation and partial autocorrelation, and the model orders that they suggest.

Results are arrays indexed by lag, starting at lag 0; :func:`explode_lags` turns them into rows.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log10,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once, alias_columns
from panelcast.functions.distributions import critical_value
from panelcast.functions.numbers import is_zero_range
from panelcast.kernels import ragged
from panelcast.kernels.ragged import Ragged
from panelcast.kernels.regression import Regression, lag_matrix
from panelcast.operators import windows
from panelcast.operators.packed import map_batches, map_series, drop_constant_series


def _autocovariance(x: np.ndarray, max_lag: int) -> np.ndarray:
    deviations = x - x.mean()
    return np.correlate(np.append(deviations, np.zeros(max_lag)), deviations) / len(x)


def _durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF (the last Yule-Walker coefficient of every order) for each column of a tile."""
    pacf = np.ones_like(acf)
    weights = np.zeros_like(acf)
    error = acf[0]
    for k in range(1, len(acf)):
        pacf[k] = (acf[k] - np.sum(weights[1:k] * acf[k - 1 : 0 : -1], axis=0)) / error
        weights[1:k] -= pacf[k] * weights[k - 1 : 0 : -1]
        weights[k], error = pacf[k], error * (1 - pacf[k] ** 2)
    return pacf


def _correlogram(values: Ragged, max_lags: np.ndarray) -> pa.StructArray:
    autocovariance = Ragged.of(
        [_autocovariance(x, max_lag) for x, max_lag in zip(values, max_lags)]
    )
    acf = autocovariance.blank()
    pacf = autocovariance.blank()
    for rows, covariances, _ in autocovariance.tiles():
        correlations = covariances / covariances[0]
        acf.put(rows, correlations)
        pacf.put(rows, _durbin_levinson(correlations))
    return ragged.to_struct_array(
        autocovariance=autocovariance.to_arrow(),
        acf=acf.to_arrow(),
        pacf=pacf.to_arrow(),
    )


def correlogram(series: DataFrame, max_lag: Column | int | None = None) -> DataFrame:
    """Add ``autocovariance``, ``acf`` and the Yule-Walker ``pacf`` to packed series, dropping constant ones.

    Covariances use the overall mean and the divisor ``n`` at every lag. Lags end at ``max_lag``, which defaults
    to ``10 * log10(n)`` and is capped at ``n - 1``.
    """
    requested_lag = floor(10 * log10("n")) if max_lag is None else lit(max_lag)
    last_lag = greatest(least(requested_lag, col("n") - 1), lit(0)).cast("int")
    schema = "autocovariance array<double>, acf array<double>, pacf array<double>"
    return map_batches(
        drop_constant_series(series), _correlogram, schema, "values", last_lag
    )


def panel_autocorrelation(
    panel: DataFrame, keys: Sequence[str], max_lag: int
) -> DataFrame:
    """Compute ``n``, ``autocovariance`` and ``acf`` as in :func:`correlogram`, for series too long to pack.

    The rows stream through one window, and only sums of products are kept.
    """
    window = windows.series_window(keys)
    deviation = col("_deviation")
    mean = avg("value").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lag_columns = {
        f"_lag_{k}": windows.shift(deviation, window, k) for k in range(1, max_lag + 1)
    }
    lagged = panel.withColumn("_deviation", col("value") - mean).withColumns(
        lag_columns
    )
    products = array(
        *(F.sum(deviation * col(name)) for name in ["_deviation", *lag_columns])
    )
    sums = lagged.groupBy(*keys).agg(
        *alias_columns(
            n=count("*"),
            _products=products,
            _flat=is_zero_range(F.min("value"), F.max("value")),
        )
    )
    non_null_products = array_compact("_products")
    return sums.filter(~col("_flat")).select(
        *keys,
        "n",
        transform(non_null_products, lambda total: total / col("n")).alias(
            "autocovariance"
        ),
        transform(non_null_products, lambda total: total / col("_products")[0]).alias(
            "acf"
        ),
    )


def half_length_lags(max_lag: int) -> Column:
    """Return the largest usable PACF lag: below half the series length and at most ``max_lag``."""
    return least(lit(max_lag), floor(col("n") / 2) - 1)


def flat_band(level: float = 0.95) -> Column:
    """Return the half-width of the confidence band for white-noise correlations at confidence ``level``."""
    return critical_value(level) / sqrt("n")


def bartlett_band(lag: Column, level: float = 0.95) -> Column:
    """Return the half-width of Bartlett's band for ``acf`` at ``lag``, allowing for autocorrelation at all shorter lags."""
    sum_squared_acf = arrays.sum_of_squares(
        F.slice("acf", 2, greatest(lag - 1, lit(0)))
    )
    return when(lag > 0, flat_band(level) * sqrt(1 + 2 * sum_squared_acf)).otherwise(
        0.0
    )


def explode_lags(
    correlograms: DataFrame,
    passthrough_columns: Sequence[str],
    first_lag: int = 1,
    level: float = 0.95,
) -> DataFrame:
    """Return one row per ``lag_no``, with the correlations at that lag, ``flat_band`` and ``bartlett_band``."""
    measures = [
        name
        for name in ("autocovariance", "acf", "pacf")
        if name in correlograms.columns
    ]

    def build_lag_struct(lag: Column) -> Column:
        values = {name: get(name, lag) for name in measures}
        return struct(
            *alias_columns(
                lag_no=lag, **values, bartlett_band=bartlett_band(lag, level)
            )
        )

    lags = transform(arrays.int_range(size("acf") - 1, first_lag), build_lag_struct)
    return correlograms.select(
        *passthrough_columns, inline(lags), flat_band(level).alias("flat_band")
    )


def _find_dominant_cycle(x: np.ndarray, level: float) -> tuple[int, float] | None:
    power = np.abs(np.fft.rfft((x - x.mean()) / x.std(), 2 * len(x))) ** 2 / len(x)
    acf, denoised = (
        np.fft.irfft(spectrum)[: len(x) // 2 + 1] for spectrum in (power, power**2)
    )
    lags = np.flatnonzero(np.logical_or.accumulate(acf < 0))
    if not len(lags):
        return None
    peak = lags[acf[lags].argmax()]
    band = NormalDist().inv_cdf(1 - (1 - level) / len(lags)) / np.sqrt(len(x))
    if acf[peak] <= band:
        return None
    near_peak_lags = lags[
        (np.abs(lags - peak) <= peak / 5) & (acf[lags] > acf[peak] - band)
    ]
    length = near_peak_lags[denoised[near_peak_lags].argmax()]
    return length, acf[length]


def cycle_length(series: DataFrame, level: float = 0.99) -> DataFrame:
    """Add the dominant ``cycle_length`` of each packed series, with its autocorrelation as ``strength``.

    The cycle is the highest ACF peak after the first negative value, within half the series' length. Both columns
    are NULL unless the peak is significant against white noise at ``level``, Bonferroni-corrected over those lags.
    Noise blurs the top of a broad peak, so its exact lag is taken from the ACF's own autocorrelation, which is much
    less noisy. Detrend the series beforehand. Constant series are dropped.
    """
    schema = "cycle_length int, strength double"
    return map_series(
        drop_constant_series(series),
        lambda x: _find_dominant_cycle(x, level),
        schema,
        "values",
    )


def regression_pacf(series: DataFrame, max_lag: int) -> DataFrame:
    """Return one row per packed series and ``lag_no``, with ``pacf`` as the last coefficient of an autoregression.

    Each regression uses all the ``nobs`` rows that its order allows; ``pacf`` is NULL if it is singular.
    """

    def compute_pacf(values: Ragged, orders: np.ndarray) -> pa.StructArray:
        pacf = np.full(len(values), np.nan)
        for rows, y, lengths in values.tiles_by(orders):
            order = orders[rows[0]]
            matrices = lag_matrix(y, [*range(1, order + 1), 0], order)
            pacf[rows] = Regression.fit_stack(
                matrices, lengths - order, np.abs(y).max(axis=1)
            ).coefficients()[:, -1]
        return ragged.to_struct_array(pacf=ragged.to_double_array(pacf))

    orders = series.withColumn("lag_no", explode(arrays.int_range(max_lag)))
    fitted = map_batches(orders, compute_pacf, "pacf double", "values", "lag_no")
    return fitted.withColumn("nobs", greatest(col("n") - col("lag_no"), lit(0)))


def suggest_orders(
    series: DataFrame, season: int, max_lag: int = 40, level: float = 0.95
) -> DataFrame:
    """Add starting orders ``p``, ``q``, ``sp`` and ``sq`` to packed series that are already stationary.

    Each order is the number of consecutive significant lags, or seasonal lags, counted from the first:
    in the PACF for the autoregressive part, and in the ACF for the moving average.
    """

    def count_significant_lags(measure: str, step: int) -> Column:
        def is_significant(multiple: Column) -> Column:
            band = (
                flat_band(level)
                if measure == "pacf"
                else bartlett_band(multiple * step, level)
            )
            return coalesce(F.abs(get(measure, multiple * step)) > band, lit(False))

        flags = transform(arrays.int_range(max_lag // step + 1), is_significant)
        return (array_position(flags, False) - 1).cast("int")

    return with_columns_once(
        correlogram(series, half_length_lags(max_lag)),
        p=count_significant_lags("pacf", 1),
        q=count_significant_lags("acf", 1),
        sp=count_significant_lags("pacf", season),
        sq=count_significant_lags("acf", season),
    )
