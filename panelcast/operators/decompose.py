"""Decompose series into trend, seasonal and residual components."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
)

from panelcast.functions.columns import ColumnOrName, as_column
from panelcast.kernels import ragged
from panelcast.kernels.ragged import Ragged
from panelcast.operators import windows
from panelcast.operators.packed import map_batches
from panelcast.operators.panel import row_index, series_length

# Default season length in periods, keyed by frequency alias.
DEFAULT_SEASON_LENGTHS = {
    "H": 24,
    "B": 5,
    "D": 7,
    "W": 52,
    "M": 12,
    "MS": 12,
    "Q": 4,
    "QS": 4,
}


def classical(
    panel: DataFrame, keys: Sequence[str], season: int, model: str = "additive"
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``residual`` using classical moving-average decomposition.

    The trend is a centred moving average over one season, so it and the residual are NULL for half a season at
    each end. The seasonal component is the mean detrended value at each phase, normalised to cancel out over a
    season. Series shorter than two seasons are dropped, as are series with non-positive values under the
    ``multiplicative`` model. All windows reuse the panel's partitioning.
    """
    if model not in ("additive", "multiplicative"):
        raise ValueError(f"model must be 'additive' or 'multiplicative', not {model!r}")

    def remove_component(value: ColumnOrName, component: ColumnOrName) -> Column:
        return (
            as_column(value) - as_column(component)
            if model == "additive"
            else try_divide(value, component)
        )

    ordered_window = windows.series_window(keys)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_eligible = count("*").over(full_window) >= 2 * season
    if model == "multiplicative":
        is_eligible &= F.min("value").over(full_window) > 0
    in_first_season = row_number().over(ordered_window) <= season
    trend = windows.centred_mean("value", ordered_window, season)
    components = panel.withColumns(
        {"trend": trend, "_suitable": is_eligible, "_first_season": in_first_season}
    )

    phase_window = Window.partitionBy(*keys, pmod("period", lit(season)))
    components = components.filter("_suitable").withColumn(
        "_effect", avg(remove_component("value", "trend")).over(phase_window)
    )
    mean_effect = avg(when(col("_first_season"), col("_effect"))).over(
        Window.partitionBy(*keys)
    )
    components = components.withColumn(
        "seasonal", remove_component("_effect", mean_effect)
    )
    residual = remove_component(remove_component("value", "trend"), "seasonal")
    return components.select(
        *panel.columns, "trend", "seasonal", residual.alias("residual")
    )


def detrend_rolling_mean(
    value: ColumnOrName, keys: Sequence[str], window_size: int
) -> Column:
    """Detrend a panel column by subtracting its rolling mean over the last ``window_size`` periods."""
    return as_column(value) - windows.rolling_mean(
        value, windows.series_window(keys), window_size
    )


def minus_ewma(
    value: ColumnOrName, keys: Sequence[str], weights: windows.Ewm
) -> Column:
    """Detrend a panel column by subtracting its exponentially weighted moving average."""
    return as_column(value) - windows.ewma(value, keys, weights)


def polynomial_trends(
    panel: DataFrame, keys: Sequence[str], degrees: Sequence[int]
) -> DataFrame:
    """Return one row per panel row and ``degree``, with the least-squares ``trend`` and the ``detrended`` value.

    The fit uses polynomials that are orthogonal on evenly spaced points, so each coefficient is a ratio
    of two window sums and there is no linear system to solve. Both columns are NULL when the series length
    does not exceed the degree.
    """
    series_window = Window.partitionBy(*keys)
    n = col("_n").cast("double")
    x = col("_index") - (col("_n") - 1) / 2
    fitted = panel.withColumns({"_n": series_length(keys), "_index": row_index(keys)})
    prev_basis = lit(0.0)
    basis = lit(1.0)
    trends = [avg("value").over(series_window)]
    for k in range(max(degrees)):
        prev_basis, basis = (
            basis,
            x * basis - k * k * (n * n - k * k) / (16 * k * k - 4) * prev_basis,
        )
        coef = try_divide(
            F.sum(col("value") * basis).over(series_window),
            F.sum(basis * basis).over(series_window),
        )
        trends.append(when(n > k + 1, trends[-1] + coef * basis))
    fitted = fitted.withColumn("_trends", array(*trends)).withColumn(
        "degree", explode(lit(list(degrees)))
    )
    trend = get("_trends", col("degree"))
    return fitted.select(
        *panel.columns,
        "degree",
        trend.alias("trend"),
        (col("value") - trend).alias("detrended"),
    )


def _hodrick_prescott_cycle(
    y: np.ndarray, lengths: np.ndarray, smoothing: np.ndarray
) -> np.ndarray:
    """Compute the cycle of each column of a tile by solving the banded system ``(I + K'WK) cycle = K'WK y``.

    K is the second-difference operator and W holds the smoothing weight, which is zero past the end of a series.
    """
    n = len(y)
    weights = np.pad(
        np.where(np.arange(2, n + 2)[:, None] < lengths, smoothing, 0.0),
        ((2, 0), (0, 0)),
    )

    def apply_penalty(x: np.ndarray) -> np.ndarray:
        return np.diff(
            weights * np.diff(np.pad(x, ((2, 2), (0, 0))), 2, axis=0), 2, axis=0
        )

    # LDL' factorisation. The two padding rows stay zero and also serve as rows -1 and -2.
    pivot, subdiag1, subdiag2 = np.zeros((3, n + 2, y.shape[1]))
    diagonal = 1 + weights[:-2] + 4 * weights[1:-1] + weights[2:]
    off_diagonal = -2 * (weights[1:-1] + weights[2:])
    for t in range(n):
        pivot[t] = (
            diagonal[t]
            - subdiag1[t - 1] ** 2 * pivot[t - 1]
            - subdiag2[t - 2] ** 2 * pivot[t - 2]
        )
        subdiag1[t] = (
            off_diagonal[t] - subdiag1[t - 1] * subdiag2[t - 1] * pivot[t - 1]
        ) / pivot[t]
        subdiag2[t] = weights[t + 2] / pivot[t]

    def solve(rhs: np.ndarray) -> np.ndarray:
        x = np.pad(rhs, ((0, 2), (0, 0)))
        for t in range(n):
            x[t] -= subdiag1[t - 1] * x[t - 1] + subdiag2[t - 2] * x[t - 2]
        for t in reversed(range(n)):
            x[t] = x[t] / pivot[t] - subdiag1[t] * x[t + 1] - subdiag2[t] * x[t + 2]
        return x[:n]

    # Strong smoothing makes the system ill-conditioned, so apply one step of iterative refinement.
    cycle = solve(apply_penalty(y))
    return cycle + solve(apply_penalty(y - cycle) - cycle)


def hp_filter(series: DataFrame, smoothing: Column | float = 1600.0) -> DataFrame:
    """Add the Hodrick-Prescott ``trend`` and ``cycle`` to packed series, as arrays.

    The trend minimises its squared distance from the values plus ``smoothing`` times its squared second
    differences. For series with fewer than three values, all elements of both arrays are NULL.
    """

    def decompose_batch(values: Ragged, smoothing: np.ndarray) -> pa.StructArray:
        trend, cycle = values.blank(), values.blank()
        for rows, y, lengths in values.tiles(ragged.LARGE_TILE_SIZE):
            tile_cycle = np.where(
                lengths >= 3,
                _hodrick_prescott_cycle(y, lengths, smoothing[rows]),
                np.nan,
            )
            trend.put(rows, y - tile_cycle)
            cycle.put(rows, tile_cycle)
        return ragged.to_struct_array(trend=trend.to_arrow(), cycle=cycle.to_arrow())

    output_schema = "trend array<double>, cycle array<double>"
    return map_batches(
        series, decompose_batch, output_schema, "values", lit(smoothing).cast("double")
    )
