"""Data for standard diagnostic plots of time series and model residuals."""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    concat,
    element_at,
    floor,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once, named_struct
from panelcast.functions.distributions import normal_quantile
from panelcast.functions.numbers import min_max_scale
from panelcast.kernels.ragged import TILE_SIZE
from panelcast.operators.autocorrelation import (
    bartlett_band,
    explode_lags,
    correlogram,
    half_length_lags,
)
from panelcast.operators.packed import map_series, drop_constant_series
from panelcast.operators.stationarity import adf_test

# Values within this tolerance below a histogram bin edge are treated as equal to the edge.
_BIN_EDGE_TOLERANCE = 1e-9


def diagnose(
    series: DataFrame, passthrough_cols: Sequence[str], max_lag: int = 40
) -> DataFrame:
    """Return one row per packed series and lag, with ``acf``, ``pacf``, confidence bands and ADF test results.

    Constant series are dropped.
    """
    renames = {"statistic": "adf_statistic", "p_value": "adf_p_value"}
    diagnostics_df = adf_test(
        correlogram(series, half_length_lags(max_lag))
    ).withColumnsRenamed(renames)
    return explode_lags(
        diagnostics_df, [*passthrough_cols, "n", *renames.values(), "stationary"]
    )


def _kernel_density(z: np.ndarray) -> tuple[np.ndarray]:
    """Evaluate the Gaussian kernel density estimate at each value, using Scott's rule for the bandwidth."""
    bandwidth = z.std(ddof=1) * len(z) ** -0.2
    z = z / bandwidth
    chunks = np.array_split(z, min(len(z), math.ceil(len(z) ** 2 / TILE_SIZE)))
    kernel_means = np.concatenate(
        [np.exp(-0.5 * (chunk[:, None] - z) ** 2).mean(axis=1) for chunk in chunks]
    )
    return (kernel_means / (bandwidth * math.sqrt(2 * math.pi)),)


def _with_distribution_stats(residuals: DataFrame) -> DataFrame:
    """Add the root mean square (RMS), the sorted RMS-scaled residuals, their density and their range."""
    scaled_df = with_columns_once(
        residuals, _rms=sqrt(arrays.sum_of_squares("values") / col("n"))
    )
    scaled_df = with_columns_once(
        scaled_df,
        std_residual=sort_array(transform("values", lambda e: e / col("_rms"))),
    )
    density_df = map_series(
        scaled_df, _kernel_density, "density array<double>", "std_residual"
    )
    return with_columns_once(
        density_df, _low=array_min("std_residual"), _high=array_max("std_residual")
    )


def normality_plot(
    residuals: DataFrame, passthrough_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Return Q-Q plot, histogram and density data, with one row per residual in ascending order.

    ``residuals`` holds packed series. Each is divided by its root mean square; constant series are dropped.
    """
    stats_df = _with_distribution_stats(drop_constant_series(residuals)).withColumn(
        "place", arrays.int_range(col("n"))
    )
    points = stats_df.select(
        *passthrough_cols,
        "n",
        "_low",
        "_high",
        inline(arrays_zip("place", "std_residual", "density")),
    )
    position = min_max_scale(col("std_residual"), col("_low"), col("_high"))
    return points.select(
        *passthrough_cols,
        "place",
        "std_residual",
        normal_quantile(col("place") / (col("n") + 1)).alias("normal_quantile"),
        least(floor(position * bins) + 1, lit(bins)).cast("int").alias("histogram_bin"),
        "density",
    )


def residual_charts(
    residuals: DataFrame,
    passthrough_cols: Sequence[str],
    bins: int = 10,
    max_lag: int = 30,
) -> DataFrame:
    """Return five charts of packed residuals as rows of ``chart``, ``point_no``, ``x``, ``value`` and ``band``.

    Residuals are divided by their root mean square. ``residual`` shows them in time order, ``qq`` against normal
    quantiles, and ``density`` their kernel density. ``histogram`` uses the lower edge of each bin as ``x``, and ``acf``
    includes the Bartlett confidence ``band``. Series with constant residuals are dropped.
    """
    n = col("n")
    null_double = lit(None).cast("double")

    def build_chart(
        name: str, num_points: Column | int, **fields: Callable[[Column], Column]
    ) -> Column:
        def build_point(k: Column) -> Column:
            point_fields = {
                field: fields[field](k) if field in fields else null_double
                for field in ("x", "value", "band")
            }
            return named_struct(chart=name, point_no=k, **point_fields)

        return transform(arrays.int_range(num_points), build_point)

    def element_getter(array_col: str) -> Callable[[Column], Column]:
        return lambda k: element_at(array_col, k)

    def get_bin_edge(k: Column) -> Column:
        return col("_low") + (k - 1) * (col("_high") - col("_low")) / bins

    def count_at_or_above_bin(k: Column) -> Column:
        return when(
            k <= bins,
            size(
                F.filter(
                    "std_residual", lambda z: z >= get_bin_edge(k) - _BIN_EDGE_TOLERANCE
                )
            ),
        ).otherwise(0.0)

    charts = concat(
        build_chart(
            "residual", n, value=lambda k: element_at("values", k) / col("_rms")
        ),
        build_chart(
            "qq", n, x=lambda k: k / (n + 1), value=element_getter("std_residual")
        ),
        build_chart(
            "density",
            n,
            x=element_getter("std_residual"),
            value=element_getter("density"),
        ),
        build_chart(
            "histogram",
            bins,
            x=get_bin_edge,
            value=lambda k: count_at_or_above_bin(k) - count_at_or_above_bin(k + 1),
        ),
        build_chart(
            "acf", size("acf") - 1, value=lambda k: get("acf", k), band=bartlett_band
        ),
    )
    points = _with_distribution_stats(correlogram(residuals, max_lag)).select(
        *passthrough_cols, inline(charts)
    )
    return points.withColumn(
        "x", when(col("chart") == "qq", normal_quantile(col("x"))).otherwise(col("x"))
    )


def residual_tests(residuals: DataFrame) -> DataFrame:
    """Add the ``ljung_box`` (lag-1 autocorrelation) and ``jarque_bera`` (normality) test statistics."""
    n, centred = col("n"), col("_centred")

    def central_moment(power: int) -> Column:
        return arrays.mean(transform(centred, lambda e: F.pow(e, power)))

    lag1_acf = try_divide(
        arrays.dot(centred, F.slice(centred, 2, n)), n * central_moment(2)
    )
    skewness, kurtosis = (
        try_divide(central_moment(power), F.pow(central_moment(2), power / 2))
        for power in (3, 4)
    )
    return with_columns_once(
        with_columns_once(residuals, _centred=arrays.centred("values")),
        ljung_box=try_divide(lag1_acf**2 * n * (n + 2), n - 1),
        jarque_bera=(skewness**2 + (kurtosis - 3) ** 2 / 4) * n / 6,
    ).drop("_centred")
