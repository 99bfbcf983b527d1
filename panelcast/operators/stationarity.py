"""Stationarity tests and differencing order selection for packed series."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_once,
    let,
    named_struct,
)
from panelcast.functions.distributions import normal_cdf, evaluate_polynomial
from panelcast.kernels.regression import Regression, lag_matrix
from panelcast.operators.packed import map_series, value_scale

# MacKinnon (1994): the Dickey-Fuller p-value is the normal CDF of one of two polynomials in the
# statistic (coefficients in ascending order of power), and is 0 or 1 outside the tabulated range.
_ADF_LOW_TAIL = (2.1659, 1.4412, 0.038269)
_ADF_HIGH_TAIL = (1.7339, 0.93202, -0.12745, -0.010368)
_ADF_TAU_MIN = -18.83
_ADF_TAU_STAR = -1.61
_ADF_TAU_MAX = 2.74

# MacKinnon (2010): critical values at 1, 5 and 10 percent, as polynomials in the inverse sample size.
_ADF_CRITICAL = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.04),
    "crit_10": (-2.56677, -1.5384, -2.809),
}

# Kwiatkowski, Phillips, Schmidt and Shin (1992): critical values for level stationarity, by significance.
KPSS_CRITICAL = {0.1: 0.347, 0.05: 0.463, 0.025: 0.574, 0.01: 0.739}


def adf_lag_limit(n: int, max_lag: int | None = None) -> int:
    """Return the maximum ADF lag order for ``n`` observations; negative if the sample is too small to test."""
    return min(
        math.ceil(12 * (n / 100) ** 0.25) if max_lag is None else max_lag, n // 2 - 2
    )


def _dickey_fuller(
    y: np.ndarray, scale: float, max_lag: int | None = None, autolag: bool = True
) -> tuple | None:
    """Regress differences on the lagged level and lagged differences, returning ``(statistic, lags, nobs)``."""
    if len(y) < 4:
        return None
    lags, diffs = adf_lag_limit(len(y), max_lag), np.diff(y)

    def build_design_matrix(lags: int) -> np.ndarray:
        return np.column_stack(
            [y[lags:-1], lag_matrix(diffs, range(1, lags + 1), lags)]
        )

    max_lag_fit = Regression.fit(build_design_matrix(lags), diffs[lags:], scale)
    if max_lag_fit is None or max_lag_fit.perfect:
        return None
    if autolag:
        lags = int(
            np.argmin(
                max_lag_fit.rows * np.log(max_lag_fit.nested_ssr()[1:])
                + 2 * np.arange(lags + 1)
            )
        )
    selected_fit = Regression.fit(
        build_design_matrix(lags)[:, ::-1], diffs[lags:], scale
    )
    return selected_fit and (selected_fit.last_t_ratio(), lags, selected_fit.rows)


def adf_p_value(statistic: Column) -> Column:
    """Return the approximate p-value of a Dickey-Fuller statistic from a regression with a constant."""
    low_tail = evaluate_polynomial(statistic, _ADF_LOW_TAIL)
    high_tail = evaluate_polynomial(statistic, _ADF_HIGH_TAIL)
    p_value = normal_cdf(
        when(statistic <= _ADF_TAU_STAR, low_tail).otherwise(high_tail)
    )
    return (
        when(statistic < _ADF_TAU_MIN, 0.0)
        .when(statistic > _ADF_TAU_MAX, 1.0)
        .otherwise(p_value)
    )


def adf_test(
    series: DataFrame,
    significance: float = 0.05,
    max_lag: int | None = None,
    autolag: bool = True,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant, whose null hypothesis is a unit root.

    With ``autolag``, the lag order is the one with the lowest AIC up to ``max_lag``; otherwise it is
    that limit itself. Adds the columns ``statistic``, ``lags_used``, ``nobs``, ``p_value``, three
    critical values and the ``stationary`` flag. All are NULL where the regression is singular or fits
    perfectly.
    """

    def run_adf(y: np.ndarray, scale: float) -> tuple | None:
        return _dickey_fuller(y, scale, max_lag, autolag)

    test_results = map_series(
        series,
        run_adf,
        "statistic double, lags_used int, nobs int",
        "values",
        value_scale(series),
    )
    return with_adf_results(test_results, significance)


def with_adf_results(df: DataFrame, significance: float) -> DataFrame:
    """Add ``p_value``, critical values and ``stationary``, derived from a Dickey-Fuller ``statistic`` and ``nobs``."""
    critical_values = {
        name: evaluate_polynomial(1 / col("nobs"), coefs)
        for name, coefs in _ADF_CRITICAL.items()
    }
    df = with_columns_once(df, p_value=adf_p_value(col("statistic")))
    return df.withColumns(
        {**critical_values, "stationary": col("p_value") <= significance}
    )


def differencing_order(
    series: DataFrame, max_d: int = 2, significance: float = 0.05
) -> DataFrame:
    """Add the ADF ``p_values`` for differencing orders 0..``max_d``, and the lowest stationary order ``d``."""

    def run_adf_per_order(y: np.ndarray, scale: float) -> tuple[list]:
        results = (_dickey_fuller(np.diff(y, d), scale) for d in range(max_d + 1))
        return ([result and result[0] for result in results],)

    test_results = map_series(
        series,
        run_adf_per_order,
        "_statistics array<double>",
        "values",
        value_scale(series),
    )
    test_results = with_columns_once(
        test_results, p_values=transform("_statistics", adf_p_value)
    ).drop("_statistics")
    stationary_orders = (
        when(col("p_values")[d] <= significance, d) for d in range(max_d + 1)
    )
    return test_results.withColumn("d", coalesce(*stationary_orders))


def kpss_lags(n: Column) -> Column:
    """Return the conventional number of lags for the long-run variance of ``n`` observations."""
    return floor(4 * F.pow(n / 100, 0.25)).cast("int")


def kpss_statistic(values: ColumnOrName) -> Column:
    """Compute the KPSS statistic: squared partial sums of deviations over their Bartlett-weighted long-run variance."""

    def compute_statistic(deviations: Column) -> Column:
        n = size(deviations)
        lags = kpss_lags(n)

        def add_autocovariance(acc: Column, k: Column) -> Column:
            return acc + 2 * (1 - k / (lags + 1)) * arrays.dot(
                deviations, F.slice(deviations, k + 1, n)
            )

        def add_deviation(acc: Column, deviation: Column) -> Column:
            partial_sum = acc["partial"] + deviation
            return named_struct(
                partial=partial_sum, squares=acc["squares"] + partial_sum * partial_sum
            )

        long_run_sum = aggregate(
            arrays.int_range(lags),
            arrays.sum_of_squares(deviations),
            add_autocovariance,
        )
        sum_of_squares = aggregate(
            deviations, named_struct(partial=0.0, squares=0.0), add_deviation
        )["squares"]
        return try_divide(sum_of_squares, n * long_run_sum)

    return let(let(as_column(values), arrays.centred), compute_statistic)


def kpss_test(series: DataFrame, significance: float = 0.05) -> DataFrame:
    """Run the KPSS test, whose null hypothesis is level stationarity. The result is NULL for constant series."""
    if significance not in KPSS_CRITICAL:
        raise ValueError(f"significance must be one of {sorted(KPSS_CRITICAL)}")
    statistic = when(~arrays.is_constant("values"), kpss_statistic("values"))
    test_results = with_columns_once(
        series, lags_used=kpss_lags(col("n")), statistic=statistic
    )
    return test_results.withColumn(
        "stationary", col("statistic") <= KPSS_CRITICAL[significance]
    )


def kpss_differences(
    values: ColumnOrName, max_d: int = 2, significance: float = 0.05
) -> Column:
    """Return the lowest differencing order at which KPSS does not reject stationarity, capped at ``max_d``."""

    def is_stationary(d: Column) -> Column:
        differenced = arrays.differences(values, array_repeat(lit(1), d))
        critical_value = KPSS_CRITICAL[significance]
        scale = arrays.max_abs(values)
        return let(
            differenced,
            lambda w: arrays.is_constant(w, scale)
            | (kpss_statistic(w) <= critical_value),
        )

    return coalesce(
        get(F.filter(arrays.int_range(max_d - 1, first=0), is_stationary), 0),
        lit(max_d),
    )


def _ocsb(y: np.ndarray, season: int, max_lag: int = 3) -> tuple[float] | None:
    """Return the t-ratio of the seasonally lagged difference in the Osborn-Chui-Smith-Birchenhall (1988) regression."""
    diffs = np.diff(y)
    seasonal_diffs = y[season:] - y[:-season]
    double_diffs = np.diff(seasonal_diffs)

    def build_design_matrix(lags: int) -> np.ndarray:
        lagged = lag_matrix(double_diffs, range(1, lags + 1), lags)
        return np.column_stack(
            [diffs[lags : len(double_diffs)], seasonal_diffs[lags:-1], lagged]
        )

    scale = np.abs(y).max(initial=0)
    max_lag_fit = Regression.fit(
        build_design_matrix(max_lag), double_diffs[max_lag:], scale
    )
    if max_lag_fit is None or max_lag_fit.perfect:
        return None
    lags = int(
        np.argmin(
            max_lag_fit.rows * np.log(max_lag_fit.nested_ssr()[2:])
            + 2 * np.arange(max_lag + 1)
        )
    )
    selected_fit = Regression.fit(
        build_design_matrix(lags)[:, ::-1], double_diffs[lags:], scale
    )
    return selected_fit and (selected_fit.last_t_ratio(),)


def seasonal_differences(series: DataFrame, season: int) -> DataFrame:
    """Add the seasonal differencing order ``sd``: 1 if OCSB fails to reject a seasonal unit root at 5%, else 0.

    An exactly periodic series has no residual variance for the test to use, and also gets 1.
    """
    offset = math.log(season) - 0.7656451
    # Hyndman's smooth fit to the simulated critical values, as a function of the seasonal period.
    critical_value = (
        -0.2937411 * math.exp(-0.2850853 * offset - 0.05983644 * offset**2) - 1.652202
    )
    test_results = map_series(
        series, lambda y: _ocsb(y, season), "_ocsb double", "values"
    )
    is_periodic = (
        arrays.is_constant_after_differencing("values", season)
        & ~arrays.is_linear("values")
        & (col("n") >= 2 * season)
    )
    return test_results.withColumn(
        "sd", coalesce(col("_ocsb") > critical_value, is_periodic).cast("int")
    ).drop("_ocsb")
