"""Granger causality tests of whether the lags of one series help to predict another."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, log1p

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once
from panelcast.functions.distributions import chi_square_sf, f_sf
from panelcast.kernels import ragged
from panelcast.kernels.ragged import Ragged
from panelcast.kernels.regression import Regression, lag_matrix
from panelcast.operators.packed import map_batches


def _relative_ssr_reductions(
    effects: Ragged, causes: Ragged, orders: np.ndarray
) -> pa.StructArray:
    """Compute the SSR reduction from adding the cause's lags, relative to the unrestricted model's SSR."""
    reductions = np.full(len(effects), np.nan)
    for rows, effect, lengths in effects.tiles_by(orders):
        order = orders[rows[0]]
        effect, cause = (
            np.nan_to_num(x / np.abs(x).max(axis=1)[:, None])
            for x in (effect, causes.padded(rows).T)
        )
        lag_matrices = [
            lag_matrix(x, range(1, order + 1), order) for x in (effect, cause)
        ]
        fits = Regression.fit_stack(
            np.dstack([*lag_matrices, effect[:, order:]]), lengths - order, sizes=1.0
        )
        reductions[rows] = np.where(
            fits.perfect, np.nan, fits.nested_ssr()[:, order] / fits.ssr - 1
        )
    return ragged.to_struct_array(_gain=ragged.to_double_array(reductions))


def granger(
    series: DataFrame, effect_col: str, cause_col: str, max_lag: int
) -> DataFrame:
    """Return one row per packed series and ``lag_no``, with the F, chi-square and likelihood-ratio tests.

    Each test compares a regression of the array ``effect_col`` on its own lags with one that adds the lags of
    ``cause_col``. Lags that leave no degrees of freedom are dropped. The tests are NULL where the unrestricted
    regression is singular or fits perfectly.
    """
    trials = map_batches(
        granger_trials(series, max_lag),
        _relative_ssr_reductions,
        "_gain double",
        effect_col,
        cause_col,
        "lag_no",
    )
    return with_granger_tests(trials, col("_gain")).drop("_gain")


def granger_trials(series: DataFrame, max_lag: int) -> DataFrame:
    """Return one row per series of length ``n`` and ``lag_no``, with ``nobs`` and positive degrees of freedom ``df``."""
    lags = col("lag_no")
    trials = series.withColumn("lag_no", explode(arrays.int_range(max_lag))).withColumn(
        "nobs", col("n") - lags
    )
    return trials.withColumn("df", col("nobs") - 2 * lags - 1).filter(col("df") > 0)


def with_granger_tests(trials: DataFrame, reduction: Column) -> DataFrame:
    """Add the F, chi-square and likelihood-ratio tests, given the SSR ``reduction`` relative to the unrestricted SSR."""
    lags, nobs, dof = map(col, ("lag_no", "nobs", "df"))
    trials = with_columns_once(
        trials,
        f_stat=reduction * dof / lags,
        chi2_stat=reduction * nobs,
        lr_stat=log1p(reduction) * nobs,
    )
    p_values = {
        "f_p": f_sf(col("f_stat"), lags, dof),
        "chi2_p": chi_square_sf(col("chi2_stat"), lags),
        "lr_p": chi_square_sf(col("lr_stat"), lags),
    }
    return trials.withColumns(p_values)
