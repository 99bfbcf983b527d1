"""Autoregressions fitted by least squares, on any set of lags."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    format_string,
    get,
    inline,
    lit,
    log,
    reverse,
    sequence,
    size,
    transform,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once
from panelcast.kernels import ragged
from panelcast.kernels.ragged import Ragged
from panelcast.kernels.regression import (
    Regression,
    autoregression_matrix,
    lag_matrix,
    incremental_qr_factors,
)
from panelcast.models.summary import coefficient_rows, information_criteria
from panelcast.operators.packed import (
    last_period,
    map_batches,
    map_series,
    replace_values,
)

_MODEL_FIELDS = (
    "constant double, lag_weights array<double>, std_errors array<double>, sigma2 double, nobs int, "
    "perfect boolean"
)


def _fit(values: Ragged, lag_lists: Ragged) -> pa.StructArray:
    """Fit a batch of autoregressions, grouping series with the same lags into tiles."""
    term_mask = np.zeros((len(values), 1 + int(lag_lists.flat.max(initial=0))), bool)
    term_mask[:, 0] = term_mask[
        np.repeat(np.arange(len(values)), lag_lists.lengths), lag_lists.flat
    ] = True
    estimates, std_errors = np.zeros((2, *term_mask.shape))
    variances = np.full(len(values), np.nan)
    nobs = np.zeros(len(values), int)
    perfect = np.zeros(len(values), bool)
    for rows, y, lengths in values.tiles_by(
        np.unique(term_mask, axis=0, return_inverse=True)[1]
    ):
        terms = np.flatnonzero(term_mask[rows[0]])
        columns = lag_matrix(y, np.roll(terms, -1), terms[-1])
        fits = Regression.fit_stack(columns, lengths - terms[-1], np.abs(y).max(axis=1))
        variances[rows], nobs[rows], perfect[rows] = (
            fits.ssr / fits.rows,
            fits.rows,
            fits.perfect,
        )
        estimates[rows[:, None], terms] = fits.coefficients()
        std_errors[rows[:, None], terms] = fits.std_errors(variances[rows])
    models = ragged.to_struct_array(
        constant=ragged.to_double_array(estimates[:, 0]),
        lag_weights=ragged.to_list_array(
            estimates[:, 1:],
            np.logical_or.accumulate(term_mask[:, :0:-1], axis=1)[:, ::-1],
        ),
        std_errors=ragged.to_list_array(std_errors, term_mask),
        sigma2=ragged.to_double_array(variances),
        nobs=pa.array(nobs),
        perfect=pa.array(perfect),
    )
    return models.take(pa.array(np.arange(len(values)), mask=np.isnan(variances)))


def normalise_lags(lags: Sequence[int] | int) -> list[int]:
    """Convert an AR order or a sequence of lags to a sorted list of distinct lags."""
    lags = list(range(1, lags + 1)) if isinstance(lags, int) else sorted(set(lags))
    if lags and lags[0] < 1:
        raise ValueError("lags must be positive")
    return lags


def with_fit_statistics(models: DataFrame) -> DataFrame:
    """Add the log-likelihood, information criteria and the empty shock arrays required by the linear form."""
    loglik = -col("nobs") * (log(2 * math.pi * col("sigma2")) + 1) / 2
    models = models.withColumns(
        {
            "shock_weights": arrays.empty(),
            "last_shocks": arrays.empty(),
            "loglik": loglik,
        }
    )
    return models.withColumns(information_criteria(size("lags") + 2))


def fit(series: DataFrame, lags: Column | Sequence[int] | int) -> DataFrame:
    """Regress each packed series on a constant and its own ``lags``: an order, a list, or an array column.

    Returns a model table in the linear form of :mod:`panelcast.models.forecast`, with standard
    errors and information criteria. The model columns are NULL if the regression is singular, and
    ``perfect`` flags a fit with zero residuals.
    """
    lags = lags if isinstance(lags, Column) else normalise_lags(lags)
    models = map_batches(
        series.withColumn("lags", lit(lags).cast("array<int>")),
        _fit,
        _MODEL_FIELDS,
        "values",
        "lags",
    )
    last_values = reverse(arrays.tail("values", array_size("lag_weights")))
    return with_fit_statistics(
        models.withColumns({"last_values": last_values, "last_period": last_period()})
    )


def fit_at_origins(
    series: DataFrame,
    keep_columns: Sequence[str],
    lags: Sequence[int] | int,
    origins: Column,
) -> DataFrame:
    """Fit each packed series on an expanding window, up to and including each period in ``origins``.

    One QR factor per series is updated incrementally, so all its origins together cost only a few fits. The models
    match those of :func:`fit`, without standard errors; ``last_period`` is the origin. Singular fits are dropped.
    """
    lags = normalise_lags(lags)
    order = max(lags, default=0)

    def fit_series(
        y: np.ndarray, start: int, origins: np.ndarray
    ) -> tuple[list[tuple]]:
        ends = origins[(origins >= start + order) & (origins < start + len(y))] - start
        factors = incremental_qr_factors(
            np.zeros((len(lags) + 2,) * 2), autoregression_matrix(y, lags, order)
        )
        nobs = ends + 1 - order
        fits = Regression.from_factors(
            factors[nobs], nobs, np.maximum.accumulate(np.abs(y))[ends, None]
        )
        weights = np.zeros((len(ends), order + 1))
        weights[:, [0, *lags]] = fits.coefficients()
        last_values = y[ends[:, None] - np.arange(order)]
        fields = (
            start + ends,
            weights[:, 0],
            weights[:, 1:],
            last_values,
            fits.ssr / nobs,
            nobs,
            fits.perfect,
        )
        return (list(zip(*(field[~np.isnan(fits.ssr)].tolist() for field in fields))),)

    model_schema = (
        "last_period: long, constant: double, lag_weights: array<double>, last_values: array<double>, "
        "sigma2: double, nobs: int, perfect: boolean"
    )
    series = series.filter(col("n") > order).withColumn(
        "lags", lit(lags).cast("array<int>")
    )
    fitted = map_series(
        series,
        fit_series,
        f"_models array<struct<{model_schema}>>",
        "values",
        "start",
        origins,
    )
    return with_fit_statistics(fitted.select(*keep_columns, "lags", inline("_models")))


def _log_ssr_of_subsets(gram_matrix: np.ndarray) -> np.ndarray:
    """Compute the log SSR of every regressor subset, indexed by bitmask, from a Gram matrix with the target last.

    Each regressor in turn is either dropped or partialled out of the remaining matrix, so subsets share computation.
    """
    remaining = gram_matrix[:, :, None]
    for _ in range(len(gram_matrix) - 1):
        dropped = remaining[1:, 1:]
        eliminated = dropped - remaining[1:, :1] * (remaining[:1, 1:] / remaining[0, 0])
        remaining = np.concatenate([dropped, eliminated], axis=2)
    return np.log(np.abs(remaining[0, 0]))


def _select_best_lags(
    y: np.ndarray, max_lag: int, any_subset: bool, criterion: str
) -> tuple[list[int]] | None:
    full = Regression.fit(
        lag_matrix(y, range(1, max_lag + 1), max_lag),
        y[max_lag:],
        np.abs(y).max(initial=0),
    )
    if full is None or full.perfect:
        return None
    penalty = {
        "aic": 2,
        "bic": math.log(full.rows),
        "hqic": 2 * math.log(math.log(full.rows)),
    }[criterion] / full.rows
    if not any_subset:
        order = np.argmin(np.log(full.nested_ssr()) + penalty * np.arange(max_lag + 1))
        return (list(range(1, order + 1)),)

    def exact_score(lags: list[int]) -> tuple:
        residual = np.linalg.qr(
            full.triangle[:, [lag - 1 for lag in lags] + [-1]], mode="r"
        )[-1, -1]
        return round(math.log(residual**2) + penalty * len(lags), 12), len(lags), lags

    # Forming the Gram matrix loses precision, so near-best candidates are rescored from the QR factor.
    scores = _log_ssr_of_subsets(
        full.triangle.T @ full.triangle
    ) + penalty * np.bitwise_count(np.arange(2**max_lag))
    candidates = np.flatnonzero(scores <= np.nanmin(scores) + 1e-3)
    subsets = (
        [lag for lag in range(1, max_lag + 1) if bitmask >> (lag - 1) & 1]
        for bitmask in candidates
    )
    return (min(subsets, key=exact_score),)


def select_lags(
    series: DataFrame,
    max_lag: int,
    any_subset: bool = True,
    criterion: str = "bic",
    max_subsets: int = 2**20,
) -> DataFrame:
    """Add the ``lags`` that minimise ``criterion``, over all subsets of 1..``max_lag`` or only full AR orders.

    All candidates are compared on the same observations. ``lags`` is NULL if the regression on all lags is
    singular or fits perfectly. A task needs about 50 bytes for each of the ``2 ** max_lag`` subsets; for more than
    ``max_subsets`` of them, use :func:`panelcast.models.lag_search.search_lags`.
    """
    if criterion not in ("aic", "bic", "hqic"):
        raise ValueError(f"criterion must be 'aic', 'bic' or 'hqic', not {criterion!r}")
    if any_subset and 2**max_lag > max_subsets:
        raise ValueError(
            f"{max_lag} lags have more than max_subsets={max_subsets} subsets; use search_lags"
        )
    return map_series(
        series,
        lambda y: _select_best_lags(y, max_lag, any_subset, criterion),
        "lags array<int>",
        "values",
    )


def residuals(models: DataFrame) -> DataFrame:
    """Replace each model's training ``values`` with its one-step-ahead errors."""

    def residual_at(t: Column) -> Column:
        lag_terms = transform(
            "lag_weights", lambda weight, index: weight * get("values", t - index - 1)
        )
        return get("values", t) - col("constant") - arrays.total(lag_terms)

    return replace_values(
        models, transform(sequence(col("n") - col("nobs"), col("n") - 1), residual_at)
    )


def coefficients(models: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per model and ``term`` (``const``, ``lag1``, ...) with its estimate and significance."""
    terms = concat(
        lit(["const"]), transform("lags", lambda lag: format_string("lag%d", lag))
    )
    estimates = concat(
        array("constant"), transform("lags", lambda lag: get("lag_weights", lag - 1))
    )
    return coefficient_rows(
        with_columns_once(models, term=terms, estimate=estimates), keep_columns
    )
