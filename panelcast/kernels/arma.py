"""Gaussian likelihoods and gradients of the ARMA model ``ar(B) w = ma(B) e`` for a tile of series.

Costs are negative log-likelihoods per observation, up to a constant, with the variance and the mean
profiled out.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

from panelcast.kernels.lags import LagPolynomial, correlate, lagged

# Above this impulse response, the inverse MA filter loses too much precision to evaluate the likelihood. An optimizer
# that hits this limit has not found a minimum and is reported as not converged.
_MAX_IMPULSE_RESPONSE = 1e3
# Barrier penalty per unit of AR process variance. It only matters within about 1e-6 of a unit root,
# where the optimizer would otherwise keep drifting until it stalls in floating-point noise.
_BARRIER = 1e-8
# Up to this many lags, computing the Gram matrix directly is faster than reusing partial sums.
_SMALL_LAG_COUNT = 6


class Likelihood(NamedTuple):
    """Per-series likelihood results. Shocks and gradient need another pass, so they are computed lazily.

    ``penalty`` keeps the optimizer out of numerically unstable regions. ``gradient`` returns the gradient of
    cost plus penalty with respect to the AR and MA polynomial coefficients.
    """

    cost: np.ndarray
    penalty: np.ndarray
    variance: np.ndarray
    mean: np.ndarray
    mean_variance: np.ndarray
    shocks: Callable[[], np.ndarray]
    gradient: Callable[[], tuple[np.ndarray, np.ndarray]]


def _instability_penalty(impulse_response: np.ndarray) -> np.ndarray:
    return np.where(
        np.abs(impulse_response).max(axis=0) <= _MAX_IMPULSE_RESPONSE, 0.0, np.inf
    )


def conditional_likelihood(
    ar: LagPolynomial,
    ma: LagPolynomial,
    w: np.ndarray,
    lengths: np.ndarray,
    burn_in: np.ndarray,
) -> Likelihood:
    """Compute the likelihood of a zero-mean ``w``, conditional on its first ``burn_in`` shocks being zero."""
    steps, w = np.arange(len(w))[:, None, None], w[:, None]
    valid_mask = (steps >= burn_in) & (steps < lengths)
    inputs = np.concatenate([ar.multiply(w) * valid_mask, steps == burn_in], axis=1)
    shocks, impulse_response = np.split(
        np.where(valid_mask, ma.divide(inputs), 0.0), 2, axis=1
    )
    sum_squares = np.einsum("tcs,tcs->s", shocks, shocks)
    variance = sum_squares / (lengths - burn_in)

    def compute_gradient() -> tuple[np.ndarray, np.ndarray]:
        grad_input = np.where(valid_mask, ma.divide_backward(shocks), 0.0) / sum_squares
        return correlate(grad_input, w, ar.order + 1), -correlate(
            grad_input, shocks, ma.order + 1
        )

    long_run_variance = (
        variance * (ma.coefficients.sum(axis=0) / ar.coefficients.sum(axis=0)) ** 2
    )
    cost = np.log(variance) / 2
    penalty = _instability_penalty(impulse_response[:, 0])
    mean = np.zeros(len(lengths))
    return Likelihood(
        cost,
        penalty,
        variance,
        mean,
        long_run_variance / lengths,
        lambda: shocks[:, 0],
        compute_gradient,
    )


def _gram(x: np.ndarray) -> np.ndarray:
    return np.einsum("tis,tjs->ijs", x, x)


def _lagged_gram(x: np.ndarray, n_lags: int, ends: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of ``n_lags`` lags of the first column plus the other columns, up to each series' end.

    Lag pairs with the same offset share all but the last terms of their sum, so each offset needs one pass over time.
    """
    steps = np.arange(len(x))[:, None, None]
    lags = np.arange(n_lags)
    lag_matrix = lagged(x[:, 0], n_lags)
    others = x[:, 1:] * (steps < ends)
    shared = np.einsum(
        "tis,tjs->ijs",
        lag_matrix,
        np.concatenate([x[:, :1] * (steps < ends - n_lags), others], axis=1),
    )
    tail = np.take_along_axis(lag_matrix, ends - n_lags + lags[:, None, None], axis=0)
    sums = np.cumsum(np.concatenate([shared[None, :, 0], tail * tail[:, :1]]), axis=0)
    products = np.empty((n_lags + others.shape[1],) * 2 + (len(ends),))
    products[:n_lags, :n_lags] = sums[
        n_lags - np.minimum(lags[:, None], lags), np.abs(lags[:, None] - lags)
    ]
    products[:n_lags, n_lags:] = shared[:, 1:]
    products[n_lags:, :n_lags] = shared[:, 1:].swapaxes(0, 1)
    products[n_lags:, n_lags:] = _gram(others)
    return products


def _ar_corner_matrix(ar: LagPolynomial) -> np.ndarray:
    return lagged(ar.coefficients[:0:-1], ar.order)[::-1]


def _precision_matrix(ar: LagPolynomial) -> tuple[np.ndarray, Callable]:
    """Return the inverse covariance of the first ``ar.order`` values of the pure AR process, and its backward pass."""
    p = ar.order
    leading = np.ascontiguousarray(lagged(ar.coefficients[:p], p))
    corner = np.ascontiguousarray(_ar_corner_matrix(ar))

    def backward(weights: np.ndarray) -> np.ndarray:
        """Return the gradient of ``trace(weights @ precision) / 2`` with respect to the coefficients."""
        grad_leading, grad_corner = (
            np.einsum("tis,ijs->tjs", matrix, weights) for matrix in (leading, corner)
        )
        leading_term, corner_term = np.zeros((2, *ar.coefficients.shape))
        for k in range(p):
            leading_term[: p - k] += grad_leading[k:, k]
            corner_term[k + 1 :] += grad_corner[k, : p - k]
        return leading_term - corner_term

    return _gram(leading) - _gram(corner), backward


def _cross_products(
    ar: LagPolynomial, x: np.ndarray, n_lags: int, ends: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return ``X'PX`` and its backward pass, where P is the inverse covariance of the pure AR process.

    X holds the first column of ``x`` at lags 0..``n_lags - 1``, followed by the other columns. P is the Gram
    matrix of the AR filter minus a correction in the first rows (the Gohberg-Semencul formula).
    """

    def expand_lags(columns: np.ndarray) -> np.ndarray:
        return np.concatenate([lagged(columns[:, 0], n_lags), columns[:, 1:]], axis=1)

    def expand_lags_backward(columns: np.ndarray) -> np.ndarray:
        result = np.concatenate(
            [np.zeros((len(columns), 1, x.shape[2])), columns[:, n_lags:]], axis=1
        )
        for lag in range(min(n_lags, len(columns))):
            result[: len(columns) - lag, 0] += columns[lag:, lag]
        return result

    filtered = ar.multiply(x)

    @cache
    def expand_filtered() -> np.ndarray:
        columns = expand_lags(filtered)
        columns[ends.min() :] *= np.arange(ends.min(), len(x))[:, None, None] < ends
        return columns

    initial_rows = expand_lags(x[: ar.order])
    corner = _ar_corner_matrix(ar)
    correction = np.einsum("tks,kcs->tcs", corner, initial_rows)
    products = (
        _gram(expand_filtered())
        if n_lags <= _SMALL_LAG_COUNT
        else _lagged_gram(filtered, n_lags, ends)
    ) - _gram(correction)

    def backward(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of ``trace(weights @ products) / 2`` with respect to the coefficients and ``x``."""
        grad_filtered = expand_lags_backward(
            np.einsum("tis,ijs->tjs", expand_filtered(), weights)
        )
        grad_correction = np.einsum("tis,ijs->tjs", correction, weights)
        grad_ar = correlate(grad_filtered, x, ar.order + 1)
        grad_x = ar.multiply(grad_filtered[::-1])[::-1]
        grad_ar[1:] -= np.einsum(
            "ktcs,tcs->ks", lagged(initial_rows, ar.order), grad_correction
        )
        grad_x[: ar.order] -= expand_lags_backward(
            np.einsum("tks,tcs->kcs", corner, grad_correction)
        )
        return grad_ar, grad_x

    return products, backward


def _sweep(matrix: np.ndarray, pivots: range) -> np.ndarray:
    """Apply the sweep operator in place and return the swept block's log-determinant. The block becomes its negated inverse."""
    log_determinant = np.zeros(matrix.shape[2])
    for k in pivots:
        pivot = matrix[k, k].copy()
        row = matrix[k] / matrix[k, k]
        matrix -= matrix[:, k, None] * row
        matrix[k] = row
        matrix[:, k] = row
        matrix[k, k] = -1 / pivot
        log_determinant += np.log(pivot)
    return log_determinant


def exact_likelihood(
    ar: LagPolynomial,
    ma: LagPolynomial,
    w: np.ndarray,
    lengths: np.ndarray,
    with_mean: np.ndarray,
) -> Likelihood:
    """Compute the exact likelihood, following Ljung and Box (1979). The result is NaN for non-stationary models.

    Dividing ``w`` by the MA polynomial leaves a pure AR process, apart from the unknown presample values.
    These enter linearly and are integrated out by a small regression, which also estimates the mean.
    """
    p = ar.order
    q = ma.order
    any_mean = with_mean.any()
    # The columns start q steps early: a unit impulse for the presample values, an intercept if needed, and the data.
    inputs = np.zeros((max(q + len(w), p), 2 + any_mean, len(lengths)))
    inputs[0, 0] = 1.0
    inputs[q:, 1:-1] = with_mean
    inputs[q : q + len(w), -1] = w
    x = np.where(
        np.arange(len(inputs))[:, None, None] < lengths + q, ma.divide(inputs), 0.0
    )
    products, products_backward = _cross_products(ar, x, q, lengths + q)
    precision, precision_backward = _precision_matrix(ar)

    # Sweeping out the presample values and then the mean gives both log-determinants and the least-squares fit.
    presample_logdet = _sweep(products, range(q))
    ar_logdet = -_sweep(precision, range(p))
    presample_covariance = -products[:q, :q]
    mean, mean_variance_ratio = np.zeros(len(lengths)), 1.0
    if any_mean:
        products[q, q] += ~with_mean
        _sweep(products, range(q, q + 1))
        mean, mean_variance_ratio = products[-1, q], -products[q, q]
    sum_squares = products[-1, -1]
    residual_weights = np.concatenate([-products[-1, :-1], np.ones((1, len(lengths)))])
    variance = sum_squares / lengths

    def compute_shocks() -> np.ndarray:
        extended_series = np.concatenate([residual_weights[:q], w - mean])[:, None]
        return ar.multiply(ma.divide(extended_series))[q:, 0]

    def compute_gradient() -> tuple[np.ndarray, np.ndarray]:
        weights = residual_weights[:, None] * residual_weights / sum_squares
        weights[:q, :q] += presample_covariance / lengths
        grad_ar, grad_x = products_backward(weights)
        barrier = 2 * _BARRIER * precision[:, :1] * precision[:1]
        grad_ar += precision_backward((precision - barrier) / lengths)
        return grad_ar, -correlate(ma.divide_backward(grad_x), x, q + 1)

    cost = (np.log(variance) + (presample_logdet + ar_logdet) / lengths) / 2
    penalty = (
        _instability_penalty(x[:, 0])
        - _BARRIER * precision[:1, :1].sum(axis=(0, 1)) / lengths
    )
    return Likelihood(
        cost,
        penalty,
        variance,
        mean,
        mean_variance_ratio * variance,
        compute_shocks,
        compute_gradient,
    )


def innovations(
    ar: LagPolynomial, ma: LagPolynomial, w: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step-ahead errors of the best linear predictor of a zero-mean ``w``, and their variances
    relative to the shock variance.

    Uses the Chandrasekhar form of the Kalman filter, which needs only the first few autocovariances.
    """
    size = max(ar.order, ma.order + 1) + 1
    ar_padded, ma_padded = (
        np.pad(poly.coefficients, ((0, size - poly.order - 1), (0, 0)))
        for poly in (ar, ma)
    )
    equations = np.zeros((w.shape[1], size, size))
    lags = np.arange(size)
    for power in lags:
        equations[:, lags, np.abs(lags - power)] += ar_padded[power, :, None]
    moments = correlate(ma_padded[:, None], ar.divide(ma_padded[:, None]), size)
    autocovariances = np.ascontiguousarray(
        np.linalg.solve(equations, moments.T[:, :, None])[:, :, 0].T
    )

    def apply_transition(state: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [state[1:], -np.sum(ar_padded[:0:-1] * state, axis=0, keepdims=True)]
        )

    variance = autocovariances[0]
    gain = autocovariances[1:]
    update_factor = autocovariances[1:]
    predicted_state = np.zeros_like(gain)
    errors, variances = np.empty((2, *w.shape))
    update_weight = -1 / variance
    for t in range(len(w)):
        errors[t], variances[t] = w[t] - predicted_state[0], variance
        predicted_state = apply_transition(predicted_state) + gain * (
            errors[t] / variance
        )
        leading_entry = update_factor[0]
        propagated_factor = apply_transition(update_factor)
        previous_variance = variance
        update_factor = propagated_factor - gain * (leading_entry / variance)
        gain = gain + propagated_factor * (update_weight * leading_entry)
        variance = variance + update_weight * leading_entry**2
        update_weight = update_weight * previous_variance / variance
    return errors, variances
