"""Polynomials in the backshift operator B, applied to a tile of series.

Coefficients are indexed ``[power, series]`` and data ``[time, column, series]``. Values before the first
time step are treated as zero.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import as_strided

_STEPS_PER_BLOCK = 16


def lagged(x: np.ndarray, n_lags: int) -> np.ndarray:
    """Return a view with ``view[t, k] = x[t - k]`` for ``k < n_lags``."""
    padded = np.empty((n_lags + len(x), *x.shape[1:]))
    padded[:n_lags], padded[n_lags:] = 0.0, x
    stride, *inner_strides = padded.strides
    return as_strided(
        padded[n_lags:],
        (len(x), n_lags, *x.shape[1:]),
        (stride, -stride, *inner_strides),
        writeable=False,
    )


def correlate(x: np.ndarray, y: np.ndarray, n_lags: int) -> np.ndarray:
    """Sum ``x[t] * y[t - k]`` over time and columns for each ``k < n_lags``."""
    return np.einsum("tcs,tkcs->ks", x, lagged(y, n_lags))


def _split_into_blocks(x: np.ndarray, block_size: int) -> np.ndarray:
    """Split the time axis into consecutive blocks of ``block_size`` steps, indexed by a new leading axis."""
    padded = np.empty((-(-len(x) // block_size) * block_size, *x.shape[1:]))
    padded[: len(x)], padded[len(x) :] = x, 0.0
    return padded.reshape(len(padded) // block_size, block_size, *x.shape[1:])


def _multiply(factor: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.einsum("tkcs,ks->tcs", lagged(x, len(factor)), factor)


def _apply_recurrence(factor: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Apply the inverse filter in place. ``buffer`` starts with the initial conditions, which are not returned."""
    order = len(factor) - 1
    weights = factor[:0:-1].copy()
    for t in range(len(buffer) - order):
        buffer[t + order] -= np.einsum("kcs,ks->cs", buffer[t : t + order], weights)
    return buffer[order:]


def _divide(factor: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Apply the inverse of :func:`_multiply`.

    To keep the Python loops short, the recurrence runs on all time blocks at once, along with its response
    to each initial condition. The state is then propagated from block to block.
    """
    order = len(factor) - 1
    n_steps, n_columns, n_series = x.shape
    block_size = max(_STEPS_PER_BLOCK, order)
    if n_steps <= block_size:
        return _apply_recurrence(
            factor, np.concatenate([np.zeros((order, n_columns, n_series)), x])
        )
    n_full_blocks, remainder = divmod(n_steps, block_size)
    buffer = np.zeros(
        (
            order + block_size,
            order + (n_full_blocks + (remainder > 0)) * n_columns,
            n_series,
        )
    )
    buffer[:order, :order] = np.eye(order)[:, :, None]
    blocks = (
        buffer[order:, order:]
        .reshape(block_size, -1, n_columns, n_series)
        .swapaxes(0, 1)
    )
    blocks[:n_full_blocks] = x[: n_steps - remainder].reshape(
        n_full_blocks, block_size, n_columns, n_series
    )
    blocks[-1, :remainder] = x[n_steps - remainder :]
    responses = _apply_recurrence(factor, buffer)[:, :order]
    result = blocks.reshape(-1, n_columns, n_series)
    for t in range(block_size, n_steps, block_size):
        result[t : t + block_size] += np.einsum(
            "tks,kcs->tcs", responses, result[t - order : t]
        )
    return result[:n_steps]


def _divide_backward(factor: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Divide in reverse time order, with block boundaries that do not depend on the tile's padding."""
    block_size = max(_STEPS_PER_BLOCK, len(factor) - 1)
    padded = (
        x
        if len(x) <= block_size
        else _split_into_blocks(x, block_size).reshape(-1, *x.shape[1:])
    )
    return _divide(factor, padded[::-1])[::-1][: len(x)]


class LagPolynomial:
    """The product ``(1 + plain(B)) * (1 + seasonal(B ** season))``. Input coefficients start at the first power."""

    def __init__(self, plain: np.ndarray, seasonal: np.ndarray, season: int):
        ones = np.ones((1, plain.shape[1]))
        self.plain, self.seasonal = (
            np.ascontiguousarray(np.concatenate([ones, f])) for f in (plain, seasonal)
        )
        self.season = season
        self.order = len(plain) + season * len(seasonal)
        self.coefficients = np.zeros((self.order + 1, plain.shape[1]))
        for k, weight in enumerate(self.seasonal):
            self.coefficients[k * season :][: len(self.plain)] += weight * self.plain

    def _by_factor(self, operation: Callable, x: np.ndarray) -> np.ndarray:
        if len(self.plain) > 1:
            x = operation(self.plain, x)
        if len(self.seasonal) > 1:
            cycles = _split_into_blocks(x, self.season)
            cycles = operation(
                self.seasonal, cycles.reshape(len(cycles), -1, x.shape[2])
            )
            x = cycles.reshape(-1, *x.shape[1:])[: len(x)]
        return x

    def multiply(self, x: np.ndarray) -> np.ndarray:
        return self._by_factor(_multiply, x)

    def divide(self, x: np.ndarray) -> np.ndarray:
        return self._by_factor(_divide, x)

    def divide_backward(self, x: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`divide` to backpropagate a gradient through it."""
        return self._by_factor(_divide_backward, x)

    def chain(self, grad_coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a gradient with respect to ``coefficients`` into gradients for the non-seasonal and seasonal factors."""
        grad_terms = grad_coefficients[
            np.arange(len(self.seasonal))[:, None] * self.season
            + np.arange(len(self.plain))
        ]
        return (
            np.einsum("kis,ks->is", grad_terms, self.seasonal)[1:],
            np.einsum("kis,is->ks", grad_terms, self.plain)[1:],
        )
