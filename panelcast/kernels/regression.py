"""Least-squares regression on lagged series, shared by the statistical tests and the autoregressive models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# A column is treated as collinear when its residual is below this fraction of the data's magnitude.
_COLLINEARITY_TOLERANCE = 1e-11


def lag_matrix(x: np.ndarray, lags: Sequence[int], skip: int) -> np.ndarray:
    """Build a matrix of ``x[t - lag]``, with one column per lag and one row for each ``t >= skip``.

    If ``x`` has one row per series, the result has one matrix per series.
    """
    return x[..., np.arange(skip, x.shape[-1])[:, None] - np.asarray(lags, dtype=int)]


def autoregression_matrix(y: np.ndarray, lags: Sequence[int], skip: int) -> np.ndarray:
    """Build a matrix with one row for each ``t >= skip``: a constant 1, the lagged values and the target ``y[t]``."""
    return np.pad(lag_matrix(y, [*lags, 0], skip), ((0, 0), (1, 0)), constant_values=1)


def triangular_factor(*blocks: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition of the stacked ``blocks``, zero-padded to a square matrix."""
    factor = np.linalg.qr(np.vstack(blocks), mode="r")
    return np.vstack(
        [factor, np.zeros((factor.shape[1] - len(factor), factor.shape[1]))]
    )


def incremental_qr_factors(initial_factor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return ``initial_factor`` followed by the updated R factor after adding each of ``rows`` by Givens rotations.

    Rows are split into chunks that are updated in lockstep, each starting from the factor of all preceding rows.
    """
    n_rows, n_cols = rows.shape
    chunk_size = math.isqrt(n_rows) + 1
    chunks = np.pad(rows, ((0, chunk_size - n_rows % chunk_size), (0, 0))).reshape(
        -1, chunk_size, n_cols
    )
    factors = np.stack(
        list(accumulate(chunks[:-1], triangular_factor, initial=initial_factor))
    )
    history = np.empty((len(chunks), chunk_size, n_cols, n_cols))
    for step in range(chunk_size):
        history[:, step], row = factors, chunks[:, step]
        for pivot in range(n_cols):
            pivot_row = factors[:, pivot, pivot:]
            angle = np.arctan2(row[:, :1], pivot_row[:, :1])
            cosine, sine = np.cos(angle), np.sin(angle)
            pivot_row[:], row = (
                cosine * pivot_row + sine * row,
                (cosine * row - sine * pivot_row)[:, 1:],
            )
    return history.reshape(-1, n_cols, n_cols)[: n_rows + 1]


@dataclass(frozen=True)
class Regression:
    """A linear regression with an intercept, or a batch of them, stored as the R factor of the centred columns.

    Lags of a smooth series are nearly collinear. Using a QR decomposition instead of the normal
    equations preserves twice as many significant digits.
    """

    triangle: np.ndarray
    means: np.ndarray
    rows: int | np.ndarray
    perfect: bool | np.ndarray

    @classmethod
    def fit(
        cls, regressors: np.ndarray, target: np.ndarray, size: float
    ) -> "Regression | None":
        """Fit a regression, or return None if it is underdetermined or the regressors are collinear.

        ``size`` is the largest value in the underlying data, and scales the collinearity tolerance.
        """
        n_rows, n_regressors = regressors.shape
        if n_rows <= n_regressors:
            return None
        columns = np.column_stack([regressors, target])
        means = columns.mean(axis=0)
        r_factor = np.linalg.qr(columns - means, mode="r")
        is_collinear = np.abs(
            r_factor.diagonal()
        ) <= _COLLINEARITY_TOLERANCE * size * np.sqrt(n_rows)
        return (
            None
            if is_collinear[:-1].any()
            else cls(r_factor, means, n_rows, bool(is_collinear[-1]))
        )

    @classmethod
    def fit_stack(
        cls, columns: np.ndarray, n_rows: np.ndarray, sizes: np.ndarray | float
    ) -> "Regression":
        """Fit one regression per series, using the first ``n_rows`` of its matrix and the last column as the target.

        All results are NaN for a series whose regression is underdetermined or has collinear regressors.
        """
        n_cols = columns.shape[2]
        columns = np.pad(
            columns, ((0, 0), (0, max(n_cols - columns.shape[1], 0)), (0, 0))
        )
        mask = (np.arange(columns.shape[1]) < n_rows[:, None])[:, :, None]
        means = np.sum(columns * mask, axis=1) / np.maximum(n_rows, 1)[:, None]
        r_factor = np.linalg.qr((columns - means[:, None]) * mask, mode="r")
        is_collinear = (
            np.abs(r_factor.diagonal(axis1=1, axis2=2))
            <= (_COLLINEARITY_TOLERANCE * sizes * np.sqrt(n_rows))[:, None]
        )
        r_factor[(n_rows < n_cols) | is_collinear[:, :-1].any(axis=1)] = np.nan
        return cls(r_factor, means, n_rows, is_collinear[:, -1])

    @classmethod
    def from_factors(
        cls, factors: np.ndarray, n_rows: np.ndarray | int, sizes: np.ndarray | float
    ) -> "Regression":
        """Build a regression from the R factor, or a batch of R factors, of ``[1, regressors, target]``.

        ``sizes`` is the largest underlying value of each column except the first. Results are NaN under the same
        conditions as in :meth:`fit_stack`.
        """
        r_factor = factors[..., 1:, 1:]
        tolerance = (
            _COLLINEARITY_TOLERANCE * sizes * np.sqrt(np.maximum(n_rows, 0))[..., None]
        )
        is_collinear = np.abs(r_factor.diagonal(axis1=-2, axis2=-1)) <= tolerance
        is_singular = (n_rows < r_factor.shape[-1]) | is_collinear[..., :-1].any(
            axis=-1
        )
        means = factors[..., 0, 1:] / factors[..., 0, :1]
        return cls(
            np.where(is_singular[..., None, None], np.nan, r_factor),
            means,
            n_rows,
            is_collinear[..., -1],
        )

    @property
    def ssr(self) -> float | np.ndarray:
        """The sum of squared residuals."""
        return self.triangle[..., -1, -1] ** 2

    def nested_ssr(self) -> np.ndarray:
        """Return the sums of squared residuals of the nested models using the first 0, 1, 2, ... regressors."""
        return np.cumsum(self.triangle[..., ::-1, -1] ** 2, axis=-1)[..., ::-1]

    def coefficients(self) -> np.ndarray:
        """Return the intercept followed by one slope per regressor."""
        slopes = np.linalg.solve(
            self.triangle[..., :-1, :-1], self.triangle[..., :-1, -1:]
        )[..., 0]
        intercept = self.means[..., -1] - np.vecdot(self.means[..., :-1], slopes)
        return np.concatenate([intercept[..., None], slopes], axis=-1)

    def std_errors(self, variance: np.ndarray) -> np.ndarray:
        """Return the standard errors of the coefficients, given the error variance."""
        r_inverse = np.linalg.inv(self.triangle[..., :-1, :-1])
        intercept_factor = 1 / self.rows + np.sum(
            (self.means[..., None, :-1] @ r_inverse) ** 2, axis=(-2, -1)
        )
        variance_factors = np.concatenate(
            [intercept_factor[..., None], np.sum(r_inverse**2, axis=-1)], axis=-1
        )
        return np.sqrt(variance[..., None] * variance_factors)

    def last_t_ratio(self) -> float:
        """Return the t-statistic of the last regressor's coefficient."""
        dof = self.rows - self.triangle.shape[-1]
        return (
            self.triangle[..., -2, -1]
            * np.sign(self.triangle[..., -2, -2])
            * np.sqrt(dof / self.ssr)
        )
