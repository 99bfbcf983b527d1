"""Likelihood evaluation and local optimization from given starting points for batches of seasonal ARMA models.

Orders and coefficients are always arranged as AR, MA, seasonal AR, seasonal MA.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelcast.kernels import arma, ragged
from panelcast.kernels.lags import LagPolynomial, lagged
from panelcast.kernels.minimize import find_best_neighbour, dot, minimize
from panelcast.kernels.ragged import Ragged

FACTORS = ("ar", "ma", "sar", "sma")
METHODS = ("exact", "conditional", "unconstrained")

_MA_FACTORS = ("ma", "sma")
_MAX_ITERATIONS_PER_RUN = 100
# The optimizer restarts if probing or root reflection after a run changes a coefficient by more than this.
_CONVERGENCE_TOLERANCE = 1e-4
_FINITE_DIFF_STEP = 1e-7
_UNIT_ROOT_BOUND = 1 - 1e-6
# At a local minimum, a Newton step predicts a smaller decrease than this, and no Hessian eigenvalue is below -sqrt(this).
_ZERO_TOLERANCE = 1e-6


def _ar_lags(orders: np.ndarray, season: int) -> np.ndarray:
    return orders @ [1, 0, season, 0]


def _ma_lags(orders: np.ndarray, season: int) -> np.ndarray:
    return orders @ [0, 1, 0, season]


@dataclass(frozen=True)
class OptimizerConfig:
    """Settings for local optimization from a single starting point.

    ``exact`` maximises the exact Gaussian likelihood. ``conditional`` maximises the much cheaper likelihood that
    assumes the first ``burn_in`` shocks are zero (by default, the number of AR lags). Both produce
    stationary, invertible models. Both take the mean and ``loglik`` from the exact likelihood of all observations,
    so models of any order are comparable.

    ``unconstrained`` is the conditional fit without the stationarity and invertibility constraints. Its error can keep
    decreasing while the MA part diverges. It then returns the last point it could evaluate, with ``converged`` false.

    Near unit roots the likelihood has many narrow local maxima. ``probes`` are the offsets applied to each coefficient
    to look for a better one. If one is found or a run has not converged, the optimizer restarts, up to ``descents``
    runs in total.
    """

    method: str = "exact"
    burn_in: int | None = None
    probes: tuple[float, ...] = ()
    tolerance: float = 1e-9
    descents: int = 5
    std_errors: bool = False

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(f"method must be one of {METHODS}, not {self.method!r}")

    def skipped_shocks(self, orders: np.ndarray, season: int) -> np.ndarray:
        burn_in = (
            _ar_lags(orders, season)
            if self.burn_in is None
            else np.full(len(orders), self.burn_in)
        )
        return burn_in * (self.method != "exact")


def _pacf_to_ar(pacf: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations along the last axis to stationary AR coefficients."""
    coefficients = pacf.copy()
    for k in range(1, coefficients.shape[-1]):
        coefficients[..., :k] -= pacf[..., k, None] * coefficients[..., k - 1 :: -1]
    return coefficients


def _enforce_invertibility(ma: np.ndarray) -> np.ndarray:
    """Reflect non-invertible MA roots across the unit circle, which leaves the exact likelihood unchanged."""
    companion = np.tile(np.eye(ma.shape[1], k=-1), (len(ma), 1, 1))
    companion[:, :1] = -ma[:, None]
    roots = np.linalg.eigvals(companion).astype(complex)
    roots /= np.maximum(np.abs(roots), 1) ** 2
    roots /= np.maximum(np.abs(roots) / _UNIT_ROOT_BOUND, 1)
    polynomial = np.zeros((len(ma), ma.shape[1] + 1), dtype=complex)
    polynomial[:, 0] = 1
    for root in roots.T:
        polynomial[:, 1:] -= root[:, None] * polynomial[:, :-1]
    return polynomial[:, 1:].real


def build_lag_polynomials(
    factors: list[np.ndarray], season: int
) -> tuple[LagPolynomial, LagPolynomial]:
    """Build the AR and MA polynomials from the coefficients of the four factors."""
    ar, ma, sar, sma = factors
    return LagPolynomial(-ar, -sar, season), LagPolynomial(ma, sma, season)


class _ModelBatch:
    """Likelihood evaluation for models on standardised series, with coefficients zero-padded to a common ``shape``.

    Methods take one row of coefficients, or one point in optimizer space, for each model listed in ``rows``.
    """

    def __init__(
        self,
        w: Ragged,
        orders: np.ndarray,
        with_mean: np.ndarray,
        shape: np.ndarray,
        season: int,
        how: OptimizerConfig,
    ):
        self.w = w
        self.orders = orders
        self.shape = shape
        self.with_mean = with_mean
        self.season = season
        self.how = how
        self.burn_in = how.skipped_shocks(orders, season)
        # For each coefficient column: its factor, its index within that factor, and which models estimate it.
        self.factor = np.repeat(FACTORS, shape)
        self.place = np.concatenate([np.arange(size) for size in shape])
        self.free = self.place < np.repeat(orders, shape, axis=1)

    def coefficients(self, points: np.ndarray) -> np.ndarray:
        """Convert points to coefficients. ``conditional`` optimizes angles whose sines are partial autocorrelations."""
        return (
            self._from_partials(np.sin(points))
            if self.how.method == "conditional"
            else points
        )

    def _from_partials(self, pacf: np.ndarray) -> np.ndarray:
        coefficients = np.empty_like(pacf)
        for name in FACTORS:
            factor_mask = self.factor == name
            sign = -1 if name in _MA_FACTORS else 1
            coefficients[..., factor_mask] = sign * _pacf_to_ar(
                sign * _UNIT_ROOT_BOUND * pacf[..., factor_mask]
            )
        return coefficients

    def likelihoods(
        self, coefficients: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the indices into ``rows``, the AR and MA polynomials, and the likelihood for each tile."""
        for tile, w, lengths in self.w.take(rows).tiles():
            ar, ma = build_lag_polynomials(
                [coefficients[tile].T[self.factor == name] for name in FACTORS],
                self.season,
            )
            if self.how.method == "exact":
                yield tile, ar, ma, arma.exact_likelihood(
                    ar, ma, w, lengths, self.with_mean[rows[tile]]
                )
            else:
                yield tile, ar, ma, arma.conditional_likelihood(
                    ar, ma, w, lengths, self.burn_in[rows[tile]]
                )

    def cost(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        cost = np.empty(len(rows))
        for tile, _, _, likelihood in self.likelihoods(self.coefficients(points), rows):
            cost[tile] = likelihood.cost + likelihood.penalty
        return cost

    def gradient_by_coefficient(
        self, coefficients: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cost = np.empty(len(rows))
        gradient = np.empty(coefficients.shape)
        for tile, ar, ma, likelihood in self.likelihoods(coefficients, rows):
            grad_ar_poly, grad_ma_poly = likelihood.gradient()
            grad_ar, grad_sar = ar.chain(grad_ar_poly)
            grad_ma, grad_sma = ma.chain(grad_ma_poly)
            cost[tile] = likelihood.cost + likelihood.penalty
            gradient[tile] = np.concatenate([-grad_ar, grad_ma, -grad_sar, grad_sma]).T
        return cost, gradient

    def gradient_by_point(
        self, points: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        coefficients = self.coefficients(points)
        cost, gradient = self.gradient_by_coefficient(coefficients, rows)
        if self.how.method == "conditional":
            # Coefficients are linear in each partial autocorrelation, so a unit step gives the exact derivative.
            perturbed = self._from_partials(
                np.sin(points)[:, None] + np.eye(points.shape[1])
            )
            gradient = dot(
                perturbed - coefficients[:, None], gradient[:, None]
            ) * np.cos(points)
        return cost, gradient


def _optimize_once(
    models: _ModelBatch, initial_points: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the optimizer once on the models in ``rows`` and return the updated points and convergence flags."""
    config, free_mask = models.how, models.free[rows]

    def objective(
        points: np.ndarray, subset: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cost, gradient = models.gradient_by_point(points, rows[subset])
        return cost, gradient * free_mask[subset]

    solution, converged = minimize(
        objective, initial_points, config.tolerance, _MAX_ITERATIONS_PER_RUN
    )
    best = solution.copy()
    if config.probes:
        offsets = np.vstack(
            [
                sign * distance * np.eye(free_mask.shape[1])
                for distance in config.probes
                for sign in (1, -1)
            ]
        )
        best = find_best_neighbour(
            lambda points, subset: models.cost(points, rows[subset]),
            best,
            offsets,
            free_mask,
        )
    if config.method == "exact":
        for name in _MA_FACTORS:
            factor_mask = models.factor == name
            best[:, factor_mask] = _enforce_invertibility(best[:, factor_mask])
    return best * free_mask, converged & (
        np.abs(best - solution).max(axis=1) < _CONVERGENCE_TOLERANCE
    )


def _optimize(models: _ModelBatch, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Optimize each model from its starting point, with restarts. Return the final points and convergence flags."""
    points = points.copy()
    converged = ~models.free.any(axis=1)
    for _ in range(models.how.descents):
        rows = np.flatnonzero(~converged)
        if len(rows):
            points[rows], converged[rows] = _optimize_once(models, points[rows], rows)
    if models.how.method == "unconstrained" and models.free.size:
        converged = _is_local_minimum(models, points, np.arange(len(points)))
    return points, converged


def _curvature(
    models: _ModelBatch, coefficients: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the cost, the gradient in the Hessian's eigenbasis, and the Hessian's eigenvalues and eigenvectors."""
    identity = np.eye(coefficients.shape[1])
    free_mask = models.free[rows]
    cost, gradient = models.gradient_by_coefficient(coefficients, rows)
    hessian = np.zeros((len(rows), *identity.shape))
    for k, step in enumerate(_FINITE_DIFF_STEP * identity):
        hessian[:, k] = (
            models.gradient_by_coefficient(coefficients + step, rows)[1] - gradient
        ) / _FINITE_DIFF_STEP
    hessian = np.where(
        free_mask[:, None] & free_mask[:, :, None],
        np.nan_to_num(hessian, posinf=0, neginf=0),
        identity,
    )
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    return (
        cost,
        np.einsum("si,sij->sj", np.where(free_mask, gradient, 0.0), eigenvectors),
        eigenvalues,
        eigenvectors,
    )


def _is_local_minimum(
    models: _ModelBatch, points: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Check the gradient and Hessian for a local minimum, since the optimizer can also stop at a feasibility boundary."""
    cost, slopes, eigenvalues, _ = _curvature(models, points, rows)
    predicted_decrease = np.sum(
        slopes**2 / np.maximum(eigenvalues, _ZERO_TOLERANCE**0.5), axis=1
    )
    return (cost == -np.inf) | (predicted_decrease < _ZERO_TOLERANCE) & (
        eigenvalues > -(_ZERO_TOLERANCE**0.5)
    ).all(axis=1)


def _mean_and_variance(models: _ModelBatch, coefficients: np.ndarray) -> np.ndarray:
    estimates = np.zeros((len(coefficients), 2))
    for tile, _, _, likelihood in models.likelihoods(
        coefficients, np.arange(len(coefficients))
    ):
        estimates[tile] = np.column_stack([likelihood.mean, likelihood.variance])
    return estimates


def _sampling_variances(models: _ModelBatch, coefficients: np.ndarray) -> np.ndarray:
    """Return the coefficients' sampling variances, followed by the variance they propagate to the mean and shock variance.

    The values come from the Hessian of the cost and are NaN where it is not positive definite.
    """
    _, _, eigenvalues, eigenvectors = _curvature(
        models, coefficients, np.arange(len(coefficients))
    )
    at_optimum = _mean_and_variance(models, coefficients)
    jacobian = np.zeros((len(coefficients), 2, coefficients.shape[1]))
    for k, step in enumerate(_FINITE_DIFF_STEP * np.eye(coefficients.shape[1])):
        delta = (
            _mean_and_variance(models, coefficients + step * models.free) - at_optimum
        )
        jacobian[:, :, k] = delta / _FINITE_DIFF_STEP
    loadings = np.concatenate([eigenvectors, jacobian @ eigenvectors], axis=1)
    variances = np.sum(
        loadings**2 / np.where(eigenvalues > 0, eigenvalues, np.nan)[:, None], axis=2
    )
    return variances / (models.w.lengths - models.burn_in)[:, None]


def _exact_cost_and_mean(
    models: _ModelBatch, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact cost and mean for each order without padding, which would be slower and change the rounding."""
    cost, mean = np.zeros((2, len(coefficients)))
    for rows, w, lengths in models.w.tiles_by(
        models.free @ 2.0 ** np.arange(coefficients.shape[1])
    ):
        factors = [
            coefficients[rows].T[models.free[rows[0]] & (models.factor == name)]
            for name in FACTORS
        ]
        likelihood = arma.exact_likelihood(
            *build_lag_polynomials(factors, models.season),
            w.T,
            lengths,
            models.with_mean[rows],
        )
        cost[rows], mean[rows] = likelihood.cost, np.nan_to_num(likelihood.mean)
    return cost, mean


def _standardise(
    w: Ragged, with_mean: np.ndarray
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the standardised series with their centres and scales. A series is centred only if its model has a mean."""
    result = w.blank()
    centre = np.zeros(len(w))
    scale = np.zeros(len(w))
    for rows, values, lengths in w.tiles():
        centre[rows] = with_mean[rows] * values.sum(axis=0) / lengths
        values = np.where(
            np.arange(len(values))[:, None] < lengths, values - centre[rows], 0.0
        )
        scale[rows] = np.sqrt(np.sum(values**2, axis=0) / lengths)
        result.put(rows, np.nan_to_num(values / scale[rows]))
    return result, centre, scale


def _fit_batch(
    models: _ModelBatch, starts: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> pa.StructArray:
    w = models.w
    orders = models.orders
    shape = models.shape
    season = models.season
    config = models.how
    points, converged = _optimize(models, starts)
    coefficients = models.coefficients(points)

    cost, variance, mean, mean_variance = np.zeros((4, len(w)))
    if config.method == "conditional":
        cost, mean = _exact_cost_and_mean(models, coefficients)
    lag_weights = np.zeros((len(w), _ar_lags(shape, season)))
    shock_weights, last_shocks = np.zeros((2, len(w), _ma_lags(shape, season)))
    for tile, ar, ma, likelihood in models.likelihoods(coefficients, np.arange(len(w))):
        if config.method == "conditional":
            likelihood = arma.conditional_likelihood(
                ar,
                ma,
                w.padded(tile) - mean[tile],
                w.lengths[tile],
                models.burn_in[tile],
            )
        else:
            cost[tile], mean[tile] = likelihood.cost, likelihood.mean
        variance[tile] = np.maximum(likelihood.variance, 0)
        mean_variance[tile] = likelihood.mean_variance
        lag_weights[tile] = -ar.coefficients[1:].T
        shock_weights[tile] = ma.coefficients[1:].T
        last_shocks[tile] = lagged(likelihood.shocks(), ma.order)[
            w.lengths[tile] - 1, :, np.arange(len(tile))
        ]

    nobs = w.lengths - models.burn_in * (config.method == "unconstrained")
    param_variances = np.full((len(w), coefficients.shape[1] + 2), np.nan)
    if config.std_errors:
        param_variances = _sampling_variances(models, coefficients)
        param_variances[:, -2] = (param_variances[:, -2] + mean_variance) * scale**2
        param_variances[:, -1] = (
            param_variances[:, -1] + 2 * variance**2 / (w.lengths - models.burn_in)
        ) * scale**4
    estimated_mask = np.column_stack(
        [models.free, models.with_mean, np.ones(len(w), bool)]
    )
    lag_mask = np.arange(lag_weights.shape[1]) < _ar_lags(orders, season)[:, None]
    shock_mask = np.arange(shock_weights.shape[1]) < _ma_lags(orders, season)[:, None]
    return ragged.to_struct_array(
        **{
            name: ragged.to_list_array(
                coefficients, models.free & (models.factor == name)
            )
            for name in FACTORS
        },
        mu=ragged.to_double_array(centre + scale * mean),
        std_errors=ragged.to_list_array(np.sqrt(param_variances), estimated_mask),
        sigma2=ragged.to_double_array(variance * scale**2),
        loglik=ragged.to_double_array(
            -nobs * (cost + np.log(scale) + np.log(2 * np.pi * np.e) / 2)
        ),
        nobs=pa.array(nobs),
        converged=pa.array(converged),
        lag_weights=ragged.to_list_array(lag_weights, lag_mask),
        shock_weights=ragged.to_list_array(shock_weights, shock_mask),
        last_shocks=ragged.to_list_array(scale[:, None] * last_shocks, shock_mask),
    )


def _compute_batch_cost(
    models: _ModelBatch, starts: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> pa.StructArray:
    costs = models.cost(starts, np.arange(len(starts)))
    return ragged.to_struct_array(
        _cost=pa.array(np.where(np.isnan(costs), np.inf, costs))
    )


def cost(
    w: Ragged,
    orders: Ragged,
    with_mean: np.ndarray,
    starts: Ragged,
    season: int,
    how: OptimizerConfig,
) -> pa.Array:
    """Evaluate the objective at each starting point. Costs are only comparable for the same series and order."""
    return _apply_by_shape(
        _compute_batch_cost, w, orders, with_mean, starts, season, how
    )


def fit(
    w: Ragged,
    orders: Ragged,
    with_mean: np.ndarray,
    starts: Ragged,
    season: int,
    how: OptimizerConfig,
) -> pa.Array:
    """Fit a model from each starting point."""
    return _apply_by_shape(_fit_batch, w, orders, with_mean, starts, season, how)


def _apply_by_shape(
    batch_fn: Callable,
    w: Ragged,
    orders: Ragged,
    with_mean: np.ndarray,
    starts: Ragged,
    season: int,
    how: OptimizerConfig,
) -> pa.Array:
    """Apply ``batch_fn`` to models grouped by padded shape and return one struct per series.

    The struct is NULL unless the series has more usable observations than the model has coefficients.

    A model's result is bitwise identical regardless of batching. Padding the orders changes the rounding of the
    exact likelihood, so for that method the padded shape depends only on the model's own order.
    """
    ragged.enable_memory_reuse()
    orders = orders.flat.reshape(len(w), -1)
    has_enough_data = w.lengths - how.skipped_shocks(orders, season) > orders.sum(
        axis=1
    )
    has_enough_data &= w.lengths > _ar_lags(orders, season)
    padding = (
        (orders > 2) * (orders % 2)
        if how.method == "exact"
        else orders.max(axis=0) - orders
    )
    shapes = orders + padding
    results, row_indices = [], []
    for shape in np.unique(shapes[has_enough_data], axis=0):
        rows = np.flatnonzero(has_enough_data & (shapes == shape).all(axis=1))
        standardised, centre, scale = _standardise(w.take(rows), with_mean[rows])
        models = _ModelBatch(
            standardised, orders[rows], with_mean[rows], shape, season, how
        )
        points = np.zeros(models.free.shape)
        points[models.free] = starts.flat[
            (starts.starts[rows, None] + models.free.cumsum(axis=1) - 1)[models.free]
        ]
        results.append(batch_fn(models, points, centre, scale))
        row_indices.append(rows)
    if not results:
        return pa.nulls(len(w))
    sort_indices = np.argsort(
        np.concatenate([*row_indices, np.flatnonzero(~has_enough_data)])
    )
    return pa.concat_arrays(results).take(pa.array(sort_indices, mask=~has_enough_data))
