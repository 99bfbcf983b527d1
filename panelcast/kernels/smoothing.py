"""Holt-Winters smoothing vectorised over a tile of series, with estimation of the weights and initial state.

Along its first axis, a state array holds the level, the trend and then one seasonal term per period of the season.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from panelcast.kernels.minimize import find_best_neighbour, minimize
from panelcast.kernels.ragged import Ragged

# The operators that apply a component to a level and remove it again.
_COMPONENT_OPERATORS = {"add": (np.add, np.subtract), "mul": (np.multiply, np.divide)}

# Grid of alpha, beta and gamma values from which the optimiser's starting point is chosen.
_INITIAL_WEIGHTS = ((0.1, 0.5, 0.9), (0.1,), (0.1, 0.5))
# Fitting continues while the relative decrease in error exceeds this tolerance.
_TOLERANCE = 1e-7
_MAX_ITERATIONS_PER_RUN = 60
_STEP_FRACTIONS = np.array([0.0, 0.1, 0.5, 1.0])
_FINITE_DIFF_STEP = 1e-6
_RIDGE = 1e-13
# Squared errors below this, on a series scaled to 1, are floating-point noise.
_PERFECT_FIT_TOLERANCE = 1e-20
# Weights that amplify the initial state by more than this only fit the history by overfitting that state. A fit
# that stops near the limit, because its error keeps decreasing beyond it, is reported as not converged.
_MAX_AMPLIFICATION = 100.0


@dataclass(frozen=True)
class Smoother:
    """An exponential smoothing model with an ``add`` or ``mul`` trend and optional ``add`` or ``mul`` seasonality.

    ``alpha``, ``beta`` and ``gamma`` are the smoothing weights for level, trend and seasonality. Those left as None
    are estimated from the data.
    """

    trend: str = "add"
    seasonal: str | None = None
    season: int = 12
    alpha: float | None = None
    beta: float | None = None
    gamma: float | None = None

    def __post_init__(self) -> None:
        if self.trend not in _COMPONENT_OPERATORS or self.seasonal not in (
            *_COMPONENT_OPERATORS,
            None,
        ):
            raise ValueError(
                "trend must be 'add' or 'mul', and seasonal one of these or None"
            )
        if any(weight is not None and not 0 <= weight <= 1 for weight in self.weights):
            raise ValueError("smoothing weights must lie between 0 and 1")

    @property
    def weights(self) -> tuple[float | None, ...]:
        return self.alpha, self.beta, self.gamma if self.seasonal else 0.0

    @property
    def phases(self) -> int:
        """The number of seasonal terms. A non-seasonal model has a single term, fixed at zero."""
        return self.season if self.seasonal else 1

    @property
    def is_additive(self) -> bool:
        return "mul" not in (self.trend, self.seasonal)

    def simple_start(self, y: np.ndarray) -> np.ndarray:
        """Return a heuristic initial state.

        The level and seasonal terms come from the first season, and the trend is the per-period change between the
        means of the first two seasons.
        """
        level, next_level = (
            y[start : start + self.phases].mean(axis=0) for start in (0, self.phases)
        )
        trend = (
            (next_level - level) / self.phases
            if self.trend == "add"
            else (next_level / level) ** (1 / self.phases)
        )
        return np.vstack(
            [
                level,
                trend,
                _COMPONENT_OPERATORS[self.seasonal or "add"][1](
                    y[: self.phases], level
                ),
            ]
        )

    def run(
        self,
        y: np.ndarray,
        weights: np.ndarray,
        state: np.ndarray,
        trace: list | None = None,
    ) -> np.ndarray:
        """Return one-step-ahead predictions, appending each period's updated level, trend and season to ``trace``."""
        apply_trend, compute_trend = _COMPONENT_OPERATORS[self.trend]
        apply_component, remove_component = _COMPONENT_OPERATORS[self.seasonal or "add"]
        alpha, beta, gamma = weights
        level, trend, *seasons = state
        fitted = np.empty((len(y), *level.shape))
        level_decay, trend_decay, season_decay = 1 - weights
        for t, phase in zip(range(len(y)), itertools.cycle(range(self.phases))):
            projected_level = apply_trend(level, trend)
            season = seasons[phase]
            prev_level = level
            apply_component(projected_level, season, out=fitted[t])
            level = (
                alpha * remove_component(y[t], season) + level_decay * projected_level
            )
            trend = beta * compute_trend(level, prev_level) + trend_decay * trend
            if self.seasonal:
                seasons[phase] = (
                    gamma * remove_component(y[t], projected_level)
                    + season_decay * season
                )
            if trace is not None:
                trace.append((level, trend, seasons[phase]))
        return fitted


def _sum_squared_errors(
    model: Smoother,
    y: np.ndarray,
    mask: np.ndarray,
    weights: np.ndarray,
    states: np.ndarray,
) -> np.ndarray:
    """Compute the sum of squared errors for several candidates per series, indexed by the second axis."""
    errors = np.where(mask[:, None], y[:, None] - model.run(y, weights, states), 0.0)
    return np.nan_to_num(np.sum(errors**2, axis=0), nan=np.inf, posinf=np.inf)


def _gauss_newton_step(
    model: Smoother,
    y: np.ndarray,
    mask: np.ndarray,
    weights: np.ndarray,
    state: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gauss-Newton update of the initial state, and the factor by which predictions amplify that state.

    The last seasonal term is held fixed, because the level can absorb a common shift of all seasonal terms.
    """
    perturbations = _FINITE_DIFF_STEP * np.eye(len(state), k=1)[:, :, None]
    fitted = np.where(
        mask[:, None], model.run(y, weights, state[:, None] + perturbations), y[:, None]
    )
    jacobian = (fitted[:, 1:] - fitted[:, :1]) / _FINITE_DIFF_STEP
    normal_matrix = np.einsum("tis,tjs->ijs", jacobian, jacobian)
    normal_matrix = np.where(
        np.isfinite(normal_matrix).all(axis=(0, 1)), normal_matrix, 0.0
    ).T
    normal_matrix += _RIDGE * np.eye(len(state) - 1) * (normal_matrix + 1)
    rhs = np.einsum("tis,ts->is", jacobian, y - fitted[:, 0]).T
    step = np.linalg.solve(normal_matrix, rhs[:, :, None])[:, :, 0].T
    amplification = np.abs(jacobian[:, -1 if model.seasonal else 0]).max(axis=0)
    return np.pad(np.nan_to_num(step), ((0, 1), (0, 0))), amplification


def _fit_initial_state(
    model: Smoother, y: np.ndarray, mask: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the initial state that minimises the squared error, and its amplification factor under ``weights``.

    One Gauss-Newton step is exact for an additive model. Others iterate with a line search until convergence.
    """
    state = model.simple_start(y)
    if model.is_additive:
        step, amplification = _gauss_newton_step(model, y, mask, weights, state)
        return state + step, amplification
    amplification = np.zeros(y.shape[1])
    active = np.arange(y.shape[1])
    while len(active):
        inputs = y[:, active], mask[:, active], weights[:, active]
        step, amplification[active] = _gauss_newton_step(
            model, *inputs, state[:, active]
        )
        sse = _sum_squared_errors(
            model,
            *inputs,
            state[:, None, active] + step[:, None] * _STEP_FRACTIONS[:, None]
        )
        state[:, active] += step * _STEP_FRACTIONS[sse.argmin(axis=0)]
        active = active[
            sse.min(axis=0) + _PERFECT_FIT_TOLERANCE < (1 - _TOLERANCE) * sse[0]
        ]
    return state, amplification


def _evaluate_weights(
    model: Smoother, series: Ragged, angles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the cost, gradient, optimal initial state and amplification factor for one set of weights per series.

    At the optimal state, refitting it after a small change in the weights does not reduce the cost, so the same
    state is reused for every finite difference.
    """
    costs = np.empty((4, len(series)))
    states = np.empty((len(series), 2 + model.phases))
    amplification = np.empty(len(series))
    perturbations = _FINITE_DIFF_STEP * np.eye(3, 4, k=1)[:, :, None]
    needs_rescaling = np.array(
        [True, model.trend == "add", *[model.seasonal != "mul"] * model.phases]
    )
    for rows, values, lengths in series.tiles():
        scale = np.maximum(np.abs(values).max(axis=0), np.finfo(float).tiny)
        y = values / scale
        mask = np.arange(len(y))[:, None] < lengths
        weights = (
            np.sin(np.ascontiguousarray(angles[rows].T)[:, None] + perturbations) ** 2
        )
        state, amplification[rows] = _fit_initial_state(model, y, mask, weights[:, 0])
        sse = _sum_squared_errors(
            model, y, mask, weights, np.repeat(state[:, None], len(costs), axis=1)
        )
        costs[:, rows] = np.where(
            amplification[rows] <= _MAX_AMPLIFICATION,
            np.log(sse + _PERFECT_FIT_TOLERANCE) / 2,
            np.inf,
        )
        states[rows] = state.T * np.where(needs_rescaling, scale[:, None], 1.0)
    return costs[0], (costs[1:] - costs[0]).T / _FINITE_DIFF_STEP, states, amplification


def fit_smoother(
    model: Smoother, series: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise the squared one-step-ahead errors, returning each series' weights, initial state and convergence flag.

    Only unspecified weights are optimised. Each is parameterised as ``sin(angle) ** 2`` to keep it in [0, 1].
    """
    is_free = np.tile([weight is None for weight in model.weights], (len(series), 1))
    fixed_weights = np.array([weight or 0.0 for weight in model.weights])

    def objective(
        angles: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cost, gradient, *_ = _evaluate_weights(model, series.take(rows), angles)
        return cost, gradient * is_free[rows]

    grid = np.arcsin(np.sqrt(list(itertools.product(*_INITIAL_WEIGHTS))))
    angles = np.where(is_free, grid[0], np.arcsin(np.sqrt(fixed_weights)))
    if is_free.any():
        angles = find_best_neighbour(
            lambda points, rows: objective(points, rows)[0],
            angles,
            grid[1:] - grid[0],
            is_free,
        )
        active, costs = np.arange(len(series)), np.full(len(series), np.inf)
        while len(active):
            angles[active], converged = minimize(
                lambda points, rows: objective(points, active[rows]),
                angles[active],
                _TOLERANCE,
                _MAX_ITERATIONS_PER_RUN,
            )
            active = active[~converged]
            prev_costs, costs[active] = (
                costs[active],
                objective(angles[active], active)[0],
            )
            active = active[costs[active] < prev_costs - _TOLERANCE]
    _, _, states, amplification = _evaluate_weights(model, series, angles)
    return (
        np.where(is_free, np.sin(angles) ** 2, fixed_weights),
        states,
        amplification < 0.9 * _MAX_AMPLIFICATION,
    )
