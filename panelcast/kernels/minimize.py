"""Batched quasi-Newton minimization of many small, independent problems. Arrays have one row per problem."""

from collections.abc import Callable

import numpy as np

# Both take points and the problem index of each point. An objective also returns gradients.
Cost = Callable[[np.ndarray, np.ndarray], np.ndarray]
Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_MAX_STEP_SIZE = 0.3
_POINTS_PER_CALL = 65_536

# Wolfe conditions: the fraction of the predicted decrease a step must achieve, and of the slope that may remain.
_WOLFE_SUFFICIENT_DECREASE = 1e-4
_WOLFE_CURVATURE = 0.9


def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products along the last axis, summing sequentially so zero padding cannot affect the result."""
    return np.cumsum(left * right, axis=-1)[..., -1]


def find_best_neighbour(
    cost_fn: Cost, x: np.ndarray, offsets: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Return the lowest-cost point among each row of ``x`` and its neighbours, formed by adding ``offsets`` to free entries."""
    best = x.copy()
    offsets = np.vstack([np.zeros(x.shape[1]), offsets])
    batch_size = max(_POINTS_PER_CALL // len(offsets), 1)
    for rows in np.split(np.arange(len(x)), range(batch_size, len(x), batch_size)):
        candidates = x[rows, None] + offsets * free_mask[rows, None]
        costs = cost_fn(
            np.concatenate(candidates), np.repeat(rows, len(offsets))
        ).reshape(len(rows), -1)
        best_indices = np.argmin(np.where(np.isnan(costs), np.inf, costs), axis=1)
        best[rows] = candidates[np.arange(len(rows)), best_indices]
    return best


def _update_inverse_hessian(
    inverse_hessian: np.ndarray, step: np.ndarray, grad_delta: np.ndarray
) -> np.ndarray:
    """Return the BFGS update of the inverse Hessian, given a step and the resulting change in gradient."""
    curvature = dot(step, grad_delta)[:, None]
    implied_step = dot(inverse_hessian, grad_delta[:, None])
    correction = (
        (1 + dot(grad_delta, implied_step)[:, None] / curvature) * step / 2
        - implied_step
    ) / curvature
    return (
        inverse_hessian
        + correction[:, :, None] * step[:, None]
        + step[:, :, None] * correction[:, None]
    )


def minimize(
    objective: Objective, x0: np.ndarray, tolerance: float, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize from each row of ``x0``. Return the final points and whether each converged within ``max_iter`` iterations.

    Each iteration evaluates one trial point per active problem in a single objective call. Each problem has
    its own step size, so line searches neither block nor affect one another.
    """
    x = x0.copy()
    value, gradient = objective(x, np.arange(len(x)))
    inverse_hessian = np.tile(np.eye(x.shape[1]), (len(x), 1, 1))
    proposed_step = -gradient
    active = np.isfinite(value) & (dot(gradient, gradient) > 0)
    for _ in range(max_iter):
        rows = np.flatnonzero(active)
        if not len(rows):
            break
        step_ratio = (
            np.abs(proposed_step[rows]).max(axis=1, keepdims=True) / _MAX_STEP_SIZE
        )
        step = proposed_step[rows] / np.maximum(step_ratio, 1)
        new_value, new_gradient = objective(x[rows] + step, rows)
        predicted_decrease = -dot(gradient[rows], step)
        actual_decrease = value[rows] - new_value
        accepted = actual_decrease >= _WOLFE_SUFFICIENT_DECREASE * predicted_decrease
        meets_wolfe = accepted & (
            -dot(new_gradient, step) <= _WOLFE_CURVATURE * predicted_decrease
        )

        # Expand the step if the slope is still steep. After an overshoot, backtrack by quadratic interpolation.
        backtrack_factor = np.clip(
            np.nan_to_num(
                predicted_decrease / (predicted_decrease - actual_decrease) / 2
            ),
            0.1,
            0.5,
        )
        proposed_step[rows] = step * np.where(accepted, 3.0, backtrack_factor)[:, None]

        # Where both Wolfe conditions hold, update the inverse Hessian and choose a new search direction.
        update_rows = rows[meets_wolfe]
        grad_delta = new_gradient[meets_wolfe] - gradient[update_rows]
        inverse_hessian[update_rows] = _update_inverse_hessian(
            inverse_hessian[update_rows], step[meets_wolfe], grad_delta
        )
        proposed_step[update_rows] = -dot(
            inverse_hessian[update_rows], new_gradient[meets_wolfe, None]
        )

        accepted_rows = rows[accepted]
        x[accepted_rows] += step[accepted]
        value[accepted_rows] = new_value[accepted]
        gradient[accepted_rows] = new_gradient[accepted]

        # Abandon a line search only when the predicted decrease along it is negligible.
        next_decrease = -dot(gradient[rows], proposed_step[rows])
        active[rows] = np.where(
            meets_wolfe,
            next_decrease + actual_decrease > tolerance,
            next_decrease > tolerance**1.5,
        )
    return x, ~active
