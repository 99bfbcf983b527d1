"""Additive Holt and Holt-Winters smoothing on series of any length, using a prefix scan over matrices.

With fixed weights, each step is ``state = transition @ state + gain * value``. A segment is therefore an affine map
from its initial state to its final state. These maps compose by matrix multiplication, so a tree-based scan computes
each segment's initial state, and all segments are then smoothed in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from panelcast.segmented.series import LEAD, LENGTH, Segments, numbers
from panelcast.segmented.trees import PART, array_udf, make_prefix_scan


@dataclass(frozen=True)
class _Smoother:
    """State-space smoother whose state is the level, the slope and the next ``season`` seasonal effects."""

    transition: np.ndarray
    gain: np.ndarray
    season: int

    @classmethod
    def of(cls, alpha: float, beta: float, gamma: float, season: int) -> "_Smoother":
        base_transition = np.zeros((2 + season, 2 + season))
        base_transition[:2, :2], base_transition[2:, 2:] = [[1, 1], [0, 1]], np.roll(
            np.eye(season), 1, axis=1
        )
        gain = np.concatenate(
            [[alpha, alpha * beta], gamma * (np.arange(season) == season - 1)]
        )
        # Advance the state, then add gain * forecast error. The forecast is the sum of the first three state elements.
        return cls(
            base_transition - np.outer(gain, np.arange(2 + season) < 3), gain, season
        )

    @property
    def min_values(self) -> int:
        return 2 * max(self.season, 1)

    def start(self, values: np.ndarray) -> np.ndarray:
        first, second = np.split(values[: self.min_values], 2)
        slope = (second.mean() - first.mean()) / len(first)
        return np.concatenate(
            [[first.mean(), slope], (first - first.mean())[: self.season]]
        )

    def states(self, initial_state: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return ``initial_state`` followed by the state after each value, computed by recursive doubling."""
        states = np.vstack([initial_state, np.outer(values, self.gain)])
        power = self.transition
        stride = 1
        while stride < len(states):
            states[stride:] += states[:-stride] @ power.T
            power, stride = power @ power, 2 * stride
        return np.where(np.isfinite(states), states, np.nan)

    def as_map(self, values: np.ndarray, lead: int, part: int) -> np.ndarray:
        """Return a segment's affine map as an augmented matrix. The first segment's offset includes the initial state."""
        matrix = np.eye(len(self.gain) + 1)
        matrix[:-1, :-1] = (
            np.linalg.matrix_power(self.transition, len(values) - lead) if part else 0
        )
        matrix[:-1, -1] = self.states(
            0 * self.gain if part else self.start(values), values[lead:]
        )[-1]
        return matrix.ravel()

    def composed(self, affine_maps: Sequence[np.ndarray]) -> np.ndarray:
        return reduce(
            np.matmul,
            np.reshape(affine_maps[::-1], (len(affine_maps), len(self.gain) + 1, -1)),
        ).ravel()

    def smooth(
        self, values: np.ndarray, lead: int, n: int, prefix_map: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        if n < self.min_values:
            initial_state = np.nan * self.gain
        else:
            initial_state = (
                self.start(values)
                if prefix_map is None
                else prefix_map.reshape(len(self.gain) + 1, -1)[:-1, -1]
            )
        states = self.states(initial_state, values[lead:])
        return (
            states[:-1, :3].sum(axis=1),
            *states[1:, [0, 1, -1] if self.season else [0, 1]].T.copy(),
        )


def holt(
    segments: Segments,
    value: str,
    alpha: float,
    beta: float,
    gamma: float = 0.0,
    season: int = 0,
) -> Segments:
    """Add the one-step-ahead forecast ``fitted`` and the updated ``level`` and ``slope`` for each value.

    The state before the first value is initialised from that value and the first difference. With a ``season``, the
    ``seasonal`` effect is also added, and the state is initialised from the means of the first two seasons instead.
    Series that are too short to initialise get NULLs.
    """
    if not all(0 <= weight <= 1 for weight in (alpha, beta, gamma)) or season < 0:
        raise ValueError(
            "weights must lie between 0 and 1, and a season cannot be negative"
        )
    smoother = _Smoother.of(alpha, beta, gamma, season)
    segments.require(lookback=0, size=smoother.min_values)
    summary = array_udf(smoother.as_map, "array<double>")(numbers(value), LEAD, PART)
    prefix_maps_df = segments.sweep(
        summary, smoother.composed, make_prefix_scan(smoother.composed), "array<double>"
    )
    fields = ", ".join(
        f"{name} array<double>"
        for name in ["fitted", "level", "slope", "seasonal"][: 3 + bool(season)]
    )
    return segments.compute(
        smoother.smooth, fields, [numbers(value), LEAD, LENGTH], prefix_maps_df
    )
