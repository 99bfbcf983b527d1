"""The Hodrick-Prescott filter on series of any length, using a partitioned solve of its banded system.

The objective is a sum over segments, and each segment shares only two boundary trend values with each neighbour. Given
its four boundary values, the interior trend can be solved independently, so each segment reduces to a least-squares
problem in four unknowns. A tree reduction merges adjacent subproblems by eliminating their shared boundaries, and the
solution is propagated back down from the root. Nothing is truncated, so the result is the trend of the full series.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from panelcast.kernels.regression import triangular_factor
from panelcast.segmented.series import LEAD, LENGTH, Segments, numbers
from panelcast.segmented.trees import array_udf

LOOKBACK = 2

_BOUNDARY_INDICES = [0, 1, -2, -1]


def hp_filter(
    segments: Segments,
    value: str,
    smoothing: float | Callable[[Column], Column] = 1600.0,
) -> Segments:
    """Add ``trend`` and ``cycle`` as in :func:`panelcast.operators.decompose.hp_filter`.

    Both are NULL for series with fewer than three values. ``smoothing`` is a positive weight, or a function that
    computes one from the series length. The segments need a lookback of at least ``LOOKBACK``.
    """
    segments.require(LOOKBACK, size=len(_BOUNDARY_INDICES))
    if not callable(smoothing) and smoothing <= 0:
        raise ValueError("smoothing must be positive")
    weight = smoothing(col(LENGTH)) if callable(smoothing) else lit(smoothing)
    inputs = numbers(value), LEAD, weight.cast("double")

    def summarise_segment(*segment) -> np.ndarray:
        return _Segment(*segment).border_problem().ravel()

    def decompose_segment(
        values: np.ndarray,
        lead: int,
        smoothing: float,
        n: int,
        boundaries: np.ndarray | None,
    ) -> tuple:
        if n < 3:
            return (np.full(len(values) - lead, np.nan),) * 2
        segment = _Segment(values, lead, smoothing)
        trend = segment.trend(
            _solve_least_squares(segment.border_problem())
            if boundaries is None
            else boundaries
        )
        return trend, values[lead:] - trend

    boundaries_df = segments.sweep(
        array_udf(summarise_segment, "array<double>")(*inputs),
        _merge_subproblems,
        _propagate_boundaries,
        "array<double>",
    )
    return segments.compute(
        decompose_segment,
        "trend array<double>, cycle array<double>",
        [*inputs, LENGTH],
        boundaries_df,
    )


class _Segment:
    """A segment's trend, expressed as ``base + shapes @ boundaries``.

    In the interior, ``trend + smoothing * (fourth difference of trend) = values``. The coefficients are constant, so an
    FFT gives a particular solution, and two damped oscillations from each end span the homogeneous solutions.
    """

    def __init__(self, values: np.ndarray, lead: int, smoothing: float):
        self.lead = min(lead, LOOKBACK)
        self.smoothing = smoothing
        self.values = values[lead - self.lead :]
        count = len(self.values)
        if count <= len(_BOUNDARY_INDICES):
            self.base = np.zeros(count)
            self.shapes = np.eye(count, len(_BOUNDARY_INDICES))
            return
        frequency_response = (
            1 + smoothing * (2 * np.sin(np.pi * np.fft.rfftfreq(count))) ** 4
        )
        periodic_solution = np.fft.irfft(
            np.fft.rfft(self.values) / frequency_response, count
        )
        basis = _build_exponential_basis(
            2 * np.arcsinh(np.sqrt(1j / np.sqrt(smoothing)) / 2), count
        )
        self.shapes = np.linalg.solve(basis[:, _BOUNDARY_INDICES], basis).T
        self.base = (
            periodic_solution - self.shapes @ periodic_solution[_BOUNDARY_INDICES]
        )

    def border_problem(self) -> np.ndarray:
        """Return four rows ``[A | b]`` such that the segment's cost is ``|A @ boundaries - b|^2``, up to a constant."""
        fit_rows = np.column_stack([self.shapes, self.values - self.base])[self.lead :]
        penalty_rows = np.diff(np.column_stack([self.shapes, -self.base]), 2, axis=0)
        return triangular_factor(np.sqrt(self.smoothing) * penalty_rows, fit_rows)[:-1]

    def trend(self, boundaries: np.ndarray) -> np.ndarray:
        return (self.base + self.shapes @ boundaries)[self.lead :]


def _build_exponential_basis(rate: complex, count: int) -> np.ndarray:
    """Return four linearly independent real combinations of ``exp(rate * t)`` and ``exp(-rate * t)``."""
    steps = np.arange(count)
    if rate.real * count < 1:
        # Slowly decaying exponentials are nearly collinear, so use their even and odd parts (leading powers 0 to 3).
        complex_basis = np.array(
            [function(rate * (steps - steps.mean())) for function in (np.cosh, np.sinh)]
        )
    else:
        complex_basis = np.exp(-rate * np.array([steps, steps[::-1]]))
    basis = np.vstack([complex_basis.real, complex_basis.imag])
    return basis / np.abs(basis).max(axis=1, keepdims=True)


def _solve_least_squares(problem: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(problem[:, :-1], problem[:, -1])[0]


def _stack_subproblems(problems: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack adjacent subproblems; return the inner boundary columns, and the outer boundary columns with ``b``."""
    stacked = np.zeros((4 * len(problems), 2 * len(problems) + 3))
    for i, problem in enumerate(problems):
        stacked[4 * i : 4 * i + 4, [*range(2 * i, 2 * i + 4), -1]] = problem.reshape(
            4, 5
        )
    return stacked[:, 2:-3], stacked[:, [0, 1, -3, -2, -1]]


def _merge_subproblems(problems: Sequence[np.ndarray]) -> np.ndarray:
    return triangular_factor(np.hstack(_stack_subproblems(problems)))[
        -5:-1, -5:
    ].ravel()


def _propagate_boundaries(
    outer: np.ndarray | None, problems: Sequence[np.ndarray]
) -> list[np.ndarray]:
    if outer is None:
        outer = _solve_least_squares(_merge_subproblems(problems).reshape(4, 5))
    inner_columns, outer_columns = _stack_subproblems(problems)
    inner = _solve_least_squares(
        np.column_stack([inner_columns, outer_columns @ np.append(-outer, 1)])
    )
    boundaries = np.concatenate([outer[:2], inner, outer[2:]])
    return [boundaries[2 * i : 2 * i + 4] for i in range(len(problems))]
