"""Scalar arithmetic that returns NULL for out-of-domain inputs instead of raising or returning NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, floor, greatest, log, sqrt, when

from panelcast.functions.columns import ColumnOrName, as_column

# Relative differences below this threshold are treated as floating-point error.
RELATIVE_TOLERANCE = 1e-13


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is not NULL, NaN or infinite. Uses plain comparisons to allow predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinities with NULL."""
    value = as_column(value).cast("double")
    return when(is_finite(value), value)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact for integers of up to 15 digits."""
    return floor(value / divisor)


def magnitude(low: Column, high: Column) -> Column:
    """Return the largest absolute value in the range ``[low, high]``."""
    return greatest(F.abs(low), F.abs(high))


def is_zero_range(low: Column, high: Column, scale: Column | None = None) -> Column:
    """Check whether the bounds are equal within a tolerance relative to ``scale`` (default: their magnitude)."""
    return high - low <= RELATIVE_TOLERANCE * (
        magnitude(low, high) if scale is None else scale
    )


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale a value from ``[low, high]`` to ``[0, 1]``. Equal bounds give 0."""
    return (value - low) / when(high > low, high - low).otherwise(1.0)


def stabilize_variance(value: ColumnOrName, method: str) -> Column:
    """Apply a variance-stabilizing transform: ``log``, ``sqrt`` or ``cbrt``."""
    value = as_column(value)
    if method == "log":
        return when(value > 0, log(value))
    if method == "sqrt":
        return when(value >= 0, sqrt(value))
    if method == "cbrt":
        return cbrt(value)
    raise ValueError(f"method must be 'log', 'sqrt' or 'cbrt', not {method!r}")
