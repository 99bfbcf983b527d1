"""Arithmetic on ``array<double>`` columns, evaluated in the JVM.

These functions may evaluate an argument more than once. Pass column references rather than expensive
expressions, using :func:`panelcast.functions.columns.with_columns_once` where needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    expr,
    floor,
    get,
    greatest,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from panelcast.functions import numbers
from panelcast.functions.columns import ColumnOrName, as_column, let


def empty() -> Column:
    return array().cast("array<double>")


def int_range(last: Column | int, first: int = 1) -> Column:
    """Return the inclusive range ``first..last``. Unlike ``sequence``, the result is empty when ``last < first``."""
    last = lit(last).cast("int")
    return when(last >= first, sequence(lit(first), last)).otherwise(
        array().cast("array<int>")
    )


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the integers in an ascending sequence that are at most ``value``, using binary search."""
    sorted_array = expr(f"array({', '.join(map(str, sorted_values))})")
    strides = lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def total(values: ColumnOrName) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def mean(values: ColumnOrName) -> Column:
    return try_divide(total(values), F.size(values))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product, truncating to the length of the shorter array."""
    return total(zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0))))


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    return zip_with(left, right, lambda a, b: a - b)


def centred(values: ColumnOrName) -> Column:
    """Subtract the mean from each element."""
    return let(mean(values), lambda avg: transform(values, lambda x: x - avg))


def sum_of_squares(values: ColumnOrName) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def sample_std(values: ColumnOrName) -> Column:
    return sqrt(try_divide(sum_of_squares(centred(values)), F.size(values) - 1))


def quantile(sorted_values: ColumnOrName, probability: float) -> Column:
    """Return a linearly interpolated quantile of an array sorted in ascending order."""
    rank = (F.size(sorted_values) - 1) * probability
    lower, upper = (
        get(sorted_values, index.cast("int")) for index in (floor(rank), ceil(rank))
    )
    return lower + (upper - lower) * (rank - floor(rank))


def head(values: ColumnOrName, count: Column | int) -> Column:
    """Return the first ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, 1, greatest(lit(count), lit(0)))


def tail(values: ColumnOrName, count: Column | int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(F.size(values) - count, lit(0)) + 1, count)


def difference(values: ColumnOrName, lag: Column | int = 1) -> Column:
    """Return the lagged differences ``values[i] - values[i - lag]``. The result is ``lag`` elements shorter."""
    size = F.size(values)
    return subtract(F.slice(values, lag + 1, size), head(values, size - lag))


def differences(values: ColumnOrName, lags: Column) -> Column:
    """Apply differencing once for each lag in the integer array ``lags``."""
    return aggregate(lags, as_column(values), lambda acc, lag: difference(acc, lag))


def max_abs(values: ColumnOrName) -> Column:
    """Return the largest absolute value."""
    return numbers.magnitude(array_min(values), array_max(values))


def is_constant(values: ColumnOrName, scale: Column | None = None) -> Column:
    """Check whether all elements are equal within floating-point tolerance. True for an empty array.

    For derived values, pass the magnitude of the original values as ``scale`` to set the tolerance.
    """
    all_equal = let(
        as_column(values),
        lambda v: numbers.is_zero_range(array_min(v), array_max(v), scale),
    )
    return coalesce(all_equal, lit(True))


def is_constant_after_differencing(values: ColumnOrName, *lags: int) -> Column:
    """Check whether the array is constant after differencing at the given lags."""
    return is_constant(differences(values, lit(list(lags))), max_abs(values))


def is_linear(values: ColumnOrName) -> Column:
    """Check whether the elements lie on a straight line. Always true for fewer than three elements."""
    return is_constant_after_differencing(values, 1)
