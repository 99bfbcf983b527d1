"""Tail probabilities and quantiles for the statistical tests, implemented as Spark expressions.

Degrees of freedom are integers here, so the t, chi-square and F tail probabilities reduce to finite series
(Abramowitz and Stegun 1964, chapter 26).
"""

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    cos,
    exp,
    least,
    lit,
    log,
    log1p,
    reverse,
    signum,
    sin,
    sqrt,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import let

# Hart's (1968) rational approximation of the normal tail. Coefficients are in ascending order of degree.
_TAIL_NUMERATOR = (
    220.206867912376,
    221.213596169931,
    112.079291497871,
    33.912866078383,
    6.37396220353165,
    0.700383064443688,
    0.0352624965998911,
)
_TAIL_DENOMINATOR = (
    440.413735824752,
    793.826512519948,
    637.333633378831,
    296.564248779674,
    86.7807322029461,
    16.064177579207,
    1.75566716318264,
    0.0883883476483184,
)
# Beyond this many standard deviations, the normal tail underflows to zero in double precision.
_NORMAL_RANGE = 40.0

# Initial normal quantile estimate (Abramowitz and Stegun 26.2.23). Coefficients are in ascending order of degree.
_QUANTILE_NUMERATOR = (2.515517, 0.802853, 0.010328)
_QUANTILE_DENOMINATOR = (1.0, 1.432788, 0.189269, 0.001308)

# With at least this many degrees of freedom, Hill's (1970) normal approximation of t is as accurate as the series.
_LARGE_DOF_THRESHOLD = 200


def critical_value(level: float = 0.95) -> float:
    """Return the two-sided normal critical value, rounded to six decimals to match statistical tables."""
    if not 0 < level < 1:
        raise ValueError("level must lie between 0 and 1")
    return round(NormalDist().inv_cdf((1 + level) / 2), 6)


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial with coefficients in ascending order of degree."""
    value = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        value = value * x + coefficient
    return value


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal CDF at ``z``."""

    def compute_cdf(z: Column) -> Column:
        abs_z = least(F.abs(z), lit(_NORMAL_RANGE))
        tail = (
            exp(-z * z / 2)
            * evaluate_polynomial(abs_z, _TAIL_NUMERATOR)
            / evaluate_polynomial(abs_z, _TAIL_DENOMINATOR)
        )
        return when(z > 0, 1 - tail).otherwise(tail)

    return let(z.cast("double"), compute_cdf)


def normal_two_sided_pvalue(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return 2 * normal_cdf(-F.abs(z))


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF), or NULL if ``probability`` is outside (0, 1)."""
    tail = least(probability, 1 - probability)

    def estimate_quantile(t: Column) -> Column:
        return (
            evaluate_polynomial(t, _QUANTILE_NUMERATOR)
            / evaluate_polynomial(t, _QUANTILE_DENOMINATOR)
            - t
        )

    def halley_step(z: Column) -> Column:
        newton_step = (normal_cdf(z) - tail) * math.sqrt(2 * math.pi) * exp(z * z / 2)
        return z - newton_step / (1 + z * newton_step / 2)

    lower_quantile = let(let(sqrt(-2 * log(tail)), estimate_quantile), halley_step)
    return F.abs(lower_quantile) * signum(probability - 0.5)


def _series_sum(dof: Column, ratio: Callable[[Column], Column]) -> Column:
    """Sum ``dof // 2`` terms of ``1 + r(k) + r(k)r(k+2) + ...``, starting at k = 2, or 3 if ``dof`` is odd."""
    indices = reverse(arrays.int_range(dof / 2))
    return aggregate(indices, lit(0.0), lambda acc, j: 1 + ratio(2 * j + dof % 2) * acc)


def student_t_two_sided_pvalue(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t distribution."""

    def series_pvalue(angle: Column) -> Column:
        series = sin(angle) * _series_sum(
            dof, lambda k: (k - 1) / k * F.pow(cos(angle), 2)
        )
        central_prob = when(dof % 2 == 0, series).otherwise(
            (angle + cos(angle) * series) * 2 / math.pi
        )
        return F.abs(1 - central_prob)

    def normal_approx_pvalue(y: Column) -> Column:
        b = 48 * F.pow(dof - 0.5, 2)
        correction = evaluate_polynomial(y, (-85.5, -24.0, -3.3, -0.4)) / (
            0.8 * y * y + 100 + b
        )
        return normal_two_sided_pvalue(((correction + y + 3) / b + 1) * sqrt(y))

    scaled_t = F.abs(t) / sqrt(dof)
    large_dof_pvalue = let(
        (dof - 0.5) * log1p(F.pow(scaled_t, 2)), normal_approx_pvalue
    )
    return when(dof >= _LARGE_DOF_THRESHOLD, large_dof_pvalue).when(
        dof > 0, let(atan(scaled_t), series_pvalue)
    )


def chi_square_sf(statistic: Column, dof: Column) -> Column:
    """Evaluate the chi-square survival function at a non-negative ``statistic``."""

    def compute_sf(x: Column) -> Column:
        series = exp(-x / 2) * _series_sum(dof, lambda k: x / k)
        odd_sf = normal_two_sided_pvalue(sqrt(x)) + sqrt(2 * x / math.pi) * series
        return when(dof % 2 == 0, series).otherwise(odd_sf)

    return let(statistic, compute_sf)


def f_sf(statistic: Column, dof_num: Column, dof_denom: Column) -> Column:
    """Evaluate the F survival function at a non-negative ``statistic`` for the given degrees of freedom."""
    parity = dof_denom % 2
    exact_product = aggregate(
        arrays.int_range((dof_denom - 1) / 2),
        when(parity == 0, 0.5).otherwise(1 / math.pi),
        lambda acc, j: acc * (1 + 1 / (2 * j - parity)),
    )
    # Use Stirling's series because a long time series can have billions of degrees of freedom.
    correction = evaluate_polynomial(
        1 / dof_denom, (0.0, -1 / 4, 0.0, 1 / 24, 0.0, -1 / 20)
    )
    stirling_approx = sqrt(dof_denom / (2 * math.pi)) * exp(correction)
    inverse_beta = when(dof_denom >= _LARGE_DOF_THRESHOLD, stirling_approx).otherwise(
        exact_product
    )

    def compute_sf(scaled: Column) -> Column:
        ratio = scaled / (scaled + dof_denom)
        series = _series_sum(dof_num, lambda k: (dof_denom + k - 2) / k * ratio)
        even_sf = exp(-dof_denom / 2 * log1p(scaled / dof_denom)) * series
        odd_sf = (
            student_t_two_sided_pvalue(sqrt(scaled), dof_denom)
            + 2 * inverse_beta * sqrt(ratio) * even_sf
        )
        return when(dof_num % 2 == 0, even_sf).otherwise(odd_sf)

    return let(statistic * dof_num, compute_sf)
