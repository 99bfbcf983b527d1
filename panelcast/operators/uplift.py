"""Test whether a series' mean in a recurring period is higher than its overall mean.

This is a screening heuristic, not an exact test: the whole series includes the period, and the bounds use the
standard error of both samples combined, which makes them narrow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, try_divide, var_pop

from panelcast.functions.columns import with_columns_once, alias_columns
from panelcast.functions.distributions import critical_value, student_t_two_sided_pvalue
from panelcast.functions.numbers import is_finite


def moments(value: str) -> list[Column]:
    """Return the aggregates of one period's finite values that :func:`uplift_test_from_moments` requires."""
    return alias_columns(
        n2=count(value),
        m2=avg(value),
        v2=var_pop(value),
        low=F.min(value),
        high=F.max(value),
    )


def _with_series_moments(
    periods: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Add series-level moments, derived from the per-period moments without a second pass over the data."""
    # Ordering the window makes the summation deterministic, so identical series get identical results.
    window = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n2, m2 = col("n2"), col("m2")
    periods = periods.withColumns(
        {
            "n1": F.sum(n2).over(window),
            "m1": try_divide(F.sum(n2 * m2).over(window), F.sum(n2).over(window)),
            "low": F.min("low").over(window),
            "high": F.max("high").over(window),
        }
    )
    return periods.withColumn(
        "squares", F.sum(n2 * (col("v2") + F.pow(m2 - col("m1"), 2))).over(window)
    )


def uplift_test(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    significance: float = 0.05,
    min_uplift: float = 20.0,
) -> DataFrame:
    """Compare each ``period`` of a series (``n2`` values) with the whole series (``n1`` values).

    ``uplift`` is the percentage by which the period mean exceeds the series mean, both measured from the
    series minimum. ``p_value`` comes from a pooled t-test. A period is a ``peak`` if the difference
    is significant and ``lower_bound`` exceeds ``min_uplift``. Constant series and periods with a single
    value are excluded.
    """
    periods = df.filter(is_finite(value)).groupBy(*keys, period).agg(*moments(value))
    test_results = uplift_test_from_moments(
        periods, keys, period, significance, min_uplift
    )
    return test_results.select(
        *keys,
        period,
        "n1",
        "n2",
        "uplift",
        "lower_bound",
        "upper_bound",
        "p_value",
        "peak"
    )


def uplift_test_from_moments(
    periods: DataFrame,
    keys: Sequence[str],
    period: str,
    significance: float,
    min_uplift: float,
) -> DataFrame:
    """Run :func:`uplift_test` on pre-aggregated :func:`moments` (one row per period), preserving other columns."""
    n1, n2, m1, m2 = map(col, ("n1", "n2", "m1", "m2"))
    pooled_std = sqrt((col("squares") + n2 * col("v2")) / (n1 + n2 - 2))
    percent_scale = try_divide(lit(100.0), m1 - col("low"))
    testable = _with_series_moments(periods, keys, period).filter(
        (n2 >= 2) & (col("high") > col("low"))
    )
    test_results = with_columns_once(
        testable,
        uplift=(m2 - m1) * percent_scale,
        margin=critical_value(1 - significance)
        * pooled_std
        / sqrt(n1 + n2)
        * percent_scale,
        t=try_divide(m2 - m1, pooled_std * sqrt(1 / n1 + 1 / n2)),
    )
    test_results = test_results.withColumns(
        {
            "lower_bound": col("uplift") - col("margin"),
            "upper_bound": col("uplift") + col("margin"),
            "p_value": student_t_two_sided_pvalue(col("t"), n1 + n2 - 2),
        }
    )
    return test_results.withColumn(
        "peak", (col("lower_bound") > min_uplift) & (col("p_value") < significance)
    )
