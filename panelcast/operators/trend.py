"""Score the steepness and consistency of a series' trend on a scale from -1 to 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    degrees,
    element_at,
    explode,
    greatest,
    lit,
    signum,
    sqrt,
    transform,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once
from panelcast.functions.frequencies import Frequency
from panelcast.operators.decompose import hp_filter
from panelcast.operators.packed import replace_values, to_series

# Hodrick-Prescott smoothing parameter, keyed by the minimum number of periods to which it applies.
_SMOOTHING_BY_MIN_PERIODS = {
    180: 129600.0,
    121: 14400.0,
    31: 1600.0,
    15: 100.0,
    0: 6.25,
}

# A trend that changes by less than this from start to end is treated as flat and scores 0.
_FLAT_TOLERANCE = 1e-6
_MIN_R2 = -2.0
MIN_PERIODS = 3


def smoothing_for(n: Column) -> Column:
    """Return the smoothing parameter for ``n`` periods. Longer series are smoothed more heavily."""
    return coalesce(
        *(
            when(n >= min_n, smoothing)
            for min_n, smoothing in _SMOOTHING_BY_MIN_PERIODS.items()
        )
    )


def slope_angle(rise: Column, run: Column, invert: bool = False) -> Column:
    """Return the angle of a slope as a signed fraction of 90 degrees."""
    return degrees(atan2(-rise if invert else rise, run)) / 90


def score_recent(series: DataFrame, periods: Column | int, invert: bool) -> DataFrame:
    """Score the last ``periods`` values of each packed series. A trend requires at least three values.

    The values are smoothed into a trend, which is compared with a straight line that has the same rise over
    ``n`` periods. The line's ``angle`` sets the score's sign and magnitude. ``correlation`` and ``r2`` measure
    how well the line fits the trend, and a poor fit is heavily penalised.
    """
    n, rise = col("n"), col("_rise")
    recent = replace_values(series, arrays.tail("values", periods))
    recent = hp_filter(
        recent.withColumn("smoothing", smoothing_for(n)), col("smoothing")
    )
    intercept = col("trend")[0]
    recent = with_columns_once(
        recent,
        _rise=element_at("trend", -1) - intercept,
        _centred=arrays.centred("trend"),
    )
    recent = with_columns_once(
        recent,
        _spread=arrays.sum_of_squares("_centred"),
        _missed=arrays.sum_of_squares(
            transform("trend", lambda x, i: x - intercept - i * rise / n)
        ),
        _along=arrays.total(transform("_centred", lambda x, i: x * (i - (n - 1) / 2))),
    )
    has_trend = F.abs(rise) >= _FLAT_TOLERANCE
    correlation = (
        signum(rise) * col("_along") / sqrt(col("_spread") * (F.pow(n, 3) - n) / 12)
    )
    components = {
        "angle": when(has_trend, slope_angle(rise, n, invert)).otherwise(0.0),
        "r2": when(
            has_trend, greatest(1 - col("_missed") / col("_spread"), lit(_MIN_R2))
        ),
        "correlation": when(has_trend, correlation),
    }
    score = coalesce((3 + col("correlation") + col("r2")) * col("angle") / 5, lit(0.0))
    return recent.withColumns(components).select(
        *series.columns, "smoothing", *components, score.alias("score")
    )


def trend_score(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    freq: Frequency | str = "D",
    periods: int | Sequence[int] = 14,
    invert: bool = True,
) -> DataFrame:
    """Resample raw rows to ``freq`` and score each series' last ``periods``; see :func:`score_recent`.

    Each value in ``periods`` yields one row per series, identified by ``horizon``; series with fewer than three
    periods are dropped. With ``invert``, decreasing values score positive, which suits rankings. The angle depends
    on the unit of the values and assumes a range of about 0 to 100, so rescale other data first.
    """
    horizons = [periods] if isinstance(periods, int) else list(periods)
    series = to_series(df, keys, time, value, freq, latest=max(horizons))
    series = series.withColumn("horizon", explode(lit(horizons)))
    scored = score_recent(series, col("horizon"), invert).filter(
        col("n") >= MIN_PERIODS
    )
    return scored.select(
        *keys, "horizon", "n", "smoothing", "angle", "r2", "correlation", "score"
    )
