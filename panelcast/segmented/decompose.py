"""Classical decomposition for arbitrarily long series, with seasons of thousands of periods.

A centred moving average needs future values, but a segment only overlaps earlier ones. Each segment therefore looks
back a full season and outputs its range shifted back by half a season. Spark averages the detrended values by phase,
and a second pass joins each series' seasonal pattern to its segments. Cost per value is independent of season length.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from panelcast.functions.columns import ColumnOrName, as_column, alias_columns
from panelcast.segmented.series import (
    FIRST,
    LEAD,
    LENGTH,
    START,
    LongSeries,
    numbers,
    with_keys,
)
from panelcast.segmented.trees import PART, PARTS, SERIES, array_udf


def _centred_moving_average(values: np.ndarray, season: int) -> np.ndarray:
    """Return the centred mean over one season; NaN where the window is incomplete or contains a missing value."""

    def rolling_mean(x: np.ndarray) -> np.ndarray:
        sums = np.cumsum(np.append(0, x))
        means = (sums[season:] - sums[:-season]) / season
        return means if season % 2 else (means[:-1] + means[1:]) / 2

    is_finite = np.isfinite(values)
    # Subtract the mean to keep the cumulative sums small and limit floating-point error.
    offset = values[is_finite].mean() if is_finite.any() else 0.0
    means = np.where(
        rolling_mean(~is_finite) > 0,
        np.nan,
        offset + rolling_mean(np.where(is_finite, values - offset, 0)),
    )
    return np.pad(means, season // 2, constant_values=np.nan)


def classical(
    series: LongSeries, value: str, season: int, model: str = "additive"
) -> DataFrame:
    """Return one row per value with the keys, ``period``, the series' columns, ``trend``, ``seasonal`` and ``residual``.

    Follows the conventions of :func:`panelcast.operators.decompose.classical`. Trend and residual are NULL within half
    a season of either end or of a missing value. Series shorter than two seasons are dropped. The ``multiplicative``
    model also drops series with non-positive values.
    """
    if model not in ("additive", "multiplicative") or season < 2:
        raise ValueError(
            "model must be 'additive' or 'multiplicative', and a season needs two periods or more"
        )
    half_season = season // 2
    position = col(FIRST) - col(LEAD) + col("_index")
    phase = (position % season).cast("int")

    def remove_component(total: ColumnOrName, component: ColumnOrName) -> Column:
        return (
            as_column(total) - as_column(component)
            if model == "additive"
            else try_divide(total, component)
        )

    def explode_with_trend(series: LongSeries) -> DataFrame:
        trend = array_udf(
            lambda values: _centred_moving_average(values, season), "array<double>"
        )(numbers(value))
        segments = series.segments(2 * half_season, min_size=8 * season).rows
        segments = segments.withColumns({"_trend": trend, "_size": size(value)})
        cells = posexplode(arrays_zip(*series.columns, "_trend")).alias(
            "_index", "_cell"
        )
        first_index = when(col(PART) > 0, half_season).otherwise(0)
        last_index = (
            col("_size")
            - 1
            - when(col(PART) < col(PARTS) - 1, half_season).otherwise(0)
        )
        return segments.select("*", cells).filter(
            col("_index").between(first_index, last_index)
        )

    series = series.at_least(2 * season)
    observed = col("_cell")[value]
    detrended = remove_component(observed, "_cell._trend")
    by_phase = explode_with_trend(series.select(value)).groupBy(
        SERIES, phase.alias("phase")
    )
    phase_effects = by_phase.agg(
        *alias_columns(effect=avg(detrended), lowest=F.min(observed))
    )
    phase_effects = phase_effects.withColumn(
        "effect",
        remove_component("effect", avg("effect").over(Window.partitionBy(SERIES))),
    )
    pattern = sort_array(collect_list(struct("phase", "effect")))["effect"]
    patterns = phase_effects.groupBy(SERIES).agg(
        *alias_columns(_pattern=pattern, lowest=F.min("lowest"))
    )
    if model == "multiplicative":
        patterns = patterns.filter("lowest > 0")

    seasonal = get("_pattern", phase)
    components = alias_columns(
        trend=col("_cell._trend"),
        seasonal=seasonal,
        residual=remove_component(detrended, seasonal),
    )
    columns = (col("_cell")[name].alias(name) for name in series.columns)
    rows = explode_with_trend(series.with_facts(patterns.drop("lowest")))
    return with_keys(
        rows, (col(START) + position).alias("period"), *columns, *components
    )
