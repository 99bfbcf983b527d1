"""Descriptive statistics for exploratory data analysis. NaN and infinities are treated as missing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    isnan,
    isnull,
    least,
    min_by,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from panelcast.functions import arrays
from panelcast.functions.columns import (
    with_columns_once,
    null_safe_join,
    alias_columns,
    named_struct,
    unpivot,
)
from panelcast.functions.numbers import finite_or_null, is_finite, min_max_scale
from panelcast.operators.long_series import running_sums

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Values within this tolerance of a box plot fence are not outliers.
_FENCE_TOLERANCE = 1e-9


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and counts of populated and missing (NULL or NaN) values."""

    def is_missing(name: str) -> Column:
        is_float = isinstance(df.schema[name].dataType, DoubleType | FloatType)
        return isnull(name) | isnan(name) if is_float else isnull(name)

    profiles = (
        named_struct(
            column_name=name,
            column_no=position,
            data_type=data_type,
            n_missing=count_if(is_missing(name)),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    counts = df.agg(F.count("*").alias("n_rows"), array(*profiles).alias("profiles"))
    n_filled = (col("n_rows") - col("n_missing")).alias("n_filled")
    counts = counts.select("n_rows", inline("profiles"))
    return counts.select(
        "column_name", "column_no", "data_type", "n_rows", n_filled, "n_missing"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], min_count: int = 1
) -> DataFrame:
    """Count occurrences of each value, cast to string, in each of ``columns``. NULLs are included."""
    values = unpivot(
        df, "column_name", "value", {name: col(name).cast("string") for name in columns}
    )
    return (
        values.groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact, linearly interpolated quantiles per group.

    Spark's exact ``percentile`` collects a group's values in a single task. To avoid that, this counts rows
    per distinct value and uses a distributed cumulative count to find the values at the required ranks.
    """
    counts = (
        df.withColumn("_value", finite_or_null(value_col))
        .groupBy(*keys, "_value")
        .agg(F.count("_value").alias("_count"))
    )
    x = col("_value")
    count = col("_count")
    n = col("n")
    ranked = running_sums(
        counts, keys, [x], {"_through": count}, totals={"n": count, "_sum": x * count}
    )
    mean = try_divide("_sum", n)

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, x))

    def quantile(q: float) -> Column:
        rank = (n - 1) * q
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    sum_of_squares = F.sum(count * F.pow(x - mean, 2))
    statistics = alias_columns(
        mean_value=F.max(mean),
        std_value=when(n > 1, sqrt(sum_of_squares / (n - 1))),
        min_value=F.min(x),
        **{name: quantile(q) for name, q in quantiles.items()},
        max_value=F.max(x),
    )
    return ranked.groupBy(*keys, "n").agg(*statistics)


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate quantiles within ``rank_error`` using mergeable sketches. The count, min and max are exact."""
    sketch = percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    summary = (
        df.withColumn(value_col, finite_or_null(value_col))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                n=F.count(value_col),
                min_value=F.min(value_col),
                _estimates=sketch,
                max_value=F.max(value_col),
            )
        )
    )
    estimates = (
        col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summary.select(*keys, "n", "min_value", *estimates, "max_value")


def calendar_profile(
    df: DataFrame, keys: Sequence[str], value_col: str, units: Mapping[str, Column]
) -> DataFrame:
    """Compute the count ``n`` and ``mean`` per series, ``calendar_unit`` and ``unit_value`` in one pass.

    ``units`` maps each unit name to an integer expression. Rows where it is NULL are excluded from that unit.
    """
    unpivoted = unpivot(
        df.filter(is_finite(value_col)), "calendar_unit", "unit_value", units
    ).dropna(subset="unit_value")
    return unpivoted.groupBy(*keys, "calendar_unit", "unit_value").agg(
        *alias_columns(n=F.count(value_col), mean=avg(value_col))
    )


def time_of_lowest(value: Column, time_col: str) -> Column:
    """Aggregate function: return the earliest time at which the minimum non-null value occurs."""
    return min_by(time_col, when(value.isNotNull(), struct(value, time_col)))


def time_of_highest(value: Column, time_col: str) -> Column:
    """Aggregate function: return the earliest time at which the maximum non-null value occurs."""
    return time_of_lowest(-value, time_col)


def minmax_scale(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    top: float = 1.0,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``output_col``, which is ``value_col`` scaled to 0..``top`` per group, or globally if ``keys`` is empty.

    Set ``few_groups`` for low-cardinality keys to broadcast the per-group bounds.
    """
    finite_value = finite_or_null(value_col)
    bounds = df.groupBy(*keys).agg(
        named_struct(low=F.min(finite_value), high=F.max(finite_value)).alias("_bounds")
    )
    if keys:
        with_bounds = null_safe_join(
            df, broadcast(bounds) if few_groups else bounds, keys
        )
    else:
        with_bounds = df.withColumn("_bounds", bounds.scalar())
    scaled = top * min_max_scale(finite_value, col("_bounds.low"), col("_bounds.high"))
    return with_bounds.withColumn(output_col, scaled).drop("_bounds")


def box_stats(
    periods: DataFrame, keys: Sequence[str], value_col: str, whisker: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count.

    Intended for period aggregates, such as weekly values, so that group size is bounded by the number of periods.
    """
    groups = periods.groupBy(*keys).agg(
        sort_array(collect_list(finite_or_null(value_col))).alias("sorted")
    )
    n = size("sorted")
    groups = with_columns_once(
        groups, **{name: arrays.quantile("sorted", q) for name, q in QUARTILES.items()}
    )
    q25, q75 = col("q25"), col("q75")
    fence_offset = whisker * (q75 - q25) + _FENCE_TOLERANCE
    groups = with_columns_once(
        groups,
        inside=F.filter(
            "sorted", lambda x: x.between(q25 - fence_offset, q75 + fence_offset)
        ),
    )
    return groups.select(
        *keys,
        n.cast("long").alias("n"),
        *QUARTILES,
        least(array_min("inside"), q25).alias("whisker_low"),
        greatest(array_max("inside"), q75).alias("whisker_high"),
        (n - size("inside")).cast("long").alias("n_outliers"),
    )


def seasonal_subseries(
    panel: DataFrame, keys: Sequence[str], year: Column, seasons: Mapping[str, Column]
) -> DataFrame:
    """Compute each season's mean per year (``observed``) and the average of those means (``period_mean``).

    ``seasons`` maps each ``grain`` name to an expression for the season number (``period_no``).
    """
    unpivoted = unpivot(
        panel.withColumn("year_no", year), "grain", "period_no", seasons
    )
    season_keys = [*keys, "grain", "period_no"]
    yearly = unpivoted.groupBy(*season_keys, "year_no").agg(
        avg("value").alias("observed")
    )
    return yearly.withColumn(
        "period_mean", avg("observed").over(Window.partitionBy(*season_keys))
    )
