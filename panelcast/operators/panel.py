"""Reshape tables into series, validate their frequency, and slice them by time or position."""

import functools
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from panelcast.functions.columns import alias_columns
from panelcast.functions.frequencies import Frequency, frequency
from panelcast.functions.numbers import is_finite

_KEY_TYPES = (IntegralType, StringType)
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def _require_types(
    df: DataFrame, columns: Sequence[str], allowed_types: tuple[type, ...], role: str
) -> None:
    for name in columns:
        if name not in df.columns:
            raise ValueError(f"{role} column {name!r} is missing")
        data_type = df.schema[name].dataType
        if not isinstance(data_type, allowed_types):
            raise TypeError(
                f"column {name!r} of type {data_type.simpleString()} cannot be a {role}"
            )


def to_long(
    df: DataFrame, keys: Sequence[str], time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` into separate series, returning the keys, ``time_col``, ``measure`` and ``value``.

    Column types are validated first. Non-finite values are dropped.
    """
    _require_types(df, keys, _KEY_TYPES, "key")
    _require_types(df, [time_col], _TIME_TYPES, "time")
    _require_types(df, measures, (NumericType,), "value")
    typed = df.select(
        *keys,
        col(time_col).cast("timestamp_ntz"),
        *(col(name).cast("double") for name in measures),
    )
    return typed.unpivot([*keys, time_col], list(measures), "measure", "value").where(
        is_finite("value")
    )


def align(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Mapping[str, object],
    aggregate: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Pivot series from long to wide format in one aggregation, equivalent to a full outer join on ``index_cols``.

    ``pivot_values`` maps each output column to a value of ``pivot_col``. The output column is NULL
    wherever its series has no rows.
    """
    columns = {
        name: aggregate(when(col(pivot_col) == value, col(value_col)))
        for name, value in pivot_values.items()
    }
    return (
        df.where(col(pivot_col).isin(*pivot_values.values()))
        .groupBy(*index_cols)
        .agg(*alias_columns(**columns))
    )


def align_tables(
    df: DataFrame,
    others: Sequence[DataFrame],
    join_keys: Sequence[str],
    how: str = "outer",
) -> DataFrame:
    """Join the series of several tables on ``join_keys``, which must be unique within each table.

    ``outer`` keeps all keys, ``left`` those in ``df``, and ``inner`` those present in every table. The join is
    null-safe. Non-key column names must be unique across tables.
    """
    if how not in ("outer", "left", "inner"):
        raise ValueError(f"how must be 'outer', 'left' or 'inner', not {how!r}")
    value_cols = [
        name
        for table in (df, *others)
        for name in table.columns
        if name not in join_keys
    ]
    if len(set(value_cols)) < len(value_cols):
        raise ValueError("rename the value columns that several tables share")
    keyed = (
        table.withColumn("_axis", struct(*join_keys)).drop(*join_keys)
        for table in (df, *others)
    )
    return functools.reduce(
        lambda left, right: left.join(right, "_axis", how), keyed
    ).select("_axis.*", *value_cols)


def check_frequency(
    df: DataFrame, keys: Sequence[str], time_col: str, freq: Frequency | str
) -> DataFrame:
    """Count each series' duplicate rows per period, missing periods and rows not aligned to their period label."""
    freq = frequency(freq)
    periods = df.groupBy(*keys, freq.period(time_col).alias("period")).agg(
        count("*").alias("n_rows"),
        F.min(time_col).alias("first_date"),
        F.max(time_col).alias("last_date"),
        count_if(col(time_col) != freq.label(freq.period(time_col))).alias(
            "off_anchor_rows"
        ),
    )
    report = periods.groupBy(*keys).agg(
        *alias_columns(
            n_rows=F.sum("n_rows"),
            first_date=F.min("first_date"),
            last_date=F.max("last_date"),
            repeated_rows=F.sum("n_rows") - count("*"),
            missing_periods=F.max("period") - F.min("period") + 1 - count("period"),
            off_anchor_rows=F.sum("off_anchor_rows"),
        )
    )
    n_violations = (
        col("repeated_rows") + col("missing_periods") + col("off_anchor_rows")
    )
    return report.withColumn("conforms", n_violations == 0)


def slice_time(
    df: DataFrame, time_col: str, start: str, end: str | None = None
) -> DataFrame:
    """Filter to rows from ``start`` through ``end`` inclusive, using a predicate that supports pushdown.

    Each bound covers the full period its string specifies: ``"2017"`` is a year and ``"2017-12-31"`` a day.
    ``end`` defaults to ``start``.
    """
    data_type = df.schema[time_col].dataType
    lower = pd.Period(start).start_time
    upper = (pd.Period(end or start) + 1).start_time
    if isinstance(data_type, DateType):
        lower, upper = lower.ceil("D"), upper.ceil("D")
    lower, upper = (lit(str(bound)).cast(data_type) for bound in (lower, upper))
    return df.where((col(time_col) >= lower) & (col(time_col) < upper))


def row_index(keys: Sequence[str]) -> Column:
    """Return a panel row's zero-based position in its series."""
    return col("period") - F.min("period").over(Window.partitionBy(*keys))


def series_length(keys: Sequence[str]) -> Column:
    """Return the number of periods in a panel row's series."""
    return count("*").over(Window.partitionBy(*keys))


def is_before(keys: Sequence[str], position: int) -> Column:
    """Return whether a panel row precedes ``position``. Negative positions count from the end of the series."""
    return row_index(keys) < (
        position if position >= 0 else series_length(keys) + position
    )


def slice_rows(
    panel: DataFrame, keys: Sequence[str], start: int = 0, stop: int | None = None
) -> DataFrame:
    """Slice each series in a panel with Python ``[start:stop]`` semantics."""
    in_range = ~is_before(keys, start) & (
        lit(True) if stop is None else is_before(keys, stop)
    )
    return panel.withColumn("_inside", in_range).where("_inside").drop("_inside")


def split_label(
    keys: Sequence[str], n_train: int | None = None, n_test: int | None = None
) -> Column:
    """Label panel rows ``train`` or ``test``, given ``n_train`` leading periods or ``n_test`` trailing periods."""
    if (n_train is None) == (n_test is None):
        raise ValueError("give either n_train or n_test")
    split_index = lit(n_train) if n_test is None else series_length(keys) - n_test
    return when(row_index(keys) < split_index, "train").otherwise("test")
