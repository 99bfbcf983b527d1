"""Operators that apply user-defined pandas functions.

A pandas function needs all of its input in one task's memory, so aggregate raw rows to periods first if a
group might not fit. Set ``max_rows`` to fail the job with a clear error when a group exceeds that size.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_list,
    count,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from panelcast.functions.frequencies import Frequency
from panelcast.operators.resample import anchor_frequencies, densify, stretch_for
from panelcast.workspace import repartition_across_cores


def _enforce_max_group_size(
    df: DataFrame, group_keys: Sequence[str], max_rows: int | None
) -> DataFrame:
    """Add a check that fails the job before a group larger than ``max_rows`` is loaded into memory."""
    if max_rows is None:
        return df
    message = f"a group of {', '.join(group_keys)} has more than {max_rows} rows; aggregate it first"
    counted_df = df.withColumn(
        "_rows", count("*").over(Window.partitionBy(*group_keys))
    )
    return counted_df.where(
        assert_true(col("_rows") <= max_rows, message).isNull()
    ).drop("_rows")


def resample_apply(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    freq: Frequency | str,
    aggregate: Callable[[pd.Series], object],
    result_type: DataType | str,
    max_rows: int | None = None,
) -> DataFrame:
    """Call ``aggregate`` on the non-null values of each period, in time order.

    Returns the keys, the period's ``label``, the number of values ``n`` and the ``result``, from each
    series' first period to its last. The function is not called for empty periods.
    """
    df, series_keys, [freq] = anchor_frequencies(df, keys, time, [freq])

    @pandas_udf(result_type)
    def aggregate_udf(periods: pd.Series) -> pd.Series:
        results = [
            aggregate(pd.Series(values)) if len(values) else None for values in periods
        ]
        return pd.Series(results, dtype=object)

    group_keys = [*series_keys, "period"]
    with_period = df.where(col(time).isNotNull()).select(
        *series_keys, freq.period(time).alias("period"), time, value
    )
    sorted_observations = sort_array(
        collect_list(when(col(value).isNotNull(), struct(time, value)))
    )
    periods = _enforce_max_group_size(
        repartition_across_cores(with_period, *group_keys), group_keys, max_rows
    ).groupBy(*group_keys)
    periods = periods.agg(sorted_observations[value].alias("values"))
    results = periods.select(
        *group_keys,
        size("values").cast("long").alias("n"),
        aggregate_udf("values").alias("result"),
    )
    dense_df = densify(results, series_keys, fill={"n": 0}, stretch=stretch_for(freq))
    return dense_df.select(*keys, freq.label("period").alias("label"), "n", "result")


def series_apply(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    transform: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    max_rows: int | None = None,
) -> DataFrame:
    """Call ``transform`` on each full series, sorted by time. It may return any number of rows matching ``schema``."""

    def sort_and_transform(pdf: pd.DataFrame) -> pd.DataFrame:
        return transform(pdf.sort_values(time, ignore_index=True))

    checked_df = _enforce_max_group_size(
        repartition_across_cores(df, *keys), keys, max_rows
    )
    return checked_df.groupBy(*keys).applyInPandas(sort_and_transform, schema)
