"""Packed series: one row per series, with its first period ``start``, length ``n`` and ``values``.

Only period aggregates are packed, never raw rows, so array size is bounded by the number of periods: a
century of months is 1,200 values. All later steps are row-wise, so Spark can distribute them evenly
regardless of key skew.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelcast.functions import arrays
from panelcast.functions.columns import ColumnOrName, with_columns_once, unpivot
from panelcast.functions.frequencies import Frequency, frequency, is_sub_hourly
from panelcast.functions.numbers import finite_or_null
from panelcast.kernels.ragged import Ragged
from panelcast.operators.resample import aggregate_periods
from panelcast.workspace import repartition_across_cores

SKIP_REASON = "skip_reason"
_ORIGINAL_SIZE = "_original_size"


def _fill_gaps(points: Column, field: str, fill: float | None) -> Column:
    def fill_to_next_point(point: Column, index: Column) -> Column:
        n_periods = coalesce(
            get(points, index + 1)["period"] - point["period"], lit(1)
        ).cast("int")
        if fill is None:
            return array_repeat(point[field], n_periods)
        return concat(F.array(point[field]), array_repeat(lit(fill), n_periods - 1))

    return flatten(transform(points, fill_to_next_point))


def _points_to_arrays(
    series: DataFrame, fields: Mapping[str, str], fill: float | None = None
) -> DataFrame:
    """Convert ``_points`` (structs sorted by ``period``) to one dense array per field, with a value per period."""
    points = col("_points")
    filled = {name: _fill_gaps(points, field, fill) for name, field in fields.items()}
    series = with_columns_once(
        series, start=get(points, 0)["period"], n_valued=size(points), **filled
    )
    return series.withColumn("n", size("values")).drop("_points")


def _collect_points(
    periods: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    point = when(col("value").isNotNull(), struct("period", "value", *extra_cols))
    return periods.groupBy(*keys).agg(sort_array(collect_list(point)).alias("_points"))


def pack(
    periods: DataFrame,
    keys: Sequence[str],
    fill: float | None = None,
    **extra_cols: str
) -> DataFrame:
    """Pack rows of ``period`` and ``value``, one per period, from a series' first value to its last.

    Missing or NULL periods are set to ``fill``, or forward-filled by default. ``n_valued`` counts the
    observed periods, and a series with none has ``n = 0``. Each keyword argument packs an extra column into
    an array of that name, aligned with ``values``.
    """
    collected = _collect_points(
        repartition_across_cores(periods, *keys), keys, *extra_cols.values()
    )
    return _points_to_arrays(collected, {"values": "value", **extra_cols}, fill)


def pack_columns(
    panel: DataFrame, keys: Sequence[str], variable_col: str, columns: Sequence[str]
) -> DataFrame:
    """Pack each of a panel's ``columns`` as a separate series, identified by the new key ``variable_col``."""
    unpivoted = unpivot(
        panel, variable_col, "value", {column: column for column in columns}
    )
    return _points_to_arrays(
        _collect_points(unpivoted, [*keys, variable_col]), {"values": "value"}
    )


def pack_latest(series: DataFrame, points: Column, n_periods: int) -> DataFrame:
    """Pack the last ``n_periods`` periods of each row's ``points``, sorted structs of ``period`` and ``value``."""
    series = with_columns_once(series, _points=points)
    min_period = try_element_at("_points", lit(-1))["period"] - (n_periods - 1)
    clamped = transform(
        "_points",
        lambda point: point.withField("period", greatest(point["period"], min_period)),
    )
    return _points_to_arrays(
        with_columns_once(series, _points=clamped), {"values": "value"}
    ).drop("n_valued")


def to_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    freq: Frequency | str,
    latest: int | None = None,
) -> DataFrame:
    """Average the finite values per period and pack them, forward-filling empty periods.

    ``latest`` keeps only that many trailing periods. It is required for sub-hourly frequencies, where
    arrays could otherwise grow too large; use :mod:`panelcast.segmented` to process such series in full.
    """
    if latest is None and is_sub_hourly(frequency(freq)):
        raise ValueError(
            "say how many latest periods to pack at a frequency below an hour, or use a LongSeries"
        )
    means = aggregate_periods(
        df, keys, time_col, freq, {"value": avg(finite_or_null(value_col))}
    )
    if latest is None:
        return pack(means, keys)
    recency_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(isnull("value"), desc("period"))
    )
    recent = means.withColumn("_age", recency_rank).where(col("_age") <= latest)
    return pack_latest(_collect_points(recent, keys), col("_points"), latest)


def unpack(
    series: DataFrame, passthrough_cols: Sequence[str], **columns: str
) -> DataFrame:
    """Explode to one row per ``period``. Each keyword maps an output column to a source array of length ``n``."""
    zipped = arrays_zip(*(col(array).alias(name) for name, array in columns.items()))
    exploded = series.select(
        *passthrough_cols, "start", posexplode(zipped).alias("_index", "_elements")
    )
    return exploded.select(
        *passthrough_cols, (col("start") + col("_index")).alias("period"), "_elements.*"
    )


def last_period() -> Column:
    """Return the period of a packed series' last value."""
    return col("start") + col("n") - 1


def value_scale(series: DataFrame) -> Column:
    """Return the maximum absolute original value, which sets the scale of floating-point error in derived values."""
    return (
        col(_ORIGINAL_SIZE)
        if _ORIGINAL_SIZE in series.columns
        else arrays.max_abs("values")
    )


def drop_constant_series(series: DataFrame) -> DataFrame:
    """Drop series that are constant within floating-point tolerance."""
    return series.where(~arrays.is_constant("values", value_scale(series)))


def replace_values(series: DataFrame, values: Column) -> DataFrame:
    """Replace ``values`` with derived values that end at the same period, such as differences or residuals."""
    series = with_columns_once(
        series, values=values, **{_ORIGINAL_SIZE: value_scale(series)}
    )
    return series.withColumns(
        {"start": col("start") + col("n") - size("values"), "n": size("values")}
    )


def explode_variants(
    series: DataFrame, label_col: str, variants: dict[object, Column]
) -> DataFrame:
    """Return one row per series and variant. ``variants`` maps each label to an array derived from ``values``."""
    labelled = series.withColumn(label_col, explode(lit(list(variants))))
    cases = (
        when(col(label_col) == label, values) for label, values in variants.items()
    )
    return replace_values(labelled, coalesce(*cases))


def hold_out(series: DataFrame, n_periods: Column | int) -> DataFrame:
    """Move each series' last ``n_periods`` values from ``values`` to ``held_out``."""
    train_values = arrays.head("values", col("n") - n_periods)
    return with_columns_once(
        series, values=train_values, held_out=arrays.tail("values", n_periods)
    ).withColumn("n", size("values"))


def screen(series: DataFrame, **skip_conditions: Column) -> DataFrame:
    """Set ``skip_reason`` to the name of the first matching condition, preserving any existing reason."""
    reasons = [when(condition, name) for name, condition in skip_conditions.items()]
    if SKIP_REASON in series.columns:
        reasons.insert(0, col(SKIP_REASON))
    return with_columns_once(series, **{SKIP_REASON: coalesce(*reasons)})


def filter_usable(screened: DataFrame) -> DataFrame:
    """Return the series that passed :func:`screen`."""
    return screened.where(col(SKIP_REASON).isNull()).drop(SKIP_REASON)


def skipped(screened: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, length and ``skip_reason`` of the series that failed :func:`screen`."""
    return screened.where(col(SKIP_REASON).isNotNull()).select(*keys, "n", SKIP_REASON)


def map_batches(
    series: DataFrame,
    kernel: Callable[..., pa.StructArray | list],
    fields: str,
    *inputs: ColumnOrName
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch of series, adding the columns in the DDL string ``fields``.

    The kernel receives array inputs as :class:`Ragged` and other inputs as NumPy vectors. It returns a
    struct array, or a list with one tuple or None per series. Only ``inputs`` are serialised to Python.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def to_kernel_input(column: pa.Array) -> object:
        if isinstance(column, pa.ListArray):
            return Ragged.from_arrow(column)
        return column.to_numpy(zero_copy_only=False)

    def run_kernel(*columns: pa.Array) -> pa.Array:
        # Degenerate series are expected to produce NaN, which kernels convert to NULL.
        with np.errstate(all="ignore"):
            result = kernel(*map(to_kernel_input, columns))
        return (
            result.cast(arrow_type)
            if isinstance(result, pa.Array)
            else pa.array(result, arrow_type)
        )

    passthrough_cols = [name for name in series.columns if name not in schema.names]
    # Wrap the UDF in a generator so that a downstream filter on its output cannot make Spark evaluate it twice.
    return series.select(
        *passthrough_cols, inline(F.array(arrow_udf(run_kernel, schema)(*inputs)))
    )


def map_series(
    series: DataFrame,
    kernel: Callable[..., tuple | None],
    fields: str,
    *inputs: ColumnOrName
) -> DataFrame:
    """Like :func:`map_batches`, for a kernel that takes one series and returns a tuple, or None for NULLs."""
    return map_batches(
        series,
        lambda *columns: [kernel(*row) for row in zip(*columns)],
        fields,
        *inputs
    )
