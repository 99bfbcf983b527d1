"""Period totals and forecasts maintained incrementally by streaming aggregations.

Arbitrarily late rows are accepted, so there is no watermark and the state grows with the number of periods.
The state store is partitioned and disk-backed, and each micro-batch accesses only the keys it contains.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    dayofmonth,
    element_at,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from panelcast.functions.columns import ColumnOrName, with_columns_once, alias_columns
from panelcast.functions.datetimes import period_label
from panelcast.functions.frequencies import Frequency
from panelcast.functions.numbers import is_finite
from panelcast.models.holt_winters import final_holt_state
from panelcast.streaming.sinks import make_append_sink, upsert_available


def rejection_reason(time: str, value: str) -> Column:
    """Return the reason a row fails validation, or NULL if it has a time and a finite value."""
    return when(isnull(time), "no_time").when(
        ~coalesce(is_finite(value), lit(False)), "no_value"
    )


def count_distinct_days(date: ColumnOrName) -> Column:
    """Count the distinct dates within a single month by aggregating a bitmask with one bit per day."""
    return bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("long"), dayofmonth(date)))
    )


def _deduplicate_stream(stream: DataFrame, row_id: str) -> DataFrame:
    """Spark deduplicates a stream only after the shuffle, so a flood of copies is thinned out before it."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[row_id].unique(), batch[row_id]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [row_id]
    )


def resample_stream(
    stream: DataFrame,
    folder: str,
    row_id: str | None,
    keys: Sequence[str],
    time: str,
    value: str,
    freq: Frequency | str,
    aggregates: Mapping[str, Column],
    label: str = "label",
) -> DataFrame:
    """Aggregate the available input, upsert it into ``<folder>/periods``, and return that table.

    The table holds the ``aggregates`` per series and period. Rows missing a time or a finite value are quarantined
    in ``<folder>/set_aside`` with their ``reason``. For feeds with at-least-once delivery, pass ``row_id`` to
    deduplicate, at the cost of one state entry per row. Restarts alone never double-count a row.
    """
    validated_df = stream.withColumn("reason", rejection_reason(time, value))
    valid_df = validated_df.filter(isnull("reason"))
    if row_id:
        valid_df = _deduplicate_stream(valid_df, row_id)
    periods_df = valid_df.groupBy(*keys, period_label(time, freq).alias(label)).agg(
        *alias_columns(**aggregates)
    )
    quarantine_sink = make_append_sink(
        validated_df.dropna(subset="reason"), f"{folder}/set_aside"
    )
    return upsert_available(
        periods_df, f"{folder}/periods", [*keys, label], quarantine_sink
    )


def holt_stream(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    date: str,
    value: str,
    alpha: float,
    beta: float,
) -> DataFrame:
    """Upsert each daily series' Holt level, trend and next forecast into ``<folder>/forecasts``.

    A late value affects every subsequent step, so the state holds all (date, value) pairs of a series. Only
    series with new rows are recomputed. Rows with the same key and date must be exact duplicates; partial
    aggregation removes them before the shuffle, so the state is bounded by the number of calendar days.
    """
    valid_df = stream.filter(rejection_reason(date, value).isNull())
    series_df = valid_df.groupBy(*keys).agg(
        sort_array(collect_set(struct(date, value))).alias("points")
    )
    points = col("points")
    series_df = with_columns_once(series_df, values=points[value])
    series_df = with_columns_once(
        series_df, state=final_holt_state("values", alpha, beta)
    )
    forecasts_df = series_df.select(
        *keys,
        *alias_columns(
            n=size(points).cast("long"), last_date=element_at(points, -1)[date]
        ),
        "state.*",
        (col("state.level_value") + col("state.trend_value")).alias("next_forecast"),
    )
    return upsert_available(forecasts_df, f"{folder}/forecasts", keys)
