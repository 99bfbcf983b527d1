"""Archive rolling-origin autoregression forecasts and measure their accuracy."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    get,
    posexplode,
    sqrt,
    transform,
)

from panelcast.functions import arrays
from panelcast.functions.columns import null_safe_join, alias_columns
from panelcast.models import autoregression
from panelcast.models.forecast import forecast_linear, forecast_rows, normal_bounds
from panelcast.operators.long_series import same_keys_as_previous
from panelcast.operators.packed import pack
from panelcast.sources.store import BATCH, BatchTable
from panelcast.workspace import repartition_across_cores


@dataclass(frozen=True)
class ForecastArchive:
    """An append-only forecast archive. ``table`` has one row per series, ``origin`` and ``step``.

    A series' first origin is its ``min_periods``-th period. ``level`` is the confidence level of the intervals.
    """

    table: BatchTable
    keys: Sequence[str]
    lags: Sequence[int]
    horizon: int
    min_periods: int
    level: float = 0.95

    def update(self, series: DataFrame) -> DataFrame:
        """Append forecasts for the origins of the packed ``series`` not yet archived, and return the full archive.

        Origins whose regression is singular or fits perfectly are skipped.
        """
        origins = transform(
            arrays.int_range(col("n"), self.min_periods), lambda n: col("start") + n - 1
        )
        if self.table.batches():
            archived_origins = (
                self.table.read()
                .groupBy(*self.keys)
                .agg(collect_set("origin").alias("issued"))
            )
            series = repartition_across_cores(
                null_safe_join(series, archived_origins, self.keys, "left"), *self.keys
            )
            origins = array_except(origins, coalesce("issued", array()))
        models = autoregression.fit_at_origins(
            series, self.keys, self.lags, origins
        ).filter(~col("perfect"))
        forecasted = forecast_linear(
            models.withColumn("origin", col("last_period")), self.horizon
        )
        self.table.append(forecast_rows(forecasted, [*self.keys, "origin"], self.level))
        return self.table.read().drop(BATCH)


def _pack_consecutive_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect consecutive rows with the same keys into one row of arrays, batch by batch and without sorting."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offsets = np.append(
                np.flatnonzero(~same_keys_as_previous(batch, keys)), len(batch)
            ).astype(np.int32)
            list_columns = {
                name: pa.ListArray.from_arrays(offsets, batch[name]) for name in columns
            }
            yield pa.record_batch(
                {key: batch[key].take(offsets[:-1]) for key in keys} | list_columns
            )

    template = df.select(*keys, *(array(name).alias(name) for name in columns))
    return df.select(*keys, *columns).mapInArrow(
        pack_batches, template.schema.toNullable()
    )


def accuracy_by_step(
    forecasts: DataFrame,
    actuals: DataFrame,
    keys: Sequence[str],
    level: float | None = None,
) -> DataFrame:
    """Compute ``n_scored``, ``bias``, ``mae``, ``rmse`` and interval ``coverage`` per series and ``step``.

    ``actuals`` has one ``value`` per observed ``period``. Errors are forecast minus actual.

    Forecasts far outnumber actuals, so they are shuffled as plain arrays and never sorted. For normal intervals,
    such as an archive's, pass their ``level`` to shuffle only ``std_error`` instead of both bounds.
    """
    columns = [
        "step",
        "period",
        "forecast",
        *(["std_error"] if level else ["lower_bound", "upper_bound"]),
    ]
    observed = pack(
        actuals.withColumn("_period", col("period")), keys, _periods="_period"
    )
    observed = observed.select(*keys, "start", "values", "_periods")
    joined = null_safe_join(
        _pack_consecutive_rows(forecasts, keys, columns),
        observed.hint("shuffle_hash"),
        keys,
    )
    exploded = joined.select("*", posexplode("step").alias("_index", "_step"))
    exploded = exploded.select(
        *observed.columns, *(get(name, "_index").alias(name) for name in columns)
    )
    # Gaps are forward-filled with the previous period, so they never match a forecast.
    offset = (col("period") - col("start")).try_cast("int")
    scored = exploded.filter(get("_periods", offset) == col("period")).withColumn(
        "value", get("values", offset)
    )
    scored = scored.withColumns(normal_bounds(level)) if level else scored
    error = col("forecast") - col("value")
    covered = col("value").between(col("lower_bound"), col("upper_bound"))
    return scored.groupBy(*keys, "step").agg(
        *alias_columns(
            n_scored=count("*").cast("int"),
            bias=avg(error),
            mae=avg(F.abs(error)),
            rmse=sqrt(avg(error * error)),
            coverage=avg(covered.cast("int")),
        )
    )
