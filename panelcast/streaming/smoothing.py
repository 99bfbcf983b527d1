"""Rolling, expanding and exponentially weighted means over a feed with out-of-order rows.

Keeping one state object per series would buffer a hot key in a single task. Instead, each micro-batch uses
the range-partitioned operators for long series, and state is stored in three tables. ``accepted`` holds each
batch's valid rows, which are reread only until the watermark passes them and they are finalized. ``tails`` holds
the last finalized rows of each series, which seed its subsequent means; a batch reads and writes only the tails
of series with newly finalized rows. ``frontier`` records the watermark and the batches that still have pending rows.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    first,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from panelcast.functions.columns import alias_columns
from panelcast.operators import long_series, windows
from panelcast.operators.long_series import Recurrence
from panelcast.sources.store import BATCH, BatchTable, KeyedTable
from panelcast.streaming.aggregates import rejection_reason
from panelcast.streaming.sinks import Sink, process_available
from panelcast.workspace import checkpoint

# Sentinel batch ID for the rows flushed when the feed ends. It cannot collide with a real batch ID.
_FINAL_BATCH = -1

MEANS = ("rolling_mean", "mean_so_far", "ewma")


def _timestamp_literal(timestamp: dt.datetime | None) -> Column:
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


class _Watermark(NamedTuple):
    """Event-time watermark. Rows before ``settled_before`` are final; pending rows are in ``open_batches``."""

    settled_before: dt.datetime | None
    open_batches: list[int]


@dataclass(frozen=True)
class SmoothingConfig:
    """Column names, allowed lateness and smoothing parameters for a feed."""

    row_id: str
    keys: Sequence[str]
    time: str
    value: str
    arrival: str
    max_delay: dt.timedelta
    window: int
    alpha: float


class SmoothingJob:
    """Smooths a feed delivered in arrival-time order, storing its tables under ``folder``.

    Each row is written to ``results`` once, as soon as the watermark passes it and no earlier row can be
    accepted. Rejected rows are quarantined in ``set_aside`` with their reason.
    """

    def __init__(self, spark: SparkSession, folder: str, config: SmoothingConfig):
        self.folder, self.rules = folder, config
        self._reading = [config.row_id, *config.keys, config.time, config.value]
        self._results, self._set_aside, self._accepted, self._frontiers = (
            BatchTable(spark, f"{folder}/{name}")
            for name in ("results", "set_aside", "accepted", "frontier")
        )
        self._tails = KeyedTable(
            spark, f"{folder}/tails", config.keys, bucket_by=config.keys
        )

    def process(self, stream: DataFrame) -> None:
        """Process all available micro-batches of the feed."""
        process_available(Sink(stream, self.folder, self._handle))

    def finish(self) -> DataFrame:
        """Mark the feed as ended, flush the pending rows, and return all results."""
        next_batch_id = self._frontiers.batches()[-1] + 1
        watermark = self._frontier(before=next_batch_id)
        pending_df = self._unsettled(watermark, next_batch_id - 1).drop(BATCH)
        self._results.append(
            self._output(self._smooth(self._with_tails(pending_df, next_batch_id))),
            _FINAL_BATCH,
        )
        return self._results.read().drop(BATCH)

    def _output(self, smoothed_df: DataFrame) -> DataFrame:
        return smoothed_df.filter(isnull("age")).select(
            self.rules.row_id, *self.rules.keys, self.rules.time, *MEANS
        )

    def _rejection(self, cutoff: Column) -> Column:
        config = self.rules
        delay = col(config.arrival) - col(config.time)
        timing_reason = (
            when(delay < dt.timedelta(0), "early")
            .when(delay > config.max_delay, "late")
            .when(col(config.time) < cutoff, "out_of_turn")
        )
        return coalesce(rejection_reason(config.time, config.value), timing_reason)

    def _smooth(self, df: DataFrame) -> DataFrame:
        """Compute the means for new rows, identified by a NULL ``age``.

        The latest finalized row of each series (``age`` 1) carries the running aggregates of its full history.
        """
        config = self.rules
        value = col(self.rules.value)

        def build_term(name: str, increment: Column) -> Column:
            return when(isnull("age"), increment).when(col("age") == 1, col(name))

        recurrences = {
            "count": Recurrence(build_term("count", lit(1.0))),
            "total": Recurrence(build_term("total", value)),
            "ewma": Recurrence(
                when(isnull("age"), value).otherwise(col("ewma")),
                1 - config.alpha,
                config.alpha,
            ),
        }
        scanned_df = long_series.scan(
            df, config.keys, [config.time, config.row_id], recurrences
        )
        return long_series.with_chunked_windows(
            scanned_df.withColumn("mean_so_far", try_divide("total", "count")),
            config.keys,
            "row_no",
            config.window - 1,
            lambda window: {
                "rolling_mean": windows.rolling_mean(value, window, config.window)
            },
        )

    def _frontier(self, before: int) -> _Watermark:
        return (
            _Watermark(*self._frontiers.read([before - 1]).drop(BATCH).first())
            if before
            else _Watermark(None, [])
        )

    def _unsettled(self, watermark: _Watermark, latest_batch_id: int) -> DataFrame:
        accepted_df = self._accepted.read(
            sorted({*watermark.open_batches, latest_batch_id})
        )
        cutoff = watermark.settled_before
        return (
            accepted_df.filter(col(self.rules.time) >= _timestamp_literal(cutoff))
            if cutoff
            else accepted_df
        )

    def _with_tails(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``df`` and union it with the tails of its series as they were before ``batch_id``."""
        placeholders = {
            "age": lit(None).cast("int"),
            **dict.fromkeys(("count", "total", "ewma"), lit(0.0)),
        }
        new_df = df.distinct().withColumns(placeholders)
        tails_df = self._tails.lookup(df, before=batch_id)
        return (
            new_df
            if tails_df is None
            else new_df.union(tails_df.select(inline("tail")).select(*new_df.columns))
        )

    def _new_tails(self, smoothed_df: DataFrame) -> DataFrame:
        config = self.rules
        newest_first = Window.partitionBy(*config.keys).orderBy(
            desc(config.time), desc(config.row_id)
        )
        tails_df = smoothed_df.withColumn("age", row_number().over(newest_first))
        # The EWMA of a constant is that constant, so filling the tail with the latest EWMA seeds the next scan.
        tails_df = tails_df.filter(col("age") <= config.window).withColumn(
            "ewma", first("ewma").over(newest_first)
        )
        tail_struct = struct(*self._reading, "age", "count", "total", "ewma")
        return tails_df.groupBy(*config.keys).agg(
            collect_list(tail_struct).alias("tail")
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._results.has(_FINAL_BATCH):
            raise RuntimeError(f"the feed of {self.folder} was declared ended")
        config = self.rules
        watermark = self._frontier(before=batch_id)
        previous_cutoff = _timestamp_literal(watermark.settled_before)
        cutoff_expr = greatest(
            previous_cutoff,
            F.max(config.arrival).cast("timestamp_ntz") - config.max_delay,
        )
        cutoff = _timestamp_literal(batch_df.agg(cutoff_expr).first()[0])

        batch_df = batch_df.withColumn("reason", self._rejection(previous_cutoff))
        self._set_aside.append(batch_df.dropna(subset="reason"), batch_id)
        self._accepted.append(
            batch_df.filter(isnull("reason")).select(*self._reading), batch_id
        )

        pending_df = self._unsettled(watermark, batch_id)
        is_final = col(config.time) < cutoff
        smoothed_df = checkpoint(
            self._smooth(
                self._with_tails(pending_df.filter(is_final).drop(BATCH), batch_id)
            )
        )
        self._results.append(self._output(smoothed_df), batch_id)
        self._tails.upsert(self._new_tails(smoothed_df), batch_id)
        watermark_cols = alias_columns(
            settled_before=cutoff, open_batches=collect_set(BATCH)
        )
        self._frontiers.append(
            pending_df.filter(~is_final).agg(*watermark_cols), batch_id
        )
