"""Series of any length stored as rows of arrays, sorted once and then split into the segments each operator needs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from panelcast.functions.columns import ColumnOrName, alias_columns
from panelcast.functions.numbers import floor_div
from panelcast.operators.long_series import (
    BLOCK,
    estimate_block_count,
    same_keys_as_previous,
    sort_into_blocks,
)
from panelcast.operators.packed import pack
from panelcast.segmented import trees
from panelcast.segmented.trees import INFLOW, PART, PARTS, SERIES, SUMMARY
from panelcast.workspace import checkpoint, repartition_across_cores, task_count

ROWS_PER_SEGMENT = 2048
# A task holds all its segments in memory while collecting them, so scale the task count rather than the task size.
VALUES_PER_TASK = 2_000_000

# Metadata columns: the series length, its first period, the offset in the series of a row's first non-lookback value,
# and the number of lookback values that precede it in a segment.
LENGTH = "_n"
START = "_start"
FIRST = "_first"
LEAD = "_lead"


def series_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a struct that serves as a null-safe join key, even when ``keys`` is empty."""
    return struct(*keys, lit(0).alias(SERIES)).alias(SERIES)


def with_keys(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the original keys, followed by ``columns``."""
    return rows.select(f"{SERIES}.*", *columns).drop(SERIES)


def with_incoming_states(segments_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Left-join each segment to its incoming state. Only the states are shuffled, and the segments are not sorted."""
    return segments_df.join(states_df.hint("shuffle_hash"), [SERIES, PART], "left")


class _Result(NamedTuple):
    names: list[str]
    arrays: Column
    inflows: DataFrame


@dataclass(frozen=True)
class Segments:
    """One row per series and ``PART``, with an array for each of ``columns``.

    Each array starts with up to ``lookback`` values from preceding segments. Operators add ``results``: arrays with one
    element per non-lookback value. :meth:`to_rows` computes all results in one pass and explodes them into rows.
    """

    rows: DataFrame
    columns: tuple[str, ...]
    lookback: int
    size: int
    most_parts: int
    results: tuple[_Result, ...] = ()

    def require(self, lookback: int, size: int = 1) -> None:
        if self.lookback < lookback or self.size < size:
            raise ValueError(
                f"this needs segments of {size} values or more, with a lookback of {lookback}"
            )

    def reduce(self, summary: Column, merge: trees.MergeFunction) -> DataFrame:
        """Merge the ``summary`` of each segment into the ``SUMMARY`` of its series."""
        return trees.reduce(self._nodes(summary), self.most_parts, merge)

    def sweep(
        self,
        summary: Column,
        merge: trees.MergeFunction,
        downsweep: trees.DownsweepFunction,
        kind: str,
    ) -> DataFrame:
        """Compute each segment's incoming state from the segment summaries; see :func:`trees.sweep`."""
        return trees.sweep(
            self._nodes(summary), self.most_parts, merge, downsweep, kind
        )

    def compute(
        self,
        kernel: Callable[..., tuple],
        fields: str,
        inputs: Sequence,
        states_df: DataFrame,
    ) -> "Segments":
        """Add the array ``fields`` that ``kernel`` computes from a segment's ``inputs`` and incoming state (or None)."""
        schema = StructType.fromDDL(fields)
        if conflicts := set(schema.names) & set(self.columns).union(
            *(result.names for result in self.results)
        ):
            raise ValueError(f"the series already have {sorted(conflicts)}")
        state_column = f"{INFLOW}_{len(self.results)}"
        arrays = trees.array_udf(kernel, schema)(*inputs, state_column)
        result = _Result(
            schema.names, arrays, states_df.withColumnRenamed(INFLOW, state_column)
        )
        return replace(self, results=(*self.results, result))

    def to_rows(self, position: str = "period") -> DataFrame:
        """Explode to one row per value, with the keys, its ``position``, the series columns and the results."""
        df = self.rows
        arrays = [
            F.slice(name, col(LEAD) + 1, self.size).alias(name) for name in self.columns
        ]
        # Run all joins first, because Spark loses partitioning information after a Python UDF.
        for i, result in enumerate(self.results):
            df = with_incoming_states(df, result.inflows)
            arrays += [col(f"_result_{i}")[name].alias(name) for name in result.names]
        df = df.withColumns(
            {f"_result_{i}": result.arrays for i, result in enumerate(self.results)}
        )
        df = df.select(
            SERIES,
            START,
            FIRST,
            posexplode(arrays_zip(*arrays)).alias("_index", "_values"),
        )
        return with_keys(
            df, (col(START) + col(FIRST) + col("_index")).alias(position), "_values.*"
        )

    def _nodes(self, summary: Column) -> DataFrame:
        return self.rows.select(SERIES, PART, PARTS, summary.alias(SUMMARY))


@dataclass(frozen=True)
class LongSeries:
    """Keyed series, checkpointed to shared storage as ``pieces``: variable-size chunks of consecutive values.

    ``extents`` lists position ranges that together cover each series, along with the series length. ``longest`` is an
    upper bound on the length of any series, and ``total`` is an upper bound on their combined length.

    Create instances with :meth:`of` or :meth:`of_periods`. Operators can then reuse them without another sort.
    """

    pieces: DataFrame
    extents: DataFrame
    columns: tuple[str, ...]
    longest: int
    total: int
    segment_rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        columns: Sequence[str],
        drop_copies: bool = False,
        segment_rows: int = ROWS_PER_SEGMENT,
    ) -> "LongSeries":
        """Build series from raw rows, one per time step, at positions 0, 1, 2, ...

        ``order`` must be unique within a series. Drop rows with missing values first, since every result that depends
        on one is NULL. Rows are shuffled once, into evenly sized range partitions regardless of series length.
        ``drop_copies`` also deduplicates rows; if a row may have millions of duplicates, use ``distinct`` instead.
        """
        blocks_df = sort_into_blocks(
            rows, keys, order, drop_copies, estimate_block_count(rows)
        ).select(*keys, BLOCK, *columns)
        arrays = (array(name).alias(name) for name in columns)
        schema_df = blocks_df.select(
            *keys, BLOCK, lit(0).cast("long").alias(FIRST), *arrays
        )
        chunks_df = checkpoint(
            blocks_df.mapInArrow(
                partial(_pack_block, keys=keys, columns=columns), schema_df.schema
            )
        )
        chunks_df = chunks_df.select(series_key(keys), BLOCK, FIRST, *columns)

        counts_df = chunks_df.groupBy(SERIES, BLOCK).agg(
            F.sum(F.size(columns[0])).alias("_count")
        )
        preceding_window = (
            Window.partitionBy(SERIES)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = {
            "_before": F.sum("_count").over(preceding_window),
            LENGTH: F.sum("_count").over(Window.partitionBy(SERIES)),
        }
        counts_df = checkpoint(counts_df.withColumns(totals))
        # Safe to broadcast: at most one row per partition, as only a block's first series can start in an earlier block.
        offsets_df = broadcast(
            counts_df.dropna(subset="_before").select(SERIES, BLOCK, "_before")
        )
        block_offset = coalesce("_before", lit(0))
        chunk_offset = (col(FIRST) + block_offset).alias(FIRST)
        chunks_df = chunks_df.join(offsets_df, [SERIES, BLOCK], "left").select(
            SERIES, chunk_offset, *columns
        )
        extents = counts_df.select(
            SERIES, lit(0).alias(START), LENGTH, block_offset.alias(FIRST), "_count"
        )
        return cls(
            chunks_df,
            extents,
            tuple(columns),
            *_get_max_and_total_length(extents),
            segment_rows,
        )

    @classmethod
    def of_periods(
        cls,
        periods: DataFrame,
        keys: Sequence[str],
        fill: float | None = None,
        segment_rows: int = ROWS_PER_SEGMENT,
    ) -> "LongSeries":
        """Build series from one ``period`` and ``value`` row per period, spanning the first to the last non-null value.

        Missing or NULL periods are set to ``fill``, or forward-filled by default, without being materialised as rows.
        """
        bucket = floor_div(col("period"), segment_rows).alias(PART)
        non_null_df = periods.dropna(subset="value").select(
            series_key(keys), bucket, "period", "value"
        )
        packed_df = checkpoint(pack(non_null_df, [SERIES, PART], fill))
        ordered_window = Window.partitionBy(SERIES).orderBy(PART)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        start = col("start")
        end = col("start") + col("n")
        series_start = F.min("start").over(full_window)
        extent_columns = {
            START: series_start,
            LENGTH: F.max(end).over(full_window) - series_start,
            FIRST: start - series_start,
            "_count": coalesce(lead("start").over(ordered_window), end) - start,
        }
        fill_value = coalesce(lit(fill), element_at("values", -1)).alias("filler")
        ranges_df = checkpoint(
            packed_df.select(SERIES, PART, "start", "n", fill_value).withColumns(
                extent_columns
            )
        )

        gaps_df = ranges_df.filter(col("_count") > col("n"))
        gaps_df = gaps_df.withColumn(
            "offset", explode(sequence("n", col("_count") - 1, lit(segment_rows)))
        )
        fill_count = least(col("_count") - col("offset"), lit(segment_rows)).cast("int")
        chunks_df = packed_df.join(ranges_df, [SERIES, PART]).select(
            SERIES, FIRST, col("values").alias("value")
        )
        chunks_df = chunks_df.union(
            gaps_df.select(
                SERIES, col(FIRST) + col("offset"), array_repeat("filler", fill_count)
            )
        )
        extents = ranges_df.select(SERIES, *extent_columns)
        return cls(
            chunks_df,
            extents,
            ("value",),
            *_get_max_and_total_length(extents),
            segment_rows,
        )

    def select(self, *columns: str) -> "LongSeries":
        """Keep only ``columns``, so that unused columns are not shuffled."""
        return replace(self, columns=columns)

    def at_least(self, length: int) -> "LongSeries":
        """Keep only the series with at least ``length`` values."""
        return replace(self, extents=self.extents.filter(col(LENGTH) >= length))

    def with_totals(self, **aggregates: Column) -> "LongSeries":
        """Attach ``aggregates``, computed over all arrays of a series, to each of its segments."""
        return self.with_facts(
            self.pieces.groupBy(SERIES).agg(*alias_columns(**aggregates))
        )

    def with_facts(self, attributes_df: DataFrame) -> "LongSeries":
        """Attach ``attributes_df``, which has one row per ``SERIES``, to each segment. Unmatched series are dropped."""
        return replace(self, extents=self.extents.join(attributes_df, SERIES))

    def segments(self, lookback: int = 0, min_size: int = 1) -> Segments:
        """Split each series at fixed positions, so that results do not depend on the input partitioning."""
        size = max(self.segment_rows, min_size)
        offset = col(FIRST)
        count = F.size(self.columns[0])
        part = col(PART)
        overlapping_parts = sequence(
            floor_div(offset, size), floor_div(offset + count - 1 + lookback, size)
        )
        start = greatest(part * size - lookback - offset, lit(0))
        end = least((part + 1) * size - offset, count)
        chunk_slice = struct(
            FIRST,
            *(
                F.slice(name, start + 1, end - start).alias(name)
                for name in self.columns
            ),
        )
        slices_df = self.pieces.withColumn(PART, explode(overlapping_parts)).select(
            SERIES, PART, chunk_slice.alias("share")
        )
        grouped = slices_df.repartition(
            self._tasks(size, lookback), SERIES, PART
        ).groupBy(SERIES, PART)
        grouped = grouped.agg(sort_array(collect_list("share")).alias("_shares"))

        # Each extent lists the segments that start in it, so that no single task enumerates an entire series.
        first_part = ceil(offset / size)
        last_part = floor_div(offset + col("_count") - 1, size)
        metadata_df = repartition_across_cores(
            self.extents.filter(first_part <= last_part), SERIES, FIRST
        )
        metadata_df = metadata_df.withColumn(
            PART, explode(sequence(first_part, last_part))
        ).drop(FIRST, "_count")
        metadata_df = metadata_df.withColumn(PARTS, ceil(col(LENGTH) / size))
        segments_df = grouped.join(
            metadata_df.hint("shuffle_hash"), [SERIES, PART]
        ).select(
            *metadata_df.columns,
            (part * size).alias(FIRST),
            least(part * size, lit(lookback)).cast("int").alias(LEAD),
            *(flatten(col("_shares")[name]).alias(name) for name in self.columns),
        )
        return Segments(
            segments_df,
            self.columns,
            lookback,
            size,
            most_parts=-(-self.longest // size),
        )

    def _tasks(self, size: int, lookback: int) -> int:
        """Return a task count that limits the data per task and divides evenly across cores."""
        spark = self.pieces.sparkSession
        num_values = len(self.columns) * self.total * (size + lookback) // size
        return task_count(
            spark,
            per_core=1
            + num_values // (VALUES_PER_TASK * spark.sparkContext.defaultParallelism),
        )


def numbers(name: str) -> Column:
    """Cast a segment's array column to ``array<double>``."""
    return col(name).cast("array<double>")


def _get_max_and_total_length(extents: DataFrame) -> tuple[int, int]:
    max_length, total_length = extents.agg(F.max(LENGTH), F.sum("_count")).first()
    return max_length or 0, total_length or 0


def _pack_block(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack each series' rows in a batch into one row of arrays, with their offset among its rows in the block."""
    previous_key, rows_seen = None, 0
    for batch in filter(len, batches):
        bounds = np.append(
            np.flatnonzero(~same_keys_as_previous(batch, keys)), len(batch)
        ).astype(np.int32)
        chunk_keys = batch.select([*keys, BLOCK]).take(bounds[:-1])
        offsets = np.zeros(len(bounds) - 1, np.int64)
        if previous_key is not None and chunk_keys[:1].equals(previous_key):
            offsets[0] = rows_seen
        previous_key = chunk_keys[-1:]
        rows_seen = offsets[-1] + bounds[-1] - bounds[-2]
        arrays = {
            name: pa.ListArray.from_arrays(bounds, batch[name]) for name in columns
        }
        yield pa.record_batch(
            {
                **dict(zip(chunk_keys.schema.names, chunk_keys.columns)),
                FIRST: offsets,
                **arrays,
            }
        )
