"""Apply user-defined pandas functions to series or periods that do not fit in a task's memory.

Any function can be streamed: a single task passes it its group in order, a few thousand rows at a time. Functions
defined as a :class:`StatefulTransform` or :class:`MergeableAggregate` are also parallelised across tasks.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from panelcast.functions.frequencies import Frequency
from panelcast.operators.long_series import same_keys_as_previous
from panelcast.operators.resample import anchor_frequencies, densify, stretch_for
from panelcast.segmented.series import (
    LEAD,
    ROWS_PER_SEGMENT,
    LongSeries,
    Segments,
    series_key,
    with_incoming_states,
    with_keys,
)
from panelcast.segmented.trees import INFLOW, PART, PARTS, SERIES, SUMMARY, array_udf
from panelcast.session import session_settings
from panelcast.workspace import checkpoint, repartition_across_cores

# Maps the consecutive chunks of one series to any number of pandas DataFrames.
StreamedTransform = Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]]
# Reduces the consecutive chunks of one period's values to a single result.
StreamedAggregate = Callable[[Iterator[pd.Series]], object]


@dataclass(frozen=True)
class StatefulTransform:
    """A transform whose ``step(state, chunk)`` returns the next state and output rows. The initial state is None.

    It must be deterministic and independent of chunk boundaries. Many such functions depend only on recent values, so
    each segment estimates its initial state from the preceding ``warm_up`` rows, and the estimate is validated against
    the previous segment's final state. Mismatched segments are retried up to ``repairs`` times. A series that has still
    not converged, e.g. for a running count, falls back to streaming. The result is exact either way.
    """

    step: Callable[[object, pd.DataFrame], tuple[object, pd.DataFrame]]
    warm_up: int = 128
    repairs: int = 4

    def __call__(self, chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for chunk in chunks:
            state, pdf = self.step(state, chunk)
            yield pdf


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate built from partial results: ``summarise`` creates, ``merge`` combines and ``finish`` finalises them.

    ``merge`` receives the earlier partial result first. It must be associative, but need not be commutative.
    """

    summarise: Callable[[pd.Series], object]
    merge: Callable[[object, object], object]
    finish: Callable[[object], object]


def transform_series(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: StatefulTransform | StreamedTransform,
    schema: StructType | str,
    segment_rows: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Apply ``transform`` to the non-key columns of each series, sorted by ``order``.

    ``order`` must uniquely identify the rows of a series. Returns the keys and the output columns in ``schema``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [name for name in rows.columns if name not in keys]
    if not isinstance(transform, StatefulTransform):
        return _apply_streamed_transform(rows, keys, order, columns, transform, schema)
    segments = LongSeries.of(
        rows, keys, order, columns, segment_rows=segment_rows
    ).segments(transform.warm_up)
    segments = _stored(segments)
    states, unresolved_series = _resolve_initial_states(segments, transform)
    if unresolved_series is None:
        return _transform_segments(segments, states, transform, schema)

    # Include the segment in the join key to avoid shuffling a whole series into one partition.
    unresolved_keys = unresolved_series.select(
        SERIES, explode(sequence(lit(0), col(PARTS) - 1)).alias(PART)
    )
    resolved = replace(
        segments, rows=segments.rows.join(unresolved_keys, [SERIES, PART], "anti")
    )
    unresolved = replace(
        segments, rows=segments.rows.join(unresolved_keys, [SERIES, PART], "semi")
    )
    streamed = _apply_streamed_transform(
        unresolved.to_rows("_position"), keys, ["_position"], columns, transform, schema
    )
    return _transform_segments(resolved, states, transform, schema).union(streamed)


def aggregate_periods(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    freq: Frequency | str,
    aggregate: MergeableAggregate | StreamedAggregate,
    result_type: DataType | str,
    segment_rows: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Apply ``aggregate`` to each period's non-null values, sorted by ``order``, which starts with the time column.

    Returns the keys, the period ``label``, the value count ``n`` and the ``result``, from each series' first non-empty
    period to its last. The function is not called for empty periods.
    """
    result_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    rows, key_columns, [freq] = anchor_frequencies(
        rows.dropna(subset=[order[0], value]), keys, order[0], [freq]
    )
    rows = rows.withColumn("period", freq.period(order[0]))
    group_keys = [*key_columns, "period"]
    if isinstance(aggregate, MergeableAggregate):
        results = _merge_partial_aggregates(
            LongSeries.of(rows, group_keys, order, [value], segment_rows=segment_rows),
            aggregate,
            result_type,
        )
    else:
        schema = StructType.fromDDL("n long").add("result", result_type)
        results = _apply_streamed_transform(
            rows,
            group_keys,
            order,
            [value],
            partial(_count_and_aggregate, aggregate=aggregate),
            schema,
        )
    dense = densify(results, key_columns, fill={"n": 0}, stretch=stretch_for(freq))
    return dense.select(*keys, freq.label("period").alias("label"), "n", "result")


def _count_and_aggregate(
    chunks: Iterator[pd.DataFrame], aggregate: StreamedAggregate
) -> Iterator[pd.DataFrame]:
    n = 0

    def iter_values() -> Iterator[pd.Series]:
        nonlocal n
        for chunk in chunks:
            n += len(chunk)
            yield chunk.iloc[:, 0]

    result = pd.Series([aggregate(iter_values())], dtype=object)
    # The aggregate may not exhaust the iterator, so count any remaining rows too.
    yield pd.DataFrame({"n": n + sum(map(len, chunks)), "result": result})


def _to_keyed_batch(
    series: pa.Array, pdf: pd.DataFrame, schema: pa.Schema
) -> pa.RecordBatch:
    """Convert ``pdf`` to an Arrow batch, prepending the first element of ``series`` as the key of every row."""
    batch = pa.RecordBatch.from_pandas(pdf, schema, preserve_index=False)
    return pa.record_batch(
        [series.take(np.zeros(len(pdf), int)), *batch.columns], [SERIES, *schema.names]
    )


def _map_to_keyed_rows(
    rows: DataFrame, function: Callable, schema: StructType
) -> DataFrame:
    return with_keys(
        rows.mapInArrow(function, StructType([rows.schema[SERIES], *schema])),
        *schema.names,
    )


def _apply_streamed_transform(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    transform: StreamedTransform,
    schema: StructType,
) -> DataFrame:
    """Stream each series through ``transform`` one Arrow batch at a time, relying on Spark's sort to spill to disk."""
    arrow_schema = to_arrow_schema(schema)

    def split_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = np.flatnonzero(
                ~same_keys_as_previous(
                    pa.RecordBatch.from_struct_array(batch[SERIES]), keys
                )
            )
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_by_series(batches), lambda chunk: chunk[SERIES][0]
        ):
            first_chunk = next(group)
            pdfs = transform(
                chunk.select(columns).to_pandas()
                for chunk in chain([first_chunk], group)
            )
            yield from (
                _to_keyed_batch(first_chunk[SERIES], pdf, arrow_schema)
                for pdf in pdfs
                if len(pdf)
            )

    sorted_df = repartition_across_cores(
        rows.withColumn(SERIES, series_key(keys)), SERIES
    ).sortWithinPartitions(*keys, *order)
    return _map_to_keyed_rows(
        sorted_df.select(SERIES, *columns), transform_partition, schema
    )


def _stored(segments: Segments) -> Segments:
    """Checkpoint the segments for reuse across passes.

    A checkpoint preserves its partitioning only with adaptive execution off. Joins then shuffle only the other side.
    """
    with session_settings(
        segments.rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        return replace(segments, rows=checkpoint(segments.rows))


def _run_segment_steps(
    batch: pa.RecordBatch, columns: Sequence[str], transform: StatefulTransform
) -> Iterator[tuple]:
    """Yield each segment's initial state, final state and output. A missing initial state is estimated by warm-up."""
    for i, (overlap, initial_state) in enumerate(
        zip(batch[LEAD].to_pylist(), batch[INFLOW].to_pylist())
    ):
        values = pa.table({name: batch[name][i].values for name in columns})
        if initial_state is None:
            initial_state = cloudpickle.dumps(
                transform.step(None, values[:overlap].to_pandas())[0]
                if overlap
                else None
            )
        final_state, pdf = transform.step(
            pickle.loads(initial_state), values[overlap:].to_pandas()
        )
        yield initial_state, cloudpickle.dumps(final_state), pdf


def _resolve_initial_states(
    segments: Segments, transform: StatefulTransform
) -> tuple[DataFrame, DataFrame | None]:
    """Return each segment's initial state for multi-segment series, and the series left unresolved (or None)."""
    columns = segments.columns
    segment_keys = [SERIES, PART, PARTS]

    def iter_boundary_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            initial_states, final_states = zip(
                *(
                    result[:2]
                    for result in _run_segment_steps(batch, columns, transform)
                )
            )
            yield batch.select(segment_keys).append_column(
                INFLOW, pa.array(initial_states)
            ).append_column("after", pa.array(final_states))

    def compute_states(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            iter_boundary_states,
            df.select(*segment_keys, INFLOW, col(INFLOW).alias("after")).schema,
        )

    def find_corrections(states: DataFrame) -> DataFrame:
        expected = states.select(
            SERIES, (col(PART) + 1).alias(PART), col("after").alias("handed")
        )
        mismatched = states.join(expected, [SERIES, PART]).where(
            col(INFLOW) != col("handed")
        )
        return mismatched.select(*segment_keys, col("handed").alias(INFLOW))

    states = checkpoint(
        compute_states(
            segments.rows.where(col(PARTS) > 1).withColumn(
                INFLOW, lit(None).cast("binary")
            )
        )
    )
    retries_left = transform.repairs
    while not (corrections := find_corrections(states)).isEmpty():
        if not retries_left:
            return (
                states.select(SERIES, PART, INFLOW),
                corrections.select(SERIES, PARTS).distinct(),
            )
        recomputed = compute_states(
            with_incoming_states(segments.rows, corrections.drop(PARTS)).dropna(
                subset=INFLOW
            )
        )
        states, retries_left = (
            checkpoint(
                states.join(corrections, segment_keys, "anti").unionByName(recomputed)
            ),
            retries_left - 1,
        )
    return states.select(SERIES, PART, INFLOW), None


def _transform_segments(
    segments: Segments,
    states: DataFrame,
    transform: StatefulTransform,
    schema: StructType,
) -> DataFrame:
    columns = segments.columns
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (_, _, pdf) in enumerate(
                _run_segment_steps(batch, columns, transform)
            ):
                if len(pdf):
                    yield _to_keyed_batch(batch[SERIES][i:], pdf, arrow_schema)

    return _map_to_keyed_rows(
        with_incoming_states(segments.rows, states), transform_partition, schema
    )


def _merge_partial_aggregates(
    periods: LongSeries, aggregate: MergeableAggregate, result_type: DataType
) -> DataFrame:
    def summarise(values: np.ndarray) -> tuple[int, bytes]:
        return len(values), cloudpickle.dumps(
            aggregate.summarise(pd.Series(values, copy=True))
        )

    def merge(partials: Sequence[tuple[int, bytes]]) -> tuple[int, bytes]:
        counts, summaries = zip(*partials)
        return sum(counts), cloudpickle.dumps(
            reduce(aggregate.merge, map(pickle.loads, summaries))
        )

    merged = periods.segments().reduce(
        array_udf(summarise, "n long, state binary")(*periods.columns), merge
    )
    result = array_udf(
        lambda state: aggregate.finish(pickle.loads(state)), result_type
    )(f"{SUMMARY}.state")
    return with_keys(merged, f"{SUMMARY}.n", result.alias("result"))
