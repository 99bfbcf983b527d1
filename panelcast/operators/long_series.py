"""Order-dependent operators for series or groups that are too large for one task.

A window partitioned by key sends all rows of a skewed key to a single task. These operators range-partition
by key and sort order instead, which gives evenly sized blocks regardless of skew. Each block is processed
independently, and a one-row summary per block carries over the state it needs from preceding blocks.

``order`` must uniquely identify each row within a series. Blocks are checkpointed because Spark chooses
range boundaries by sampling, and both passes must see the same boundaries.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    try_divide,
    when,
)

from panelcast.functions.columns import ColumnOrName, null_safe_join, named_struct
from panelcast.functions.numbers import finite_or_null, floor_div, is_finite
from panelcast.operators.windows import Ewm
from panelcast.workspace import checkpoint

BLOCK = "_block"
_ROW_ID = "_row"
_IS_BLOCK_START = "_opens_block"

# A task holds a whole block while it sorts it, so larger tables get more blocks instead of larger ones.
ROWS_PER_BLOCK = 400_000
# Rolling windows are evaluated on chunks of at least this many rows.
ROWS_PER_CHUNK = 4096


def estimate_block_count(rows: DataFrame) -> int | None:
    """Count ``rows`` and return a block count that limits block size and uses all cores, or None if one block suffices.

    By default, Spark sizes blocks by compressed bytes, which greatly underestimates their memory footprint, and
    caps their number at the session's shuffle partition count.
    """
    min_blocks = -(-rows.count() // ROWS_PER_BLOCK)
    return (
        max(min_blocks, rows.sparkSession.sparkContext.defaultParallelism)
        if min_blocks > 1
        else None
    )


def sort_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    drop_copies: bool = False,
    count: int | None = None,
) -> DataFrame:
    """Range-partition and sort the rows, adding a block id and a ``_row`` id that is consecutive within each block.

    ``count`` sets the number of blocks; by default, Spark chooses it.
    """
    partitioned_df = (
        rows.repartitionByRange(count, *keys, *order)
        if count
        else rows.repartitionByRange(*keys, *order)
    )
    sorted_df = (
        partitioned_df.distinct() if drop_copies else partitioned_df
    ).sortWithinPartitions(*keys, *order)
    return sorted_df.withColumns(
        {BLOCK: spark_partition_id(), _ROW_ID: monotonically_increasing_id()}
    )


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _attach_carry(
    blocks: DataFrame, carry: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: only a block's first and last series can span blocks, giving at most two rows per partition.
    return null_safe_join(blocks, broadcast(carry), [*keys, BLOCK], "left")


def _block_extents(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return blocks.groupBy(*keys, BLOCK).agg(
        F.min(_ROW_ID).alias("_first"), F.count("*").alias("_rows")
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str = "place",
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, for groups of any size."""
    blocks = checkpoint(sort_into_blocks(rows, keys, order))
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_blocks_window(keys)), lit(0)
    )
    offsets = _block_extents(blocks, keys).select(
        *keys, BLOCK, (preceding_count + 1 - col("_first")).alias("_shift")
    )
    joined_df = null_safe_join(blocks, offsets, [*keys, BLOCK])
    return joined_df.select(*rows.columns, (col(_ROW_ID) + col("_shift")).alias(name))


def with_chunked_windows(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    num_partitions: int = 1,
) -> DataFrame:
    """Add window ``columns`` that look at most ``lookback`` rows back, evaluating them in chunks.

    ``position`` must be consecutive within each series. The last rows of each chunk are replicated into the next
    so that every row has its full window frame. Spark chooses the partition count unless ``num_partitions`` exceeds 1.
    """
    chunk_size = max(ROWS_PER_CHUNK, 8 * lookback)
    in_overlap = pmod(position, lit(chunk_size)) >= chunk_size - lookback
    chunked_df = rows.withColumn(
        "_copy", explode(sequence(lit(0), in_overlap.cast("int")))
    )
    chunked_df = chunked_df.withColumn(
        "_chunk", floor_div(col(position), chunk_size) + col("_copy")
    )
    chunked_df = (
        chunked_df.repartition(num_partitions, *keys, "_chunk")
        if num_partitions > 1
        else chunked_df
    )
    window = Window.partitionBy(*keys, "_chunk").orderBy(position)
    return (
        chunked_df.withColumns(dict(columns(window)))
        .where(col("_copy") == 0)
        .drop("_copy", "_chunk")
    )


def rolling(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    drop_copies: bool = False,
) -> DataFrame:
    """Add window ``columns``, such as rolling means or shifts, that look at most ``lookback`` rows back.

    ``drop_copies`` deduplicates rows after range partitioning, which avoids an extra shuffle. If a single
    row may have millions of duplicates, call ``distinct`` beforehand instead.
    """
    blocks = checkpoint(
        sort_into_blocks(rows, keys, order, drop_copies, estimate_block_count(rows))
    )
    preceding_window = _preceding_blocks_window(keys)
    offset = (
        F.min("_first").over(preceding_window)
        + F.sum("_rows").over(preceding_window)
        - col("_first")
    )
    offsets = (
        _block_extents(blocks, keys)
        .select(*keys, BLOCK, offset.alias("_shift"))
        .dropna(subset="_shift")
    )
    position = col(_ROW_ID) + coalesce("_shift", lit(0))
    indexed_df = _attach_carry(blocks, offsets, keys).select(
        *rows.columns, position.alias(_ROW_ID)
    )
    return with_chunked_windows(
        indexed_df, keys, _ROW_ID, lookback, columns, blocks.rdd.getNumPartitions()
    ).drop(_ROW_ID)


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    terms: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a per-series cumulative sum for each of ``terms`` and a per-series total for each of ``totals``.

    NULLs are treated as zero.
    """
    totals = totals or {}
    sum_inputs = {
        name: coalesce(term, lit(0)) for name, term in {**terms, **totals}.items()
    }
    blocks = checkpoint(
        sort_into_blocks(
            rows.withColumns(sum_inputs), keys, order, count=estimate_block_count(rows)
        )
    )

    series_window = Window.partitionBy(*keys)
    offsets = {name: F.sum(name).over(_preceding_blocks_window(keys)) for name in terms}
    offsets |= {name: F.sum(name).over(series_window) - col(name) for name in totals}
    block_sums = blocks.groupBy(*keys, BLOCK).agg(
        *(F.sum(name).alias(name) for name in sum_inputs)
    )
    block_sums = block_sums.withColumns(
        {
            "_outside": named_struct(**offsets),
            "_blocks": F.count("*").over(series_window),
        }
    )
    carry = block_sums.where(col("_blocks") > 1).select(*keys, BLOCK, "_outside")

    def sum_across_blocks(name: str) -> Column:
        frame_end = Window.unboundedFollowing if name in totals else Window.currentRow
        frame = (
            Window.partitionBy(*keys, BLOCK)
            .orderBy(_ROW_ID)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.sum(name).over(frame) + coalesce(col("_outside")[name], lit(0))

    result_df = _attach_carry(blocks, carry, keys).withColumns(
        {name: sum_across_blocks(name) for name in sum_inputs}
    )
    return result_df.drop(BLOCK, _ROW_ID, "_outside")


def expanding_means(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: str,
    **min_periods: int,
) -> DataFrame:
    """Add the running count ``n_so_far`` of finite values, and one expanding mean per keyword.

    Each keyword maps an output column to a minimum count, below which the mean is NULL.
    """
    terms = {"n_so_far": is_finite(value).cast("long"), "_total": finite_or_null(value)}
    count = col("n_so_far")
    means = {
        name: when(count >= min_count, try_divide("_total", count))
        for name, min_count in min_periods.items()
    }
    return running_sums(rows, keys, order, terms).withColumns(means).drop("_total")


class Recurrence(NamedTuple):
    """A linear recurrence ``state = decay * state + gain * term``, initialised to the series' first ``term``."""

    term: Column
    decay: float = 1.0
    gain: float = 1.0


def same_keys_as_previous(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the rows whose keys match the previous row's, using null-safe equality."""
    mask = np.arange(batch.num_rows) > 0
    for key in keys:
        current = batch[key][1:]
        previous = batch[key][:-1]
        is_equal = pc.coalesce(
            pc.equal(current, previous), pc.and_(current.is_null(), previous.is_null())
        )
        mask[1:] &= is_equal.to_numpy(zero_copy_only=False)
    return mask


def _scan_block(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    factors: Mapping[str, tuple[float, float]],
) -> Iterator[pa.RecordBatch]:
    """Evaluate the recurrences with a stride-doubling prefix scan, as if each series started in this block.

    ``_row`` becomes the running row count per series, and ``_opens_block`` stays true only for the block's first
    series. The last row of each Arrow batch is prepended to the next to carry state across batches.
    """
    last_row = None
    for batch in batches:
        batch = batch if last_row is None else pa.concat_batches([last_row, batch])
        index = np.arange(batch.num_rows)
        index_in_series = index - np.maximum.accumulate(
            np.where(same_keys_as_previous(batch, keys), 0, index)
        )
        in_first_series = index_in_series == index
        first_row_number = 1 if last_row is None else last_row[_ROW_ID][0].as_py()
        results = {
            _ROW_ID: index_in_series + np.where(in_first_series, first_row_number, 1),
            _IS_BLOCK_START: in_first_series & batch[_IS_BLOCK_START][0].as_py(),
        }
        for name, (decay, gain) in factors.items():
            states = batch[name].to_numpy() * np.where(index_in_series > 0, gain, 1.0)
            stride = 1
            while stride <= index_in_series.max():
                states[stride:] += np.where(
                    index_in_series[stride:] >= stride,
                    decay**stride * states[:-stride],
                    0.0,
                )
                stride *= 2
            results[name] = states
        batch = pa.record_batch(
            [results.get(name, batch[name]) for name in batch.schema.names],
            batch.schema,
        )
        yield batch if last_row is None else batch.slice(1)
        last_row = batch.slice(batch.num_rows - 1)


def _compute_series_offsets(
    summaries: pd.DataFrame, factors: Mapping[str, tuple[float, float]]
) -> pd.DataFrame:
    """Iterate over the blocks of one series and compute the offset that corrects each block's initial state."""
    summaries = summaries.sort_values(BLOCK)
    offsets = {"_before": summaries[_ROW_ID].cumsum() - summaries[_ROW_ID]}
    for name, (decay, gain) in factors.items():
        state_offsets = [0.0]
        for last_state, count, next_first_state in zip(
            summaries[name], summaries[_ROW_ID], summaries[f"_first_{name}"].iloc[1:]
        ):
            corrected_state = last_state + state_offsets[-1] * decay ** (count - 1)
            state_offsets.append(
                decay * corrected_state - (1 - gain) * next_first_state
            )
        offsets[f"_offset_{name}"] = state_offsets
    return summaries[[BLOCK]].assign(**offsets).iloc[1:]


def _compute_block_offsets(
    blocks: DataFrame, keys: Sequence[str], factors: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return the preceding row count ``_before`` and the state offsets for each block that continues a series."""
    summaries = blocks.groupBy(*keys, BLOCK).agg(
        F.max(_ROW_ID).alias(_ROW_ID),
        *(min_by(name, _ROW_ID).alias(f"_first_{name}") for name in factors),
        *(max_by(name, _ROW_ID).alias(name) for name in factors),
    )
    multi_block_df = summaries.withColumn(
        "_blocks", F.count("*").over(Window.partitionBy(*keys))
    ).where(col("_blocks") > 1)
    schema = ", ".join(
        [
            f"{BLOCK} int",
            "_before long",
            *(f"_offset_{name} double" for name in factors),
        ]
    )
    return multi_block_df.groupBy(*keys).applyInPandas(
        lambda pdf: _compute_series_offsets(pdf, factors), schema
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    recurrences: Mapping[str, Recurrence],
) -> DataFrame:
    """Add the state of each named recurrence at every row, and a 1-based ``row_no``.

    Window functions cannot express a recurrence, so each block is streamed through a NumPy scan. By linearity,
    the block-local result only needs a correction at the block's first row, which shrinks by ``decay`` per row.
    """
    factors = {
        name: (recurrence.decay, recurrence.gain)
        for name, recurrence in recurrences.items()
    }
    terms = {
        name: coalesce(recurrence.term.cast("double"), lit(0.0))
        for name, recurrence in recurrences.items()
    }
    blocks = sort_into_blocks(
        rows.withColumns(terms), keys, order, count=estimate_block_count(rows)
    )
    blocks = blocks.withColumn(_IS_BLOCK_START, lit(True))
    blocks = checkpoint(
        blocks.mapInArrow(
            lambda batches: _scan_block(batches, keys, factors), blocks.schema
        )
    )

    def get_carry(name: str) -> Column:
        return coalesce(when(col(_IS_BLOCK_START), col(name)), lit(0))

    states = {
        name: col(name)
        + get_carry(f"_offset_{name}") * F.pow(recurrence.decay, col(_ROW_ID) - 1)
        for name, recurrence in recurrences.items()
    }
    carry = _compute_block_offsets(blocks, keys, factors)
    result_df = _attach_carry(blocks, carry, []).withColumns(
        {**states, "row_no": col(_ROW_ID) + get_carry("_before")}
    )
    return result_df.drop(_ROW_ID, _IS_BLOCK_START, *carry.columns)


def ewmas(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: str,
    **weights: Ewm,
) -> DataFrame:
    """Add one exponentially weighted moving average per keyword, with the same semantics as :func:`windows.ewma`."""
    is_valid = is_finite(value)
    recurrences, adjusted_means = {}, {}
    for name, ewm in weights.items():
        recurrences[name] = Recurrence(
            ewm.checked(value), ewm.decay, 1.0 if ewm.adjust else ewm.alpha
        )
        if ewm.adjust:
            recurrences[f"_weight_{name}"] = Recurrence(is_valid, ewm.decay)
            adjusted_means[name] = when(is_valid, col(name) / col(f"_weight_{name}"))
    return (
        scan(rows, keys, order, recurrences)
        .withColumns(adjusted_means)
        .select(*rows.columns, *weights)
    )


def head_and_tail(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 5
) -> DataFrame:
    """Return the first and last ``count`` rows of each series, with their ``side`` and 0-based ``row_index``.

    For a count of up to 1,000, Spark applies the limit within each partition before the shuffle.
    """

    def get_top_rows(side: str, direction: Callable[[str], Column]) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(*map(direction, order))
        )
        return rows.withColumns({"side": lit(side), "_rank": rank}).where(
            col("_rank") <= count
        )

    row_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    combined_df = (
        get_top_rows("head", asc)
        .union(get_top_rows("tail", desc))
        .unionByName(row_counts, allowMissingColumns=True)
    )
    series_length = F.max("_rows").over(Window.partitionBy(*keys))
    index = when(col("side") == "head", col("_rank") - 1).otherwise(
        series_length - col("_rank")
    )
    return (
        combined_df.withColumn("row_index", index)
        .dropna(subset="side")
        .drop("_rank", "_rows")
    )
