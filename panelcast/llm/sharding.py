"""Range-partition rows into shards of nearly equal byte size using histogram sort (Kalé and Krishnan, 1993).

Splitters are computed without shuffling the rows. Each pass counts the exact bytes between candidate boundaries across
all partitions, and the next pass refines only the intervals whose splitter is still out of tolerance. The rows are
then shuffled once. Each shard is subdivided into ranges in the same way, so no task has to sort a whole shard, and
the exact cumulative row counts at the splitters provide row numbers without an extra pass.
"""

from bisect import bisect_right
from collections import defaultdict
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    lpad,
    row_number,
    split,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType

from panelcast.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    temp_column_name,
)
from panelcast.workspace import checkpoint, task_count

RANGE_BYTES = 1 << 30

_Probe = tuple[str, int]  # (key prefix, number of additional digits to bucket by)


class Splitter(NamedTuple):
    """A sort key boundary, with the cumulative byte size and row count below it."""

    key: str
    size: int
    rows: int


class SplitTarget(NamedTuple):
    """The target for a splitter: a cumulative ``size`` in bytes, plus or minus ``slack``.

    ``digits`` is the number of hex digits of the key by which each pass refines the search interval.
    """

    size: float
    slack: float
    digits: int


class _Interval(NamedTuple):
    """A histogram bucket whose minimum and maximum observed keys are ``lower.key`` and ``last``."""

    lower: Splitter
    upper: Splitter
    last: str


def shard(
    rows: DataFrame,
    shards: int,
    order: list[ColumnOrName],
    size: ColumnOrName,
    tolerance: float = 0.01,
) -> DataFrame:
    """Sort ``rows`` into ``shards`` contiguous ranges, adding ``shard`` and a gapless per-shard row index, ``slot``.

    ``order`` lists integer, string or binary columns, sorted nulls first. Each shard's total ``size`` is within a
    relative ``tolerance`` of an even split, unless rows that tie on all of ``order`` exceed that margin. Tied rows
    stay together, and the nearest boundary is used. End ``order`` with an id to allow splitting a hot key; rows with
    the same first column are only split when no other boundary meets the tolerance.

    All rows are kept, including duplicates and rows without an id. Null or negative sizes count as zero. Small inputs
    may leave some shards empty. Existing ``shard`` or ``slot`` columns are overwritten. The result is independent of
    the input partitioning and is ready for ``write.partitionBy("shard")``.
    """
    if shards < 1 or tolerance < 0 or not order:
        raise ValueError(
            "sharding needs at least one shard, an order, and a tolerance of zero or more"
        )
    sort_key = concat(*(_encode_sort_key(rows, as_column(column)) for column in order))
    sizes_df = checkpoint(
        rows.select(
            *alias_columns(
                key=sort_key, size=greatest(as_column(size).cast("long"), lit(0))
            )
        )
    )
    total_size = sizes_df.agg(F.sum("size")).first()[0] or 0
    ranges_per_shard = -(
        -max(task_count(rows.sparkSession), total_size // RANGE_BYTES) // shards
    )
    num_ranges = shards * ranges_per_shard
    # Boundaries within a shard only parallelise the sort, so they can use a much looser tolerance.
    intra_shard = (total_size / num_ranges / 4, 1)
    inter_shard = (total_size / shards * tolerance / 2, 2)
    targets = [
        SplitTarget(
            total_size * i / num_ranges,
            *(intra_shard if i % ranges_per_shard else inter_shard),
        )
        for i in range(1, num_ranges)
    ]
    range_starts = [Splitter("", 0, 0), *find_splitters(sizes_df, targets)]
    shard_starts = range_starts[::ranges_per_shard]
    splitters = sorted(range_starts)
    shard_ids = [bisect_right(shard_starts, splitter) - 1 for splitter in splitters]
    slot_offsets = [
        splitter.rows - shard_starts[shard_id].rows
        for splitter, shard_id in zip(splitters, shard_ids)
    ]

    key_col = temp_column_name("key")
    range_col = temp_column_name("range")
    ranged_df = rows.withColumn(key_col, sort_key).withColumn(
        range_col, _find_range_index(col(key_col), splitters)
    )
    row_index = row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    output_cols = {
        "shard": _array_literal(shard_ids, "int")[col(range_col)],
        "slot": _array_literal(slot_offsets, "long")[col(range_col)] + row_index,
    }
    return (
        ranged_df.repartitionById(num_ranges, col(range_col))
        .withColumns(output_cols)
        .drop(key_col, range_col)
    )


def find_splitters(sizes_df: DataFrame, targets: list[SplitTarget]) -> list[Splitter]:
    """Return a ``key`` boundary within tolerance of each target, falling back to the nearest boundary.

    Each pass collects at most ``16 ** digits`` buckets per unresolved target, regardless of the row count.
    """
    splitters = [Splitter("", 0, 0)] * len(targets)
    pending = {
        i: (("", target.digits), splitters[i]) for i, target in enumerate(targets)
    }
    while pending:
        histograms = _compute_histograms(sizes_df, dict(pending.values()))
        next_pending = {}
        for i, (probe, _) in pending.items():
            target_size, slack, digits = targets[i]
            interval = next(
                (
                    bucket
                    for bucket in histograms[probe]
                    if bucket.upper.size >= target_size
                ),
                None,
            )
            if interval is None:
                continue
            splitters[i] = min(
                interval.lower,
                interval.upper,
                key=lambda splitter: abs(splitter.size - target_size),
            )
            if (
                abs(splitters[i].size - target_size) > slack
                and interval.lower.key != interval.last
            ):
                next_pending[i] = (
                    commonprefix([interval.lower.key, interval.last]),
                    digits,
                ), interval.lower
        pending = next_pending
    return splitters


def _compute_histograms(
    sizes_df: DataFrame, starts: dict[_Probe, Splitter]
) -> dict[_Probe, list[_Interval]]:
    """Bucket the keys matching each probe's prefix by their next digits, accumulating totals from ``starts``."""
    prefixes, digits = zip(*starts)
    probes_df = sizes_df.sparkSession.createDataFrame(
        pa.table({"prefix": prefixes, "digits": digits})
    )
    prefix_lengths = _array_literal(sorted(set(map(len, prefixes))), "int")
    exploded_df = sizes_df.withColumn(
        "prefix",
        explode(array_distinct(transform(prefix_lengths, lambda n: left("key", n)))),
    )
    buckets_df = (
        exploded_df.join(broadcast(probes_df), "prefix")
        .groupBy(
            "prefix",
            "digits",
            left("key", length("prefix") + col("digits").cast("int")),
        )
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    histograms = defaultdict(list)
    for prefix, num_digits, _, min_key, max_key, size, row_count in sorted(
        buckets_df.collect()
    ):
        intervals = histograms[prefix, num_digits]
        lower = intervals[-1].upper if intervals else starts[prefix, num_digits]
        upper = Splitter(max_key + "~", lower.size + size, lower.rows + row_count)
        intervals.append(_Interval(lower._replace(key=min_key), upper, max_key))
    return histograms


def _encode_sort_key(rows: DataFrame, column: Column) -> Column:
    """Encode a column as an order-preserving hex string, with a terminator that sorts before any digit."""
    data_type = rows.select(column).schema[0].dataType
    if isinstance(data_type, IntegralType):
        digits = lpad(F.hex(column.cast("long").bitwiseXOR(-(1 << 63))), 16, "0")
    elif isinstance(data_type, StringType | BinaryType):
        digits = F.hex(column)
    else:
        raise TypeError(f"cannot shard by a column of type {data_type.simpleString()}")
    return coalesce(concat(digits, lit(".")), lit("!"))


def _find_range_index(key: Column, splitters: list[Splitter]) -> Column:
    """Return the index of the last splitter at or below ``key``, using binary search."""
    boundaries = _array_literal([splitter.key for splitter in splitters], "string")
    strides = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(get(boundaries, index + stride) <= key, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance)


def _array_literal(values: list, kind: str) -> Column:
    """Build an array literal from a single delimited string, since ``lit`` would call the JVM once per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
