"""Tree aggregation of segment summaries, with a downsweep that propagates results back to the segments.

Each node is a row with the series key, a zero-based ``PART`` index, the series' number of ``PARTS`` and a ``SUMMARY``.
Each level of the tree is one aggregation with at most ``FAN_IN`` rows per group.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelcast.functions.numbers import floor_div
from panelcast.workspace import checkpoint

SERIES = "_series"
PART = "_part"
PARTS = "_parts"
SUMMARY = "_summary"
INFLOW = "_inflow"
FAN_IN = 16

# Merges the ordered summaries of consecutive parts into a single summary.
MergeFunction = Callable[[Sequence], object]
# Maps a node's incoming state (None at the root) and its children's summaries to an incoming state for each child.
DownsweepFunction = Callable[[object, Sequence], Sequence]


def _unpack_arrow_column(column: pa.Array) -> Sequence:
    if isinstance(column, pa.StructArray):
        values = zip(*map(_unpack_arrow_column, column.flatten()))
    elif isinstance(column, pa.ListArray):
        elements = _unpack_arrow_column(column.flatten())
        ends = np.cumsum(column.value_lengths().fill_null(0))
        values = (elements[start:end] for start, end in pairwise([0, *ends]))
    else:
        return column.to_numpy(zero_copy_only=False)
    return [
        value if is_valid else None
        for value, is_valid in zip(values, column.is_valid().to_pylist())
    ]


def array_udf(kernel: Callable, result_type: DataType | str) -> Callable[..., Column]:
    """Wrap ``kernel`` in a row-wise Arrow UDF that passes arrays as zero-copy NumPy vectors and structs as tuples."""
    result_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(result_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        # Degenerate series produce NaN by design, which is converted to NULL.
        with np.errstate(all="ignore"):
            return pa.array(
                [kernel(*row) for row in zip(*map(_unpack_arrow_column, columns))],
                arrow_type,
                from_pandas=True,
            )

    return arrow_udf(apply_kernel, result_type)


def _group_by_parent(nodes: DataFrame) -> DataFrame:
    """Return one row per parent node, with its children's summaries in order."""
    parent_keys = [
        floor_div(col(PART), FAN_IN).alias(PART),
        ceil(col(PARTS) / FAN_IN).alias(PARTS),
    ]
    children = sort_array(collect_list(struct(col(PART).alias("number"), SUMMARY)))[
        SUMMARY
    ]
    return nodes.groupBy(SERIES, *parent_keys).agg(children.alias("children"))


def _merge_children(parents_df: DataFrame, merge: MergeFunction) -> DataFrame:
    merge_udf = array_udf(merge, parents_df.schema["children"].dataType.elementType)
    return parents_df.select(SERIES, PART, PARTS, merge_udf("children").alias(SUMMARY))


def reduce(nodes: DataFrame, most_parts: int, merge: MergeFunction) -> DataFrame:
    """Reduce the nodes to one ``SUMMARY`` per series. Single-part series are not shuffled."""
    if most_parts <= 1:
        return nodes.select(SERIES, SUMMARY)
    nodes = checkpoint(nodes)
    level_df = nodes.where(col(PARTS) > 1)
    while most_parts > 1:
        level_df = _merge_children(_group_by_parent(level_df), merge)
        most_parts = -(-most_parts // FAN_IN)
    return nodes.where(col(PARTS) == 1).unionByName(level_df).select(SERIES, SUMMARY)


def sweep(
    nodes: DataFrame,
    most_parts: int,
    merge: MergeFunction,
    downsweep: DownsweepFunction,
    kind: DataType | str,
) -> DataFrame:
    """Merge summaries up to each series' root, then propagate an incoming state (``INFLOW``) down to each node.

    ``kind`` is the state's array or struct type. Single-part series produce no rows.
    """
    parents_df = _group_by_parent(nodes.where(col(PARTS) > 1))
    if most_parts <= FAN_IN:
        parents_df = parents_df.withColumn(INFLOW, lit(None).cast(kind))
    else:
        parents_df = checkpoint(parents_df)
        parent_states_df = sweep(
            _merge_children(parents_df, merge),
            -(-most_parts // FAN_IN),
            merge,
            downsweep,
            kind,
        )
        parents_df = parents_df.join(parent_states_df, [SERIES, PART], "left")
    child_states = array_udf(
        downsweep, f"array<{parents_df.schema[INFLOW].dataType.simpleString()}>"
    )(INFLOW, "children")
    children_df = parents_df.select(
        SERIES, PART, posexplode(child_states).alias("child", INFLOW)
    )
    return children_df.select(
        SERIES, (col(PART) * FAN_IN + col("child")).alias(PART), INFLOW
    )


def make_prefix_scan(merge: MergeFunction) -> DownsweepFunction:
    """Build an exclusive prefix scan for :func:`sweep`: each node gets the summary of all preceding nodes, or None."""

    def downsweep(prefix: object, children: Sequence) -> list:
        states = [prefix]
        for child in children[:-1]:
            states.append(child if states[-1] is None else merge([states[-1], child]))
        return states

    return downsweep
