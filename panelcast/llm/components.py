"""Distributed connected components for graphs that are too large for one machine.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a star centred on its
smallest node. Between iterations, each task also contracts the edges in its own partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, when

from panelcast.functions.columns import alias_columns, named_struct
from panelcast.operators.skew import with_group_totals
from panelcast.workspace import checkpoint, make_run_path

MAX_BUFFERED_EDGES = 1_000_000

_EDGE_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = edges.toDF("node", "other")
    while True:
        # Round-trip through Parquet: a checkpoint would keep Spark's size estimate, which every join squares,
        # until query planning hangs.
        path = make_run_path(edges.sparkSession, "edges")
        edges.mapInArrow(_contract_edges, _EDGE_SCHEMA).write.parquet(path)
        edges = edges.sparkSession.read.schema(_EDGE_SCHEMA).parquet(path)
        if _is_star_forest(edges):
            return edges.distinct().withColumnRenamed("other", "root")
        edges = _small_star(checkpoint(_large_star(edges)))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, for node ids in ``range(n_nodes)``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    node, other = col("node"), col("other")
    return edges.select(
        inline(
            array(
                named_struct(node=node, other=other),
                named_struct(node=other, other=node),
            )
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    bounds_df = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(*alias_columns(lowest=F.min("other"), highest=F.max("other")))
    )
    return not bounds_df.filter("lowest < node AND lowest < highest").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = with_group_totals(
        _symmetrise_edges(edges), ["node"], "other", lowest=F.min("other")
    )
    return neighbours_df.filter("other > node").select(
        *alias_columns(node=col("other"), other=least("node", "lowest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_totals(edges, ["node"], "other", lowest=F.min("other"))
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return neighbours_df.select(*alias_columns(node=source_node, other=col("lowest")))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(
            np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()], axis=1)
        )
        if sum(map(len, buffer)) >= MAX_BUFFERED_EDGES:
            yield _to_star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), node_indices[0::2], node_indices[1::2])
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )
