"""Approximate nearest neighbour search for each series' most correlated series, avoiding a cross join.

After centring and L2 normalisation, the correlation of two series is their cosine similarity. A sample of
the series serve as centroids, each series is assigned to the cells of its nearest centroids, and series
in the same cell are compared. Centroids are broadcast in blocks and large cells are split into shards.
Every series is scored against every block and all shard pairs in a cell are compared, so blocking and
sharding only affect tie-breaking.

The search runs in single precision. Exact correlations are then computed for the top candidates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    xxhash64,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once, alias_columns
from panelcast.kernels import ragged
from panelcast.kernels.ragged import Ragged
from panelcast.operators.long_series import number_rows
from panelcast.operators.packed import map_batches, drop_constant_series
from panelcast.operators.skew import salted_join
from panelcast.workspace import checkpoint, repartition_across_cores

# Maximum number of single-precision values in a broadcast block of centroids (64 MB).
BLOCK_VALUES = 16_000_000
# Target number of series per shard. A task compares two shards at a time.
SHARD_SIZE = 4096

_SCORES_PER_BATCH = 4_000_000


def _unit_vectors(series: DataFrame, key: str) -> DataFrame:
    """Normalise each series to a unit vector ``exact``, with a 128-bit ``digest`` for detecting duplicates."""
    centred = with_columns_once(
        drop_constant_series(series), values=arrays.centred("values")
    )
    centred = with_columns_once(centred, _length=sqrt(arrays.sum_of_squares("values")))
    vectors = with_columns_once(
        centred, exact=transform("values", lambda x: x / col("_length"))
    )
    digest = array(xxhash64("exact"), xxhash64(lit(1), "exact"))
    return vectors.select(col(key).alias("name"), "exact", digest.alias("digest"))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _find_top_k(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of the top ``count`` candidates for each query, unsorted."""
    count = min(count, len(candidates))
    indices, scores = [], []
    for batch in np.array_split(
        queries, len(queries) * len(candidates) // _SCORES_PER_BATCH + 1
    ):
        products = batch @ candidates.T
        indices.append(np.argpartition(-products, count - 1, axis=1)[:, :count].copy())
        scores.append(np.take_along_axis(products, indices[-1], axis=1))
    return np.vstack(indices), np.vstack(scores)


def _update_nearest_cells(
    assignments: DataFrame, centroids: Broadcast, cell_offset: int, n_probes: int
) -> DataFrame:
    """Update each vector's nearest ``cells`` and their ``closeness`` scores with one block of centroids."""

    def update(vectors: Ragged, *state: Ragged) -> pa.StructArray:
        indices, scores = _find_top_k(
            vectors.flat.reshape(len(vectors), -1), centroids.value, n_probes
        )
        previous = (arr.flat.reshape(len(vectors), -1) for arr in state)
        cells, similarities = map(
            np.hstack, zip(previous, (indices + cell_offset, scores))
        )
        top_k = np.argsort(-similarities, axis=1)[:, :n_probes]
        cells, similarities = (
            ragged.to_list_array(np.take_along_axis(arr, top_k, axis=1))
            for arr in (cells, similarities)
        )
        return ragged.to_struct_array(cells=cells, closeness=similarities)

    return map_batches(
        assignments,
        update,
        "cells array<int>, closeness array<double>",
        "unit",
        "cells",
        "closeness",
    )


def _assign_cells(vectors: DataFrame, total: int, width: int, count: int) -> DataFrame:
    """Return one row per vector and nearby ``cell``. The cell count scales with the square root of ``total``."""
    target_cells = 8 * max(math.isqrt(total), count + 1)
    n_probes = max(8, count + 1, round(0.75 * math.log2(total + 1)))
    sampled = vectors.filter(
        (col("copy_no") == 1) & (pmod(xxhash64("name"), lit(total)) < target_cells)
    )
    centroids = number_rows(sampled, [], ["name"])
    block_size = max(BLOCK_VALUES // width, 1)
    assignments = repartition_across_cores(vectors, "name").withColumns(
        {"cells": arrays.int_range(0), "closeness": arrays.empty()}
    )
    for offset in range(0, sampled.count(), block_size):
        block = (
            centroids.filter(col("place").between(offset + 1, offset + block_size))
            .toArrow()
            .sort_by("place")
        )
        broadcast_block = vectors.sparkSession.sparkContext.broadcast(
            _to_matrix(block["unit"])
        )
        assignments = checkpoint(
            _update_nearest_cells(assignments, broadcast_block, offset, n_probes)
        )
        broadcast_block.unpersist()
    return assignments.select("name", "unit", explode("cells").alias("cell"))


def _meetings(members: DataFrame) -> DataFrame:
    """Hash each member to a ``home`` shard and replicate it once per shard in its cell, including its own."""
    # Small enough to broadcast: at most one row per centroid, or eight million for a trillion series.
    shard_counts = (
        members.groupBy("cell")
        .agg(ceil(F.count("*") / SHARD_SIZE).alias("shards"))
        .filter("shards > 1")
    )
    members = members.join(broadcast(shard_counts), "cell", "left").fillna(1, "shards")
    home_shard = pmod(xxhash64("name", "cell"), col("shards"))
    paired_shard = explode(sequence(lit(0), col("shards") - 1))
    replicated = members.select(
        "cell", "name", "unit", *alias_columns(home=home_shard, met=paired_shard)
    )
    return replicated.withColumns(
        {"low": least("home", "met"), "high": greatest("home", "met")}
    ).drop("met")


def _top_k_in_group(meeting: pa.Table, count: int) -> pa.Table:
    vectors = _to_matrix(meeting["unit"])
    names = meeting["name"]
    shard_ids = meeting["home"].to_numpy()
    low, high = (meeting[side][0].as_py() for side in ("low", "high"))
    results = []
    for query_shard, candidate_shard in {(low, high), (high, low)}:
        query_idx = np.flatnonzero(shard_ids == query_shard)
        candidate_idx = np.flatnonzero(shard_ids == candidate_shard)
        match_idx, scores = _find_top_k(
            vectors[query_idx], vectors[candidate_idx], count + 1
        )
        query_idx = np.repeat(query_idx, match_idx.shape[1])
        match_idx = candidate_idx[match_idx.ravel()]
        pairs = pa.table(
            {
                "name": names.take(query_idx),
                "neighbour": names.take(match_idx),
                "score": scores.ravel(),
            }
        )
        results.append(pairs.filter(query_idx != match_idx))
    return pa.concat_tables(results)


def _best(pairs: DataFrame, measure: str, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("name").orderBy(desc(measure), "neighbour")
    )
    return pairs.withColumn("place", rank).filter(col("place") <= count)


def _search_neighbours(
    vectors: DataFrame, total: int, width: int, count: int
) -> DataFrame:
    """Return each vector's top candidate neighbours with their exact ``correlation``."""
    float_vectors = vectors.select(
        "name", "copy_no", col("exact").cast("array<float>").alias("unit")
    )
    group_keys = ["cell", "low", "high"]
    schema = float_vectors.select(
        "name", *alias_columns(neighbour=col("name"), score=lit(None).cast("float"))
    ).schema
    shard_pairs = repartition_across_cores(
        _meetings(_assign_cells(float_vectors, total, width, count)), *group_keys
    ).groupBy(*group_keys)
    pairs = repartition_across_cores(
        shard_pairs.applyInArrow(lambda group: _top_k_in_group(group, count), schema),
        "name",
    )
    distinct_pairs = pairs.groupBy("name", "neighbour").agg(
        F.max("score").alias("score")
    )
    candidates = checkpoint(
        _best(distinct_pairs, "score", count + 1).select("name", "neighbour")
    )
    neighbour_vectors = vectors.select(
        *alias_columns(neighbour=col("name"), other=col("exact"))
    )
    joined = salted_join(candidates, neighbour_vectors, ["neighbour"], "name").join(
        vectors, "name"
    )
    correlation = greatest(least(arrays.dot("exact", "other"), lit(1.0)), lit(-1.0))
    return joined.select("name", "neighbour", correlation.alias("correlation"))


def most_correlated(series: DataFrame, key: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` matches per packed series as ``neighbour``, ``correlation`` and rank (``place``).

    All series must cover the same periods. Constant series and series with a NULL key are excluded.
    """
    vectors = checkpoint(_unit_vectors(series.dropna(subset=key), key))

    # Search only the first few of each set of duplicates; they are the exact neighbours of the rest.
    duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("name"))
    search_vectors = checkpoint(
        vectors.withColumn("copy_no", duplicate_rank).filter(
            col("copy_no") <= count + 1
        )
    )
    representatives = search_vectors.groupBy("digest").agg(
        sort_array(collect_list("name")).alias("names")
    )
    duplicates = salted_join(
        vectors.drop("exact"),
        representatives.filter(size("names") > count),
        ["digest"],
        "name",
    )
    duplicates = duplicates.filter(col("name") > element_at("names", -1))
    pairs = duplicates.select(
        "name", explode("names").alias("neighbour"), lit(1.0).alias("correlation")
    )

    total, min_length, max_length = search_vectors.agg(
        F.count("*"), F.min(size("exact")), F.max(size("exact"))
    ).first()
    if min_length != max_length:
        raise ValueError("all series must have the same length")
    if total:
        pairs = pairs.union(
            _search_neighbours(search_vectors, total, max_length, count)
        )
    return _best(pairs, "correlation", count).select(
        col("name").alias(key), "place", "neighbour", "correlation"
    )
