"""Pack tokenised documents into variable-length training sequences using best-fit bin packing.

The algorithm is best-fit decreasing for bins of variable size and cost (Crainic, Perboli, Rei and Tadei, 2011).
Document segments are processed longest first, and each is placed in the open sequence, of any length, that it leaves
with the least free space. If none fits, a new sequence is opened at the length with the lowest cost per token. Finally,
every sequence is downsized to the cheapest length that holds its contents.

Segments are hash-partitioned into pools of a few million tokens, which are packed independently. Tokens are shuffled
once, the pool size bounds task memory, and the result does not depend on how the input is partitioned.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from panelcast.llm.batches import (
    iter_chunks,
    expand_ranges,
    groups,
    list_array,
    lengths_to_offsets,
    parent_indices,
    text_buffer,
)
from panelcast.llm.frames import broadcast_with_code, prepare_documents
from panelcast.llm.tokens import Tokenizer, load_ranks
from panelcast.workspace import task_count

DEFAULT_LENGTHS = (512, 1024, 2048, 4096, 8192)
POOLS_PER_TASK = 32

_SEQUENCES_PER_BATCH = 128
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, "
    "doc_ids array<long>, starts array<long>, lengths array<int>, input_ids array<int>"
)


def training_cost(length: int) -> float:
    """Return a sequence's cost in tokens: a fixed overhead, a linear term and a quadratic attention term.

    The cost per token is lowest at a length of 2,048.
    """
    return 64 + length + length**2 / 65536


def pack_documents(
    docs: DataFrame,
    lengths: Sequence[int] | Mapping[int, float] = DEFAULT_LENGTHS,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``capacity``, ``n_tokens``, its segments and ``input_ids``.

    ``lengths`` lists the allowed capacities, or maps each to its cost per sequence; see ``training_cost``.
    ``vocabulary`` is a file for ``tokens.load_ranks``. Every document ends in an end-of-text token, and is split only
    if it exceeds the maximum length. Segment ``i`` of a sequence is ``lengths[i]`` tokens of document ``doc_ids[i]``,
    starting at token offset ``starts[i]``. Sequences are not padded to capacity. Each pool holds about ``pool_bytes``
    of text.

    A null or empty text produces only the end-of-text token. Segments of equal length are processed in id order. Rows
    with a null id are dropped, duplicate rows are packed once, and other columns are ignored.
    """
    costs = (
        dict(lengths)
        if isinstance(lengths, Mapping)
        else {length: training_cost(length) for length in lengths}
    )
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "packing needs at least one length, and lengths and costs must be positive"
        )
    spark = docs.sparkSession
    texts = prepare_documents(docs, id_col, text_col)
    tokenizer = Tokenizer(load_ranks(vocabulary))
    n_pools = (
        texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    ) // pool_bytes + 1
    n_partitions = min(n_pools, max(task_count(spark), n_pools // POOLS_PER_TASK))

    tokenize = partial(
        _tokenize_and_split,
        tokenizer=broadcast_with_code(spark, tokenizer),
        longest=max(costs),
    )
    segments = texts.mapInArrow(tokenize, "id long, start long, tokens binary")
    pooled = segments.withColumn(
        "pool", pmod(xxhash64("id", "start"), lit(n_pools)).cast("int")
    )
    partitioned = pooled.repartitionById(
        n_partitions, col("pool") % n_partitions
    ).sortWithinPartitions("pool", "id", "start")
    return partitioned.mapInArrow(
        partial(_pack_pools, costs=costs, dtype=tokenizer.dtype), _SEQUENCE_SCHEMA
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items into bins and return each bin's capacity and item indices. ``costs`` maps capacity to cost."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = (
        []
    )  # sorted (free space, bin index) for every bin that is not full
    remaining_size = sum(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space = _choose_cheapest_capacity(costs, size, remaining_size)
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(item)
        remaining_size -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    loads = (sum(sizes[item] for item in items) for items in bins)
    return [
        (_choose_cheapest_capacity(costs, load, load), items)
        for load, items in zip(loads, bins)
    ]


def _choose_cheapest_capacity(
    costs: Mapping[int, float], min_capacity: int, available_tokens: int
) -> int:
    """Return the capacity of at least ``min_capacity`` with the lowest cost per token, given ``available_tokens``."""
    candidates = (capacity for capacity in costs if capacity >= min_capacity)
    return min(
        candidates,
        key=lambda capacity: (
            costs[capacity] / min(capacity, available_tokens),
            abs(capacity - available_tokens),
        ),
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, longest: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 4 << 20):
        tokens, token_counts = tokenizer.value.encode(chunk["text"])
        segment_counts = -(-token_counts // longest)
        doc_indices = parent_indices(segment_counts)
        starts = expand_ranges(np.zeros_like(segment_counts), segment_counts) * longest
        offsets = (
            lengths_to_offsets(np.minimum(token_counts[doc_indices] - starts, longest))
            * tokens.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
        token_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(doc_indices), buffers
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "id": chunk["id"].take(doc_indices),
                "start": starts,
                "tokens": token_bytes,
            }
        )


def _pack_pools(
    batches: Iterator[pa.RecordBatch], costs: Mapping[int, float], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for pool in groups(batches, ["pool"]):
        sizes = (np.diff(text_buffer(pool["tokens"])[1]) // dtype.itemsize).astype(
            np.int32
        )
        sequences = pack_best_fit(sizes.tolist(), costs)
        for batch_start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
            capacities, bins = zip(
                *sequences[batch_start : batch_start + _SEQUENCES_PER_BATCH]
            )
            order = np.concatenate(bins)
            segment_counts = [len(items) for items in bins]
            segments = pool.take(order)
            token_counts = np.add.reduceat(
                sizes[order], lengths_to_offsets(segment_counts)[:-1], dtype=np.int32
            )
            yield pa.record_batch(
                {
                    "sequence_id": (pool["pool"][0].as_py() << 32)
                    + batch_start
                    + np.arange(len(segment_counts)),
                    "capacity": np.array(capacities, np.int32),
                    "n_tokens": token_counts,
                    "doc_ids": list_array(segments["id"], segment_counts),
                    "starts": list_array(segments["start"], segment_counts),
                    "lengths": list_array(sizes[order], segment_counts),
                    "input_ids": list_array(
                        text_buffer(segments["tokens"])[0].view(dtype).astype(np.int32),
                        token_counts,
                    ),
                }
            )
