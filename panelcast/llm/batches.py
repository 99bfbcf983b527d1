"""Array helpers for code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
BATCH_ROWS = 10_000


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For consecutive pieces of the given lengths, the piece that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Several times faster on integers than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit`` plus their last element."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the bytes in ``column``, so that arrays with an entry per character fit the CPU's cache."""
    for batch in batches:
        for rows in slices_by_weight(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[rows]


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The runs of rows with equal integer keys in a sorted partition. The caller must bound their size."""
    pieces, current = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise([*run_starts(*columns).tolist(), len(batch)]):
            key = [column[start] for column in columns]
            if pieces and key != current:
                yield pa.concat_batches(pieces)
                pieces = []
            pieces.append(batch[start:end])
            current = key
    if pieces:
        yield pa.concat_batches(pieces)


def concatenated(pieces: Sequence[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([piece[name] for piece in pieces]) for name in pieces[0]
    }


def gathered(
    produce: Callable[..., Iterator[dict[str, np.ndarray]]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Turn a generator of a few rows at a time, as named arrays, into one of batches that are worth sending."""

    @wraps(produce)
    def in_batches(*arguments, **options):
        pieces, rows = [], 0
        for piece in produce(*arguments, **options):
            pieces.append(piece)
            rows += max(1, *map(len, piece.values()))
            if rows >= BATCH_ROWS:
                yield pa.record_batch(concatenated(pieces))
                pieces, rows = [], 0
        if pieces:
            yield pa.record_batch(concatenated(pieces))

    return in_batches


def iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """The values of some columns, row by row."""
    return zip(*(batch[name].to_pylist() for name in columns))


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Cut ``values`` into consecutive lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and the offsets between them, without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
