"""NumPy-backed ragged arrays for variable-length series."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Values per tile, chosen so that a kernel's work arrays fit in the CPU cache.
TILE_SIZE = 32_768
# For kernels that use few work arrays.
LARGE_TILE_SIZE = 8 * TILE_SIZE


@dataclass(frozen=True)
class Ragged:
    """Variable-length series stored in one flat buffer, matching Arrow's layout for array columns."""

    flat: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ListArray) -> "Ragged":
        """Read an Arrow array column, treating NULL arrays as empty."""
        lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(
            column.flatten().to_numpy(zero_copy_only=False),
            np.cumsum(lengths) - lengths,
            lengths,
        )

    @classmethod
    def of(cls, series: Sequence[np.ndarray]) -> "Ragged":
        lengths = np.array([len(values) for values in series])
        return cls(np.concatenate(series), np.cumsum(lengths) - lengths, lengths)

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.flat[start : start + length]
            for start, length in zip(self.starts, self.lengths)
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged(self.flat, self.starts[rows], self.lengths[rows])

    def padded(self, rows: np.ndarray) -> np.ndarray:
        """Return the selected series as a ``[time, series]`` matrix, padded with trailing zeros."""
        steps = np.arange(self.lengths[rows].max())[:, None]
        return np.where(
            steps < self.lengths[rows],
            self.flat.take(self.starts[rows] + steps, mode="clip"),
            0.0,
        )

    def tiles(
        self, tile_size: int = TILE_SIZE
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, padded values and lengths for groups of non-empty series of similar length.

        Recurrences over time are vectorized across the series in a tile. A single series is duplicated because
        NumPy sums a one-column matrix in a different order, which would make its result depend on batching.
        """
        remaining = np.argsort(-self.lengths, kind="stable")[
            : np.count_nonzero(self.lengths)
        ]
        while len(remaining):
            max_length = self.lengths[remaining[0]]
            rows, remaining = np.split(remaining, [max(tile_size // max_length, 2)])
            rows = np.resize(rows, max(len(rows), 2))
            yield rows, self.padded(rows), self.lengths[rows]

    def tiles_by(
        self, group_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Like :meth:`tiles`, but all series in a tile share a group key and values are indexed ``[series, time]``."""
        for key in np.unique(group_keys):
            group_rows = np.flatnonzero(group_keys == key)
            for rows, values, lengths in self.take(group_rows).tiles():
                yield group_rows[rows], values.T, lengths

    def blank(self) -> "Ragged":
        """Return zero-filled series of the same lengths, to be populated with :meth:`put`."""
        return Ragged(
            np.zeros(self.lengths.sum()),
            np.cumsum(self.lengths) - self.lengths,
            self.lengths,
        )

    def put(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Write a ``[time, series]`` matrix to the selected series, ignoring padding."""
        steps = np.arange(len(values))[:, None]
        valid_mask = steps < self.lengths[rows]
        self.flat[(self.starts[rows] + steps)[valid_mask]] = values[valid_mask]

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array column, replacing non-finite values with NULL."""
        offsets = np.append(self.starts, len(self.flat)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, to_double_array(self.flat))


def enable_memory_reuse() -> None:
    """Let this process reuse memory from freed work arrays instead of requesting it from the OS for every tile.

    glibc malloc retains up to twice the largest block under 32 MB that it has freed. This block is never accessed.
    """
    np.empty(30 * 2**20, np.uint8)


def to_double_array(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow double column, replacing non-finite values with NULL."""
    return pa.array(values, pa.float64(), mask=~np.isfinite(values))


def to_list_array(
    values: np.ndarray, keep_mask: np.ndarray | bool = True
) -> pa.ListArray:
    """Convert matrix rows to an Arrow array column, keeping the values selected by ``keep_mask``."""
    keep_mask = np.broadcast_to(keep_mask, values.shape)
    counts = keep_mask.sum(axis=1)
    return Ragged(values[keep_mask], np.cumsum(counts) - counts, counts).to_arrow()


def to_struct_array(**fields: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
