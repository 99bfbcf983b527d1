"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

A message stores the fixed-width remainders of all deltas, followed by their unary quotients. Storing them separately
allows vectorized encoding and decoding. Uniformly distributed values take about ``log2(mean delta) + 1.5`` bits each.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"  # Value count and remainder width in bits


def encode(values: np.ndarray) -> bytes:
    """Compress sorted, non-negative integers. Duplicates are allowed."""
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0)
    deltas = np.diff(values, prepend=0)
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    remainders = (deltas[:, None] >> np.arange(width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode(message: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
