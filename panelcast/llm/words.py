"""Vectorised word tokenisation and hashing for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.batches import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
# Longer words use xxHash: polynomial hashes modulo a power of two collide on certain patterns of a few hundred
# characters, regardless of the base.
_LONG_WORD_THRESHOLD = 64


class Words(NamedTuple):
    """A tokenised batch of texts. Offsets are code point indices into ``codes``."""

    codes: (
        np.ndarray
    )  # code points of the lowercased texts, each text followed by a line feed
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i contains words bounds[i] to bounds[i + 1] (exclusive)

    def hashes(self) -> np.ndarray:
        hashes = span_hashes(self.codes, self.starts, self.ends)
        for index in np.flatnonzero(self.ends - self.starts > _LONG_WORD_THRESHOLD):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.codes[self.starts[index] : self.ends[index]]
            )
        return hashes


def not_space(characters: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(characters)


def letter_or_digit(characters: np.ndarray) -> np.ndarray:
    return np.strings.isalnum(characters)


def classify_code_points(
    codes: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a character predicate to code points using a lookup table."""
    return predicate(np.arange(codes.max(initial=0) + 1, dtype="<u4").view("<U1")).take(
        codes
    )


def split_words(
    texts: pa.Array, is_word_char: Callable[[np.ndarray], np.ndarray] = not_space
) -> Words:
    """Tokenise texts into maximal runs of characters that satisfy ``is_word_char``.

    Lowercasing preserves the number of code points, so the offsets are also valid for the original texts.
    """
    lowered = pc.utf8_lower(texts).to_pylist()
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le"), "<u4")
    text_starts = lengths_to_offsets([len(text) + 1 for text in lowered])
    boundaries = np.flatnonzero(
        np.diff(classify_code_points(codes, is_word_char), prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(codes, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span ``values[start:end]``, independent of the span's offset."""
    count = len(values)
    powers = np.cumprod(np.full(count + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    shifted = (prefix_sums[ends] - prefix_sums[starts]) * powers[count - starts]
    return mix64(
        shifted * np.uint64(pow(_HASH_BASE, -count, 1 << 64))
        + (ends - starts).astype(np.uint64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
