"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a set of landmarks.

Two words are similar if they share character subsequences, contiguous or not. Each skipped character multiplies a
subsequence's weight by ``DECAY``, so an insertion weakens a match without eliminating it. Each character before the
subsequence multiplies its weight by ``FADE``, so stems outweigh suffixes and unseen inflections still match.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pandas import Index

from panelcast.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    slices_by_weight,
)

SUBSEQUENCE_LENGTH = 3  # in characters
MAX_SKIPS = 3  # skipped characters per subsequence; the cap keeps the cost linear in word length
DECAY = 0.8
FADE = 0.85
DEGREE = 4  # exponent applied to the normalised kernel to separate close variants from loosely similar words

_LETTERS_PER_BATCH = 4096
_FEATURE_BITS = 44
_SPAN_HASH_BUCKETS = 1 << 16


class Landmarks:
    """Words that span the Nyström approximation of the kernel's feature space (Williams and Seeger, 2001)."""

    def __init__(self, words: Sequence[str], max_skips: int = MAX_SKIPS):
        self.words = list(words)
        self.most_skipped = max_skips
        word_indices, features, weights = _subsequence_vectors(self.words, max_skips)
        order = np.argsort(features, kind="stable")
        self._owners = word_indices[order]
        self._weights = weights[order]
        self._starts = run_starts(features[order])
        self._counts = np.diff(self._starts, append=len(order))
        self._features = Index(features[order][self._starts])

    def kernel(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in batches of rows."""
        for batch_slice in slices_by_weight(
            np.array([len(word) + 2 for word in words]), _LETTERS_PER_BATCH
        ):
            word_indices, features, weights = _subsequence_vectors(
                words[batch_slice], self.most_skipped
            )
            feature_indices = self._features.get_indexer(features)
            counts = np.where(feature_indices >= 0, self._counts[feature_indices], 0)
            match_indices = expand_ranges(self._starts[feature_indices], counts)
            flat_indices = (
                np.repeat(word_indices * len(self.words), counts)
                + self._owners[match_indices]
            )
            products = np.repeat(weights, counts) * self._weights[match_indices]
            cosines = np.bincount(
                flat_indices, products, len(words[batch_slice]) * len(self.words)
            )
            yield reduce(np.multiply, [cosines] * DEGREE).reshape(-1, len(self.words))

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.kernel(self.words)))
        )
        above_cutoff = eigenvalues > 1e-8 * eigenvalues[-1]
        return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])


class WholeWordKernel:
    """A subsequence kernel that matches entire words against character windows, which may span whitespace.

    If a window contains the word as a subsequence and has the same first and last characters, the value is ``DECAY``
    raised to the number of skipped characters. Otherwise it is zero.
    """

    def __init__(self, words: Sequence[str], max_skips: int):
        self._letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self._bounds = bounds = lengths_to_offsets(
            [len(word) for word in words]
        ).astype(int)
        shape_hashes = _hash_span_shapes(
            self._letters, bounds[:-1], bounds[1:], np.arange(max_skips + 1)[:, None]
        ).ravel()
        self._words = np.tile(np.arange(len(words)), max_skips + 1)[
            np.argsort(shape_hashes)
        ]
        self._counts = np.bincount(shape_hashes, minlength=_SPAN_HASH_BUCKETS)
        self._firsts = lengths_to_offsets(self._counts)
        self._most_skipped = max_skips

    def kernel(
        self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the nonzero kernel entries as (window indices, word indices, values)."""
        shape_hashes = _hash_span_shapes(chars, starts, ends)
        windows = np.flatnonzero(self._counts[shape_hashes])
        bucket_starts = self._firsts[shape_hashes[windows]]
        counts = self._counts[shape_hashes[windows]]
        windows = np.repeat(windows, counts)
        words = self._words[expand_ranges(bucket_starts, counts)]
        text_pos = starts[windows]
        word_pos = self._bounds[words]
        last_pos = self._bounds[words + 1] - 1
        num_skips = (ends[windows] - 1 - text_pos) - (last_pos - word_pos)
        endpoints_match = (chars[text_pos] == self._letters[word_pos]) & (
            chars[ends[windows] - 1] == self._letters[last_pos]
        )
        active = np.flatnonzero(
            endpoints_match & (num_skips >= 0) & (num_skips <= self._most_skipped)
        )
        while len(active):
            word_pos[active] += (
                chars[text_pos[active]] == self._letters[word_pos[active]]
            )
            text_pos[active] += 1
            remaining = last_pos[active] + 1 - word_pos[active]
            active = active[
                (remaining > 0)
                & (remaining <= ends[windows[active]] - text_pos[active])
            ]
        is_match = word_pos > last_pos
        return windows[is_match], words[is_match], DECAY ** num_skips[is_match]


def _hash_span_shapes(
    chars: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    extra_length: np.ndarray | int = 0,
) -> np.ndarray:
    """Hash each span to a bucket by its first character, last character and length."""
    return (
        (ends - starts + extra_length) * 4099 + chars[starts] * 67 + chars[ends - 1]
    ) & (_SPAN_HASH_BUCKETS - 1)


def _subsequence_vectors(
    words: Sequence[str], max_skips: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as sparse unit vectors: (word index, subsequence hash, weight). Spaces mark word boundaries."""
    code_points = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = np.array([len(word) + 2 for word in words])
    word_indices = parent_indices(lengths)
    position_weights = FADE ** expand_ranges(np.zeros_like(lengths), lengths)
    keys, weights = [], []
    for offsets in combinations(
        range(1, SUBSEQUENCE_LENGTH + max_skips), SUBSEQUENCE_LENGTH - 1
    ):
        starts = np.flatnonzero(
            word_indices[: -offsets[-1]] == word_indices[offsets[-1] :]
        )
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (0, *offsets):
            hashes = (hashes + code_points[starts + offset]) * np.uint64(
                0x9E3779B97F4A7C15
            )
        keys.append(
            word_indices[starts] << _FEATURE_BITS
            | (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
        )
        weights.append(position_weights[starts] * DECAY ** offsets[-1])
    keys = np.concatenate(keys)
    weights = np.concatenate(weights)
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    word_indices, features = np.divmod(keys[order][group_starts], 1 << _FEATURE_BITS)
    weights = np.add.reduceat(weights[order], group_starts)
    return (
        word_indices,
        features,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )
