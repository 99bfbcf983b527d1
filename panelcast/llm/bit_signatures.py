"""b-bit MinHash signatures (Li and König, 2010) over the word shingles of texts.

Only the lowest bits of each MinHash value are kept, packed by bit plane: one 64-bit word holds the same bit of 64
values. Two signatures differ at a position if any plane differs there, so a few XORs and a popcount compare 64 values.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

from panelcast.llm.batches import (
    expand_ranges,
    list_array,
    lengths_to_offsets,
    parent_indices,
    sorted_unique,
)
from panelcast.llm.words import mix64

SIGNATURE_FIELDS = "size long, digest binary, signature array<long>, bands array<long>"


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a batch, dictionary-encoded by their words to rule out hash collisions."""

    words: pa.Array
    spellings: (
        np.ndarray
    )  # Word ids indexed by [position, shingle]; short texts are padded with len(words)
    shingles: np.ndarray  # Shingle ids, concatenated in text order
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram: int) -> "ShingleSets":
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        non_empty = pc.not_equal(tokens.flatten(), "")
        encoded = pc.dictionary_encode(tokens.flatten().filter(non_empty))
        lengths = np.bincount(
            tokens.value_parent_indices().filter(non_empty).to_numpy(),
            minlength=len(texts),
        )
        counts = np.maximum(lengths - ngram + 1, lengths > 0)
        offsets = lengths_to_offsets(lengths)
        starts = expand_ranges(offsets[:-1], counts)
        text_ids = parent_indices(counts)
        pad_id = len(encoded.dictionary)

        positions = starts + np.arange(ngram)[:, None]
        word_ids = np.where(
            positions < offsets[text_ids + 1],
            encoded.indices.to_numpy().take(positions, mode="clip"),
            pad_id,
        )
        shingle_ids = word_ids[0].astype(np.int64)
        for next_word_ids in word_ids[1:]:
            shingle_ids = (
                pc.dictionary_encode(shingle_ids << 32 | next_word_ids)
                .indices.to_numpy()
                .astype(np.int64)
            )
        shingle_words = np.empty((ngram, shingle_ids.max(initial=-1) + 1), np.int64)
        shingle_words[:, shingle_ids] = word_ids
        distinct_pairs = sorted_unique(text_ids << 32 | shingle_ids)
        sizes = np.bincount(distinct_pairs >> 32, minlength=len(texts))
        return cls(
            encoded.dictionary, shingle_words, distinct_pairs & 0xFFFFFFFF, sizes
        )

    def hashes(self) -> np.ndarray:
        """Return two rows of 64-bit hashes for ``shingles``. The hashes are deterministic across tasks."""
        words = self.words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, [*words.tolist(), b""]))
        word_hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        shingle_hashes = reduce(
            lambda acc, ids: mix64(acc + word_hashes.take(ids, axis=0)),
            self.spellings,
            0,
        )
        return np.ascontiguousarray(shingle_hashes.take(self.shingles, axis=0).T)


@dataclass(frozen=True)
class BitMinHash:
    """b-bit MinHash with LSH banding, for finding texts whose ``ngram``-word shingles reach the Jaccard ``threshold``.

    Texts are split on ASCII whitespace, and only A-Z are lower-cased. A text shorter than ``ngram`` words yields one
    shingle, and a text without words yields none. A signature keeps ``bits`` bits of each of ``hashes`` MinHash values.
    Banding and the similarity estimate each have a false negative rate of at most ``miss`` for pairs exactly at the
    threshold, and a far lower rate above it.
    """

    ngram: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 4
    miss: float = 3e-6

    def __post_init__(self):
        if self.ngram < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss < 1:
            raise ValueError(
                "a shingle needs a word, the threshold must lie in (0, 1], and miss in (0, 1)"
            )
        if self.hashes < 64 or self.hashes % 64 or not 1 <= self.bits <= 16:
            raise ValueError(
                "a signature needs a multiple of 64 hashes, and 1 to 16 bits of each"
            )
        if not self.band_rows:
            raise ValueError(
                f"{self.hashes} hashes lose more than {self.miss} of the pairs at {self.threshold}"
            )

    @cached_property
    def band_rows(self) -> int:
        """The maximum number of rows per LSH band that satisfies ``miss``. Longer bands give fewer false positives."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (rows for rows, miss_rate in miss_rates.items() if miss_rate <= self.miss),
            default=0,
        )

    def estimate(
        self, n_mismatches: Column | np.ndarray | int
    ) -> Column | np.ndarray | float:
        """Estimate Jaccard similarity from the number of mismatched MinHash values, correcting for b-bit collisions."""
        return 1 - n_mismatches / (self.hashes * (1 - 0.5**self.bits))

    @cached_property
    def least_estimate(self) -> float:
        """The cutoff for estimates: a pair at the threshold falls below it with probability at most ``miss``."""
        n = self.hashes
        p = (1 - self.threshold) * (1 - 0.5**self.bits)
        if p == 0:
            return 1.0
        log_pmf = (
            math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            for k in range(n + 1)
        )
        return self.estimate(
            sum(cdf < 1 - self.miss for cdf in accumulate(map(math.exp, log_pmf)))
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity between two signature columns."""
        words_per_plane = self.hashes // 64

        def count_mismatches(word_index: int) -> Column:
            planes = (
                left[i].bitwiseXOR(right[i])
                for i in range(word_index, self.bits * words_per_plane, words_per_plane)
            )
            return bit_count(reduce(Column.bitwiseOR, planes))

        return self.estimate(sum(map(count_mismatches, range(words_per_plane))))

    def similarities(
        self, signatures: pa.ListArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity for pairs of rows of ``signatures``, locally within a task."""
        words = (
            signatures.flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        planes = (words.take(left, axis=0) ^ words.take(right, axis=0)).swapaxes(0, 1)
        return self.estimate(
            np.bitwise_count(reduce(np.bitwise_or, planes)).sum(axis=1)
        )

    def sign(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute the ``size``, 128-bit ``digest``, ``signature`` and LSH band hashes of each text's shingle set.

        Bands hash the full MinHash values, since a few low bits would often collide across billions of texts.
        """
        shingle_sets = ShingleSets.of(texts, self.ngram)
        shingle_hashes = shingle_sets.hashes()
        non_empty = shingle_sets.sizes > 0
        starts = lengths_to_offsets(shingle_sets.sizes)[:-1][non_empty]
        factors = mix64(np.arange(self.hashes, dtype=np.uint64) + 1) | 1
        minhashes = np.zeros((len(texts), self.hashes), np.uint64)
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[non_empty] = np.add.reduceat(shingle_hashes, starts, axis=1).T
        # Multiply-shift hashing: discard the lowest bits of each product, because they are not random.
        minhashes[non_empty] = (
            np.stack(
                [
                    np.minimum.reduceat(shingle_hashes[0] * factor, starts)
                    for factor in factors
                ],
                axis=1,
            )
            >> 16
        )

        planes = (
            minhashes.astype(np.uint16)[:, None]
            >> np.arange(self.bits, dtype=np.uint16)[:, None]
        ) & 1
        signatures = np.packbits(planes.astype(bool), axis=2).view(np.int64)
        n_bands = self.hashes // self.band_rows
        band_hashes = (
            mix64(minhashes + factors)[:, : n_bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        return {
            "size": shingle_sets.sizes,
            "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
            "signature": list_array(
                signatures.ravel(), [signatures[0].size] * len(texts)
            ),
            "bands": list_array(band_hashes.view(np.int64), [n_bands] * len(texts)),
        }
