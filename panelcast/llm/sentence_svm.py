"""A sentence-level support vector machine whose margins are pooled into a toxicity score per text.

The kernel between two sentences is the sum of the string kernel over their word pairs. A sentence's Nystroem features
are therefore the sum of its words' features, and likewise its margin, so each distinct word is evaluated only once.

An obfuscated insult may contain no single word that resembles the original. Sliding windows of a few words are
therefore also compared with the toxic landmarks. A window that contains a landmark as a subsequence scores that
landmark's margin times the kernel value.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas import Index

from panelcast.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)
from panelcast.llm.string_kernel import MAX_SKIPS, Landmarks, WholeWordKernel
from panelcast.llm.words import (
    classify_code_points,
    letter_or_digit,
    span_hashes,
    split_words,
)

SENTENCE_TERMINATORS = [ord(char) for char in ".!?"]
WORD_CACHE_SIZE = 1 << 21


class KernelLimits(NamedTuple):
    """Length and window limits for the kernels. None of these limits drops any text."""

    sentence_words: int = 32  # longer sentences are split
    word_letters: int = 48  # longer words are split
    skipped_letters: int = MAX_SKIPS  # maximum skips within one short subsequence
    disguised_letters: int = 4  # minimum insult length for window matching
    inserted_letters: int = 2  # maximum extra letters in a matching window
    window_words: int = 3


class Sentences(NamedTuple):
    """The words of a batch of texts, stored as spans of ``letters``, with their sentence boundaries."""

    letters: np.ndarray  # code points
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray  # index of each sentence's first word
    texts: np.ndarray  # index of each sentence's text
    cuts: (
        np.ndarray
    )  # start offsets of all words, including duplicates, plus the final end offset

    def spell(self, word_indices: np.ndarray) -> list[str]:
        letters = self.letters.tobytes().decode("utf-32-le")
        return [
            letters[start:end]
            for start, end in zip(
                self.starts[word_indices].tolist(), self.ends[word_indices].tolist()
            )
        ]


def split_sentences(
    texts: pa.Array, limits: KernelLimits = KernelLimits()
) -> Sentences:
    """Split texts into sentences of whitespace-delimited words, keeping only letters and digits.

    Spaced-out letters ("s p a c e d") are merged into one word. Words are deduplicated within each sentence, so that
    repeating a harmless word cannot add up to a toxic margin.
    """
    words = split_words(texts)
    is_letter = classify_code_points(words.codes, letter_or_digit)
    letters = words.codes[is_letter]
    letter_offsets = lengths_to_offsets(is_letter)
    is_sentence_start = np.zeros(len(words.starts) + 1, bool)
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(words.codes == ord("\n")))
    ] = True
    line_ids = np.cumsum(is_sentence_start[:-1])
    is_sentence_start[1:] |= np.isin(words.codes[words.ends - 1], SENTENCE_TERMINATORS)

    word_indices = np.flatnonzero(
        letter_offsets[words.starts] < letter_offsets[words.ends]
    )
    is_single_letter = (
        np.diff(letter_offsets[words.starts[word_indices]], append=len(letters)) == 1
    )
    continues_run = np.zeros(len(word_indices), bool)
    continues_run[1:] = (
        is_single_letter[1:]
        & is_single_letter[:-1]
        & (np.diff(line_ids[word_indices]) == 0)
    )
    word_indices = word_indices[
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))
    ]

    starts, span_indices = _split_spans(
        letter_offsets[words.starts[word_indices]], len(letters), limits.word_letters
    )
    ends = np.append(starts, len(letters))[1:]
    word_indices = word_indices[span_indices]
    first_words, _ = _split_spans(
        run_starts(np.cumsum(is_sentence_start)[word_indices]),
        len(word_indices),
        limits.sentence_words,
    )
    text_indices = np.searchsorted(words.bounds, word_indices[first_words], "right") - 1
    hashes = span_hashes(letters, starts, ends)
    keep_mask = ~Index(
        hashes.view(np.int64)
        + parent_indices(np.diff(first_words, append=len(word_indices)))
    ).duplicated()
    word_offsets = np.append(starts, len(letters))
    return Sentences(
        letters,
        starts[keep_mask],
        ends[keep_mask],
        hashes[keep_mask],
        lengths_to_offsets(keep_mask)[first_words],
        text_indices,
        word_offsets,
    )


def _split_spans(
    starts: np.ndarray, end: int, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split consecutive spans into chunks no longer than ``longest``. Return each chunk's start and span index."""
    chunk_counts = -(-np.diff(starts, append=end) // longest)
    span_indices = parent_indices(chunk_counts)
    return (
        starts[span_indices]
        + longest * expand_ranges(np.zeros_like(chunk_counts), chunk_counts),
        span_indices,
    )


def pool_sentence_margins(
    margins: np.ndarray, text_indices: np.ndarray, lengths: np.ndarray, n_texts: int
) -> np.ndarray:
    """Pool sentence margins into per-text features: an intercept and the maximum, total and density of toxicity.

    Sentences with strongly negative margins contribute nothing, so that their noise does not accumulate in long texts.
    """
    max_score = np.zeros(n_texts)
    np.maximum.at(max_score, text_indices, np.minimum(margins + 1, 1.5) / 1.5)
    total_score = np.bincount(text_indices, np.clip(margins + 0.5, 0, 1), n_texts)
    per_hundred_words = (
        100 * total_score / (np.bincount(text_indices, lengths, n_texts) + 100)
    )
    return np.column_stack(
        [
            np.ones(n_texts),
            max_score,
            np.log1p(total_score),
            np.log1p(per_hundred_words),
        ]
    )


def logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class SentenceSvm:
    def __init__(
        self,
        landmarks: Landmarks,
        weights: np.ndarray,
        bias: float,
        calibration: np.ndarray,
        limits: KernelLimits = KernelLimits(),
    ):
        """``weights`` has one entry per landmark. ``calibration`` maps ``pool_sentence_margins`` output to log-odds."""
        self.landmarks = landmarks
        self.weights = weights
        self.bias = bias
        self.calibration = calibration
        self.reach = limits
        margins = zip(landmarks.words, self.word_margins(landmarks.words))
        self.insults = [
            word
            for word, margin in margins
            if margin + bias > 0 and len(word) >= limits.disguised_letters
        ]
        self._whole_insults = WholeWordKernel(self.insults, limits.inserted_letters)
        self._insult_margins = self.word_margins(self.insults)
        self._innocent = np.zeros(0, np.uint64)
        self._memory = None

    def word_margins(self, words: Sequence[str]) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros(0),
                *(rows @ self.weights for rows in self.landmarks.kernel(words)),
            ]
        )

    def excuse(self, clean_texts: pa.Array) -> None:
        """Allowlist the false-positive windows in ``clean_texts``, such as "thrash", that match an insult by chance."""
        self._innocent = np.union1d(
            self._innocent,
            self._disguises(split_sentences(clean_texts, self.reach))[-1],
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sentences = split_sentences(texts, self.reach)
        margins = self._remembered_margins(sentences)
        starts, ends, window_margins, window_hashes = self._disguises(sentences)
        # Boost the word margins in each matched window so that they sum to at least the window's margin.
        prefix_sums = np.append(0, margins.cumsum())
        boosts = np.zeros(len(margins))
        base_margins = (
            prefix_sums[np.searchsorted(sentences.starts, ends)]
            - prefix_sums[np.searchsorted(sentences.starts, starts)]
        )
        is_flagged = ~np.isin(window_hashes, self._innocent)
        np.maximum.at(
            boosts,
            np.searchsorted(sentences.starts, starts[is_flagged], "right") - 1,
            (window_margins - base_margins)[is_flagged],
        )
        lengths = np.diff(sentences.firsts, append=len(margins))
        margins = np.add.reduceat(margins + boosts, sentences.firsts) + self.bias
        return logistic(
            pool_sentence_margins(margins, sentences.texts, lengths, len(texts))
            @ self.calibration
        )

    def _disguises(self, sentences: Sentences) -> tuple[np.ndarray, ...]:
        """Return the start, end, margin and hash of each within-sentence window that matches an obfuscated insult."""
        word_offsets = sentences.cuts
        sentence_starts = sentences.starts[sentences.firsts]
        matches = []
        for n_words in range(1, self.reach.window_words + 1):
            first_words, insult_indices, kernel = self._whole_insults.kernel(
                sentences.letters, word_offsets[:-n_words], word_offsets[n_words:]
            )
            starts, ends = (
                word_offsets[first_words],
                word_offsets[first_words + n_words],
            )
            keep_mask = np.searchsorted(
                sentence_starts, starts, "right"
            ) == np.searchsorted(sentence_starts, ends)
            keep_mask &= (kernel < 1) | (n_words > 1)
            window_offsets = lengths_to_offsets(ends - starts)
            window_hashes = span_hashes(
                sentences.letters[expand_ranges(starts, ends - starts)],
                window_offsets[:-1],
                window_offsets[1:],
            )
            window_hashes += (
                (word_offsets[first_words + 1] - starts) << 16
                | ends - word_offsets[first_words + n_words - 1]
            ).astype(np.uint64)
            matches.append(
                [
                    values[keep_mask]
                    for values in (
                        starts,
                        ends,
                        self._insult_margins[insult_indices] * kernel,
                        window_hashes,
                    )
                ]
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _remembered_margins(self, sentences: Sentences) -> np.ndarray:
        """Return each word's margin, using a fixed-size direct-mapped cache that evicts on collision."""
        if self._memory is None:
            self._memory = np.zeros(
                WORD_CACHE_SIZE, [("hash", np.uint64), ("margin", float)]
            )
        slots = (sentences.hashes & np.uint64(WORD_CACHE_SIZE - 1)).view(np.int64)
        entries = self._memory.take(slots)
        misses = np.flatnonzero(entries["hash"] != sentences.hashes)
        _, unique_indices, inverse = np.unique(
            sentences.hashes[misses], return_index=True, return_inverse=True
        )
        entries["hash"][misses] = sentences.hashes[misses]
        entries["margin"][misses] = self.word_margins(
            sentences.spell(misses[unique_indices])
        )[inverse]
        self._memory[slots[misses]] = entries[misses]
        return entries["margin"]
