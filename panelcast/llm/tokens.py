"""Byte-level BPE tokenization for batches of texts, using a vocabulary in tiktoken's rank format."""

import base64
import os
import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from panelcast.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    sorted_unique,
    text_buffer,
)

VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# GPT-2's pre-tokenization regex, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, and the regex engine fails on very long runs.
MAX_WORD_LENGTH = 10_000

# Separates words that are encoded in one call. No word can contain it, since texts are split at its space.
_WORD_SEPARATOR = "<| |>"


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path``, or ``default_name`` in ``$TOKENIZER_DIR``. Raise if the file is too large to broadcast."""
    if path is None:
        if VOCABULARY_DIR_ENV_VAR not in os.environ:
            raise ValueError(f"name a vocabulary file, or set {VOCABULARY_DIR_ENV_VAR}")
        path = os.path.join(os.environ[VOCABULARY_DIR_ENV_VAR], default_name)
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    return path


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a local vocabulary file; by default, ``byte_bpe_50k.tiktoken`` in the folder ``$TOKENIZER_DIR``."""
    with open(resolve_vocabulary_path(path, DEFAULT_VOCABULARY), "rb") as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }


class Tokenizer:
    """BPE tokenizer that encodes each distinct word in a batch only once.

    No token spans a space that follows a visible ASCII character, so texts can be split there without changing their
    tokens. A long segment with no such space, as in Chinese, is split at the end of each run of letters, which is also
    a token boundary. Only a run of over ``longest_word`` bytes with neither boundary is force-split, which may add a
    token but loses no text.
    """

    def __init__(self, ranks: Mapping[bytes, int], longest_word: int = MAX_WORD_LENGTH):
        self.longest_word = longest_word
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype(np.uint16 if self.end_of_text < 1 << 16 else np.uint32)
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_SEPARATOR: self.end_of_text},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens, with ``end_of_text`` after each text, and the token count per text."""
        data, offsets = text_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets, self.longest_word)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = pc.dictionary_encode(words)
        token_buffer, word_offsets = text_buffer(
            self._encode_each(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        token_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // self.dtype.itemsize
        )
        return (
            np.insert(
                token_buffer.view(self.dtype), token_offsets[1:], self.end_of_text
            ),
            np.diff(token_offsets) + 1,
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed into a binary value."""
        joined = _WORD_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        tokens = self._encoding.encode_to_numpy(
            joined, allowed_special={_WORD_SEPARATOR}, disallowed_special=()
        )
        is_separator = tokens == self.end_of_text
        offsets = (
            lengths_to_offsets(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1)
            * self.dtype.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(tokens[~is_separator].astype(self.dtype)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def _find_letter_run_ends(segment: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a letter is followed by an assigned, non-letter code point."""
    code_points, inverse = np.unique(
        np.frombuffer(segment.tobytes().decode().encode("utf-32-le"), "<u4"),
        return_inverse=True,
    )
    categories = np.array(
        [unicodedata.category(chr(code_point)) for code_point in code_points]
    )
    is_letter = np.strings.startswith(categories, "L")[inverse]
    is_assigned = (categories != "Cn")[inverse]
    return np.flatnonzero(segment >> 6 != 0b10)[1:][
        is_letter[:-1] & ~is_letter[1:] & is_assigned[1:]
    ]


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, longest: int
) -> np.ndarray:
    before_space = np.flatnonzero(data[1:] == ord(" "))
    is_visible = (data[before_space] >= ord("!")) & (data[before_space] <= ord("~"))
    boundaries = sorted_unique(
        np.concatenate([text_offsets, before_space[is_visible] + 1])
    )
    if len(oversized := np.flatnonzero(np.diff(boundaries) > longest)):
        run_ends = (
            start + _find_letter_run_ends(data[start:end])
            for start, end in zip(boundaries[oversized], boundaries[oversized + 1])
        )
        boundaries = sorted_unique(np.concatenate([boundaries, *run_ends]))
    oversized = np.flatnonzero(np.diff(boundaries) > longest)
    n_splits = (boundaries[oversized + 1] - boundaries[oversized] - 1) // longest
    forced_splits = np.repeat(
        boundaries[oversized], n_splits
    ) + longest * expand_ranges(np.ones_like(n_splits), n_splits)
    while (is_continuation_byte := data[forced_splits] >> 6 == 0b10).any():
        forced_splits -= is_continuation_byte
    return np.insert(
        boundaries, np.searchsorted(boundaries, forced_splits), forced_splits
    )
